"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime
from math import log, sqrt

import pytest
from pyspark.sql.functions import col

from tests.odd_tables import session, write_tables
from visitmill.functions import measures, text
from visitmill.functions.calendar import (
    parse_compact_date,
    extract_date_parts,
    epoch_to_utc_timestamp,
)
from visitmill.plans.evaluation import visitor_log_rmse
from visitmill.plans.visitors import top_buyers
from visitmill.runtime import create_summary_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    configure("spark.sql.ansi.enabled", request.param)

    def assert_cases(expression, schema, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = create_summary_df(spark, inputs, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_to_number_accepts_only_one_to_fifteen_ascii_digits(evaluate):
    invalid_cases = dict.fromkeys(
        ["", "1" * 16, "-1", "+1", "1.0", "1e3", " 1", "1\n", "٣", None]
    )
    evaluate(
        text.to_number("x"),
        "x string",
        {"0": 0, "007": 7, "9" * 15: 10**15 - 1} | invalid_cases,
    )


def test_money_to_micros(evaluate):
    cases = {
        "$1,234.50": 1_234_500_000,
        "$,.05": 50_000,
        "$.50": None,
        "$1.5": None,
        "1.50": None,
        "--": None,
    }
    evaluate(text.money_to_micros("x"), "x string", cases)


def test_visit_key_returns_substring_after_first_dot(evaluate):
    evaluate(
        text.visit_key("x"),
        "x string",
        {"1.2.3": "2.3", "1.": "", ".070": "070", "1": None, None: None},
    )


def test_parse_canonical_integer_rejects_non_canonical_strings(evaluate):
    cases = {"70": 70, "-3": -3, "0": 0} | dict.fromkeys(
        ["070", "70 ", "+70", "70.0", "-0", "9" * 20]
    )
    evaluate(text.parse_canonical_integer(col("x")), "x string", cases)


def test_parse_compact_date(evaluate):
    invalid_cases = dict.fromkeys(
        [20230229, 20171345, 2024011, 202401011, -20240101, 2**62, None]
    )
    evaluate(
        parse_compact_date("x"),
        "x bigint",
        {20240229: date(2024, 2, 29), 99991231: date.max} | invalid_cases,
    )


def test_epoch_to_utc_timestamp(evaluate):
    cases = {
        1483228799: datetime(2016, 12, 31, 23, 59, 59),
        -62135596800: datetime.min,
        -(2**63): None,
        2**62: None,
    }
    evaluate(epoch_to_utc_timestamp(col("x")), "x bigint", cases)
    evaluate(
        epoch_to_utc_timestamp(col("x"), 3600),
        "x bigint",
        {-1: datetime(1969, 12, 31, 23), 3599: datetime(1970, 1, 1)},
    )


def test_week_starts_on_monday(evaluate):
    evaluate(
        extract_date_parts(col("x"), "of")["of_weekday"],
        "x date",
        {date(2017, 1, 1): 6, date(2017, 1, 2): 0},
    )


def test_activity_features(evaluate):
    columns = (col("pageviews"), col("hits"))
    schema = "pageviews bigint, hits bigint"
    evaluate(
        measures.pageviews_per_hit(*columns),
        schema,
        {(3, 6): 0.5, (2, 0): 0.0, (0, 0): None, (1, None): None},
    )
    evaluate(
        measures.high_activity_flag(*columns),
        schema,
        {(5, 5): 0, (3, 6): 1, (6, None): 1, (None, None): 0},
    )


def test_blend_scores_returns_null_for_null_or_non_finite_input(evaluate):
    cases = {
        (1.0, -2.0): -0.5,
        (1.0, None): None,
        (1.0, float("nan")): None,
        (1.0, float("-inf")): None,
    }
    evaluate(measures.blend_scores(["a", "b"]), "a double, b double", cases)


def test_row_digest_distinguishes_similar_rows(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
        ("1:a", ""),
        (None, None),
    ]
    digests_df = create_summary_df(spark, rows + rows, "a string, b string").select(
        text.row_digest("ab")
    )
    assert digests_df.distinct().count() == len(rows)


def test_buy_probability_divides_by_max_visit_number(spark, tmp_path):
    visits = [
        ("007", 1, 0),
        ("007", 2, 30),
        ("7", 1, 10),
        ("7", 2, 20),
        ("042", 4, 60),
        ("099", 1, 0),
        ("x", 0, 5),
    ]
    sessions = [
        session(
            row_id,
            full_visitor_id=visitor,
            visit_number=number,
            totals={"transactionRevenue": str(revenue)},
        )
        for row_id, (visitor, number, revenue) in enumerate(visits)
    ]
    ranked = sorted(
        top_buyers(spark, write_tables(tmp_path, train_sessions=sessions)).collect()
    )
    scores = [(row.full_visitor_id, row.buy_probability) for row in ranked]
    assert scores == [("7", 1.0), ("007", 0.5), ("042", 0.25), ("099", 0.0)]


def test_visitor_log_rmse_compares_log_of_total_revenue(spark, tmp_path):
    sessions = [
        session(0, totals={"transactionRevenue": "3"}),
        session(1),
        session(2, full_visitor_id="other"),
    ]
    scores = [
        {"row_id": row_id, "prediction": value}
        for row_id, value in enumerate([log(1.5), log(1.5), -4.0])
    ]
    result = visitor_log_rmse(
        spark, write_tables(tmp_path, train_sessions=sessions, train_scores=scores)
    ).first()
    assert tuple(result) == (2, pytest.approx(log(2) / sqrt(2)))


def test_parse_compact_date_is_idempotent(evaluate):
    dates = [date(2024, 2, 29), date(999, 1, 1), None]
    evaluate(parse_compact_date("value"), "value date", dict(zip(dates, dates)))
