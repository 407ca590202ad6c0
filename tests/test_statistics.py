"""Test correlations and sketches against brute-force results."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.odd_tables import write_tables
from tests.support import fetch_sql_rows
from visitmill.operators import sketches
from visitmill.operators.statistics import correlation_matrix, pearson
from visitmill.plans import profiling
from visitmill.runtime import create_summary_df


def test_correlations_use_pairwise_complete_rows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(4)
    rows = []
    for n in range(900):
        x = rng.randrange(100)
        rows.append(
            (
                x,
                10**12 + x + rng.randrange(30),
                -x if n % 3 else None,
                1 if n % 3 else n,
                7,
                None,
            )
        )
    columns = ["x", "far_from_zero", "gappy", "fixed_beside_gappy", "fixed", "empty"]
    df = create_summary_df(
        spark, rows, ", ".join(f"{column} bigint" for column in columns)
    ).repartition(5)

    pdf = pd.DataFrame(rows, columns=columns, dtype=float)
    expected = (pdf - pdf.min()).corr()
    result = correlation_matrix(df, columns).collect()
    assert len(result) == len(columns) ** 2
    for a, b, n_pairs, correlation in result:
        assert n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert correlation == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-9)
        )


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    df = spark.range(1000, numPartitions=21)
    correlations_df = df.agg(
        *(pearson(col("id"), col("id") * 0 + constant) for constant in range(1, 12))
    )
    assert set(correlations_df.first()) == {None}


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark):
    n_rows = 300_000
    df = spark.range(n_rows, numPartitions=6).selectExpr(
        "4611686018427387904 + 3 * id AS hits"
    )
    for row in sketches.approximate_quantiles(df, ["hits"], [25, 50, 99]).collect():
        rank, remainder = divmod(row.estimate - 2**62, 3)
        assert (row.n_values, remainder) == (n_rows, 0)
        assert abs(rank + 1 - n_rows * row.percent / 100) <= 0.001 * n_rows + 1


def test_frequent_values_are_detected_in_long_tailed_data(spark):
    expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 60 = 1 THEN 'common' WHEN id % 300 = 2 THEN 'rare' ELSE hex(id) END"
    df = spark.range(120_000, numPartitions=6).selectExpr(f"{expr} AS city")
    result = sketches.approximate_frequent_values(df, ["city"], 0.01).collect()
    counts = {row.value_text: row.approx_sessions for row in result}
    assert counts == pytest.approx({"": 40_000, "common": 2000}, abs=600)
    assert sketches.approximate_cardinalities(
        df, ["city"]
    ).first().approx_distinct == pytest.approx(77_603, rel=0.05)


def test_approximate_quantiles_on_edge_case_sessions(spark, odd_dir):
    result = profiling.approx_describe_numeric(spark, odd_dir).collect()
    fields = sorted({row.field for row in result})
    columns = dict(
        zip(
            fields,
            zip(*fetch_sql_rows(odd_dir, f"SELECT {', '.join(fields)} FROM train")),
        )
    )
    assert len(result) == 25
    for field, percent, n_values, estimate in result:
        values = sorted(value for value in columns[field] if value is not None)
        rank_errors = [
            abs(rank - n_values * percent / 100)
            for rank, v in enumerate(values, start=1)
            if v == estimate
        ]
        assert n_values == len(values)
        assert min(rank_errors) <= 0.001 * n_values + 1


def test_approximate_cardinalities_on_edge_case_sessions(spark, odd_dir):
    result = {
        row.field: row
        for row in profiling.approx_field_cardinality(spark, odd_dir).collect()
    }
    query = "SELECT field, count(text), count(DISTINCT text) FROM field_texts WHERE is_category GROUP BY field"
    assert len(result) == 26
    for field, n_values, n_distinct in fetch_sql_rows(odd_dir, query):
        assert tuple(result[field]) == (field, n_values, n_distinct)


def test_approximate_visitors_on_edge_case_sessions(spark, odd_dir):
    visits = fetch_sql_rows(odd_dir, "SELECT day, full_visitor_id FROM sessions")
    visitors_by_period = {}
    for day, visitor in visits:
        if day is not None and visitor is not None:
            for period in (("day", str(day)), ("month", str(day)[:7]), ("all", "all")):
                visitors_by_period.setdefault(period, []).append(visitor)
    result = {
        (row.level, row.period): row
        for row in profiling.approx_unique_visitors(spark, odd_dir).collect()
    }
    assert result.keys() == visitors_by_period.keys()
    for period, visitors in visitors_by_period.items():
        assert result[period].n_sessions == len(visitors)
        assert result[period].approx_visitors == pytest.approx(
            len(set(visitors)), abs=1
        )


def test_approximate_frequent_values_on_edge_case_sessions(spark, odd_dir):
    counts = Counter(
        visitor
        for (visitor,) in fetch_sql_rows(
            odd_dir, "SELECT full_visitor_id FROM train_sessions"
        )
    )
    del counts[None]
    result = (
        profiling.approx_frequent_values(spark, odd_dir)
        .where("field = 'full_visitor_id'")
        .collect()
    )
    estimates = {row.value_text: row.approx_sessions for row in result}
    assert {
        visitor for visitor, n in counts.items() if n >= 0.01 * counts.total()
    } <= estimates.keys()
    assert all(
        n == counts[visitor] >= 0.005 * counts.total()
        for visitor, n in estimates.items()
    )


def test_profiles_include_fields_without_values(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    for job, n_rows, metrics in [
        (profiling.approx_describe_numeric, 25, (0, None)),
        (profiling.approx_field_cardinality, 26, (0, 0)),
        (profiling.describe_numeric, 9, (0, *[None] * 7)),
        (profiling.train_test_drift, 23, (0, 0, 0, 0, None)),
    ]:
        assert [row[-len(metrics) :] for row in job(spark, data_dir).collect()] == [
            metrics
        ] * n_rows
