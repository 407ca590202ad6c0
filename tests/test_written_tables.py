"""Test the tables and files that pipeline stages write in addition to their returned results."""

import csv
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    capture_executed_plans,
    collect_sorted_rows,
    fetch_sql_rows,
)
from visitmill.cli import main
from visitmill.plans.cleaning import drop_constant_columns, sessions_clean_encode
from visitmill.plans.enrichment import sessions_enrich
from visitmill.plans.evaluation import visitor_prediction_export
from visitmill.plans.exploration import exploration_report
from visitmill.plans.geography import geography_report
from visitmill.plans.quality import session_validation
from visitmill.sources.storage import OPEN_FILES_SETTING
from visitmill.statements import load_statements

STATEMENTS = load_statements()


def test_cleaned_tables_drop_uninformative_fields_and_decode_to_readable_table(
    spark, odd_dir, tmp_path
):
    sessions_clean_encode(spark, odd_dir, str(tmp_path))
    names = ("readable_train", "encoded_train", "encoded_test", "dictionary")
    readable_df, train_df, test_df, dictionary_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in names
    )
    dropped_columns = {
        "session_id",
        "traffic_source.campaignCode",
        "device.fixedInTrain",
        "device.alwaysNull",
    }
    assert dropped_columns.isdisjoint(
        readable_df.columns + train_df.columns + test_df.columns
    )
    assert {"geo_network.fixedUnlessBroken", "device.only_test"} < set(test_df.columns)

    city_by_code = {
        row.code: row.value_text
        for row in dictionary_df.filter("field = 'city'").collect()
    }
    decoded = [
        (row_id, city_by_code[code])
        for row_id, code in train_df.select("row_id", "city").collect()
    ]
    assert_same_rows(
        decoded, collect_sorted_rows(readable_df.select("row_id", "city").fillna("nan"))
    )


def test_pruned_tables_have_the_listed_fields_and_every_session(
    spark, odd_dir, tmp_path
):
    field_rows = (
        drop_constant_columns(spark, odd_dir, str(tmp_path))
        .filter("split = 'test'")
        .collect()
    )
    pruned_df = spark.read.parquet(f"{tmp_path}/pruned_test")
    paths = sorted(column.removesuffix("#2") for column in pruned_df.columns)
    assert paths == sorted(["row_id", *(row.field for row in field_rows)])
    assert_same_rows(
        collect_sorted_rows(pruned_df.select("row_id")),
        fetch_sql_rows(odd_dir, "SELECT row_id FROM test_sessions"),
    )


def test_enriched_tables_keep_every_session_field(spark, odd_dir, tmp_path):
    sessions_enrich(spark, odd_dir, str(tmp_path))
    columns = set(spark.read.parquet(f"{tmp_path}/enriched_train").columns)
    assert {"session_id", "referral_path", "device.only_train", "bounce_rate"} < columns
    assert "client_id" not in columns


def test_chart_tables_match_standalone_jobs(spark, odd_dir, tmp_path):
    exploration_report(spark, odd_dir, f"{tmp_path}/exploration")
    geography_report(spark, odd_dir, f"{tmp_path}/geography")

    def read_output(name):
        (path,) = tmp_path.glob(f"*/{name}")
        return spark.read.parquet(str(path))

    for df, job in [
        (read_output("correlations"), "corr_matrix"),
        (read_output("daily_log_revenue"), "daily_log_revenue"),
        (read_output("pageviews_and_log_revenue"), "positive_log_revenue"),
        (read_output("mobile_counts").drop("field"), "value_counts"),
        (
            read_output("top_devices_and_channels").union(
                read_output("top_place_values")
            ),
            "top_categories",
        ),
    ]:
        assert_matches_sql(df, odd_dir, STATEMENTS[job])
    assert read_output("headline_correlations").count() == 100


def test_every_session_is_written_unchanged_as_valid_or_quarantined(
    spark, odd_dir, tmp_path
):
    session_validation(spark, odd_dir, str(tmp_path))
    valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/sessions/verdict={v}")
        for v in ("sound", "quarantined")
    )
    expected = fetch_sql_rows(
        odd_dir, "SELECT * FROM raw_sessions WHERE split != 'late'"
    )
    assert_same_rows(
        collect_sorted_rows(valid_df.union(invalid_df).drop("rules")), expected
    )
    assert collect_sorted_rows(valid_df.select("rules").distinct()) == [([],)]
    assert invalid_df.filter("size(rules) = 0").isEmpty()


def test_validated_sessions_are_written_without_a_sort(spark, odd_dir, tmp_path):
    plans = capture_executed_plans(
        spark, lambda: session_validation(spark, odd_dir, str(tmp_path))
    )
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert "Sort" not in write_plan
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_prediction_file_is_sorted_and_overwritten_on_rerun(
    spark, odd_dir, sample_dir, tmp_path
):
    visitor_prediction_export(spark, sample_dir, str(tmp_path))
    visitors = visitor_prediction_export(spark, odd_dir, str(tmp_path)).collect()
    written_rows = []
    for part in sorted(Path(tmp_path, "predictions").glob("part-*")):
        header, *records = csv.reader(part.read_text().splitlines())
        assert header == ["fullVisitorId", "PredictedLogRevenue"]
        written_rows += [(visitor, float(value)) for visitor, value in records]
    assert written_rows == sorted(
        (row.full_visitor_id, row.predicted_log_revenue) for row in visitors
    )


def test_job_rejects_output_dir_with_unrelated_files(spark, sample_dir, tmp_path):
    unrelated_file = tmp_path / "predictions" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        visitor_prediction_export(spark, sample_dir, str(tmp_path))
    assert unrelated_file.read_text() == "keep"


def test_cli_passes_options_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "top_buyers",
            "--data-dir",
            sample_dir,
            "--k",
            "3",
            "--save-as",
            f"{tmp_path}/best",
        ]
    )
    expected_sql = f"SELECT * FROM ({STATEMENTS['top_buyers']}) WHERE buyer_rank <= 3"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/best"), sample_dir, expected_sql)
