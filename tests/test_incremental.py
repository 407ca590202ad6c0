"""Test that incremental updates are idempotent and recover from interrupted writes."""

from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, count_shuffle_records
from visitmill.plans import incremental
from visitmill.sources.storage import claim_output_folder
from visitmill.statements import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (incremental.sessions_upsert, (2, 0, 1, 0)),
        (incremental.daily_totals_refresh, (1, 2, 2, 0)),
    ],
)
def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, odd_dir, tmp_path, job, order
):
    tables = generate_edge_case_tables()
    for run, batch in enumerate(order):
        batch_dir = write_tables(
            tmp_path / str(run),
            **tables | {"late_sessions": tables["late_sessions"][batch::3]},
        )
        stored_df = job(spark, batch_dir, f"{tmp_path}/out").drop(
            "revenue_change", "touched"
        )
    assert_matches_sql(
        stored_df,
        odd_dir,
        f"SELECT {', '.join(stored_df.columns)} FROM ({STATEMENTS[job.__name__]})",
    )


def test_sessions_with_null_keys_are_quarantined(spark, odd_dir, tmp_path):
    incremental.sessions_upsert(spark, odd_dir, str(tmp_path))
    for source in ("train", "late"):
        null_key_query = f"SELECT * FROM {source}_sessions WHERE session_id IS NULL OR visit_date IS NULL"
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/keyless/{source}"), odd_dir, null_key_query
        )


def test_vocabulary_extend_is_idempotent_after_partial_write(spark, odd_dir, tmp_path):
    claim_output_folder(spark, str(tmp_path), "vocabulary_extend")
    incomplete_partition = tmp_path / "dictionary" / "generation=1"
    incomplete_partition.mkdir(parents=True)
    (incomplete_partition / "part-0.parquet").write_text("cut off")
    for _ in range(2):
        extended_df = incremental.vocabulary_extend(spark, odd_dir, str(tmp_path))
        assert_matches_sql(extended_df, odd_dir, STATEMENTS["vocabulary_extend"])
    assert len(list(incomplete_partition.parent.iterdir())) == 2


def test_deduplicate_visits_shuffles_only_duplicate_keys(spark):
    columns = (
        "string(id % 1000) AS session_id",
        "20240101 AS visit_date",
        "id AS row_id",
    )
    sessions_df = spark.range(1010, numPartitions=2).selectExpr(*columns)
    latest_df = incremental.deduplicate_visits(sessions_df)
    assert count_shuffle_records(latest_df) == 2 * 10
    assert sorted(row.row_id for row in latest_df.collect()) == list(range(10, 1010))
