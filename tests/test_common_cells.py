"""Test that a broadcast lookup of frequent JSON values gives the same result as parsing every row."""

import pytest

from tests.support import get_executed_plan, collect_sorted_rows
from visitmill.fields import JSON_COLUMNS
from visitmill.operators import common_cells
from visitmill.operators.encoding import DictionaryEncoder
from visitmill.operators.features import parse_sessions
from visitmill.operators.joins import BROADCAST_BYTES_SETTING
from visitmill.plans.enrichment import build_features
from visitmill.sources.tables import read_splits


@pytest.mark.parametrize(
    "budget", [0, 20_000, 10**7], ids=["no cell", "some cells", "every recurring cell"]
)
def test_parsed_fields_are_independent_of_broadcast_budget(
    spark, odd_dir, configure, monkeypatch, budget
):
    configure(BROADCAST_BYTES_SETTING, budget)
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(common_cells, "MIN_LOOKUP_ROWS", 0)
    source_df = read_splits(spark, odd_dir, "sessions")
    sessions_df = source_df.union(source_df.filter("split = 'train'"))
    actual_df = parse_sessions(sessions_df, is_stored=True)
    expected_df = parse_sessions(sessions_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert get_executed_plan(actual_df).count("BroadcastHashJoin") == len(JSON_COLUMNS)


def test_encoding_train_split_excludes_test_rows(spark, odd_dir, monkeypatch):
    features = build_features(spark, odd_dir)
    encoded_splits = set()
    encode = DictionaryEncoder.encode

    def spy_encode(encoder, df, columns):
        encoded_splits.update(row.split for row in df.select("split").collect())
        return encode(encoder, df, columns)

    monkeypatch.setattr(DictionaryEncoder, "encode", spy_encode)
    train_rows = collect_sorted_rows(features.train)
    assert encoded_splits == {"train"}
    assert train_rows == collect_sorted_rows(features.rows.filter("split = 'train'"))
