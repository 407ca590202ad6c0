"""Test that the skew-aware join and dictionary encoder return the same rows with broadcast and shuffle joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    get_broadcast_row_counts,
    get_executed_plan,
    collect_sorted_rows,
)
from visitmill.operators import joins
from visitmill.operators.encoding import (
    DictionaryEncoder,
    build_dictionary,
    count_categories,
)
from visitmill.operators.joins import (
    BROADCAST_BYTES_SETTING,
    MAX_BROADCAST_MATCHES,
    skew_aware_left_join,
)
from visitmill.runtime import create_summary_df


def create_keyed_df(spark, keys, value_column):
    return create_summary_df(
        spark,
        [(key, n) for n, key in enumerate(keys)],
        f"k bigint, {value_column} bigint",
    )


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    ("left_keys", "right_keys"),
    [
        ([0] * 1000 + list(range(1000)), range(500)),
        ([None] * 1000 + list(range(1000)), [None, *range(500)]),
        (range(1000), [0] * 1000 + list(range(500))),
        ([0] * 60 + list(range(120)), [0] * 60 + list(range(60, 180))),
    ],
    ids=["hot left", "null left", "hot right", "hot on both sides"],
)
def test_hot_keys_are_spread_across_partitions_without_changing_results(
    spark, configure, left_keys, right_keys
):
    configure("spark.sql.shuffle.partitions", 32)
    left = create_keyed_df(spark, left_keys, "id")
    right = create_keyed_df(spark, right_keys, "v")
    joined_df = skew_aware_left_join(left, right, ["k"], spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "k", "left")
    )
    assert max_partition_share(joined_df) < 0.2


def test_right_side_within_budget_is_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = skew_aware_left_join(
        create_keyed_df(spark, range(50), "id"),
        create_keyed_df(spark, range(9), "v"),
        ["k"],
        spread_by=["id"],
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "budget",
    [0, 1500, 10**6],
    ids=["all shuffled", "frequent broadcast", "all broadcast"],
)
def test_encoding_is_independent_of_broadcast_budget(spark, configure, budget):
    configure(BROADCAST_BYTES_SETTING, budget)
    schema = "id bigint, gcl_id string, is_video_ad boolean"
    rows = [
        (n, f"click {n}" if n % 3 else None, [True, False, None][n % 3])
        for n in range(90)
    ]
    columns = ["gcl_id", "is_video_ad"]
    encoder = DictionaryEncoder(
        build_dictionary(
            count_categories(create_summary_df(spark, rows, schema), columns)
        )
    )

    clicks = sorted({click or "nan" for _, click, _ in rows})
    expected = [
        (n, clicks.index(click or "nan"), [False, True, None].index(flag))
        for n, click, flag in rows
    ]
    encoded_df = encoder.encode(
        create_summary_df(spark, [*rows, rows[1], (99, "unseen", True)], schema),
        columns,
    )
    assert sorted(collect_sorted_rows(encoded_df)) == sorted(
        [*expected, expected[1], (99, None, 1)]
    )


def test_high_fan_out_key_is_spread_across_partitions_even_if_right_side_is_small(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left = create_keyed_df(spark, range(50), "id")
    right = create_keyed_df(spark, [0] * 2 * MAX_BROADCAST_MATCHES, "v")
    assert (
        max_partition_share(
            skew_aware_left_join(left, right, ["k"], spread_by=["id"], fans_out=True)
        )
        < 0.2
    )


def test_only_high_cardinality_columns_are_joined_to_dictionary(spark):
    # Synthetic strings ordered by dictionary code; one is deliberately invalid UTF-8.
    browsers_sql = (
        "array('', concat('$', '{x}'), 'it\\'s', NULL, 'é', CAST(X'FF' AS string))"
    )
    df = spark.range(600).selectExpr(
        "id", "lpad(id, 3, '0') AS gcl_id", f"{browsers_sql}[int(id % 6)] AS browser"
    )
    columns = ["gcl_id", "browser"]
    encoded_df = DictionaryEncoder(
        build_dictionary(count_categories(df, columns))
    ).encode(df, columns)
    assert sorted(collect_sorted_rows(encoded_df)) == [
        (n, n, n % 6) for n in range(600)
    ]
    assert get_executed_plan(encoded_df).count("BroadcastHashJoin") == 1


def test_large_column_dictionary_is_broadcast_separately(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 10**6)
    sizes = {"gcl_id": 5000, "city": 300, "keyword": 400}
    df = spark.range(5000).selectExpr(
        "id", *(f"lpad(id % {n}, 4, '0') AS {column}" for column, n in sizes.items())
    )
    encoded_df = DictionaryEncoder(
        build_dictionary(count_categories(df, list(sizes)))
    ).encode(df, list(sizes))
    assert sorted(collect_sorted_rows(encoded_df)) == [
        (n, n, n % 300, n % 400) for n in range(5000)
    ]
    assert get_broadcast_row_counts(encoded_df) == [700, 700, 5000]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_bounded_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 150)
    left = create_keyed_df(spark, [None, 7] * 500 + list(range(2000)), "id")
    right = create_keyed_df(spark, [9, None, *range(500)], "v")
    joined_df = skew_aware_left_join(
        left, right, ["k"], spread_by=["id"], fans_out=True, bounded=True
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "k", "left")
    )
    assert joined_df.rdd.getNumPartitions() == 20
    assert max_partition_share(joined_df) < 0.2


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_rare_category_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 150)
    df = spark.range(3000).selectExpr("id", "lpad(id, 4, '0') AS gcl_id")
    encoded_df = DictionaryEncoder(
        build_dictionary(count_categories(df, ["gcl_id"]))
    ).encode(df, ["gcl_id"])
    assert sorted(collect_sorted_rows(encoded_df)) == [(n, n) for n in range(3000)]
    assert max_partition_share(encoded_df) < 0.1
