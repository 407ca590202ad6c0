"""Test positions, ranks and permutations against in-memory sorting."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import collect_sorted_rows, fetch_sql_rows
from visitmill.operators import ordering
from visitmill.plans.evaluation import permute_column
from visitmill.plans.profiling import head_rows
from visitmill.runtime import create_summary_df


def create_numbers_df(spark, values, n_partitions=5):
    return create_summary_df(
        spark, [(value,) for value in values], "x bigint"
    ).repartition(n_partitions)


def test_positions_restart_per_group_when_a_group_spans_range_partitions(spark):
    rows = [("hot" if n % 4 else f"cold {n % 3}", n * 37 % 1000) for n in range(1000)]
    numbered = ordering.with_position(
        create_summary_df(spark, rows, "g string, x bigint"), ["x"], within="g"
    )
    expected = [(g, x, sum(other == g and y < x for other, y in rows)) for g, x in rows]
    assert sorted(collect_sorted_rows(numbered.rows)) == sorted(expected)
    assert numbered.n_rows == 1000


def test_values_at_ranks_handles_full_bigint_range(spark):
    rng = random.Random(2)
    values = [
        -(2**63),
        2**63 - 1,
        *[5] * 1000,
        *(rng.randrange(-(2**bits), 2**bits) for bits in list(range(63)) * 30),
    ]
    df = create_numbers_df(spark, [*values, None])
    ranks = [0, 1, len(values) - 1, *rng.sample(range(len(values)), 12)]
    actual = ordering.values_at_ranks(
        df, {"x": ranks}, {"x": ordering.compute_column_stats(df, "x")}
    )
    assert actual == {("x", rank): sorted(values)[rank] for rank in ranks}


@pytest.mark.parametrize(
    "folds", [[0], [0, 1, 2], [0, 0, 1, 2, 3, 4], [0, 0, 1, 1, 2, 2, 3, 3, 4]]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, folds):
    df = create_numbers_df(spark, [n**3 - 9 for n in range(len(folds))])
    folds_df = df.withColumn("fold", ordering.contiguous_fold(df, "x", 5))
    assert [fold for _, fold in sorted(folds_df.collect())] == folds


def test_head_rows_writes_subset_with_lowest_row_ids(spark, odd_dir, tmp_path):
    head_rows(spark, odd_dir, str(tmp_path), n_subset=200)
    for split in ("train", "test"):
        expected = fetch_sql_rows(
            odd_dir, f"SELECT * FROM {split}_sessions ORDER BY row_id LIMIT 200"
        )
        assert (
            sorted(
                collect_sorted_rows(
                    spark.read.parquet(f"{tmp_path}/first_sessions/{split}")
                )
            )
            == expected
        )


def test_permutation_depends_on_seed_not_partitioning(spark):
    def get_positions(n_partitions, seed):
        permuted_df = ordering.with_random_position(
            create_numbers_df(spark, range(2000), n_partitions), "x", seed
        )
        return [position for _, position in sorted(permuted_df.collect())]

    baseline = get_positions(1, "1")
    assert baseline == get_positions(7, "1") != get_positions(7, "2")
    assert sorted(baseline) == list(range(2000))
    assert abs(np.corrcoef(baseline, range(2000))[0, 1]) < 5 / np.sqrt(2000)
    assert abs(np.corrcoef(baseline[1:], baseline[:-1])[0, 1]) < 5 / np.sqrt(2000)


def test_permute_column_uses_pageviews_from_each_session_exactly_once(spark, odd_dir):
    rows = permute_column(spark, odd_dir).collect()
    original = {
        row_id: rest
        for row_id, *rest in fetch_sql_rows(
            odd_dir, "SELECT row_id, hits, pageviews FROM train"
        )
    }
    assert (
        Counter(row.row_id for row in rows)
        == Counter(row.donor_row_id for row in rows)
        == Counter(list(original))
    )
    assert all([row.hits, row.pageviews] == original[row.row_id] for row in rows)
    assert all(row.shuffled_pageviews == original[row.donor_row_id][1] for row in rows)
