"""Global row indexing, ranking and fold assignment without a single-partition sort."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from visitmill.runtime import checkpoint

# monotonically_increasing_id() stores the partition ID in the upper bits and the row index in the lower 33.
_INDEX_BITS = 33
# Bits resolved per histogram pass, so any 64-bit value is found in at most seven passes.
_HISTOGRAM_BITS = 10


class IndexedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    n_rows: int


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: str | None = None
) -> IndexedRows:
    """Add ``position``, a consecutive zero-based row index ordered by ``order_by``.

    Rows are range-partitioned, sorted and checkpointed; only partition sizes are collected, to compute offsets.
    The sort key should be unique, since ties cannot be split across partitions. If ``within`` names a
    low-cardinality column, the index restarts for each of its values, and each group can still span many tasks.
    """
    group_cols = [within] if within else []
    return numbered_as_laid_out(
        df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
            *group_cols, *order_by
        ),
        within,
    )


def numbered_as_laid_out(df: DataFrame, within: str | None = None) -> IndexedRows:
    """Checkpoint ``df`` and add a ``position`` index that follows its existing partitioning and row order."""
    group_cols = [within] if within else []
    indexed_df = checkpoint(df.withColumn("position", monotonically_increasing_id()))
    partition_id_expr = f"CAST(shiftright(position, {_INDEX_BITS}) AS int)"
    sizes_df = indexed_df.groupBy(
        expr(partition_id_expr).alias("range_no"), *group_cols
    ).agg(count("*").alias("size"), F.min("position").alias("first"))

    n_rows = 0
    partition_sizes = Counter()
    group_offsets = {}
    for row in sorted(sizes_df.collect(), key=lambda row: row.first):
        if within:
            group_offsets.setdefault(row[within], n_rows)
        partition_sizes[row.range_no] += row.size
        n_rows += row.size

    partition_offsets, n_preceding = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        partition_offsets.append(f"{n_preceding - (partition_id << _INDEX_BITS)}L")
        n_preceding += partition_sizes[partition_id]
    position = expr(
        f"position + array({', '.join(partition_offsets)})[{partition_id_expr}]"
    )
    if group_offsets:
        offset_map = create_map(
            *(lit(item) for pair in group_offsets.items() for item in pair)
        )
        position -= offset_map[col(within)]
    return IndexedRows(indexed_df.withColumn("position", position), n_rows)


def with_random_position(df: DataFrame, id_column: str, seed: str) -> DataFrame:
    """Add ``position`` in a pseudorandom order determined only by the seed and the unique IDs."""
    return with_position(df, [xxhash64(lit(seed), id_column), id_column]).rows


class ColumnStats(NamedTuple):
    """Count, minimum and maximum of an integer column's non-null values."""

    n_values: int
    low: int | None
    high: int | None


class _HistogramBucket(NamedTuple):
    column: str
    low: int
    high: int
    n_below: int


def compute_column_stats(df: DataFrame, column: str) -> ColumnStats:
    """Compute the non-null count, minimum and maximum of an integer column."""
    return ColumnStats(*df.agg(count(column), F.min(column), F.max(column)).first())


def values_at_ranks(
    df: DataFrame,
    ranks: Mapping[str, Iterable[int]],
    column_stats: Mapping[str, ColumnStats],
) -> dict[tuple[str, int], int]:
    """Return the exact values at the given zero-based ranks of integer columns, keyed by column and rank.

    Uses histogram refinement instead of sorting. Each pass splits every unresolved bucket into about a thousand
    sub-buckets and keeps the one containing the rank, so it costs one scan and a tiny shuffle regardless of skew.
    """
    buckets = {
        (column, rank): _HistogramBucket(
            column, column_stats[column].low, column_stats[column].high, 0
        )
        for column, target_ranks in ranks.items()
        for rank in target_ranks
    }
    while unresolved := sorted(
        {bucket for bucket in buckets.values() if bucket.low < bucket.high}
    ):
        sub_buckets = _subdivide_buckets(df, unresolved)
        for (column, rank), bucket in buckets.items():
            if bucket in sub_buckets:
                buckets[column, rank] = max(
                    child for child in sub_buckets[bucket] if child.n_below <= rank
                )
    return {key: bucket.low for key, bucket in buckets.items()}


def _subdivide_buckets(
    df: DataFrame, buckets: Sequence[_HistogramBucket]
) -> dict[_HistogramBucket, list[_HistogramBucket]]:
    predicates = [
        f"(`{column}` >= {low}L AND `{column}` <= {high}L)"
        for column, low, high, _ in buckets
    ]
    shifts = [
        max(0, (bucket.high - bucket.low).bit_length() - _HISTOGRAM_BITS)
        for bucket in buckets
    ]
    value_exprs = ", ".join(
        f"IF({predicate}, `{bucket.column}`, NULL)"
        for predicate, bucket in zip(predicates, buckets)
    )
    histogram = (
        df.filter(" OR ".join(predicates))
        .selectExpr(
            f"posexplode(CAST(array({value_exprs}) AS array<bigint>)) AS (bracket, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(
            "bracket",
            expr(f"shiftright(value, array({', '.join(map(str, shifts))})[bracket])"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        .select("bracket", "low", "high", "size")
    )
    sub_buckets = defaultdict(list)
    running_counts = Counter()
    for index, low, high, size in sorted(histogram.collect()):
        bucket = buckets[index]
        sub_buckets[bucket].append(
            _HistogramBucket(
                bucket.column, low, high, bucket.n_below + running_counts[index]
            )
        )
        running_counts[index] += size
    return sub_buckets


def bucket_boundaries(n_rows: int, n_buckets: int) -> list[int]:
    """Return the start position of each equal-sized bucket after the first; earlier buckets take the remainder."""
    size, remainder = divmod(n_rows, n_buckets)
    starts = (bucket * size + min(bucket, remainder) for bucket in range(1, n_buckets))
    return [start for start in starts if start < n_rows]


def bucket_index(column: str, boundaries: Iterable[int]) -> Column:
    """Return a value's zero-based bucket index, given the inclusive lower bound of each bucket after the first."""
    return expr(
        " + ".join(
            ["0", *(f"IF(`{column}` >= {boundary}L, 1, 0)" for boundary in boundaries)]
        )
    )


def contiguous_fold(df: DataFrame, id_column: str, n_folds: int) -> Column:
    """Assign each row to one of ``n_folds`` equal-sized contiguous folds, ordered by its unique integer ID.

    Only the boundary IDs are looked up, so fold assignment does not shuffle the rows.
    """
    stats = compute_column_stats(df, id_column)
    boundaries = values_at_ranks(
        df, {id_column: bucket_boundaries(stats.n_values, n_folds)}, {id_column: stats}
    )
    return bucket_index(id_column, boundaries.values())


def filter_lowest_ids(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest unique integer IDs.

    Filters at the scan, because a sort and limit would send ``n_rows`` rows from every task to a single task.
    """
    if n_rows <= 0:
        return df.limit(0)
    stats = compute_column_stats(df, id_column)
    if stats.n_values <= n_rows:
        return df
    (max_id,) = values_at_ranks(
        df, {id_column: [n_rows - 1]}, {id_column: stats}
    ).values()
    return df.filter(col(id_column) <= max_id)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a one-based rank as the first column. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with the group and a one-based rank as the first columns.

    For small ``k`` (up to 1,000) Spark also applies the limit before the shuffle, so even a heavily skewed group
    sends only ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    other_cols = [column for column in df.columns if column != group_col]
    return ranked_df.filter(col(rank_col) <= k).select(group_col, rank_col, *other_cols)
