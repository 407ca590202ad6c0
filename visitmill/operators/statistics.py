"""Exact summary statistics and correlations over full tables."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from visitmill.fields import get_display_name
from visitmill.operators.ordering import ColumnStats, values_at_ranks, with_position
from visitmill.runtime import checkpoint, create_summary_df

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per integer column with its count, mean, sample stddev, min, max and exact interpolated quartiles."""
    values_df = checkpoint(df.select(*columns))
    aggregates = values_df.selectExpr(
        *(
            f"struct(count({c}), min({c}), max({c}), avg({c}) AS mean, stddev_samp({c}) AS std) AS {c}"
            for c in columns
        )
    ).first()
    column_stats = {column: ColumnStats(*aggregates[column][:3]) for column in columns}
    quartile_ranks = {
        column: [quantile * (stats.n_values - 1) for quantile in QUARTILES]
        for column, stats in column_stats.items()
        if stats.n_values
    }
    ranks = {
        column: {
            round_fn(rank)
            for rank in quartile_ranks[column]
            for round_fn in (floor, ceil)
        }
        for column in quartile_ranks
    }
    values_by_rank = values_at_ranks(values_df, ranks, column_stats)

    def interpolate(column: str, rank: Fraction) -> Fraction:
        lower = values_by_rank[column, floor(rank)]
        upper = values_by_rank[column, ceil(rank)]
        return lower + (upper - lower) * (rank - floor(rank))

    def summarise_column(column: str) -> tuple:
        n_values, low, high = column_stats[column]
        mean = aggregates[column].mean
        std = aggregates[column].std
        quantiles = [None] * 5
        if n_values > 1 and low == high:
            std = 0.0
        if n_values:
            quantiles = map(
                float,
                (
                    low,
                    *(interpolate(column, rank) for rank in quartile_ranks[column]),
                    high,
                ),
            )
        return get_display_name(column), n_values, mean, std, *quantiles

    return create_summary_df(
        df.sparkSession,
        map(summarise_column, columns),
        "field string, n_values bigint, mean double, std double, "
        "min_value double, p25 double, p50 double, p75 double, max_value double",
    )


def median_by(
    df: DataFrame, group_col: str, value_col: str, id_column: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group. The values must be non-null.

    Spark's built-in median buffers a group's distinct values in one task. This sorts the table globally instead, so
    a large group spans many tasks, and then selects each group's middle rows by position.
    """
    indexed_df = with_position(
        df.select(group_col, value_col, id_column), [group_col, value_col, id_column]
    ).rows
    median_positions = (
        indexed_df.groupBy(group_col)
        .agg((F.min("position") + F.max("position")).alias("_ends"))
        .selectExpr("explode(array(_ends div 2, (_ends + 1) div 2)) AS position")
    )
    return (
        indexed_df.join(median_positions, "position", "left_semi")
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )


def pearson(x: Column, y: Column) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns; null if either is constant."""
    # Detect constant columns with min and max, since merging partial sums leaves rounding error in the variance.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using the rows where both are non-null.

    Returns ``field_a``, ``field_b``, ``n_pairs`` and ``correlation``, which is null where either column is constant.
    Each partition is reduced to central moments per pair using matrix products, and Spark merges those by pair.
    """
    moment_fields = (
        f"{moment}_{side} double"
        for moment in ("origin", "mean", "squares", "low", "high")
        for side in "ab"
    )
    moments = df.selectExpr(
        *(f"CAST(`{column}` AS double)" for column in columns)
    ).mapInArrow(
        _make_partition_moments_fn(len(columns)),
        f"a long, b long, n double, products double, {', '.join(moment_fields)}",
    )
    # Each pair has one row per partition. Recentre the partition moments on the global mean before summing them.
    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        origin = col(f"origin_{side}")
        mean = col(f"mean_{side}")
        moments = moments.withColumn(
            f"mean_{side}", origin - F.min(origin).over(pair_window) + mean
        ).withColumn(
            f"offset_{side}",
            mean
            - F.sum(col("n") * mean).over(pair_window) / F.sum("n").over(pair_window),
        )
    correlations = moments.groupBy("a", "b").agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)").alias(
            "both_vary"
        ),
        expr(
            "try_divide(sum(products + n * offset_a * offset_b), "
            "sqrt(sum(squares_a + n * offset_a * offset_a) * sum(squares_b + n * offset_b * offset_b)))"
        ).alias("r"),
    )
    names = [get_display_name(column) for column in columns]
    field_pairs = create_summary_df(
        df.sparkSession,
        [
            (min(a, b), max(a, b), names[a], names[b])
            for a in range(len(names))
            for b in range(len(names))
        ],
        "a long, b long, field_a string, field_b string",
    )
    return field_pairs.join(correlations, ["a", "b"], "left").selectExpr(
        "field_a",
        "field_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "CASE WHEN NOT both_vary THEN NULL WHEN abs(r) > 1 OR a = b THEN sign(r) ELSE r END AS correlation",
    )


def _make_partition_moments_fn(
    n_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that computes a partition's count, means and centred sums per column pair."""

    # Closures are serialised by value, so executors need NumPy and Arrow but not this package.
    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] of each matrix describes column a over the rows where a and b are both non-null.
        n, mean, sum_squares, sum_products = np.zeros((4, n_cols, n_cols))
        low = np.full((n_cols, n_cols), np.inf)
        high = np.full((n_cols, n_cols), -np.inf)
        # Track means relative to a value from the column to avoid precision loss on large IDs and timestamps.
        origin = np.full(n_cols, np.nan)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            origin = np.where(
                np.isnan(origin), np.fmin.reduce(values, initial=np.nan), origin
            )
            not_null = ~np.isnan(values)
            packed_masks = np.packbits(not_null, axis=1)
            mask_keys = packed_masks.view(f"V{packed_masks.shape[1]}").ravel()
            _, first_indices, pattern_ids = np.unique(
                mask_keys, return_index=True, return_inverse=True
            )
            # Rows with the same null pattern form a dense block, and real data has few distinct patterns.
            for pattern_id, row_index in enumerate(first_indices):
                block = values[pattern_ids == pattern_id][:, not_null[row_index]]
                pairs = np.ix_(not_null[row_index], not_null[row_index])
                low[pairs] = np.minimum(low[pairs], block.min(axis=0)[:, None])
                high[pairs] = np.maximum(high[pairs], block.max(axis=0)[:, None])
                block -= origin[not_null[row_index]]
                block_mean = block.mean(axis=0)
                block -= block_mean
                scatter = block.T @ block
                delta = block_mean[:, None] - mean[pairs]
                weight = len(block) / (n[pairs] + len(block))
                sum_squares[pairs] += (
                    np.diag(scatter)[:, None] + delta * delta * n[pairs] * weight
                )
                sum_products[pairs] += scatter + delta * delta.T * n[pairs] * weight
                mean[pairs] += delta * weight
                n[pairs] += len(block)
        a, b = np.nonzero(np.triu(n))
        columns = {"a": a, "b": b, "n": n[a, b], "products": sum_products[a, b]}
        columns |= {"origin_a": origin[a], "origin_b": origin[b]}
        for name, matrix in {
            "mean": mean,
            "squares": sum_squares,
            "low": low,
            "high": high,
        }.items():
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(columns)

    return compute_partition_moments
