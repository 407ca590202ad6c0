"""Single-pass approximate quantiles, distinct counts and frequent values, shuffling only sketches.

A table with a million input splits yields a million sketches per field. They are merged in two stages, first within
a few hundred groups of tasks and then across the groups, so that no single task has to fetch them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    spark_partition_id,
    xxhash64,
)

from visitmill.fields import get_display_name
from visitmill.operators.frequencies import unpivot_fields, add_missing_fields

MERGE_GROUPS = 512

# The KLL sketch's rank error is about 0.02% at this size.
QUANTILE_SKETCH_SIZE = 16_000
# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The frequent-items sketch's count error is below 0.1% of the total count at this size.
TRACKED_VALUES = 3_000


def _aggregate_sketches(
    df: DataFrame, sketch_agg: Column, merge_agg: Column, key: str = "field"
) -> DataFrame:
    """Return ``n_values`` and a ``sketch`` per key, built with ``sketch_agg`` and merged with ``merge_agg``."""
    partial_sketches = (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(key, "_group")
        .agg(count("*").alias("n_values"), sketch_agg.alias("sketch"))
    )
    return partial_sketches.groupBy(key).agg(
        F.sum("n_values").alias("n_values"), merge_agg.alias("sketch")
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of integer columns with KLL sketches.

    Returns ``field``, ``percent``, the exact ``n_values`` and an ``estimate`` that is one of the column's values.
    """
    stack_args = ", ".join(
        f"'{get_display_name(column)}', `{column}`" for column in columns
    )
    long_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (field, value)"
    ).filter("value IS NOT NULL")
    sketches = _aggregate_sketches(
        long_df,
        kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    estimate_exprs = ", ".join(
        f"struct({percent} AS percent, coalesce(n_values, 0) AS n_values, "
        f"kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) AS estimate)"
        for percent in percents
    )
    return add_missing_fields(sketches, columns).selectExpr(
        "field", f"inline(array({estimate_exprs}))"
    )


def distinct_sketches(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``n_values`` and a mergeable HyperLogLog ``sketch`` per ``key``. ``value_col`` must not contain nulls."""
    # Hash first so that the empty string counts as a value.
    return _aggregate_sketches(
        df,
        hll_sketch_agg(xxhash64(value_col), DISTINCT_SKETCH_BITS),
        hll_union_agg("sketch"),
        key,
    )


def approximate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count, returning ``field``, the exact ``n_values`` and ``approx_distinct``."""
    sketches = distinct_sketches(unpivot_fields(df, columns), "field", "value_text")
    estimates = sketches.select(
        "field", "n_values", hll_sketch_estimate("sketch").alias("approx_distinct")
    )
    return add_missing_fields(estimates, columns).fillna(0)


def approximate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find every value with a relative frequency of at least ``support`` in its column, and none below half of that.

    Returns ``field``, ``value_text``, the field's exact ``n_values`` and the value's ``approx_sessions``.
    """
    max_tracked = max(TRACKED_VALUES, round(30 / support))
    sketches = _aggregate_sketches(
        unpivot_fields(df, columns),
        expr(f"approx_top_k_accumulate(value_text, {max_tracked})"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})"),
    )
    # At most 2 / support values can reach half the support threshold, so a top-k of that size includes them all.
    top_values = sketches.selectExpr(
        "field",
        "n_values",
        f"inline(approx_top_k_estimate(sketch, {round(2 / support)}))",
    )
    return top_values.filter(
        col("count") >= 0.75 * support * col("n_values")
    ).selectExpr("field", "item AS value_text", "n_values", "count AS approx_sessions")
