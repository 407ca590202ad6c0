"""Join helpers that check size before broadcasting and salt hot keys in shuffle joins."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from visitmill.functions.measures import total
from visitmill.functions.text import quoted
from visitmill.runtime import checkpoint

BROADCAST_BYTES_SETTING = "spark.visitmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast hash table, excluding variable-length values.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 8
# A broadcast join produces all of a row's matches in the task holding that row, so it only suits limited fan-out.
MAX_BROADCAST_MATCHES = 1_000
# Spark sizes join tasks by compressed bytes, but encoded rows take many times that much memory during the sort.
TASK_ROWS = 200_000


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory broadcast size of a row of scalars and numeric arrays."""
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(rows.columns)
    size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_columns = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    size_exprs += [
        f"{_BYTES_PER_COLUMN}L * coalesce(array_size(`{name}`), 0)"
        for name in array_columns
    ]
    return expr(" + ".join([f"{fixed_bytes}L", *size_exprs]))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if ``rows`` fits the broadcast budget. Runs a job, so the input should be materialized or cheap to compute."""
    return rows.agg(total(estimate_row_bytes(rows))).first()[0] <= get_broadcast_budget(
        rows.sparkSession
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Return ``rows``, with a broadcast hint if it fits the budget."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def repartition_for_join(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition one side of a join by ``keys``, targeting ``TASK_ROWS`` of the larger side's ``n_rows`` per task.

    The input is returned unchanged if Spark would already use enough tasks.
    """
    spark = rows.sparkSession
    n_tasks = ceil(n_rows / TASK_ROWS)
    is_large = n_tasks > min(
        _shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(n_tasks, *keys) if is_large else rows


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    fans_out: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Perform a left equi-join that handles skew from hot or null keys on either side.

    ``spread_by`` names columns that distinguish left rows, used for salting. ``right`` is broadcast if it fits the
    budget. Set ``fans_out`` if it may have duplicate keys; a key with too many rows then also disables the broadcast.
    Set ``bounded`` for highly compressible rows; a shuffle join then limits task size with ``repartition_for_join``.
    """
    right = checkpoint(
        right.dropna(subset=list(keys)).withColumn(
            "_right_serial", monotonically_increasing_id()
        )
    )
    high_fanout_keys = (
        right.groupBy(*keys).count().filter(col("count") > MAX_BROADCAST_MATCHES)
    )
    if fits_broadcast(right) and (not fans_out or high_fanout_keys.isEmpty()):
        joined = left.join(broadcast(right), list(keys), "left")
    else:
        joined = _salted_left_join(left, right, list(keys), spread_by, bounded)
    right_columns = [
        column for column in right.columns if column not in (*keys, "_right_serial")
    ]
    return joined.select(*map(quoted, (*left.columns, *right_columns)))


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    bounded: bool,
) -> DataFrame:
    """Salt hot keys into buckets on both sides, and join each pair of left and right buckets in its own task."""
    left_keys, right_keys = (checkpoint(rows.select(*keys)) for rows in (left, right))
    n_rows = max(left_keys.count(), right_keys.count()) if bounded else 0
    n_partitions = max(_shuffle_partitions(left.sparkSession), ceil(n_rows / TASK_ROWS))
    # Fewer than n_partitions keys per side can exceed the average partition size, which bounds this broadcast.
    hot_keys = checkpoint(
        _find_hot_keys(left_keys, keys, n_partitions, "_left_slices").join(
            _find_hot_keys(right_keys, keys, n_partitions, "_right_slices"),
            keys,
            "full",
        )
    )
    salted_keys = [*keys, "_left_slice", "_right_slice"]

    def add_salt(
        rows: DataFrame, side: str, other_side: str, salt: Column
    ) -> DataFrame:
        tagged = rows.join(broadcast(hot_keys), keys, "left").withColumns(
            {
                column: coalesce(column, lit(1))
                for column in ("_left_slices", "_right_slices")
            }
        )
        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
        salted = tagged.select(
            "*",
            when(has_null_key, salt)
            .otherwise(pmod(salt, f"_{side}_slices"))
            .alias(f"_{side}_slice"),
            explode(sequence(lit(0), col(f"_{other_side}_slices") - 1)).alias(
                f"_{other_side}_slice"
            ),
        )
        return repartition_for_join(salted, salted_keys, n_rows)

    joined = add_salt(left, "left", "right", xxhash64(*spread_by)).join(
        add_salt(right, "right", "left", xxhash64("_right_serial")).drop(
            "_left_slices", "_right_slices"
        ),
        salted_keys,
        "left",
    )
    # A key with multiple right buckets always has a match, so drop the unmatched rows produced by empty buckets.
    return joined.filter("_right_serial IS NOT NULL OR _right_slices = 1")


def _find_hot_keys(
    rows: DataFrame, keys: list[str], n_partitions: int, output_column: str
) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the number of salt buckets each needs."""
    non_null = rows.dropna()
    rows_per_partition = non_null.count() // n_partitions + 1
    counts = non_null.groupBy(*keys).count().filter(col("count") > rows_per_partition)
    return counts.select(
        *keys, F.ceil(col("count") / rows_per_partition).alias(output_column)
    )
