"""Running totals within groups that may be too large for one task.

The caller splits each group into blocks using a ``block`` column that is non-decreasing in the sort order. Only block
sums are partitioned by group; rows are partitioned by group and block. Group and block columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], amount: Column
) -> DataFrame:
    """For each block, sum ``amount`` over the group's preceding blocks (``before``) and the whole group (``total``)."""
    group_window = Window.partitionBy(*group_cols)
    block_sums = df.groupBy(*group_cols, "block").agg(F.sum(amount).alias("amount"))
    return block_sums.select(
        *group_cols,
        "block",
        (F.sum("amount").over(group_window.orderBy("block")) - col("amount")).alias(
            "before"
        ),
        F.sum("amount").over(group_window).alias("total"),
    )


def with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add the columns of ``offsets``, setting ``before`` to the sum of ``amount`` over the group's preceding rows."""
    block_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("before") + F.sum(amount).over(block_window) - amount
    return df.join(offsets, [*group_cols, "block"]).withColumn("before", preceding_sum)


def with_running_count(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``before``, the zero-based row number within the group, and ``total``, the group size."""
    return with_running_total(
        df,
        compute_block_offsets(df, group_cols, lit(1)),
        group_cols,
        order_cols,
        lit(1),
    )
