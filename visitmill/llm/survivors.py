"""Select one surviving row per duplicate group and drop the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from visitmill.llm.expressions import pack_row, unpack_row, sanitize_text
from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint


def row_key() -> Column:
    """Build a document's join key. The text hash only disambiguates rows with a null or duplicate ``doc_id``."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(sanitize_text()))
    ).alias("row_key")


def mark_survivors(
    members: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows that have ``doc_id`` and ``row_key`` but no text column.

    Exactly one row per group is kept: the first by ``order_by``, then by ``doc_id`` (nulls last). Partial aggregation
    emits one candidate per group from each task, so groups can be arbitrarily large.
    """
    members = checkpoint(members.withColumn("serial", monotonically_increasing_id()))
    sort_key = struct(*order_by, col("doc_id").isNull(), "doc_id", "row_key", "serial")
    survivors = (
        members.groupBy(*group_cols)
        .agg(F.min(sort_key).alias("winner"), count("*").alias("group_size"))
        .filter("group_size > 1")
        .selectExpr(
            *group_cols,
            "winner.doc_id AS keep_id",
            "winner.serial AS keep_serial",
            "group_size"
        )
    )
    is_singleton = col("keep_serial").isNull()
    survivor_cols = {
        "keep_id": when(is_singleton, col("doc_id")).otherwise(col("keep_id")),
        "group_size": coalesce("group_size", lit(1)),
        "kept": is_singleton | (col("serial") == col("keep_serial")),
    }
    return (
        skew_aware_left_join(members, survivors, group_cols, ["serial"])
        .withColumns(survivor_cols)
        .drop("serial", "keep_serial")
    )


def filter_survivors(docs: DataFrame, survivor_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_survivors`` marked as kept, preserving all columns."""
    duplicate_keys = checkpoint(
        survivor_flags.groupBy("row_key")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
        .drop("all_stay")
    )
    keyed_docs = docs.select(
        pack_row(docs), row_key(), spark_partition_id().alias("split")
    )
    flagged_docs = skew_aware_left_join(
        keyed_docs, duplicate_keys, ["row_key"], ["split"]
    )
    survivors = flagged_docs.filter("one_stays IS NULL")
    if duplicate_keys.filter("one_stays").count():
        survivors = survivors.unionByName(
            flagged_docs.filter("one_stays").dropDuplicates(["row_key"])
        )
    return unpack_row(survivors)
