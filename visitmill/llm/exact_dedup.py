"""Exact deduplication using hierarchical block IDs. Full content is compared, so the result is collision-free.

Texts are split into fixed-size blocks. Sorting groups identical blocks into runs, and each run gets an integer ID.
Adjacent IDs are paired to form the next level's blocks, and the process repeats until each document has a single ID.
Two texts are equal if and only if they end with the same ID at the same level.

The text is shuffled once. Each later level uses 16 bytes per block and has at most two thirds as many blocks as the
previous level.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    length,
    lit,
    lpad,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitmill.llm.batches import configure_arrow_batch_size
from visitmill.llm.expressions import WHITESPACE_PATTERN, let, sanitize_text
from visitmill.llm.survivors import mark_survivors, row_key, filter_survivors
from visitmill.operators.joins import broadcast_if_small
from visitmill.runtime import checkpoint

BLOCK_BYTES = 2048

# A block ID stores the run number in this many low bits and the partition ID in the high bits.
_RUN_BITS = 36
_RUN_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "place": pa.int32(),
        "n_blocks": pa.int32(),
        "name": pa.int64(),
        "end_block": pa.binary(),
    }
)


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each input row.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group. The longest original
    text is kept, with ties broken by lowest ``doc_id`` (nulls last). Only one copy of identical rows is kept.
    ``extra_cols`` are additional columns to compute from ``docs``. Empty input returns no rows.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    doc_metadata = docs.select(
        "doc_id",
        row_key(),
        length(sanitize_text()).alias("length"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )
    with_content_ids = doc_metadata.join(
        _compute_content_ids(docs, block_bytes), "row_key", "left"
    )
    marked = mark_survivors(with_content_ids, ["level", "name"], [-col("length")])
    return marked.select(
        "doc_id", "row_key", "keep_id", "group_size", "kept", *extra_cols
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return filter_survivors(docs, find_exact_duplicates(docs, block_bytes))


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return the final ``level`` and block ID (``name``) for each ``row_key``."""

    def split_into_blocks(content: Column) -> Column:
        n_blocks = greatest(ceil(length(content) / block_bytes), lit(1)).cast("int")
        return transform(
            sequence(lit(0), n_blocks - 1),
            lambda block_index: struct(
                block_index.alias("place"),
                n_blocks.alias("n_blocks"),
                substring(content, block_index * block_bytes + 1, block_bytes).alias(
                    "block"
                ),
            ),
        )

    blocks = docs.select(
        row_key(), remove_whitespace(sanitize_text()).cast("binary").alias("content")
    )
    blocks = blocks.select("row_key", inline(let(col("content"), split_into_blocks)))
    resolved = []
    while True:
        block_ids = _assign_block_ids(blocks)
        resolved.append(
            block_ids.where("n_blocks = 1").select(
                "row_key", lit(len(resolved)).alias("level"), "name"
            )
        )
        pending = block_ids.where("n_blocks > 1")
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved).dropDuplicates(["row_key"])
        blocks = _pair_adjacent_ids(pending)


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Concatenate pairs of adjacent IDs into the next level's blocks. An unpaired last ID forms its own block."""
    pair_members = block_ids.selectExpr(
        "row_key", "name", "place % 2 AS side", "place >> 1 AS place", "n_blocks"
    )
    hex_ids = (
        lpad(F.hex(F.max(when(col("side") == side, col("name")))), 16, "0")
        for side in (0, 1)
    )
    return pair_members.groupBy("row_key", "place").agg(
        shiftright(F.max("n_blocks") + 1, 1).alias("n_blocks"),
        unhex(concat_ws("", *hex_ids)).alias("block"),
    )


def sort_prefix(block: Column) -> Column:
    """Hash a block into a leading sort key that keeps range partition bounds small. Collisions are harmless."""
    return xxhash64(block)


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` with an ID (``name``) that two blocks share if and only if they are identical.

    Copies of a frequent block can span several range partitions, each of which assigns IDs independently. Such blocks
    lie at partition boundaries, so comparing the few boundary blocks is enough to reconcile their IDs.
    """
    sorted_blocks = (
        blocks.withColumn("prefix", sort_prefix(col("block")))
        .repartitionByRange("prefix", xxhash64("row_key", "place"))
        .sortWithinPartitions("prefix", "block")
    )
    runs = checkpoint(
        sorted_blocks.mapInArrow(_assign_run_ids, from_arrow_schema(_RUN_SCHEMA))
    )
    id_mapping = checkpoint(
        runs.where("end_block IS NOT NULL")
        .select(
            "name",
            F.min("name").over(Window.partitionBy("end_block")).alias("first_name"),
        )
        .where("name != first_name")
        .coalesce(1)
    )
    remapped = runs.where("end_block IS NULL").join(
        broadcast_if_small(id_mapping), "name", "left"
    )
    return remapped.select(
        "row_key", "place", "n_blocks", coalesce("first_name", "name").alias("name")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign IDs to runs of identical blocks in a sorted partition, then emit blocks with its first or last prefix."""
    last_id, last_block, first_prefix, boundary_rows = (
        TaskContext.get().partitionId() << _RUN_BITS,
        None,
        None,
        [],
    )
    for batch in batches:
        blocks, prefixes = batch["block"], batch["prefix"].to_numpy()
        differs_from_previous = pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[blocks[0].as_py() != last_block], differs_from_previous]
        )
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_block = blocks[-1].as_py()

        first_prefix = prefixes[0] if first_prefix is None else first_prefix
        boundary_prefixes = [first_prefix, prefixes[-1]]
        boundary_rows = [
            row for row in boundary_rows if row["prefix"] in boundary_prefixes
        ] + [
            {"prefix": prefixes[i], "name": run_ids[i], "end_block": blocks[i].as_py()}
            for i in np.flatnonzero(is_run_start & np.isin(prefixes, boundary_prefixes))
        ]
        with_ids = batch.select(["row_key", "place", "n_blocks"]).append_column(
            "name", pa.array(run_ids)
        )
        yield with_ids.append_column(
            "end_block", pa.nulls(len(batch), pa.binary())
        ).cast(_RUN_SCHEMA)
    if boundary_rows:
        yield pa.RecordBatch.from_pylist(boundary_rows, _RUN_SCHEMA)
