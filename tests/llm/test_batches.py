"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from visitmill.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    configure_arrow_batch_size,
)


def test_limits_arrow_batch_bytes_for_long_texts(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts = session.range(100, numPartitions=1).select(
        rpad(col("id").cast("string"), 100_000, "x")
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert CHUNK_BYTES / 2 < max(sizes.collect()).n < 2 * CHUNK_BYTES


def test_preserves_explicitly_configured_batch_size(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, 12_345)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
