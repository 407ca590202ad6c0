"""Streaming readers for files and input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from visitmill.sources.storage import locate
from visitmill.sources.tables import SCHEMAS

BATCH_BYTES_SETTING = "spark.visitmill.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 << 30


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader with size-limited micro-batches, so a failure replays one batch, not the backlog."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    path = f"{data_dir}/{name}.parquet"
    fs, hadoop_path = locate(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        # The file source only accepts folders and glob patterns, so match the single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    return build_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
