"""Read and write tables and small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from visitmill.fields import SPLITS
from visitmill.runtime import map_concurrently, get_shared_folder, create_summary_df

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def claim_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Mark ``out_dir`` as owned by ``job`` and return it, defaulting to a new folder under the shared folder.

    A rerun overwrites the job's own tables. To avoid overwriting anything else, the folder must be new, empty,
    or already owned by the same job.
    """
    folder = out_dir or f"{get_shared_folder(spark)}/visitmill/{job}-{uuid.uuid4().hex}"
    if read_text(spark, f"{folder}/_job") != job:
        fs, hadoop_path = locate(spark, folder)
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds files that {job} did not write; give it a folder of its own"
            )
        write_text(spark, f"{folder}/_job", job)
    return folder


def build_overwrite_writer(
    df: DataFrame, overwrite_mode: str = "static"
) -> DataFrameWriter:
    """Build a writer that overwrites the whole table or, in 'dynamic' mode, only the partitions present in ``df``.

    Resuming relies on the ``_SUCCESS`` marker, so it is written even if the cluster configuration disables it.
    """
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


@contextmanager
def unsorted_writes(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily enable concurrent output writers for tasks that write up to ``n_partitions`` partitions.

    Spark would otherwise buffer all of a task's rows to sort them by partition.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous_limit), n_partitions + 1))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    build_overwrite_writer(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``<folder>/<name>``, and read them back."""
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written))


def write_splits(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one ``<name>_<split>`` table per split and return the union of the written tables."""
    tables = {f"{name}_{split}": df.filter(df["split"] == split) for split in SPLITS}
    return reduce(
        DataFrame.union, write_tables(df.sparkSession, tables, folder).values()
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_summary_df(spark, [], schema)
    )


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as settings or a progress marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting it if it exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
