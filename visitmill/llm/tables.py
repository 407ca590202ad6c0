"""Corpus table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from visitmill.operators.joins import broadcast_if_small
from visitmill.operators.ordering import numbered_as_laid_out
from visitmill.runtime import checkpoint

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting and casting the columns defined in ``TABLE_SCHEMAS``."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return raw_df.select(
        *(
            col(column).cast(data_type)
            for column, data_type in TABLE_SCHEMAS[name].items()
        )
    )


def select_texts_with_position(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``position`` that increases in the write order of a sorted table.

    Spark orders input files by size rather than name, so the write order is otherwise lost. Only one row per file is
    sorted. Rows that are not read directly from Parquet are numbered in their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_docs = docs.select(
            "doc_id",
            "text",
            metadata.file_path.alias("file"),
            metadata.row_index.alias("index"),
        )
    except AnalysisException:
        return numbered_as_laid_out(docs.select("doc_id", "text")).rows
    row_counts = indexed_docs.groupBy("file").agg((F.max("index") + 1).alias("size"))
    offsets = checkpoint(
        row_counts.select(
            "file",
            (F.sum("size").over(Window.orderBy("file")) - row_counts.size).alias(
                "first"
            ),
        )
    )
    return indexed_docs.join(broadcast_if_small(offsets), "file").selectExpr(
        "doc_id", "text", "first + index AS position"
    )
