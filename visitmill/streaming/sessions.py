"""Streaming jobs that append sessions to a table: file ingestion, deduplication and report enrichment.

The ``foreachBatch`` sinks write each micro-batch to its own ``batch=<id>`` partition, which a replay overwrites.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from visitmill.fields import JSON_COLUMNS, JSON_FIELDS, MEASURE_COLUMNS, SCALAR_COLUMNS
from visitmill.functions.measures import total
from visitmill.functions.text import row_digest
from visitmill.operators.extract import select_fields, with_fields, with_leaves
from visitmill.operators.features import join_report, filter_report_to_sessions
from visitmill.operators.flatten import (
    Field,
    fields_by_split,
    profile_leaves,
    undocumented_leaves,
)
from visitmill.plans.enrichment import ENRICHED_COLUMNS
from visitmill.runtime import cached
from visitmill.sources.exports import parse_session_lines, scan_lines
from visitmill.sources.storage import (
    claim_output_folder,
    read_or_empty,
    write_table,
    write_tables,
)
from visitmill.sources.streams import build_file_stream_reader, stream_table
from visitmill.sources.tables import SESSION_SCHEMA, read_table
from visitmill.streaming.running import drain, resumable

LOAD_LOG_SCHEMA = (
    "file_name string, split string, n_accepted bigint, n_rejected bigint, revenue bigint, "
    "first_day date, last_day date"
)
ENRICHED_SCHEMA = f"{SESSION_SCHEMA}, matched boolean, " + ", ".join(
    f"{measure} string" for measure in MEASURE_COLUMNS
)

# Number of salt buckets that a visit's duplicates are spread across in the first deduplication pass.
DEDUP_SALT_BUCKETS = 1024


def ingest_session_files(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str
) -> DataStreamWriter:
    """Return a writer that ingests each session export arriving in a split's folder exactly once.

    It appends to ``sessions``, ``quarantine`` and ``load_log``. Sessions keep their raw JSON columns and gain a column
    for every leaf field. Undocumented leaf fields are stored as strings and exist only in the batches that contain
    them, so read them with ``mergeSchema``.
    """

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        records = parse_session_lines(lines)
        discovered_fields = chain(
            *fields_by_split(profile_leaves(records.accepted)).values()
        )
        extra_leaves = undocumented_leaves(
            Field(field.path, "text") for field in discovered_fields
        )
        tables = {
            f"sessions/batch={batch_id}": with_leaves(
                with_fields(records.accepted, "day"), JSON_FIELDS | extra_leaves
            ),
            f"quarantine/batch={batch_id}": records.rejected,
        }
        accepted, rejected = write_tables(lines.sparkSession, tables, out_dir).values()
        # A file never spans micro-batches, so its log entry is final.
        load_log = (
            accepted.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_path", "file_name", "split")
            .agg(
                count_if(col("reason").isNull()).alias("n_accepted"),
                count("reason").alias("n_rejected"),
                total("revenue").alias("revenue"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
            )
        )
        write_table(load_log, f"{out_dir}/load_log/batch={batch_id}")

    return resumable(
        scan_lines(build_file_stream_reader(spark), folders), f"{out_dir}/sessions"
    ).foreachBatch(ingest_batch)


def stream_session_files(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Ingest all available session exports and return the load log: one row per file that contains records."""
    folder = claim_output_folder(spark, out_dir, "stream_session_files")
    drain(ingest_session_files(spark, folders, folder))
    return read_or_empty(spark, f"{folder}/load_log", LOAD_LOG_SCHEMA).drop("batch")


def append_distinct_visits(sessions: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each visit once, dropping duplicates regardless of row id or arrival time.

    The state store holds a digest per visit rather than the full row. Streaming deduplication has no map-side combine,
    so a salted first pass prevents a visit with millions of duplicates from overloading a single task.
    """
    deduplicated = (
        sessions.withColumns(
            {
                "_digest": row_digest(SCALAR_COLUMNS + JSON_COLUMNS),
                "_salt": pmod(xxhash64("row_id"), lit(DEDUP_SALT_BUCKETS)),
            }
        )
        .dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_salt")
    )
    return resumable(deduplicated, path).format("parquet").option("path", path)


def stream_distinct_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append deduplicated train sessions to ``distinct_visits``, so that revenue is not double-counted."""
    path = f"{claim_output_folder(spark, out_dir, 'stream_distinct_visits')}/distinct_visits"
    drain(append_distinct_visits(stream_table(spark, data_dir, "train_sessions"), path))
    visits = read_or_empty(spark, path, SESSION_SCHEMA)
    return select_fields(
        visits,
        "session_id",
        "full_visitor_id",
        "visit_date",
        "visit_start_time",
        "hits",
        "revenue",
    )


def append_enriched(
    sessions: DataFrame, report: DataFrame, path: str
) -> DataStreamWriter:
    """Return a writer that appends sessions joined to the static ``report``. Multiple matches yield multiple rows."""

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_table(
                join_report(batch, filter_report_to_sessions(report, batch)),
                f"{path}/batch={batch_id}",
            )

    return resumable(sessions, path).foreachBatch(enrich_batch)


def stream_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the test sessions to ``enriched_sessions`` with the external report's readable measures."""
    path = f"{claim_output_folder(spark, out_dir, 'stream_enrich')}/enriched_sessions"
    report = read_table(spark, data_dir, "test_report")
    drain(append_enriched(stream_table(spark, data_dir, "test_sessions"), report, path))
    return read_or_empty(spark, path, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)
