"""Incremental table updates for late-arriving sessions, corrections and new category values.

Each job runs an initial load from the train sessions if its table is not yet in ``out_dir``, then applies the changes.
Jobs are idempotent and safe to rerun after an interruption. Late sessions may arrive in any number of batches and in
any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct, when, xxhash64

from visitmill.fields import CATEGORICAL_COLUMNS
from visitmill.functions.calendar import parse_compact_date
from visitmill.functions.measures import n_sessions, total
from visitmill.operators.encoding import (
    DICTIONARY_SCHEMA,
    build_dictionary,
    count_categories,
    build_new_entries,
)
from visitmill.operators.extract import select_fields, with_fields
from visitmill.operators.joins import broadcast_if_small
from visitmill.runtime import checkpoint
from visitmill.sources.keyed_table import KeyedTable, table_by_month
from visitmill.sources.storage import (
    exists,
    claim_output_folder,
    write_table,
    write_tables,
)
from visitmill.sources.tables import SESSION_SCHEMA, read_sessions, read_table

# The key includes the date because a visit that spans midnight has two current rows with the same session id.
VISIT_KEY = ("session_id", "visit_date")
STORED_SESSION_SCHEMA = f"{SESSION_SCHEMA}, change string"
DAILY_SCHEMA = "day date, n_sessions bigint, revenue bigint, pageviews bigint"


def session_table(path: str) -> KeyedTable:
    """Return the table of each visit's current row, partitioned by day (yyyyMMdd, or 0 for invalid dates)."""
    day_key = (
        when(parse_compact_date("visit_date").isNotNull(), col("visit_date"))
        .otherwise(0)
        .cast("int")
    )
    return KeyedTable(path, VISIT_KEY, "day_key", day_key)


def deduplicate_visits(sessions: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_id`` for each visit key. Rows with a null key column are dropped.

    Duplicates are detected from key hashes alone, so only candidate duplicates are sorted with their JSON payloads.
    Hash collisions are harmless because the candidates are then grouped by the actual key.
    """
    value_columns = [column for column in sessions.columns if column not in VISIT_KEY]
    hashed = sessions.dropna(subset=VISIT_KEY).withColumn("_key", xxhash64(*VISIT_KEY))
    duplicate_hashes = broadcast_if_small(
        checkpoint(hashed.groupBy("_key").count().filter("count > 1").select("_key"))
    )
    duplicate_groups = hashed.join(duplicate_hashes, "_key", "left_semi").groupBy(
        *VISIT_KEY
    )
    latest = duplicate_groups.agg(
        max_by(struct(*value_columns), "row_id").alias("latest")
    ).select(*VISIT_KEY, "latest.*")
    return latest.union(
        hashed.join(duplicate_hashes, "_key", "left_anti").select(*latest.columns)
    )


def upsert_sessions(table: KeyedTable, late_sessions: DataFrame) -> None:
    """Upsert late sessions, fully replacing each matching row unless it is a late row with a higher ``row_id``.

    ``change`` records whether the visit was in the initial load.
    """

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        existing_versions = existing.selectExpr(
            *VISIT_KEY, "change AS _change", "row_id AS _row_id"
        )
        upserts = checkpoint(
            incoming.join(existing_versions, list(VISIT_KEY), "left")
            .filter("_change IS NULL OR _change = 'kept' OR _row_id <= row_id")
            .withColumn(
                "change", expr("IF(_change != 'inserted', 'updated', 'inserted')")
            )
            .drop("_change", "_row_id")
        )
        return table.without_keys_of(existing, upserts).unionByName(upserts)

    table.merge(
        deduplicate_visits(late_sessions).withColumn("change", lit("inserted")),
        merge_rows,
    )


def sessions_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late sessions into ``sessions``, rewriting only the affected day partitions, and return the current rows.

    Rows with a null session id or date cannot be matched and are written to ``keyless`` instead.
    """
    folder = claim_output_folder(spark, out_dir, "sessions_upsert")
    train = read_sessions(spark, data_dir)
    late_sessions = read_table(spark, data_dir, "late_sessions")
    has_null_key = " OR ".join(f"{column} IS NULL" for column in VISIT_KEY)
    write_tables(
        spark,
        {
            "train": train.filter(has_null_key),
            "late": late_sessions.filter(has_null_key),
        },
        f"{folder}/keyless",
    )

    table = session_table(f"{folder}/sessions")
    if not table.is_created(spark):
        table.create(deduplicate_visits(train).withColumn("change", lit("kept")))
    upsert_sessions(table, late_sessions)
    current_sessions = table.read(spark, STORED_SESSION_SCHEMA)
    return select_fields(
        current_sessions,
        *VISIT_KEY,
        "change",
        "row_id",
        "full_visitor_id",
        "hits",
        "pageviews",
        "revenue",
    )


def current_daily_totals(sessions: DataFrame) -> DataFrame:
    """Compute daily totals from each visit's latest row, giving precedence to ``is_late`` rows.

    ``revenue_before`` is the day's revenue excluding late rows.
    """
    visits = (
        with_fields(sessions, "day", "revenue", "pageviews")
        .dropna(subset=["session_id", "day"])
        .groupBy("day", "session_id")
        .agg(
            max_by(struct("revenue", "pageviews"), struct("is_late", "row_id")).alias(
                "current"
            ),
            max_by("revenue", when(~col("is_late"), col("row_id"))).alias(
                "revenue_before"
            ),
        )
    )
    return visits.groupBy("day").agg(
        n_sessions(),
        total("current.revenue").alias("revenue"),
        total("current.pageviews").alias("pageviews"),
        total("revenue_before").alias("revenue_before"),
    )


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute ``daily_totals`` for the days affected by late sessions, and return the full series.

    Each batch is first upserted into the ``late_sessions`` table. Affected days are rebuilt from that table and the
    train rows, and ``revenue_change`` is the difference from the train-only revenue.
    """
    folder = claim_output_folder(spark, out_dir, "daily_totals_refresh")
    train = read_sessions(spark, data_dir).withColumn("is_late", lit(False))
    totals_table = table_by_month(f"{folder}/daily_totals", "day")
    if not totals_table.is_created(spark):
        totals_table.create(current_daily_totals(train).drop("revenue_before"))
    batch = read_table(spark, data_dir, "late_sessions")
    late_table = session_table(f"{folder}/late_sessions")
    upsert_sessions(late_table, batch)

    # Safe to collect: at most one value per calendar day. Literal filters are pushed down, so scans skip other days.
    valid_rows = with_fields(batch, "day").dropna(subset=["session_id", "day"])
    affected_days = [
        row.visit_date for row in valid_rows.select("visit_date").distinct().collect()
    ]
    late_sessions = late_table.read(spark, SESSION_SCHEMA, affected_days).withColumn(
        "is_late", lit(True)
    )
    refreshed = checkpoint(
        current_daily_totals(
            train.filter(col("visit_date").isin(affected_days)).unionByName(
                late_sessions
            )
        )
    )
    totals_table.upsert(refreshed.drop("revenue_before"))

    changes = refreshed.selectExpr(
        "day", "revenue - revenue_before AS revenue_change", "true AS touched"
    )
    return (
        totals_table.read(spark, DAILY_SCHEMA)
        .join(changes, "day", "left")
        .fillna({"revenue_change": 0, "touched": False})
    )


def extend_dictionary(path: str, counts: DataFrame) -> DataFrame:
    """Append unseen category values from ``counts`` to the dictionary at ``path``, and return all its entries.

    Each extension is written to a new ``generation`` partition. Committed partitions are immutable, so codes are
    stable. A partially written partition is ignored on read and overwritten by the next extension.
    """
    spark = counts.sparkSession
    committed_paths = []
    while exists(spark, f"{path}/generation={len(committed_paths)}/_SUCCESS"):
        committed_paths.append(f"{path}/generation={len(committed_paths)}")

    def read_dictionary() -> DataFrame:
        return (
            spark.read.schema(f"{DICTIONARY_SCHEMA}, generation int")
            .option("basePath", path)
            .parquet(*committed_paths)
        )

    new_entries = (
        build_new_entries(read_dictionary(), counts)
        if committed_paths
        else build_dictionary(counts)
    )
    if not committed_paths or not new_entries.isEmpty():
        committed_paths.append(f"{path}/generation={len(committed_paths)}")
        write_table(new_entries, committed_paths[-1])
    return read_dictionary()


def vocabulary_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train category ``dictionary`` and extend it with unseen test values, preserving existing codes."""
    path = f"{claim_output_folder(spark, out_dir, 'vocabulary_extend')}/dictionary"

    def count_split_categories(split: str) -> DataFrame:
        return count_categories(
            with_fields(read_sessions(spark, data_dir, split), *CATEGORICAL_COLUMNS),
            CATEGORICAL_COLUMNS,
        )

    if not exists(spark, f"{path}/generation=0/_SUCCESS"):
        extend_dictionary(path, count_split_categories("train"))
    return extend_dictionary(path, count_split_categories("test")).selectExpr(
        "field", "value_text", "code", "generation > 0 AS is_new"
    )
