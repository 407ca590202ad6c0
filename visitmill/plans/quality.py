"""Data quality checks to run before using the sessions or joining the external report to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    size,
    when,
)

from visitmill.fields import COUNTER_COLUMNS, JSON_COLUMNS, SCALAR_COLUMNS, SPLITS
from visitmill.functions.json_cells import is_json_object
from visitmill.functions.measures import total
from visitmill.functions.text import money_to_micros, row_digest, to_number, visit_key
from visitmill.operators.extract import select_fields, with_fields
from visitmill.operators.features import with_visit_id
from visitmill.sources.storage import claim_output_folder, unsorted_writes, write_table
from visitmill.sources.tables import (
    read_all_sessions,
    read_sessions,
    read_table,
    union_splits,
)


def with_rule_violations(sessions: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each raw session violates."""
    numeric_columns = (*COUNTER_COLUMNS, "revenue")
    parse_failures = [
        col(column).isNotNull() & to_number(column).isNull()
        for column in numeric_columns
    ]
    violations = {
        "no_id": col("full_visitor_id").isNull() | col("visit_id").isNull(),
        "bad_time": col("day").isNull() | col("visit_start_time").isNull(),
        "bad_visit_number": col("visit_number").isNull() | (col("visit_number") < 1),
        "bad_json": ~expr(" AND ".join(map(is_json_object, JSON_COLUMNS))),
        "bad_number": greatest(*parse_failures),
    }
    rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    return with_fields(sessions, "day", *numeric_columns, numbers_as_text=True).select(
        *sessions.columns, rules.alias("rules")
    )


def session_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every session unchanged to the valid or quarantine partition, and return the rule violations.

    The partitions are ``sessions/verdict=sound`` and ``sessions/verdict=quarantined``. A single partitioned write
    produces both in one pass and commits them together or not at all.
    """
    path = f"{claim_output_folder(spark, out_dir, 'session_validation')}/sessions"
    verdict = when(size("rules") == 0, "sound").otherwise("quarantined")
    validated = with_rule_violations(read_all_sessions(spark, data_dir)).withColumn(
        "verdict", verdict
    )
    with unsorted_writes(spark, n_partitions=2):
        written = write_table(validated, path, partition_by="verdict")
    return written.filter(col("verdict") == "quarantined").select(
        "split", "row_id", explode("rules").alias("rule")
    )


def repeated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate session ids. One version means exact duplicates; two dates mean a session split at midnight."""
    versions = (
        read_all_sessions(spark, data_dir)
        .filter(col("session_id").isNotNull())
        .groupBy(
            "split",
            "session_id",
            "visit_date",
            row_digest(SCALAR_COLUMNS + JSON_COLUMNS),
        )
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    return (
        versions.groupBy("split", "session_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            count_distinct("visit_date").alias("n_dates"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
        )
        .filter(col("n_rows") > 1)
    )


def _aggregate_by_visit(
    sessions: DataFrame, report: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute ``n_sessions``, ``n_report_rows`` and ``agg_exprs`` per visit id, including the null id.

    A union followed by an aggregation takes one shuffle and, unlike a join, cannot fan out rows.
    """
    unioned = sessions.withColumn("is_session", lit(True)).unionByName(
        with_visit_id(report), allowMissingColumns=True
    )
    return unioned.groupBy("visit_id").agg(
        count("is_session").alias("n_sessions"),
        count_if(col("is_session").isNull()).alias("n_report_rows"),
        *agg_exprs,
    )


def audit_join_coverage(sessions: DataFrame, report: DataFrame) -> DataFrame:
    """Return a one-row summary of the coverage and fan-out of joining ``report`` to ``sessions``."""
    visits = _aggregate_by_visit(
        sessions.select("visit_id", "full_visitor_id"),
        report.select("client_id", visit_key("client_id").isNull().alias("keyless")),
        count_if("keyless").alias("n_keyless"),
        (F.min("full_visitor_id") < F.max("full_visitor_id")).alias("several_visitors"),
    )
    n_sessions = col("n_sessions")
    n_report_rows = col("n_report_rows")
    n_matches = when(
        col("visit_id").isNotNull() & (n_sessions > 0), n_report_rows
    ).otherwise(0)
    return visits.agg(
        total(n_sessions).alias("n_sessions"),
        total(when(n_matches > 0, n_sessions)).alias("n_matched"),
        total(when(n_matches > 1, n_sessions)).alias("n_multiplied"),
        total(n_sessions * greatest(n_matches, lit(1))).alias("n_enriched_rows"),
        total(n_report_rows).alias("n_report_rows"),
        total("n_keyless").alias("n_keyless"),
        total(n_report_rows - n_matches - col("n_keyless")).alias("n_orphans"),
        total(when(col("several_visitors"), n_matches)).alias("n_ambiguous"),
    )


def report_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the external report join for each split: matched sessions, fan-out and unmatched report rows."""

    def audit_split(split: str) -> DataFrame:
        return audit_join_coverage(
            *(
                read_table(spark, data_dir, f"{split}_{table}")
                for table in ("sessions", "report")
            )
        )

    return union_splits({split: audit_split(split) for split in SPLITS})


def report_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report revenue with shop revenue for each matched visit, to measure label leakage."""
    visits = _aggregate_by_visit(
        select_fields(read_sessions(spark, data_dir), "visit_id", "revenue"),
        read_table(spark, data_dir, "train_report"),
        total("revenue").alias("shop_revenue"),
        total(money_to_micros("report_revenue")).alias("reported_revenue"),
    )
    shop_revenue = col("shop_revenue")
    reported_revenue = col("reported_revenue")
    status = (
        when(shop_revenue == reported_revenue, "equal")
        .when(reported_revenue == 0, "shop_only")
        .when(shop_revenue == 0, "report_only")
        .otherwise("differs")
    )
    matched = visits.filter(
        "visit_id IS NOT NULL AND n_sessions > 0 AND n_report_rows > 0"
    )
    return matched.filter((shop_revenue > 0) | (reported_revenue > 0)).withColumn(
        "status", status
    )
