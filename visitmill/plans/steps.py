"""Individual transformations, returned with their inputs so each can be inspected without running a whole stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from visitmill.fields import COUNTER_COLUMNS
from visitmill.functions import measures
from visitmill.functions.calendar import epoch_to_utc_timestamp
from visitmill.functions.text import visit_key
from visitmill.operators.extract import select_fields, with_fields
from visitmill.operators.features import with_visit_id
from visitmill.operators.frequencies import count_values
from visitmill.plans.evaluation import fold_average
from visitmill.plans.exploration import KEY_CORRELATION_COLUMNS, align_daily_series
from visitmill.sources.tables import (
    read_all_sessions,
    read_sessions,
    read_splits,
    read_table,
)


def project_columns(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = KEY_CORRELATION_COLUMNS,
) -> DataFrame:
    """Select ``columns`` from the train sessions as a flat table, reading only the source columns they need."""
    return select_fields(read_sessions(spark, data_dir), "row_id", *columns)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each train session's counters and revenue to integers, and add a purchase flag."""
    typed = select_fields(
        read_sessions(spark, data_dir), "row_id", *COUNTER_COLUMNS, "revenue"
    )
    return typed.withColumn("bought", measures.coalesce_zero("revenue") > 0)


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's raw yyyyMMdd value and the parsed date."""
    return select_fields(
        read_splits(spark, data_dir, "sessions"), "split", "row_id", "visit_date", "day"
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time in epoch seconds and as a UTC timestamp."""
    sessions = read_splits(spark, data_dir, "sessions").select(
        "split", "row_id", "visit_start_time"
    )
    return sessions.withColumn(
        "start_time", epoch_to_utc_timestamp(col("visit_start_time"))
    )


def client_id_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's client id, the visit key after its first dot, and the visit id used as the join key."""
    reports = with_visit_id(read_splits(spark, data_dir, "report"))
    return reports.select(
        "split", "client_id", visit_key("client_id").alias("visit_key"), "visit_id"
    )


def log1p_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train session's revenue and its label, ln(1 + revenue)."""
    sessions = select_fields(read_sessions(spark, data_dir), "row_id", "revenue")
    return sessions.withColumn("log_revenue", measures.log_revenue())


def expm1_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log-scale test prediction and the corresponding revenue in micros."""
    predictions = fold_average(spark, data_dir).select("row_id", "prediction")
    return predictions.withColumn("predicted_revenue", expm1("prediction"))


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_fields(
        read_all_sessions(spark, data_dir), "split", "row_id", "hits", "pageviews"
    )


def pageviews_per_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's ratio of pageviews to hits, treating null pageviews as 0."""
    ratio = measures.pageviews_per_hit(measures.coalesce_zero("pageviews"), col("hits"))
    return _read_activity(spark, data_dir).withColumn("pageviews_per_hit", ratio)


def high_activity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions with more than five hits or pageviews."""
    flag = measures.high_activity_flag(col("pageviews"), col("hits"))
    return _read_activity(spark, data_dir).withColumn("is_high_hits", flag)


def value_counts(
    spark: SparkSession, data_dir: str, column: str = "is_mobile"
) -> DataFrame:
    """Count the train sessions for each value of ``column``."""
    return count_values(
        with_fields(read_sessions(spark, data_dir), column), [column]
    ).drop("field")


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and pageviews per day."""
    return align_daily_series(spark, data_dir).select("day", "revenue", "pageviews")


def daily_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily session count and sum of visit numbers. The sum gives returning visitors more weight."""
    sessions = with_fields(read_table(spark, data_dir, "train_sessions"), "day").filter(
        col("day").isNotNull()
    )
    return sessions.groupBy("day").agg(
        measures.n_sessions(), measures.total("visit_number").alias("visit_number_sum")
    )
