"""Session aggregations by day, hour, geography and visitor.

Every measure is a count, sum or maximum, so partial aggregation reduces a hot visitor or day to one row per task.
The same functions work on batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log1p

from visitmill.functions.calendar import epoch_to_utc_timestamp
from visitmill.functions.measures import (
    buy_score,
    log_of_sum,
    log_revenue,
    n_buying,
    n_sessions,
    coalesce_zero,
    total,
)
from visitmill.operators.extract import with_defaults
from visitmill.operators.frequencies import unpivot_fields

DAILY_FIELDS = ("day", "revenue", "pageviews")
GEO_LEVELS = ("country", "continent", "sub_continent")
SECONDS_PER_HOUR = 3600


def aggregate_by_day(sessions: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue for each day with sessions. Requires ``DAILY_FIELDS`` and ``visit_number``."""
    return (
        sessions.filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            n_sessions(),
            n_buying(),
            total("revenue").alias("revenue"),
            total("pageviews").alias("pageviews"),
            total("visit_number").alias("visit_number_sum"),
            F.sum(log_revenue()).alias("sum_log_revenue"),
            avg(log_revenue()).alias("mean_log_revenue"),
        )
    )


def aggregate_by_hour_and_channel(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces and revenue by visit start hour (UTC) and channel."""
    return (
        with_defaults(sessions, texts=["channel_grouping"])
        .withColumn(
            "hour_start",
            epoch_to_utc_timestamp(col("visit_start_time"), SECONDS_PER_HOUR),
        )
        .filter(col("hour_start").isNotNull())
        .groupBy("hour_start", "channel_grouping")
        .agg(
            n_sessions(),
            count_if(col("bounces") > 0).alias("n_bounced"),
            total("revenue").alias("revenue"),
        )
    )


def aggregate_by_geo(
    sessions: DataFrame, levels: tuple[str, ...] = GEO_LEVELS
) -> DataFrame:
    """Aggregate traffic, purchases and mean revenue by geographic ``level`` and ``place`` in a single pass."""
    return (
        unpivot_fields(sessions, levels, keep=["revenue"])
        .groupBy(col("field").alias("level"), col("value_text").alias("place"))
        .agg(
            n_sessions(),
            count("revenue").alias("n_recorded"),
            n_buying(),
            avg(coalesce_zero("revenue")).alias("mean_revenue"),
        )
    )


def aggregate_by_visitor(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute session and purchase counts, maximum visit number and buy score by visitor and any ``group_cols``."""
    keys = [*group_cols, "full_visitor_id"]
    return (
        sessions.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(n_sessions(), n_buying(), F.max("visit_number").alias("max_visit_number"))
        .withColumn(
            "buy_probability", buy_score(col("n_buying"), col("max_visit_number"))
        )
    )


def predictions_per_visitor(scored_df: DataFrame) -> DataFrame:
    """Aggregate log-scale ``prediction`` values per visitor, as both their sum and the log of summed revenue."""
    return (
        scored_df.filter(col("full_visitor_id").isNotNull())
        .groupBy("full_visitor_id")
        .agg(
            count("prediction").alias("n_scored"),
            total("prediction").alias("predicted_log_revenue"),
            log_of_sum("prediction").alias("log_of_sum"),
        )
    )


def actual_and_predicted_per_visitor(
    scored_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute the log of actual and predicted total revenue per visitor, from sessions with a ``prediction``."""
    return (
        scored_df.filter(col("full_visitor_id").isNotNull())
        .groupBy("full_visitor_id", *group_cols)
        .agg(
            n_sessions(),
            log1p(total(col("revenue").cast("double"))).alias("actual_log_revenue"),
            log_of_sum("prediction").alias("predicted_log_revenue"),
        )
    )
