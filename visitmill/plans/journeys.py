"""Visitor journeys: session history, channel attribution and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, first, months_between, trunc

from visitmill.functions.measures import buy_score, n_buying, n_sessions, total
from visitmill.operators.extract import select_fields, with_defaults
from visitmill.operators.features import fill_train_revenue
from visitmill.operators.history import (
    VISITOR_TIME_KEYS,
    VISITOR_KEY,
    with_prior_aggregates,
)
from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint
from visitmill.sources.tables import read_all_sessions, read_sessions, read_splits

CHANNEL = "channel_grouping"


def visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor's prior sessions, purchases, revenue and purchase score for each session in both splits.

    Only sessions that started in a strictly earlier second count, which prevents leakage from the session itself, its
    duplicates or future sessions. Sessions with a null visitor id or start time neither have nor contribute to history.
    """
    sessions = select_fields(
        read_all_sessions(spark, data_dir),
        "split",
        *VISITOR_TIME_KEYS,
        "visit_number",
        "revenue"
    )
    visitor_time_totals = checkpoint(
        fill_train_revenue(sessions.dropna(subset=VISITOR_TIME_KEYS))
        .groupBy(*VISITOR_TIME_KEYS)
        .agg(
            n_sessions(),
            n_buying(),
            total("revenue").alias("revenue"),
            F.max("visit_number").alias("visit_number"),
        )
    )
    prior_sums = {
        "n_earlier": "n_sessions",
        "n_earlier_buying": "n_buying",
        "earlier_revenue": "revenue",
    }
    score = buy_score(col("n_earlier_buying"), col("n_visits")).alias(
        "earlier_buy_probability"
    )
    histories = with_prior_aggregates(
        visitor_time_totals,
        col("visit_start_time"),
        prior_sums,
        {"n_visits": "visit_number"},
    )
    session_keys = read_splits(spark, data_dir, "sessions").select(
        "split", "row_id", *VISITOR_TIME_KEYS
    )
    return skew_aware_left_join(
        session_keys,
        histories.select(*VISITOR_TIME_KEYS, *prior_sums, score),
        VISITOR_TIME_KEYS,
        ["row_id"],
    ).drop("visit_start_time")


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute train revenue to channels using first-touch, last-touch and linear attribution.

    A purchase's journey is its own session plus all the visitor's sessions that started in an earlier second. Journeys
    are never materialized: each session's credit comes from running totals over the visitor's later purchases.
    """
    sessions = select_fields(
        read_sessions(spark, data_dir), "row_id", *VISITOR_TIME_KEYS, CHANNEL, "revenue"
    )
    touchpoints = checkpoint(
        with_defaults(sessions, texts=[CHANNEL])
        .groupBy(*VISITOR_TIME_KEYS, CHANNEL)
        .agg(
            n_sessions(),
            n_buying(),
            total("revenue").alias("revenue"),
            F.min("row_id").alias("row_id"),
        )
    )
    has_visitor_and_time = (
        col(VISITOR_KEY).isNotNull() & col("visit_start_time").isNotNull()
    )
    start_time = col("visit_start_time")
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_sessions", "n_buying", "revenue")
    )
    with_prior_counts = with_prior_aggregates(
        touchpoints.filter(has_visitor_and_time)
        .groupBy(*VISITOR_TIME_KEYS)
        .agg(*sum_exprs),
        start_time,
        {"n_earlier": "n_sessions"},
    )
    later_sums = {
        "later_buying": "n_buying",
        "later_revenue": "revenue",
        "later_shares": "share",
    }
    with_linear_share = checkpoint(
        with_prior_counts.withColumn("share", expr("revenue / (n_earlier + 1)"))
    )
    running_totals = with_prior_aggregates(
        with_linear_share, bitwise_not(start_time), later_sums
    ).select(*VISITOR_TIME_KEYS, "n_earlier", *later_sums)

    # This window runs after aggregation, so each visitor has one row per channel.
    is_first_channel = col("start") == F.min("start").over(
        Window.partitionBy(VISITOR_KEY)
    )
    journey_credits = (
        touchpoints.join(running_totals, VISITOR_TIME_KEYS)
        .groupBy(VISITOR_KEY, CHANNEL)
        .agg(
            expr("min(struct(visit_start_time, row_id)) AS start"),
            expr("min_by(n_buying + later_buying, visit_start_time) AS n_journeys"),
            expr("max(later_revenue) AS revenue_after"),
            expr("sum(IF(n_earlier = 0, revenue, 0)) AS revenue_at_once"),
            expr("sum(revenue) AS last_revenue"),
            expr(
                "sum(n_sessions * later_shares + revenue / (n_earlier + 1)) AS linear_revenue"
            ),
        )
        .withColumn(
            "first_revenue",
            col("revenue_at_once")
            + is_first_channel.cast("int") * col("revenue_after"),
        )
        .select(
            CHANNEL, "n_journeys", "first_revenue", "last_revenue", "linear_revenue"
        )
    )
    standalone_credits = touchpoints.filter(~has_visitor_and_time).selectExpr(
        CHANNEL, "n_buying", "revenue", "revenue", "double(revenue)"
    )
    credit_exprs = (F.sum(name).alias(name) for name in journey_credits.columns[1:])
    return journey_credits.union(standalone_credits).groupBy(CHANNEL).agg(*credit_exprs)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group train visitors into cohorts by first-visit month, and compute monthly retention and revenue per cohort."""
    sessions = select_fields(
        read_sessions(spark, data_dir), VISITOR_KEY, "day", "revenue"
    ).dropna(subset=[VISITOR_KEY, "day"])
    visitor_months = sessions.groupBy(
        VISITOR_KEY, trunc("day", "month").alias("month")
    ).agg(total("revenue").alias("revenue"))
    cumulative_window = Window.partitionBy("cohort_start").orderBy("months_since")
    return (
        visitor_months.withColumn(
            "cohort_start", F.min("month").over(Window.partitionBy(VISITOR_KEY))
        )
        .groupBy(
            "cohort_start",
            months_between("month", "cohort_start").cast("int").alias("months_since"),
        )
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n_active",
                    "count_if(revenue > 0) AS n_buyers",
                    "sum(revenue) AS revenue",
                ),
            )
        )
        .withColumn("cohort_size", first("n_active").over(cumulative_window))
        .select(
            "cohort_start",
            "months_since",
            "cohort_size",
            "n_active",
            "n_buyers",
            expr("n_active / cohort_size AS retention"),
            "revenue",
            (F.sum("revenue").over(cumulative_window) / col("cohort_size")).alias(
                "value_per_visitor"
            ),
        )
    )
