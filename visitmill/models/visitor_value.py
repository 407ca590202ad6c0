"""Forecast each known visitor's spend over a future horizon as purchase probability times buyers' mean log revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    max_by,
    sequence,
    struct,
    when,
)

from visitmill.functions.measures import total
from visitmill.models.purchase import fit_purchase_model, with_purchase_probability
from visitmill.operators.extract import with_fields
from visitmill.runtime import checkpoint

# Number of historical visitor snapshots used for training, spaced one horizon apart before the cutoff.
N_PAST_HORIZONS = 2
LATEST_CATEGORIES = ("channel_grouping", "device_category", "sub_continent")


def build_visitor_snapshots(
    sessions: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build per-visitor features and next-horizon revenue as of ``cutoff_date`` and each earlier ``horizons_ago``."""
    parsed_df = with_fields(sessions, "day", "revenue", "pageviews", *LATEST_CATEGORIES)
    exploded_df = (
        parsed_df.dropna(subset=["full_visitor_id", "day"])
        .withColumn("horizons_ago", explode(sequence(lit(0), lit(N_PAST_HORIZONS))))
        .withColumn(
            "age",
            expr(f"datediff(DATE'{cutoff_date}', day) - horizons_ago * {horizon_days}"),
        )
    )

    def mask_future(column: Column | str) -> Column:
        return when(col("age") > 0, col(column) if isinstance(column, str) else column)

    feature_aggs = {
        "sessions": count(mask_future("day")),
        "recent_sessions": count_if(mask_future("age") <= 30),
        "purchases": count_if(mask_future("revenue") > 0),
        "pageviews": avg(mask_future("pageviews")),
        "visit_number": F.max(mask_future("visit_number")),
        "days_since_last": F.min(mask_future("age")),
        "days_since_first": F.max(mask_future("age")),
    }
    snapshots = exploded_df.groupBy("full_visitor_id", "horizons_ago").agg(
        feature_aggs["sessions"].alias("n_past_sessions"),
        total(mask_future("revenue")).alias("past_revenue"),
        log1p(
            total(when(col("age").between(1 - horizon_days, 0), col("revenue")))
        ).alias("actual_log_revenue"),
        *(
            log1p(greatest(agg_expr, lit(0))).alias(f"log_{name}")
            for name, agg_expr in feature_aggs.items()
        ),
        max_by(struct(*LATEST_CATEGORIES), mask_future(struct("day", "row_id"))).alias(
            "latest"
        ),
    )
    return (
        snapshots.filter("n_past_sessions > 0").select("*", "latest.*").drop("latest")
    )


def forecast_visitor_value(
    sessions: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Return each visitor's predicted and actual log revenue for the horizon starting at ``cutoff_date``.

    Predictions use only sessions before the cutoff. If these show no returning visitor purchasing, all predictions are 0.
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    actual = col("actual_log_revenue")
    snapshots = checkpoint(build_visitor_snapshots(sessions, cutoff_date, horizon_days))
    train_df = snapshots.filter("horizons_ago > 0")
    scoring_df = snapshots.filter("horizons_ago = 0")
    mean_buyer_log_revenue = train_df.filter(actual > 0).agg(avg(actual)).first()[0]
    prediction = lit(0.0)
    if mean_buyer_log_revenue:
        input_cols = [
            *LATEST_CATEGORIES,
            *(name for name in snapshots.columns if name.startswith("log_")),
        ]
        scoring_df = with_purchase_probability(
            scoring_df,
            fit_purchase_model(train_df.withColumn("bought", actual > 0), input_cols),
        )
        prediction = col("probability") * mean_buyer_log_revenue
    output_cols = (
        "full_visitor_id",
        "n_past_sessions",
        "past_revenue",
        "actual_log_revenue",
    )
    return scoring_df.select(*output_cols, prediction.alias("predicted_log_revenue"))
