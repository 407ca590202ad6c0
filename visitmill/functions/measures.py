"""Revenue, activity and score expressions. Revenue is always in micros (millionths of the currency unit)."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

HIGH_ACTIVITY_THRESHOLD = 5


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null when all values are null."""
    return coalesce_zero(F.sum(value))


def n_sessions() -> Column:
    """Count the sessions in a group."""
    return count("*").alias("n_sessions")


def n_buying() -> Column:
    """Count the sessions in a group that have positive revenue."""
    return count_if(col("revenue") > 0).alias("n_buying")


def log_revenue(revenue: Column | str = "revenue") -> Column:
    """Return the model label, ln(1 + revenue), treating null revenue as 0."""
    return log1p(coalesce_zero(revenue))


def log_of_sum(log_prediction: Column | str) -> Column:
    """Sum a group's log predictions on the revenue scale, clip the sum at 0, and convert back to the log scale."""
    return log1p(greatest(F.sum(expm1(log_prediction)), lit(0.0)))


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))


def buy_score(buying_sessions: Column, max_visit_number: Column) -> Column:
    """Return purchases per visit, including visits missing from the table, or null without a visit number."""
    return when(max_visit_number >= 1, try_divide(buying_sessions, max_visit_number))


def pageviews_per_hit(pageviews: Column, hits: Column) -> Column:
    """Return pageviews / hits, or 0 if only hits is 0, or null if both are 0."""
    return when((hits == 0) & (pageviews != 0), 0.0).otherwise(
        try_divide(pageviews, hits)
    )


def high_activity_flag(pageviews: Column, hits: Column) -> Column:
    """Return 1 if pageviews or hits exceeds ``HIGH_ACTIVITY_THRESHOLD``, otherwise 0."""
    return when(greatest(hits, pageviews) > HIGH_ACTIVITY_THRESHOLD, 1).otherwise(0)


def usable(score: Column | str) -> Column:
    """Return the score, or null if it is NaN or infinite."""
    score = col(score) if isinstance(score, str) else score
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(score) < float("inf"), score)


def count_valid_scores(score_cols: Sequence[str]) -> Column:
    """Count the finite, non-null scores in each row."""
    return reduce(add, (usable(score).isNotNull().cast("int") for score in score_cols))


def blend_scores(score_cols: Sequence[str]) -> Column:
    """Return the row-wise mean of the scores, or null if any is null, NaN or infinite."""
    return reduce(add, map(usable, score_cols)) / len(score_cols)
