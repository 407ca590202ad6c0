"""Visitor profiles and purchase propensity scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from visitmill.functions.measures import buy_score, total
from visitmill.operators.extract import with_fields
from visitmill.operators.ordering import top_k, top_k_per_group
from visitmill.operators.rollups import aggregate_by_visitor
from visitmill.sources.tables import read_all_sessions, read_sessions

HIGH_SCORE = 0.5


def _buy_probability_order() -> list[Column]:
    return [desc("buy_probability"), asc("full_visitor_id")]


def _aggregate_train_visitors(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    return aggregate_by_visitor(
        with_fields(read_sessions(spark, data_dir), "revenue", *group_columns),
        *group_columns
    )


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train visitor's session count, purchase session count and maximum visit number."""
    return _aggregate_train_visitors(spark, data_dir).drop("buy_probability")


def buy_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each train visitor's buy score: purchase sessions divided by maximum visit number. It may exceed 1."""
    return _aggregate_train_visitors(spark, data_dir).drop("n_sessions")


def top_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run the buy score stage and return the ``k`` highest-scoring visitors."""
    scored = buy_probability(spark, data_dir).filter(col("buy_probability").isNotNull())
    return top_k(scored, _buy_probability_order(), k, "buyer_rank")


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitors who made a purchase in more than one session."""
    return (
        buy_probability(spark, data_dir)
        .filter(col("n_buying") > 1)
        .drop("buy_probability")
    )


def top_buyers_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` buyers per country, scored only on their sessions in that country."""
    buyers = (
        _aggregate_train_visitors(spark, data_dir, "country")
        .filter(col("buy_probability") > 0)
        .drop("n_sessions")
    )
    return top_k_per_group(buyers, "country", _buy_probability_order(), k, "buyer_rank")


def visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visitor across both splits: activity, first channel, latest country and train revenue."""
    sessions = with_fields(
        read_all_sessions(spark, data_dir), "day", "pageviews", "revenue", "country"
    )
    is_test = col("split") == "test"
    # min_by and max_by ignore rows with a null sort key, which excludes sessions without a start time.
    sort_key = when(
        col("visit_start_time").isNotNull(),
        struct("visit_start_time", is_test, "row_id"),
    )
    return (
        sessions.filter(col("full_visitor_id").isNotNull())
        .groupBy("full_visitor_id")
        .agg(
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            total("pageviews").alias("pageviews"),
            total(when(~is_test, col("revenue"))).alias("revenue"),
            min_by("channel_grouping", sort_key).alias("first_channel"),
            max_by("country", sort_key).alias("last_country"),
        )
    )


def buy_score_backtest(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 5, 1)
) -> DataFrame:
    """Score visitors on sessions before ``cut_off``, then count who returned and bought from then on, by score band."""
    sessions = with_fields(read_sessions(spark, data_dir), "day", "revenue").dropna(
        subset=["full_visitor_id", "day"]
    )
    before_cut_off = col("day") < lit(cut_off.isoformat()).cast("date")
    n_prior_purchases = count_if(before_cut_off & (col("revenue") > 0))
    visitors = sessions.groupBy("full_visitor_id").agg(
        bool_or(before_cut_off).alias("seen_earlier"),
        buy_score(
            n_prior_purchases, F.max(when(before_cut_off, col("visit_number")))
        ).alias("score"),
        bool_or(~before_cut_off).alias("returned"),
        total(when(~before_cut_off, col("revenue"))).alias("later_revenue"),
    )
    score = col("score")
    band = (
        when(score.isNull(), "unscored")
        .when(score == 0, "zero")
        .when(score < HIGH_SCORE, "low")
        .otherwise("high")
    )
    return (
        visitors.filter("seen_earlier")
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_visitors"),
            count_if("returned").alias("n_returned"),
            count_if(col("later_revenue") > 0).alias("n_bought"),
            F.sum("later_revenue").alias("later_revenue"),
        )
        .withColumn("buy_rate", col("n_bought") / col("n_visitors"))
    )
