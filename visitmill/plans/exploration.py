"""Exploratory analysis: chart tables for correlations, time series, devices and channels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from visitmill.fields import CATEGORICAL_COLUMNS, COUNTER_COLUMNS, get_display_name
from visitmill.functions.measures import (
    log_revenue,
    n_buying,
    n_sessions,
    coalesce_zero,
    total,
)
from visitmill.operators.encoding import (
    DictionaryEncoder,
    build_dictionary,
    count_categories,
)
from visitmill.operators.extract import select_fields, with_defaults, with_fields
from visitmill.operators.features import parse_sessions
from visitmill.operators.frequencies import (
    count_values,
    top_values_per_field,
    with_share,
)
from visitmill.operators.rollups import DAILY_FIELDS, aggregate_by_day
from visitmill.operators.statistics import correlation_matrix, median_by, pearson
from visitmill.runtime import checkpoint
from visitmill.sources.storage import claim_output_folder, write_tables
from visitmill.sources.tables import read_all_sessions, read_sessions

ALL = "(all)"
TOP_VALUES = 10

CORRELATION_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "is_mobile",
    "visit_date",
    "visit_id",
    "visit_number",
    "visit_start_time",
    *COUNTER_COLUMNS,
    "revenue",
)
# A subset small enough for an annotated heatmap.
KEY_CORRELATION_COLUMNS = (
    "browser",
    "device_category",
    "pageviews",
    "operating_system",
    "continent",
    "sub_continent",
    "new_visits",
    "hits",
    "city",
    "revenue",
)
DEVICE_AND_CHANNEL_COLUMNS = (
    "browser",
    "device_category",
    "operating_system",
    "channel_grouping",
)
GEO_COLUMNS = (
    "city",
    "continent",
    "country",
    "network_domain",
    "region",
    "sub_continent",
)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the exploration stage: parse the sessions once, write all chart tables and return the daily series."""
    parsed_sessions = checkpoint(
        parse_sessions(read_all_sessions(spark, data_dir), CATEGORICAL_COLUMNS)
    )
    train = with_fields(parsed_sessions.filter(col("split") == "train"), "day")
    daily = checkpoint(aggregate_by_day(train))
    correlations = checkpoint(correlate_train(parsed_sessions))
    key_fields = [get_display_name(column) for column in KEY_CORRELATION_COLUMNS]
    tables = {
        "daily_series": daily.select(
            "day", "n_sessions", "revenue", "pageviews", "visit_number_sum"
        ),
        "daily_log_revenue": _log_revenue_series(daily),
        "correlations": correlations,
        "headline_correlations": correlations.filter(
            col("field_a").isin(key_fields) & col("field_b").isin(key_fields)
        ),
        "pageviews_and_log_revenue": _select_purchases(train),
        "mobile_counts": count_values(train, ["is_mobile"]),
        "top_devices_and_channels": top_values_per_field(
            count_values(train, DEVICE_AND_CHANNEL_COLUMNS), TOP_VALUES
        ),
    }
    return write_tables(
        spark, tables, claim_output_folder(spark, out_dir, "exploration_report")
    )["daily_series"]


def correlate_train(parsed_sessions: DataFrame) -> DataFrame:
    """Compute the train correlation matrix from materialized parsed sessions, encoding categories over both splits."""
    encoder = DictionaryEncoder(
        build_dictionary(count_categories(parsed_sessions, CATEGORICAL_COLUMNS))
    )
    train = encoder.encode(
        parsed_sessions.filter(col("split") == "train"), CATEGORICAL_COLUMNS
    )
    return correlation_matrix(
        with_defaults(train, numbers=["pageviews", "bounces", "new_visits"]),
        CORRELATION_COLUMNS,
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the encoded and numeric fields of the train sessions."""
    return correlate_train(
        checkpoint(
            parse_sessions(read_all_sessions(spark, data_dir), CATEGORICAL_COLUMNS)
        )
    )


def align_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily metrics for the train sessions. A single aggregation computes them, so no join is needed."""
    return aggregate_by_day(with_fields(read_sessions(spark, data_dir), *DAILY_FIELDS))


def _log_revenue_series(daily: DataFrame) -> DataFrame:
    return daily.select("day", "n_sessions", "sum_log_revenue", "mean_log_revenue")


def daily_log_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sum and mean of log revenue, including sessions without a purchase."""
    return _log_revenue_series(align_daily_series(spark, data_dir))


def daily_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily revenue and each of three daily traffic metrics."""
    results = [
        struct(
            lit(metric).alias("traffic"),
            count("*").alias("n_days"),
            pearson(col(metric), col("revenue")).alias("correlation"),
        )
        for metric in ("n_sessions", "visit_number_sum", "pageviews")
    ]
    return (
        align_daily_series(spark, data_dir)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each month's mean daily traffic and revenue against the overall mean. Values over 1 are above average."""
    sessions = with_fields(read_sessions(spark, data_dir), "day", "revenue").filter(
        col("day").isNotNull()
    )
    monthly = sessions.groupBy(trunc("day", "month").alias("month_start")).agg(
        # Count distinct days with a bitmask. A second distinct count would double the rows being aggregated.
        expr("CAST(bit_count(bit_or(shiftleft(1L, day(day)))) AS bigint)").alias(
            "n_days"
        ),
        n_sessions(),
        count_distinct("full_visitor_id").alias("n_visitors"),
        total("revenue").alias("revenue"),
    )

    def seasonal_index(measure: str) -> Column:
        # An unpartitioned window is safe here: there is only one row per calendar month.
        global_window = Window.partitionBy()
        overall_daily_mean = F.sum(col(measure).cast("double")).over(
            global_window
        ) / F.sum("n_days").over(global_window)
        return try_divide(col(measure) / col("n_days"), overall_daily_mean)

    return monthly.withColumns(
        {
            "traffic_index": seasonal_index("n_sessions"),
            "revenue_index": seasonal_index("revenue"),
        }
    )


def _select_purchases(sessions: DataFrame) -> DataFrame:
    purchases = sessions.filter(col("revenue") > 0)
    return purchases.select(
        "row_id",
        coalesce_zero("pageviews").alias("pageviews"),
        log_revenue().alias("log_revenue"),
    )


def positive_log_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageviews and log revenue for each train session with a purchase."""
    return _select_purchases(
        with_fields(read_sessions(spark, data_dir), "pageviews", "revenue")
    )


def revenue_by_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and the mean and median log revenue of purchases by pageview count."""
    sessions = checkpoint(
        select_fields(read_sessions(spark, data_dir), "row_id", "pageviews", "revenue")
    )
    summary = sessions.groupBy(coalesce_zero("pageviews").alias("pageviews")).agg(
        n_sessions(),
        n_buying(),
        (n_buying() / n_sessions()).alias("buy_rate"),
        avg(when(col("revenue") > 0, log_revenue())).alias("mean_log_revenue"),
    )
    medians = median_by(
        _select_purchases(sessions), "pageviews", "log_revenue", "row_id"
    )
    return summary.join(
        medians.withColumnRenamed("median", "median_log_revenue"), "pageviews", "left"
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of train sessions per value of the device, channel and subcontinent fields."""
    columns = ("is_mobile", *DEVICE_AND_CHANNEL_COLUMNS, "sub_continent")
    return with_share(
        checkpoint(
            count_values(with_fields(read_sessions(spark, data_dir), *columns), columns)
        )
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each device, channel and geo field."""
    columns = DEVICE_AND_CHANNEL_COLUMNS + GEO_COLUMNS
    return top_values_per_field(
        count_values(with_fields(read_sessions(spark, data_dir), *columns), columns),
        TOP_VALUES,
    )


def channel_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors, bounce rate, conversion rate and revenue by channel and device, with all subtotals."""
    dimensions = ["channel_grouping", "device_category"]
    sessions = with_fields(
        read_sessions(spark, data_dir), *dimensions, "bounces", "revenue"
    )
    # Pre-aggregate by visitor so the cube expands visitor rows rather than session rows.
    visitor_totals = (
        with_defaults(sessions, texts=dimensions)
        .groupBy(*dimensions, "full_visitor_id")
        .agg(
            n_sessions(),
            n_buying(),
            count_if(col("bounces") > 0).alias("n_bounced"),
            total("revenue").alias("revenue"),
        )
    )
    cube = visitor_totals.cube(*dimensions).agg(
        lit(["both", "channel", "device", "all"])[grouping_id().cast("int")].alias(
            "level"
        ),
        F.sum("n_sessions").alias("n_sessions"),
        count_distinct("full_visitor_id").alias("n_visitors"),
        (F.sum("n_bounced") / F.sum("n_sessions")).alias("bounce_share"),
        (F.sum("n_buying") / F.sum("n_sessions")).alias("buy_rate"),
        F.sum("revenue").alias("revenue"),
    )
    measures = ("n_sessions", "n_visitors", "bounce_share", "buy_rate", "revenue")
    return cube.fillna(ALL, dimensions).select("level", *dimensions, *measures)
