"""Profiling jobs for the session tables: schemas, missing values and value distributions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    try_divide,
    when,
)

from visitmill.fields import (
    CATEGORICAL_COLUMNS,
    COUNTER_COLUMNS,
    MISSING_CATEGORY,
    SPLITS,
)
from visitmill.functions.measures import coalesce_zero, total
from visitmill.operators import sketches
from visitmill.operators.extract import select_fields
from visitmill.operators.flatten import (
    fields_by_split,
    flatten,
    profile_fields,
    profile_leaves,
)
from visitmill.operators.frequencies import unpivot_fields, add_missing_fields
from visitmill.operators.ordering import filter_lowest_ids, top_k
from visitmill.operators.statistics import describe
from visitmill.runtime import checkpoint
from visitmill.sources.storage import claim_output_folder, write_tables
from visitmill.sources.tables import (
    read_all_sessions,
    read_sessions,
    read_splits,
    read_table,
    read_sessions_by_split,
    union_splits,
)


def json_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each split as a flat table with one column per JSON leaf field, and return a profile of those fields."""
    profile = checkpoint(profile_fields(read_sessions_by_split(spark, data_dir)))
    fields = fields_by_split(profile)
    flat_tables = {
        f"flat_{split}": flatten(read_sessions(spark, data_dir, split), fields[split])
        for split in SPLITS
    }
    write_tables(
        spark, flat_tables, claim_output_folder(spark, out_dir, "json_flatten")
    )
    return profile.filter(F.col("field").contains(".")).select(
        "split", "field", "n_values", "min_text", "max_text"
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and field counts of each flattened split, with each field's type and non-null count."""
    profile = profile_fields(read_sessions_by_split(spark, data_dir))
    return profile.select(
        "split",
        "field",
        "kind",
        "n_values",
        "n_rows",
        _count_fields_in_split().alias("n_fields"),
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that are constant across all train sessions and therefore have no predictive value."""
    constant = profile_fields(
        {"train": read_table(spark, data_dir, "train_sessions")}
    ).filter("is_constant")
    return constant.select(
        "field",
        F.col("min_text").alias("constant_text"),
        _count_fields_in_split().alias("n_constant"),
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields with missing values in the train sessions, with the count and share of sessions affected."""
    n_missing = F.col("n_rows") - F.col("n_values")
    incomplete = profile_fields(
        {"train": read_table(spark, data_dir, "train_sessions")}
    ).filter(n_missing > 0)
    return incomplete.select(
        "field",
        n_missing.alias("n_missing"),
        (n_missing / F.col("n_rows")).alias("missing_share"),
        _count_fields_in_split().alias("n_fields_missing"),
    )


def _count_fields_in_split() -> Column:
    return count("*").over(Window.partitionBy("split"))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON leaf fields that appear in only one of the train and test splits."""
    return (
        profile_leaves(read_splits(spark, data_dir, "sessions"))
        .groupBy("field")
        .agg(F.min("split").alias("only_in"), count("*").alias("n_splits"))
        .filter(F.col("n_splits") == 1)
        .drop("n_splits")
    )


def head_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_preview: int = 5,
    n_subset: int = 100_000,
) -> DataFrame:
    """Write each split's first ``n_subset`` sessions in input order, and return the first ``n_preview`` of each."""
    sessions = read_sessions_by_split(spark, data_dir)
    subsets = {
        split: filter_lowest_ids(df, "row_id", n_subset)
        for split, df in sessions.items()
    }
    written = write_tables(
        spark,
        subsets,
        f"{claim_output_folder(spark, out_dir, 'head_rows')}/first_sessions",
    )
    preview = union_splits(
        {
            split: top_k(df, ["row_id"], n_preview, "row_no")
            for split, df in written.items()
        }
    )
    preview_columns = (
        "row_id",
        "full_visitor_id",
        "visit_date",
        "channel_grouping",
        "browser",
        "country",
        "hits",
    )
    return select_fields(preview, "split", "row_no", *preview_columns)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the train sessions' numeric fields."""
    columns = (
        "visit_date",
        "visit_id",
        "visit_number",
        "visit_start_time",
        *COUNTER_COLUMNS,
        "revenue",
    )
    return describe(select_fields(read_sessions(spark, data_dir), *columns), columns)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of the train sessions' numeric fields in a single pass."""
    columns = ("visit_number", "visit_start_time", "hits", "pageviews", "revenue")
    sessions = select_fields(read_sessions(spark, data_dir), *columns)
    return sketches.approximate_quantiles(
        sessions, columns, percents=(25, 50, 75, 95, 99)
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical and id column, to size the dictionaries before encoding."""
    columns = (*CATEGORICAL_COLUMNS, "full_visitor_id", "session_id", "visit_id")
    return sketches.approximate_cardinalities(
        select_fields(read_all_sessions(spark, data_dir), *columns), columns
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed keys in high-cardinality fields: values with an estimated frequency of at least ``share``."""
    columns = ("full_visitor_id", "city", "network_domain", "keyword", "referral_path")
    return sketches.approximate_frequent_values(
        select_fields(read_sessions(spark, data_dir), *columns), columns, share
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day, per month and overall by merging daily HyperLogLog sketches."""
    visits = select_fields(
        read_splits(spark, data_dir, "sessions"), "day", "full_visitor_id"
    ).dropna()
    periods = "'day', CAST(day AS string), 'month', left(CAST(day AS string), 7), 'all', 'all'"
    return (
        sketches.distinct_sketches(visits, "day", "full_visitor_id")
        .selectExpr(f"stack(3, {periods}) AS (level, period)", "n_values", "sketch")
        .groupBy("level", "period")
        .agg(
            F.sum("n_values").alias("n_sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_visitors"),
        )
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test-only values and compute the train/test total variation distance for each categorical column."""
    row_counts = {
        split: df.count()
        for split, df in read_sessions_by_split(spark, data_dir).items()
    }
    sessions = select_fields(
        read_all_sessions(spark, data_dir), "split", *CATEGORICAL_COLUMNS
    )
    counts = (
        unpivot_fields(
            sessions, CATEGORICAL_COLUMNS, keep=["split"], missing=MISSING_CATEGORY
        )
        .groupBy("field", "value_text")
        .agg(*(count_if(F.col("split") == split).alias(split) for split in SPLITS))
    )
    n_train, n_test = F.col("train"), F.col("test")
    count_exprs = {
        "n_train_values": count_if(n_train > 0),
        "n_test_values": count_if(n_test > 0),
        "n_unseen_values": count_if(n_train == 0),
        "n_unseen_sessions": total(when(n_train == 0, n_test)),
    }
    diff = F.abs(
        try_divide(n_train, lit(row_counts["train"]))
        - try_divide(n_test, lit(row_counts["test"]))
    )
    drift = counts.groupBy("field").agg(
        *(col.alias(name) for name, col in count_exprs.items()),
        least(F.sum(diff) / 2, lit(1.0)).alias("distance"),
    )
    if not all(row_counts.values()):
        drift = drift.withColumn("distance", lit(None).cast("double"))
    return add_missing_fields(drift, CATEGORICAL_COLUMNS).withColumns(
        {name: coalesce_zero(name) for name in count_exprs}
    )
