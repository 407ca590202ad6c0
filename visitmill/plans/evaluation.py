"""Evaluation jobs: fold assignment, column permutation and error metrics for logged model predictions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expm1,
    stddev_pop,
    try_divide,
    when,
)

from visitmill.functions.measures import (
    blend_scores,
    count_valid_scores,
    log_revenue,
    n_buying,
    n_sessions,
    root_mean_square,
    total,
    usable,
)
from visitmill.models.training_set import N_FOLDS
from visitmill.operators.extract import select_fields, with_fields
from visitmill.operators.frequencies import unpivot_fields
from visitmill.operators.ordering import (
    contiguous_fold,
    bucket_index,
    bucket_boundaries,
    with_position,
    with_random_position,
)
from visitmill.operators.rollups import (
    actual_and_predicted_per_visitor,
    predictions_per_visitor,
)
from visitmill.runtime import checkpoint
from visitmill.sources.prediction_file import (
    read_prediction_file,
    write_prediction_file,
)
from visitmill.sources.storage import claim_output_folder
from visitmill.sources.tables import FOLD_SCORES, read_sessions, read_table

N_DECILES = 10


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the train sessions to equal-sized contiguous folds in input order."""
    sessions = read_table(spark, data_dir, "train_sessions")
    return sessions.select(
        "row_id", contiguous_fold(sessions, "row_id", n_folds).alias("fold")
    )


def fold_visitor_overlap(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Count each contiguous fold's visitors that also appear in another fold. This leakage understates validation error."""
    fold = contiguous_fold(
        read_table(spark, data_dir, "train_sessions"), "row_id", n_folds
    )
    visitor_fold_counts = (
        with_fields(read_sessions(spark, data_dir), "revenue")
        .groupBy("full_visitor_id", fold.alias("fold"))
        .agg(n_sessions(), n_buying())
    )
    # A visitor has at most one row per fold here. Null visitor IDs count as 0, so they are never marked as shared.
    is_shared = count("full_visitor_id").over(Window.partitionBy("full_visitor_id")) > 1
    return (
        visitor_fold_counts.withColumn("is_shared", is_shared)
        .groupBy("fold")
        .agg(
            F.sum("n_sessions").alias("n_sessions"),
            F.sum("n_buying").alias("n_buying"),
            count("full_visitor_id").alias("n_visitors"),
            count_if("is_shared").alias("n_shared_visitors"),
            total(when(col("is_shared"), col("n_sessions"))).alias("n_shared_sessions"),
        )
    )


def permute_column(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    column: str = "pageviews",
    extra_cols: tuple[str, ...] = ("hits",),
) -> DataFrame:
    """Permute one column across all train sessions. The result is deterministic per seed, regardless of partitioning."""
    sessions = checkpoint(
        select_fields(
            read_sessions(spark, data_dir),
            *dict.fromkeys(["row_id", *extra_cols, column]),
        )
    )
    values_df = sessions.selectExpr(
        "row_id AS donor_row_id", f"{column} AS shuffled_{column}"
    )
    permuted_df = with_random_position(values_df, "donor_row_id", f"{seed}/{column}")
    return (
        with_position(sessions, ["row_id"])
        .rows.join(permuted_df, "position")
        .drop("position")
    )


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the five fold models' scores into one prediction per test session, provided all five are valid."""
    return read_table(spark, data_dir, "test_scores").select(
        "row_id",
        "full_visitor_id",
        count_valid_scores(FOLD_SCORES).alias("n_usable"),
        blend_scores(FOLD_SCORES).alias("prediction"),
    )


def visitor_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the test predictions per visitor without writing any output."""
    return predictions_per_visitor(fold_average(spark, data_dir))


def visitor_prediction_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the test predictions per visitor and write the prediction file, ``predictions``."""
    visitors = checkpoint(visitor_prediction(spark, data_dir))
    write_prediction_file(
        visitors,
        f"{claim_output_folder(spark, out_dir, 'visitor_prediction_export')}/predictions",
    )
    return visitors


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the prediction file and read it back as a downstream consumer would."""
    path = f"{claim_output_folder(spark, out_dir, 'csv_sink')}/predictions"
    write_prediction_file(checkpoint(visitor_prediction(spark, data_dir)), path)
    return read_prediction_file(spark, path)


def predicted_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log-scale test predictions back to revenue and sum them by day."""
    session_days = select_fields(
        read_table(spark, data_dir, "test_sessions"), "row_id", "day"
    ).filter(col("day").isNotNull())
    return (
        session_days.join(fold_average(spark, data_dir), "row_id", "left")
        .groupBy("day")
        .agg(
            n_sessions(),
            count("prediction").alias("n_scored"),
            total(expm1("prediction")).alias("predicted_revenue"),
        )
    )


def with_scores(
    sessions: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sessions to their valid ``prediction``. ``row_id`` is unique on both sides, so the join has no key skew."""
    return sessions.join(scores.filter(usable("prediction").isNotNull()), "row_id", how)


def prediction_error() -> Column:
    """Return a session's signed error: ``prediction`` minus actual log revenue."""
    return col("prediction") - log_revenue()


def _read_scored_train(
    spark: SparkSession, data_dir: str, *columns: str, how: str = "inner"
) -> DataFrame:
    sessions = select_fields(
        read_sessions(spark, data_dir), "row_id", "revenue", *columns
    )
    return with_scores(sessions, read_table(spark, data_dir, "train_scores"), how)


def session_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-level RMSE of the logged predictions and of a baseline that always predicts the mean."""
    is_scored = col("prediction").isNotNull()
    return _read_scored_train(spark, data_dir, how="left").agg(
        count_if(is_scored).alias("n_scored"),
        count_if(~is_scored).alias("n_unscored"),
        root_mean_square(prediction_error()).alias("rmse"),
        stddev_pop(when(is_scored, log_revenue())).alias("baseline_rmse"),
    )


def rmse(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute the logged predictions' RMSE per contiguous fold, for comparison with a new model's cross-validation."""
    fold = contiguous_fold(
        read_table(spark, data_dir, "train_sessions"), "row_id", n_folds
    )
    return (
        _read_scored_train(spark, data_dir)
        .groupBy(fold.alias("fold"))
        .agg(
            count("*").alias("n_scored"),
            root_mean_square(prediction_error()).alias("rmse"),
        )
    )


def visitor_log_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target metric: RMSE between the logs of actual and predicted total revenue per visitor."""
    visitors = actual_and_predicted_per_visitor(
        _read_scored_train(spark, data_dir, "full_visitor_id")
    )
    error = col("predicted_log_revenue") - col("actual_log_revenue")
    return visitors.agg(
        count("*").alias("n_visitors"), root_mean_square(error).alias("rmse")
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logged predictions' bias and RMSE for each channel, device category and country."""
    segment_cols = ("channel_grouping", "device_category", "country")
    errors = _read_scored_train(spark, data_dir, *segment_cols).withColumn(
        "error", prediction_error()
    )
    return (
        unpivot_fields(errors, segment_cols, keep=["error"])
        .groupBy("field", "value_text")
        .agg(
            count("*").alias("n_scored"),
            avg("error").alias("bias"),
            root_mean_square(col("error")).alias("rmse"),
        )
    )


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and cumulative gain in actual revenue by session decile, highest predictions first."""
    ranked_df, n_rows = with_position(
        checkpoint(_read_scored_train(spark, data_dir)), [desc("prediction"), "row_id"]
    )
    deciles = ranked_df.groupBy(
        (bucket_index("position", bucket_boundaries(n_rows, N_DECILES)) + 1).alias(
            "decile"
        )
    ).agg(
        n_sessions(),
        n_buying(),
        avg("prediction").alias("mean_prediction"),
        avg(log_revenue()).alias("mean_label"),
        total("revenue").alias("revenue"),
    )
    # Unpartitioned windows are safe here because there are only ten decile rows.
    revenue_sum = F.sum(col("revenue").cast("double"))
    cumulative_share = try_divide(
        revenue_sum.over(Window.orderBy("decile")),
        revenue_sum.over(Window.partitionBy()),
    )
    return deciles.withColumn("cumulative_share", cumulative_share)
