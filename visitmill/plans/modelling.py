"""Modelling: fit, validate, tune and apply the revenue and purchase models."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from visitmill.models.boosting import RevenueModel
from visitmill.models.coded_model import CodedModel
from visitmill.models.purchase import (
    fit_purchase_model,
    build_purchase_examples,
    with_purchase_probability,
)
from visitmill.models.settings import DEFAULT_SETTINGS, BoostingSettings
from visitmill.models.training_set import N_FOLDS, TrainingSet
from visitmill.models.validation import (
    CrossValidation,
    cross_validate_candidates,
    fit_folds,
    fit_walk_forward,
    fit_holdout,
    fit_on_full_dataset,
    score_with_ensemble,
)
from visitmill.models.visitor_value import forecast_visitor_value
from visitmill.operators.features import FEATURES
from visitmill.operators.ordering import contiguous_fold
from visitmill.operators.rollups import (
    actual_and_predicted_per_visitor,
    predictions_per_visitor,
)
from visitmill.plans.enrichment import build_features
from visitmill.runtime import checkpoint, map_concurrently, create_summary_df
from visitmill.sources.prediction_file import write_prediction_file
from visitmill.sources.storage import claim_output_folder, write_table, write_text
from visitmill.sources.tables import read_sessions, read_table


def build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build the train features and split them into five contiguous folds."""
    return TrainingSet.contiguous(build_features(spark, data_dir).train, FEATURES)


def fit_and_save_model(
    spark: SparkSession, data_dir: str, folder: str, settings: BoostingSettings
) -> str:
    """Fit a model on the train rows with early stopping, save it with its dictionary, and return its ``folder``."""
    features = build_features(spark, data_dir)
    model = fit_holdout(
        TrainingSet.contiguous(features.train, FEATURES), settings
    ).model
    CodedModel(model, features.dictionary).save(folder)
    return folder


def gbt_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the revenue model on all train rows, save ``model`` and ``dictionary``, and return each row's prediction.

    The number of trees is selected by early stopping.
    """
    features = build_features(spark, data_dir)
    training_set = TrainingSet.contiguous(features.train, FEATURES)
    model = fit_on_full_dataset(training_set, settings)
    CodedModel(model, features.dictionary).save(
        claim_output_folder(spark, out_dir, "gbt_fit")
    )
    return model.score(training_set.rows).select("row_id", "label", "prediction")


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the train and validation RMSE per boosting round, holding out the last fifth of the rows.

    Saves ``model``, truncated to the best round, and its ``dictionary``.
    """
    features = build_features(spark, data_dir)
    training_set = TrainingSet.contiguous(features.train, FEATURES)
    fit_result = fit_holdout(training_set, settings)
    CodedModel(fit_result.model, features.dictionary).save(
        claim_output_folder(spark, out_dir, "early_stopping")
    )
    n_valid = training_set.n_rows // training_set.n_folds
    learning_curve = [
        (
            round_no,
            settings.round_limit,
            training_set.n_rows - n_valid,
            n_valid,
            *rmses,
            round_no == fit_result.best_round,
        )
        for round_no, rmses in enumerate(
            zip(fit_result.train_curve, fit_result.valid_curve), start=1
        )
    ]
    return create_summary_df(
        spark,
        learning_curve,
        "round_no int, round_limit int, n_train bigint, n_valid bigint, "
        "train_rmse double, valid_rmse double, is_best boolean",
    )


def cross_validate(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best round and error metrics for each of five contiguous folds, with a mean-prediction baseline."""
    return fit_folds(build_training_set(spark, data_dir), settings).summary(spark)


def forward_validate(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    n_months: int = 5,
) -> DataFrame:
    """Run walk-forward validation on the last ``n_months`` months, training each model only on earlier months.

    This matches how forecasts are used, whereas folds based on ``row_id`` leak future data into training.
    """
    dated_rows = build_features(spark, data_dir).train.filter(
        col("visit_year").isNotNull()
    )
    training_set = TrainingSet.unfolded(dated_rows, FEATURES)
    monthly_folds = replace(
        training_set,
        rows=training_set.rows.withColumn(
            "fold", expr("visit_year * 100 + visit_month")
        ),
    )
    metrics = fit_walk_forward(monthly_folds, settings, n_months).summary(spark)
    return metrics.selectExpr(
        "make_date(CAST(fold div 100 AS int), fold % 100, 1) AS month_start",
        *metrics.columns[1:],
    )


def gbt_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test rows with the model saved in ``model_dir``, and write ``session_predictions``.

    If ``model_dir`` is omitted, a model is first fitted with early stopping and saved to ``out_dir``.
    """
    folder = claim_output_folder(spark, out_dir, "gbt_predict")
    saved_model = CodedModel.load(
        spark, model_dir or fit_and_save_model(spark, data_dir, folder, settings)
    )
    test_features = saved_model.feature_rows(
        read_sessions(spark, data_dir, "test"),
        read_table(spark, data_dir, "test_report"),
    )
    predictions = saved_model.model.score(test_features).select(
        "row_id", "full_visitor_id", "prediction"
    )
    return write_table(predictions, f"{folder}/session_predictions")


def saved_model_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the late sessions with the model and dictionary saved in ``model_dir``, and write ``session_predictions``.

    If ``model_dir`` is omitted, a model is first fitted with early stopping and saved to ``out_dir``. Late sessions
    are not used for training.
    """
    folder = claim_output_folder(spark, out_dir, "saved_model_score")
    saved_model = CodedModel.load(
        spark, model_dir or fit_and_save_model(spark, data_dir, folder, settings)
    )
    predictions = saved_model.score_sessions(
        read_sessions(spark, data_dir, "late"),
        read_table(spark, data_dir, "train_report"),
    )
    return write_table(predictions, f"{folder}/session_predictions")


def save_fold_models(
    spark: SparkSession, cv_result: CrossValidation, folder: str
) -> None:
    """Save each fold's model to ``models/fold_<n>`` and the error metrics to ``fold_errors``."""
    map_concurrently(
        spark,
        lambda result: result.fit.model.save(
            spark, f"{folder}/models/fold_{result.fold}"
        ),
        cv_result.folds,
    )
    write_table(cv_result.summary(spark), f"{folder}/fold_errors")


def load_fold_models(spark: SparkSession, folder: str) -> list[RevenueModel]:
    """Load the models saved by ``save_fold_models``."""
    paths = [f"{folder}/models/fold_{fold}" for fold in range(N_FOLDS)]
    return map_concurrently(spark, lambda path: RevenueModel.load(spark, path), paths)


def export_forecast(
    test_features: DataFrame, models: Sequence[RevenueModel], folder: str
) -> DataFrame:
    """Average the models' predictions, sum them per visitor, and write the ``predictions`` file."""
    visitor_predictions = predictions_per_visitor(
        score_with_ensemble(test_features, models)
    )
    forecast = checkpoint(
        visitor_predictions.selectExpr(
            "full_visitor_id", "n_scored AS n_rows", "predicted_log_revenue"
        )
    )
    write_prediction_file(forecast, f"{folder}/predictions")
    return forecast


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the modelling stage: fit a five-fold ensemble, score the test rows and export a prediction per visitor."""
    folder = claim_output_folder(spark, out_dir, "revenue_forecast")
    features = build_features(spark, data_dir)
    training_set = TrainingSet.contiguous(features.train, FEATURES)
    cv_result = fit_folds(training_set, settings)
    write_table(features.dictionary, f"{folder}/dictionary")
    save_fold_models(spark, cv_result, folder)
    return export_forecast(features.test, cv_result.models, folder).withColumns(
        {
            "cv_rmse": lit(cv_result.pooled_rmse),
            "baseline_rmse": lit(training_set.label_spread()),
        }
    )


def visitor_cross_validate(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each train visitor's actual and out-of-fold predicted total log revenue, with folds grouped by visitor."""
    known_visitors = build_features(spark, data_dir).train.filter(
        col("full_visitor_id").isNotNull()
    )
    training_set = TrainingSet.grouped_by(
        known_visitors, FEATURES, "full_visitor_id", settings.seed
    )
    session_predictions = (
        fit_folds(training_set, settings)
        .score_held_out(training_set.rows)
        .groupBy("row_id", "full_visitor_id", "fold", "revenue")
        .agg(avg("prediction").alias("prediction"))
    )
    return actual_and_predicted_per_visitor(session_predictions, "fold")


def tuning_candidates(settings: BoostingSettings) -> list[BoostingSettings]:
    """Return ``settings`` and three variants with a higher learning rate.

    The variants use the same tree size, smaller trees, and larger trees with a higher minimum leaf size.
    """
    high_lr_settings = replace(
        settings, learning_rate=min(5 * settings.learning_rate, 1.0)
    )
    return [
        settings,
        high_lr_settings,
        replace(high_lr_settings, max_leaves=max(2, settings.max_leaves // 2)),
        replace(
            high_lr_settings,
            max_leaves=2 * settings.max_leaves,
            min_leaf_rows=3 * settings.min_leaf_rows,
        ),
    ]


def model_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate variations of ``settings`` on the same folds, and save the best as ``best_settings.json``."""
    training_set = build_training_set(spark, data_dir)
    candidates = tuning_candidates(settings)
    rmses = [
        cv_result.pooled_rmse
        for cv_result in cross_validate_candidates(training_set, candidates)
    ]
    best_index = rmses.index(min(rmses))
    # Reset round_limit: it is not tuned, and a value lowered to speed up tuning should not apply to the final model.
    best_settings = json.dumps(
        asdict(
            replace(candidates[best_index], round_limit=DEFAULT_SETTINGS.round_limit)
        ),
        indent=2,
    )
    write_text(
        spark,
        f"{claim_output_folder(spark, out_dir, 'model_tuning')}/best_settings.json",
        best_settings,
    )
    baseline_rmse = training_set.label_spread()
    return create_summary_df(
        spark,
        [
            (
                index,
                c.learning_rate,
                c.max_leaves,
                c.min_leaf_rows,
                training_set.n_rows,
                rmse,
                index == best_index,
                baseline_rmse,
            )
            for index, (c, rmse) in enumerate(zip(candidates, rmses))
        ],
        "candidate int, learning_rate double, max_leaves int, min_leaf_rows int, "
        "n_rows bigint, valid_rmse double, is_best boolean, baseline_rmse double",
    )


def buy_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability for the last fifth of the train sessions, using a model fitted on the rest."""
    is_held_out = (
        contiguous_fold(
            read_table(spark, data_dir, "train_sessions"), "row_id", N_FOLDS
        )
        == N_FOLDS - 1
    )
    examples = checkpoint(build_purchase_examples(read_sessions(spark, data_dir)))
    model = fit_purchase_model(examples.filter(~is_held_out))
    predictions = with_purchase_probability(examples.filter(is_held_out), model)
    return predictions.select("row_id", "full_visitor_id", "bought", "probability")


def visitor_value_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 5, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Return predicted and actual spend over the forecast horizon for each visitor seen before ``cut_off``."""
    return forecast_visitor_value(read_sessions(spark, data_dir), cut_off, horizon_days)
