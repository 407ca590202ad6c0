"""Holdout validation and cross-validation for the boosted model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import sqrt
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, var_pop

from visitmill.functions.measures import blend_scores
from visitmill.models.binned import Split
from visitmill.models.boosting import (
    RevenueModel,
    EarlyStoppedFit,
    fit_splits,
    fit_to_best_round,
)
from visitmill.models.settings import BoostingSettings
from visitmill.models.training_set import TrainingSet, feature_vector
from visitmill.runtime import map_concurrently, create_summary_df


@dataclass(frozen=True)
class FoldResult:
    """The result for one validation fold. ``baseline_rmse`` is the RMSE of predicting the mean training label."""

    fold: int
    n_train: int
    n_valid: int
    baseline_rmse: float
    fit: EarlyStoppedFit


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results for all non-empty folds."""

    folds: list[FoldResult]

    @property
    def models(self) -> list[RevenueModel]:
        return [result.fit.model for result in self.folds]

    @property
    def pooled_rmse(self) -> float:
        """The RMSE of the out-of-fold predictions across all rows."""
        fold_mses = [result.fit.valid_rmse**2 for result in self.folds]
        return sqrt(fmean(fold_mses, weights=[result.n_valid for result in self.folds]))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold with its row counts and error metrics."""
        return create_summary_df(
            spark,
            [
                (
                    r.fold,
                    r.n_train,
                    r.n_valid,
                    r.fit.best_round,
                    r.fit.train_rmse,
                    r.fit.valid_rmse,
                    r.baseline_rmse,
                )
                for r in self.folds
            ],
            "fold int, n_train bigint, n_valid bigint, best_round int, "
            "train_rmse double, valid_rmse double, baseline_rmse double",
        )

    def score_held_out(self, df: DataFrame) -> DataFrame:
        """Add an out-of-fold ``prediction`` column, scoring each row with the model that held out its ``fold``."""
        models = map_concurrently(
            df.sparkSession, lambda result: result.fit.model, self.folds
        )
        scored_dfs = (
            model.score(df.filter(col("fold") == result.fold))
            for model, result in zip(models, self.folds)
        )
        return reduce(DataFrame.unionByName, scored_dfs)


def _build_holdout_split(training_set: TrainingSet) -> Split:
    is_holdout = col("fold") == training_set.n_folds - 1
    return Split(training_set.rows.filter(~is_holdout).count(), ~is_holdout, is_holdout)


def fit_holdout(
    training_set: TrainingSet, settings: BoostingSettings
) -> EarlyStoppedFit:
    """Fit on all folds except the last, which is used for early stopping."""
    return fit_splits(training_set, [_build_holdout_split(training_set)], [settings])[
        0
    ][0]


def fit_on_full_dataset(
    training_set: TrainingSet, settings: BoostingSettings
) -> RevenueModel:
    """Fit on all rows, choosing the number of trees by early stopping with the last fold held out."""
    return fit_to_best_round(training_set, _build_holdout_split(training_set), settings)


def fit_folds(training_set: TrainingSet, settings: BoostingSettings) -> CrossValidation:
    """Fit one early-stopped model per fold."""
    return cross_validate_candidates(training_set, [settings])[0]


def cross_validate_candidates(
    training_set: TrainingSet, candidates: Sequence[BoostingSettings]
) -> list[CrossValidation]:
    """Cross-validate each hyperparameter candidate on the same folds."""
    folds = _collect_label_moments(training_set.rows)
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    fold_splits = [
        ([fold for fold in folds if fold is not valid_fold], valid_fold)
        for valid_fold in folds
    ]
    return _evaluate_candidates(training_set, fold_splits, candidates)


def fit_walk_forward(
    training_set: TrainingSet, settings: BoostingSettings, n_last: int
) -> CrossValidation:
    """Treat folds as time periods and validate on each of the last ``n_last``, training on all earlier folds."""
    folds = _collect_label_moments(training_set.rows)
    valid_indices = range(max(1, len(folds) - n_last), len(folds))
    return _evaluate_candidates(
        training_set, [(folds[:i], folds[i]) for i in valid_indices], [settings]
    )[0]


def _collect_label_moments(df: DataFrame) -> list[Row]:
    moments = (
        count("label").alias("n"),
        avg("label").alias("mean"),
        var_pop("label").alias("variance"),
    )
    return sorted(df.groupBy("fold").agg(*moments).collect())


def _evaluate_candidates(
    training_set: TrainingSet,
    fold_splits: Sequence[tuple[Sequence[Row], Row]],
    candidates: Sequence[BoostingSettings],
) -> list[CrossValidation]:
    """Fit each candidate on each split, given as the label moments of its training folds and validation fold."""
    splits, split_stats = [], []
    for train_folds, valid_fold in fold_splits:
        train_mean = fmean(
            [fold.mean for fold in train_folds],
            weights=[fold.n for fold in train_folds],
        )
        baseline_rmse = sqrt(valid_fold.variance + (valid_fold.mean - train_mean) ** 2)
        predicates = (
            col("fold").isin([fold.fold for fold in folds])
            for folds in (train_folds, [valid_fold])
        )
        splits.append(Split(sum(fold.n for fold in train_folds), *predicates))
        split_stats.append(
            (valid_fold.fold, splits[-1].n_train, valid_fold.n, baseline_rmse)
        )
    return [
        CrossValidation(
            [
                FoldResult(*stats, split_fit)
                for stats, split_fit in zip(split_stats, fits)
            ]
        )
        for fits in fit_splits(training_set, splits, candidates)
    ]


def score_with_ensemble(df: DataFrame, models: Sequence[RevenueModel]) -> DataFrame:
    """Add the models' mean score as ``prediction`` in a single pass. All models must use the same features."""
    (features,) = {model.features for model in models}
    scored_df = df.withColumn("features", feature_vector(features))
    score_cols = [f"_score_{i}" for i in range(len(models))]
    for model, score_col in zip(models, score_cols):
        scored_df = model.trees.transform(scored_df).withColumnRenamed(
            "prediction", score_col
        )
    return scored_df.withColumn("prediction", blend_scores(score_cols)).drop(
        "features", *score_cols
    )
