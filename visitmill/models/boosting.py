"""Gradient-boosted regression trees on log revenue.

MLlib's GBTRegressor supports neither patience-based early stopping nor warm starts, and it scans the data once per
level of every tree. At a small learning rate the residuals barely change between trees, so they are updated only once
per step of several trees, which MLlib's random forest trains in shared passes. The first tree has weight 1.
For large tables, ``binned`` runs the same steps at a much lower cost per row.
"""

import json
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from visitmill.models import binned
from visitmill.models.binned import Split
from visitmill.models.predicting import iter_tree_levels, predict
from visitmill.models.settings import BoostingSettings
from visitmill.models.training_set import TrainingSet, feature_array, feature_vector
from visitmill.models.tree_files import as_ensemble
from visitmill.runtime import cached, checkpoint, map_concurrently
from visitmill.sources.storage import read_text, write_text

# Checkpoint the residuals at this interval to limit how many trees a step must apply to recompute them.
TREES_PER_CHECKPOINT = 250
# Below this row count, task startup dominates the step time, and JVM-only tasks start faster.
MIN_BINNED_ROWS = 20_000
# Below this tree count, scoring a row in the JVM is faster than serializing it to Python.
MIN_COLUMNWISE_TREES = 64


class _Ensemble(GBTRegressionModel):
    # PySpark would otherwise wrap every tree in a Python object just to list the model's params, which takes seconds.
    trees = None


class EnsembleNodes(NamedTuple):
    """An ensemble's nodes as parallel arrays. A leaf has feature -1 and is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weighted_value: np.ndarray


@dataclass(frozen=True)
class RevenueModel:
    """A fitted tree ensemble with its feature names and training settings."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    settings: BoostingSettings

    @property
    def n_trees(self) -> int:
        return self.trees.getNumTrees

    @property
    def n_leaves(self) -> int:
        return (self.trees.totalNumNodes + self.n_trees) // 2

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the estimated log revenue. Requires no shuffle."""
        if self.n_trees < MIN_COLUMNWISE_TREES:
            return self.trees.transform(
                rows.withColumn("features", feature_vector(self.features))
            ).drop("features")
        return rows.withColumn(
            "prediction", self._columnwise(feature_array(self.features))
        )

    @cached_property
    def _columnwise(self) -> Callable[[Column], Column]:
        trees = list(iter_tree_levels(self.nodes()))

        @arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return predict(batches, trees)

        return predict_udf

    def rmse_by_round(self, matrix: DataFrame) -> list[float]:
        """Compute the RMSE on labelled vectors after each boosting round, in a single pass."""
        return [
            sqrt(mse) for mse in self.trees.evaluateEachIteration(matrix, "squared")
        ]

    def residuals(self, matrix: DataFrame) -> DataFrame:
        """Return the labelled vectors with each label replaced by its residual."""
        return self.trees.transform(matrix).selectExpr(
            "label - prediction AS label", "features"
        )

    def nodes(self) -> EnsembleNodes:
        """Parse the tree structure from MLlib's debug string, which lists every node in preorder at full precision."""
        matches = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", self.trees.toDebugString
        )
        nodes = []

        def parse_subtree(weight: float) -> int:
            node_id, (feature, threshold, value) = len(nodes), next(matches).groups()
            nodes.append((-1, 0.0, node_id, node_id, weight * float(value or 0)))
            if feature:
                nodes[node_id] = (
                    int(feature),
                    float(threshold),
                    parse_subtree(weight),
                    parse_subtree(weight),
                    0.0,
                )
            return node_id

        roots = [parse_subtree(weight) for weight in self.trees.treeWeights]
        return EnsembleNodes(np.array(roots), *map(np.array, zip(*nodes)))

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature. Unused features are omitted."""
        return Counter(
            self.features[index] for index in self.nodes().feature if index >= 0
        )

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's importance as its share of the split gain."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def first_trees(self, n_trees: int) -> "RevenueModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        return self if n_trees >= self.n_trees else self._joined([self], n_trees)

    def followed_by(self, other: "RevenueModel") -> "RevenueModel":
        """Return a model with the later trees in ``other`` appended, so that it predicts the sum of both."""
        return self._joined([self, other], self.n_trees + other.n_trees)

    def _joined(self, models: Sequence["RevenueModel"], n_trees: int) -> "RevenueModel":
        ensembles = [model.trees._java_obj for model in models]
        first_weight = ensembles[0].treeWeights()[0]
        return replace(
            self,
            trees=_combine_ensembles(
                ensembles, n_trees, first_weight, self.settings.learning_rate
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, settings and feature names to ``folder``."""
        self.mark_unsaved(spark, folder)
        self.trees.write().overwrite().save(f"{folder}/trees")
        metadata = {"features": self.features, "settings": asdict(self.settings)}
        write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=2))

    @staticmethod
    def mark_unsaved(spark: SparkSession, folder: str) -> None:
        """Invalidate any existing model in ``folder`` so it cannot be loaded while being overwritten."""
        write_text(spark, f"{folder}/model.json", "")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully saved model."""
        return bool(read_text(spark, f"{folder}/model.json"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RevenueModel":
        """Load a model written by ``save``."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"no saved model in {folder}")
        metadata = json.loads(read_text(spark, f"{folder}/model.json"))
        settings = BoostingSettings(**metadata["settings"])
        return cls(
            GBTRegressionModel.load(f"{folder}/trees"),
            tuple(metadata["features"]),
            settings,
        )


def _combine_ensembles(
    ensembles: Sequence[JavaObject], n_trees: int, first_weight: float, weight: float
) -> GBTRegressionModel:
    """Build a model from the first ``n_trees`` trees across ``ensembles``. PySpark does not wrap this constructor."""
    gateway = SparkContext.getOrCreate()._gateway
    first_ensemble = ensembles[0]
    regression = gateway.jvm.org.apache.spark.ml.regression
    offset = 0
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = gateway.new_array(gateway.jvm.double, n_trees)
    for ensemble in ensembles:
        n_to_copy = min(len(source_trees := ensemble.trees()), n_trees - offset)
        gateway.jvm.System.arraycopy(source_trees, 0, trees, offset, n_to_copy)
        offset += n_to_copy
    gateway.jvm.java.util.Arrays.fill(weights, float(weight))
    weights[0] = float(first_weight)
    return _Ensemble(
        regression.GBTRegressionModel(
            first_ensemble.uid(), trees, weights, first_ensemble.numFeatures()
        )
    )


def grow_step(
    matrix: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    n_before: int,
) -> RevenueModel:
    """Train the boosting step after ``n_before`` trees, fitting all its trees to ``matrix`` in shared passes."""
    n_trees = settings.trees_after(n_before)
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        bootstrap=False,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.max_bins,
        seed=settings.seed_after(n_before),
    )
    weight = settings.learning_rate if n_before else 1.0
    return RevenueModel(
        _combine_ensembles([estimator._fit_java(matrix)], n_trees, weight, weight),
        tuple(features),
        settings,
    )


class _BoostingState(NamedTuple):
    """The full model so far, and the trees added since the last residual checkpoint."""

    model: RevenueModel
    recent: RevenueModel


def _boost(
    matrix: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Iterator[_BoostingState]:
    """Yield the state after each step, up to the round limit. Each step fits the residuals of the previous ones."""
    model = recent = grow_step(matrix, features, settings, 0)
    yield _BoostingState(model, recent)
    while model.n_trees < settings.round_limit:
        residuals = recent.residuals(matrix)
        if recent.n_trees >= TREES_PER_CHECKPOINT:
            matrix = residuals = checkpoint(residuals)
            recent = None
        with cached(residuals):
            step = grow_step(residuals, features, settings, model.n_trees)
        model = model.followed_by(step)
        recent = recent.followed_by(step) if recent else step
        yield _BoostingState(model, recent)


def _build_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    features: Sequence[str],
    settings: BoostingSettings,
) -> RevenueModel:
    rate = settings.learning_rate
    ensemble = as_ensemble(
        spark, trees, [1.0] + [rate] * (len(trees) - 1), len(features)
    )
    return RevenueModel(
        _combine_ensembles([ensemble._java_obj], len(trees), 1.0, rate),
        tuple(features),
        settings,
    )


def fit(
    matrix: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> RevenueModel:
    """Fit ``settings.round_limit`` trees on labelled vectors."""
    if (n_rows := matrix.count()) < MIN_BINNED_ROWS:
        return deque(_boost(matrix, features, settings), maxlen=1).pop().model
    return _fit_binned(_to_examples(matrix), n_rows, features, settings)


def fit_full_dataset(
    training_set: TrainingSet, settings: BoostingSettings
) -> RevenueModel:
    """Fit on the entire training set. Large sets are binned directly from their materialized rows."""
    if training_set.n_rows >= MIN_BINNED_ROWS:
        return _fit_binned(
            training_set.examples(),
            training_set.n_rows,
            training_set.features,
            settings,
        )
    with training_set.matrix() as matrix:
        return fit(matrix, training_set.features, settings)


def _to_examples(matrix: DataFrame) -> DataFrame:
    return matrix.select("label", vector_to_array("features").alias("features"))


def _fit_binned(
    examples: DataFrame,
    n_rows: int,
    features: Sequence[str],
    settings: BoostingSettings,
) -> RevenueModel:
    full_split = Split(n_rows, lit(True), lit(False))
    ((result,),) = binned.boost(
        examples,
        [full_split],
        [settings],
        TREES_PER_CHECKPOINT,
        has_ended=lambda *_: False,
    )
    return _build_model(examples.sparkSession, result.trees, features, settings)


class StoppingPoint(NamedTuple):
    """The best and last rounds under early stopping. Rounds are 1-based."""

    best_round: int
    last_round: int


def find_stopping_point(errors: Sequence[float], patience: int) -> StoppingPoint:
    """Scan ``errors`` until ``patience`` consecutive rounds fail to improve on the best error so far."""
    best_round = 1
    for round_no, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = round_no
        if round_no - best_round >= patience:
            return StoppingPoint(best_round, round_no)
    return StoppingPoint(best_round, len(errors))


@dataclass(frozen=True)
class EarlyStoppedFit:
    """A model truncated to its best round, with the RMSE curves up to the stopping round.

    ``model`` is built lazily because converting the trees to an MLlib model takes several Spark jobs.
    """

    build_model: Callable[[], RevenueModel]
    best_round: int
    train_curve: list[float]
    valid_curve: list[float]

    @cached_property
    def model(self) -> RevenueModel:
        return self.build_model()

    @property
    def train_rmse(self) -> float:
        return self.train_curve[self.best_round - 1]

    @property
    def valid_rmse(self) -> float:
        return self.valid_curve[self.best_round - 1]


def fit_with_early_stopping(
    train: DataFrame,
    valid: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
) -> EarlyStoppedFit:
    """Boost until the validation error stops improving, and keep the trees up to the best round.

    Validation residuals are checkpointed along with the training residuals, so later steps cost no more than early ones.
    """
    if (n_train := train.count()) >= MIN_BINNED_ROWS:
        train_examples, valid_examples = (
            _to_examples(df).withColumn("side", lit(i))
            for i, df in enumerate([train, valid])
        )
        split = Split(n_train, col("side") == 0, col("side") == 1)
        return _fit_binned_with_early_stopping(
            train_examples.union(valid_examples), [split], features, [settings]
        )[0][0]
    checkpointed_curve = []
    for model, recent in _boost(train, features, settings):
        valid_curve = checkpointed_curve + recent.rmse_by_round(valid)
        best_round, last_round = find_stopping_point(valid_curve, settings.patience)
        if last_round - best_round >= settings.patience:
            break
        if recent.n_trees >= TREES_PER_CHECKPOINT:
            checkpointed_curve, valid = valid_curve, checkpoint(recent.residuals(valid))
    curves = model.rmse_by_round(train)[:last_round], valid_curve[:last_round]
    return EarlyStoppedFit(partial(model.first_trees, best_round), best_round, *curves)


def fit_splits(
    training_set: TrainingSet,
    splits: Sequence[Split],
    candidates: Sequence[BoostingSettings],
) -> list[list[EarlyStoppedFit]]:
    """Fit each candidate on each split with early stopping.

    Large splits share passes over the data. Small splits run concurrently on one cached matrix.
    """
    spark = training_set.rows.sparkSession
    features = training_set.features
    large_splits = {
        i: split for i, split in enumerate(splits) if split.n_train >= MIN_BINNED_ROWS
    }
    small_tasks = [
        (settings, i)
        for settings in candidates
        for i in range(len(splits))
        if i not in large_splits
    ]

    def fit_small_split(task: tuple[BoostingSettings, int]) -> EarlyStoppedFit:
        settings, split = task[0], splits[task[1]]
        return fit_with_early_stopping(
            matrix.filter(split.is_train),
            matrix.filter(split.is_valid),
            features,
            settings,
        )

    with training_set.matrix() as matrix:
        fits = dict(
            zip(small_tasks, map_concurrently(spark, fit_small_split, small_tasks))
        )
    binned_fits = (
        _fit_binned_with_early_stopping(
            training_set.examples(), list(large_splits.values()), features, candidates
        )
        if large_splits
        else []
    )
    for settings, candidate_fits in zip(candidates, binned_fits):
        fits |= {
            (settings, i): split_fit
            for i, split_fit in zip(large_splits, candidate_fits)
        }
    return [[fits[settings, i] for i in range(len(splits))] for settings in candidates]


def fit_to_best_round(
    training_set: TrainingSet, holdout_split: Split, settings: BoostingSettings
) -> RevenueModel:
    """Fit on all rows, choosing the number of trees by early stopping on ``holdout_split``."""
    if holdout_split.n_train < MIN_BINNED_ROWS:
        n_trees = fit_splits(training_set, [holdout_split], [settings])[0][0].best_round
        return replace(
            fit_full_dataset(training_set, replace(settings, round_limit=n_trees)),
            settings=settings,
        )

    def find_best_round(valid_curve: list[float]) -> int:
        return find_stopping_point(valid_curve, settings.patience).best_round

    splits = holdout_split, Split(training_set.n_rows, lit(True), lit(False))
    result = binned.boost_to_best_round(
        training_set.examples(),
        splits,
        settings,
        TREES_PER_CHECKPOINT,
        _should_stop_early,
        find_best_round,
    )
    return _build_model(
        training_set.rows.sparkSession, result.trees, training_set.features, settings
    )


def _should_stop_early(valid_curve: list[float], settings: BoostingSettings) -> bool:
    best_round, last_round = find_stopping_point(valid_curve, settings.patience)
    return last_round - best_round >= settings.patience


def _fit_binned_with_early_stopping(
    examples: DataFrame,
    splits: Sequence[Split],
    features: Sequence[str],
    candidates: Sequence[BoostingSettings],
) -> list[list[EarlyStoppedFit]]:
    def truncate(
        result: binned.BoostingResult, settings: BoostingSettings
    ) -> EarlyStoppedFit:
        train_curve, valid_curve = result.curves
        best_round, last_round = find_stopping_point(valid_curve, settings.patience)
        build_model = partial(
            _build_model,
            examples.sparkSession,
            result.trees[:best_round],
            features,
            settings,
        )
        return EarlyStoppedFit(
            build_model, best_round, train_curve[:last_round], valid_curve[:last_round]
        )

    fits = binned.boost(
        examples, splits, candidates, TREES_PER_CHECKPOINT, _should_stop_early
    )
    return [
        [truncate(result, settings) for result in results]
        for settings, results in zip(candidates, fits)
    ]
