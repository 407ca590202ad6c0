"""Test model components against brute-force results on synthetic data with a known signal."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, udf

from tests.support import get_executed_plan, collect_sorted_rows
from visitmill.models import boosting, training_set
from visitmill.models.boosting import RevenueModel, find_stopping_point
from visitmill.models.settings import BoostingSettings
from visitmill.models.training_set import TrainingSet
from visitmill.models.validation import fit_folds, fit_holdout, score_with_ensemble
from visitmill.operators.ordering import with_random_position
from visitmill.runtime import create_summary_df

FEATURES = ("signal", "noise", "fixed", "gappy")
SCHEMA = "row_id bigint, label double, signal double, noise double, fixed double, gappy double"
FAST_SETTINGS = BoostingSettings(round_limit=3)


def generate_synthetic_rows():
    rng = random.Random(7)
    rows = []
    for row_id in range(0, 1800, 3):
        signal = rng.random()
        row = (
            row_id,
            10 * signal + rng.gauss(0, 1),
            signal,
            rng.random(),
            1.0,
            rng.choice([None, 0.0, 2.0]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_prediction_rmse(scored_df):
    return rmse([row.prediction - row.label for row in scored_df.collect()])


@pytest.fixture(scope="module", autouse=True)
def several_partitions():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "MIN_PARTITION_ROWS", 200)
        yield


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.contiguous(
        create_summary_df(spark, generate_synthetic_rows(), SCHEMA), FEATURES
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_holdout(training, FAST_SETTINGS).model


@pytest.mark.parametrize(
    ("errors", "stop"),
    [
        ([3, 2, 1], (3, 3)),
        ([3, 2, 2, 2, 1], (2, 4)),
        ([3, 4, 2, 5, 6, 1], (3, 5)),
        ([1, 2], (1, 2)),
    ],
)
def test_patience_resets_only_on_strict_improvement(errors, stop):
    assert find_stopping_point(errors, 2) == stop


def test_boosting_stops_early_and_saved_model_round_trips(spark, training, tmp_path):
    settings = BoostingSettings(patience=2, learning_rate=0.9, min_leaf_rows=1)
    result = fit_holdout(training, settings)
    assert len(result.valid_curve) == result.best_round + 2
    assert result.valid_rmse == min(result.valid_curve)

    result.model.save(spark, str(tmp_path))
    reloaded = RevenueModel.load(spark, str(tmp_path))
    assert (reloaded.features, reloaded.settings, reloaded.n_trees) == (
        FEATURES,
        settings,
        result.best_round,
    )
    assert collect_sorted_rows(reloaded.score(training.rows)) == collect_sorted_rows(
        result.model.score(training.rows)
    )
    assert compute_prediction_rmse(
        reloaded.score(training.rows.where("fold = 4"))
    ) == pytest.approx(result.valid_rmse)
    assert compute_prediction_rmse(
        reloaded.score(training.rows.where("fold < 4"))
    ) == pytest.approx(result.train_rmse)


def test_boosting_continues_while_validation_improves_without_refitting_trees(
    training, monkeypatch
):
    steps, grow_step = [], boosting.grow_step
    monkeypatch.setattr(
        boosting, "grow_step", lambda *args: steps.append(grow_step(*args)) or steps[-1]
    )
    settings = BoostingSettings(
        round_limit=8, patience=1, learning_rate=0.2, max_leaves=2, feature_share=1.0
    )
    result = fit_holdout(training, settings)
    assert result.best_round == len(result.train_curve) == 8
    assert [step.n_trees for step in steps] == [1, 2, 2, 2, 1]
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    assert fit_holdout(training, settings).valid_curve == pytest.approx(
        result.valid_curve
    )
    assert compute_prediction_rmse(
        result.model.score(training.rows.where("fold = 4"))
    ) == pytest.approx(result.valid_rmse)
    assert compute_prediction_rmse(
        result.model.score(training.rows.where("fold < 4"))
    ) == pytest.approx(result.train_rmse)


def test_single_tree_steps_match_gbt_and_multi_tree_steps_approximate_it(training):
    settings = BoostingSettings(
        round_limit=6, learning_rate=0.1, max_leaves=2, row_share=1.0, feature_share=1.0
    )
    gbt = GBTRegressor(
        maxIter=6,
        stepSize=0.1 / 2,
        maxDepth=1,
        minInstancesPerNode=20,
        maxBins=settings.max_bins,
    )
    with training.matrix() as matrix:
        expected = np.sqrt(gbt.fit(matrix).evaluateEachIteration(matrix, "squared"))
        sequential_model = boosting.fit(
            matrix, FEATURES, replace(settings, step_rate=0)
        )
        assert sequential_model.rmse_by_round(matrix) == pytest.approx(expected)
        assert boosting.fit(matrix, FEATURES, settings).rmse_by_round(
            matrix
        ) == pytest.approx(expected, rel=0.03)


def test_folds_are_balanced_when_one_session_spans_multiple_folds(spark, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 100)
    rows = generate_synthetic_rows()[:202]
    folds_df = TrainingSet.contiguous(
        create_summary_df(spark, rows + rows[50:51] * 400, SCHEMA), FEATURES
    ).rows
    assert [row.fold for row in folds_df.orderBy("row_id", "fold").collect()] == sorted(
        n % 5 for n in range(602)
    )
    assert max(folds_df.rdd.glom().map(len).collect()) < 200


def test_partition_count_is_capped_until_partitions_reach_target_size(
    spark, monkeypatch
):
    def count_partitions(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id AS row_id", "0D AS label", "id AS signal"
        )
        return TrainingSet.unfolded(df, ["signal"]).rows.rdd.getNumPartitions()

    assert [count_partitions(1_000), count_partitions(10_000)] == [5, 12]
    monkeypatch.setattr(training_set, "FULL_PARTITION_ROWS", 500)
    assert count_partitions(10_000) == 24


def test_model_depends_on_seed_not_row_order_or_partitioning(spark, training, model):
    reordered = TrainingSet.contiguous(
        create_summary_df(spark, generate_synthetic_rows()[::-1], SCHEMA).repartition(
            7
        ),
        FEATURES,
    )
    error = compute_prediction_rmse(model.score(training.rows))
    assert compute_prediction_rmse(
        fit_holdout(reordered, FAST_SETTINGS).model.score(training.rows)
    ) == pytest.approx(error, rel=1e-12)
    assert compute_prediction_rmse(
        fit_holdout(training, replace(FAST_SETTINGS, seed=2)).model.score(training.rows)
    ) != pytest.approx(error)


def test_cross_validation_metrics_match_scored_rows(training):
    validation = fit_folds(training, FAST_SETTINGS)
    held_out = validation.score_held_out(training.rows).toPandas()
    assert sorted(held_out.position) == list(range(training.n_rows))
    assert validation.pooled_rmse == pytest.approx(
        rmse(held_out.prediction - held_out.label)
    )
    assert validation.pooled_rmse < training.label_spread() / 2
    for result in validation.folds:
        valid_pdf = held_out[held_out.fold == result.fold]
        train_pdf = held_out[held_out.fold != result.fold]
        assert (result.n_valid, result.n_train) == (len(valid_pdf), len(train_pdf))
        assert result.baseline_rmse == pytest.approx(
            rmse(valid_pdf.label - train_pdf.label.mean())
        )

    def get_predictions(scored_df):
        return scored_df.toPandas().sort_values("position").prediction.to_numpy()

    fold_predictions = [
        get_predictions(model.score(training.rows)) for model in validation.models
    ]
    assert get_predictions(
        score_with_ensemble(training.rows, validation.models)
    ) == pytest.approx(np.mean(fold_predictions, axis=0))


def test_split_counts_cover_every_internal_node(model):
    counts = model.split_counts()
    assert counts.total() == model.n_leaves - model.n_trees
    assert counts.most_common(1)[0][0] == "signal"
    assert "fixed" not in counts


def test_shuffled_columns_are_independent_permutations(training):
    with_duplicate_feature = replace(
        training, rows=training.rows.withColumn("noise", training.rows.signal)
    )
    before, after = (
        df.toPandas().set_index("position").sort_index()
        for df in (
            with_duplicate_feature.rows,
            with_duplicate_feature.with_shuffled(["signal", "noise"], "1").rows,
        )
    )
    assert sorted(after.signal) == sorted(after.noise) == sorted(before.signal)
    assert (
        max(abs(after.signal.corr(before.signal)), abs(after.signal.corr(after.noise)))
        < 0.2
    )
    assert after[["label", "fold", "gappy"]].equals(before[["label", "fold", "gappy"]])


def test_rejects_too_few_rows(spark):
    with pytest.raises(ValueError, match="too few"):
        TrainingSet.contiguous(
            create_summary_df(spark, generate_synthetic_rows()[:1], SCHEMA), FEATURES
        )


def test_partitioning_computes_features_once(spark):
    calls = spark.sparkContext.accumulator(0)
    signal_udf = udf(lambda row_id: calls.add(1) or float(row_id), "double")
    df = spark.range(50, numPartitions=2).selectExpr("id AS row_id", "0D AS label")
    assert (
        TrainingSet.unfolded(
            df.withColumn("signal", signal_udf("row_id")), ["signal"]
        ).n_rows
        == 50
    )
    assert calls.value == 50


def test_partitioning_adds_no_hash_upstream_of_the_exchange(spark, monkeypatch):
    monkeypatch.setattr(training_set, "numbered_as_laid_out", lambda df: (df, 500))
    df = spark.range(500).selectExpr("id AS row_id", "0D AS label", "id % 7 AS signal")
    plan = get_executed_plan(TrainingSet.unfolded(df, ["signal"]).rows)
    exchange_line, *upstream_lines = plan[plan.index("Exchange") :].splitlines()
    assert "xxhash64" in exchange_line
    assert not any("xxhash64" in line for line in upstream_lines)


def test_finding_fold_boundaries_scans_stored_rows_once(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    row_id_udf = udf(lambda position: reads.add(1) or position // 4, "bigint")
    stored_df = spark.range(30, numPartitions=2).select(
        row_id_udf("id").alias("row_id"), col("id").alias("position")
    )
    monkeypatch.setattr(training_set, "_lay_out", lambda *_: (stored_df, 30))
    folds_df = TrainingSet.contiguous(stored_df, [], n_folds=3).rows
    assert reads.value == 30
    assert all(row.fold == row.position // 10 for row in folds_df.collect())
