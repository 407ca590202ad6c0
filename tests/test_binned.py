"""Test histogram-based boosting against MLlib and brute-force results, using synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_executed_plan
from visitmill.models import blocks, boosting, predicting, training_set
from visitmill.models.binned import (
    Split,
    _BinnedRows,
    find_best_split,
    sample_for_binning,
)
from visitmill.models.boosting import RevenueModel
from visitmill.models.settings import BoostingSettings
from visitmill.models.training_set import TrainingSet
from visitmill.models.validation import (
    cross_validate_candidates,
    fit_folds,
    fit_walk_forward,
    fit_holdout,
    fit_on_full_dataset,
)

FEATURES = ("level", "gappy", "fixed", "fine")


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(26_000).selectExpr(
        "id AS row_id",
        "pmod(xxhash64(id, 1), 40) AS level",
        "nullif(pmod(xxhash64(id, 2), 9), 4) AS gappy",
        "1 AS fixed",
        "IF(id % 2 = 0, 0, pmod(xxhash64(id, 3), 5000)) AS fine",
    )
    label = "sqrt(level) * coalesce(gappy, 9) + IF(fine > 4000, 9, 0) + pmod(xxhash64(row_id), 1000) / 30 AS label"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "MIN_PARTITION_ROWS", 10_000)
        patch.setattr(blocks, "BLOCK_ROWS", 4_000)
        yield TrainingSet.contiguous(df.selectExpr("*", label), FEATURES)


def compute_model_rmse(model, df):
    return (
        model.score(df).selectExpr("sqrt(avg(pow(prediction - label, 2)))").first()[0]
    )


def test_binned_trees_match_forest_learner_without_subsampling(training, monkeypatch):
    settings = BoostingSettings(
        round_limit=5,
        learning_rate=0.2,
        min_leaf_rows=400,
        row_share=1.0,
        feature_share=1.0,
    )
    binned = fit_holdout(training.using(FEATURES[:3]), settings)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", training.n_rows)
    forest = fit_holdout(training.using(FEATURES[:3]), settings)
    for actual, expected in zip(binned.model.nodes(), forest.model.nodes()):
        assert actual == pytest.approx(expected, abs=1e-6)
    assert binned.train_curve + binned.valid_curve == pytest.approx(
        forest.train_curve + forest.valid_curve
    )
    assert binned.model.gain_shares() == pytest.approx(forest.model.gain_shares())


def test_large_table_uses_binned_training_and_stops_early(
    spark, training, monkeypatch, tmp_path
):
    monkeypatch.delattr(boosting, "grow_step")
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    result = fit_holdout(
        training,
        BoostingSettings(
            patience=2, learning_rate=0.25, step_rate=1, feature_share=0.75
        ),
    )
    assert len(result.train_curve) == len(result.valid_curve) == result.best_round + 2
    assert (
        result.valid_rmse
        == min(result.valid_curve)
        == pytest.approx(1000 / 30 / np.sqrt(12), rel=0.03)
    )
    result.model.save(spark, str(tmp_path))
    reloaded = RevenueModel.load(spark, str(tmp_path))
    assert compute_model_rmse(
        reloaded, training.rows.filter("fold = 4")
    ) == pytest.approx(result.valid_rmse)
    assert compute_model_rmse(
        reloaded, training.rows.filter("fold < 4")
    ) == pytest.approx(result.train_rmse)


def test_trees_depend_on_seed_but_not_batch_size(training, configure):
    settings = BoostingSettings(round_limit=3, max_leaves=2)
    with training.matrix() as matrix:
        baseline = boosting.fit(matrix, FEATURES, settings)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 777)
        same_seed, other_seed = (
            boosting.fit(matrix, FEATURES, replace(settings, seed=seed))
            for seed in (1, 2)
        )
    assert baseline.n_trees == 3
    assert list(baseline.nodes().weighted_value) == list(
        same_seed.nodes().weighted_value
    )
    assert list(baseline.nodes().weighted_value) != list(
        other_seed.nodes().weighted_value
    )


def test_trees_sharing_a_node_aggregate_their_own_row_samples():
    rng = np.random.default_rng(5)
    path = ((0, 2, True),)
    offsets = np.array([0, 4, 8])
    block = rng.integers(4, size=(9_000, 2), dtype=np.uint8), rng.normal(size=9_000), []
    shared = dict(blocks.histograms(0, [block], {path: [0, 1, 2]}, offsets, 0.9, 1))
    for tree in range(3):
        standalone = dict(
            blocks.histograms(0, [block], {path: [tree]}, offsets, 0.9, 1)
        )
        assert (shared[tree, path] == standalone[tree, path]).all()
        assert shared[tree, path][0, :4].sum() == pytest.approx(
            0.9 * (block[0][:, 0] <= 2).sum(), rel=0.02
        )
    assert (shared[0, path] != shared[1, path]).any()


def test_folds_share_histogram_passes_and_match_standalone_fits(training, monkeypatch):
    passes, histograms = [], _BinnedRows.histograms
    monkeypatch.setattr(
        _BinnedRows, "histograms", lambda *args: passes.append(1) or histograms(*args)
    )
    settings = BoostingSettings(
        patience=1, learning_rate=0.5, step_rate=1, max_leaves=8
    )
    fits = [result.fit for result in fit_folds(training, settings).folds]
    n_steps = [1 + len(fit.valid_curve) // 2 for fit in fits]
    assert min(n_steps) < max(n_steps) == len(passes) / settings.max_depth
    with training.matrix() as matrix:
        for fold in (np.argmin(n_steps), np.argmax(n_steps)):
            train_df, valid_df = matrix.filter(f"fold != {fold}"), matrix.filter(
                f"fold = {fold}"
            )
            standalone = boosting.fit_with_early_stopping(
                train_df, valid_df, FEATURES, settings
            )
            assert (fits[fold].train_curve, fits[fold].valid_curve) == (
                standalone.train_curve,
                standalone.valid_curve,
            )


def test_walk_forward_keeps_per_fold_models_across_binning_threshold(training):
    validation = fit_walk_forward(
        training, BoostingSettings(round_limit=2, max_leaves=4), n_last=2
    )
    assert [
        result.n_train >= boosting.MIN_BINNED_ROWS for result in validation.folds
    ] == [False, True]
    for fold, result in enumerate(validation.folds, start=3):
        rmses = [
            compute_model_rmse(
                result.fit.model, training.rows.filter(f"fold {op} {fold}")
            )
            for op in "<="
        ]
        assert rmses == pytest.approx([result.fit.train_rmse, result.fit.valid_rmse])


@pytest.mark.parametrize("most_bins", [255, 256, 700])
def test_packed_features_keep_separate_histograms(most_bins):
    rng = np.random.default_rng(5)
    sizes = [3, most_bins, 1, 40, 2, 7]
    bins = [rng.integers(size, size=3_000) for size in sizes]
    offsets = np.cumsum([0, *sizes])
    codes = blocks.FeaturePacking(offsets, blocks.BYTE_CODES).codes(bins)
    residuals = rng.normal(size=3_000)
    assert codes.shape == (3_000, 3)
    path = ((0, 1, True), (4, 0, False))
    mask = (bins[0] <= 1) & (bins[4] > 0)
    ((_, histogram),) = blocks.histograms(
        0, [(codes, residuals, [])], {path: [0]}, offsets, 1.0, 1, blocks.BYTE_CODES
    )
    for actual, weights in zip(histogram, [None, residuals[mask]]):
        expected = np.concatenate(
            [
                np.bincount(column[mask], weights, size)
                for column, size in zip(bins, sizes)
            ]
        )
        assert actual == pytest.approx(expected, abs=1e-5)


def test_full_fit_on_large_table_skips_vector_conversion(training, monkeypatch):
    settings = BoostingSettings(round_limit=3, max_leaves=2)
    with training.matrix() as matrix:
        expected = boosting.fit(matrix, FEATURES, settings)
    monkeypatch.delattr(boosting, "vector_to_array")
    assert list(fit_on_full_dataset(training, settings).nodes().weighted_value) == list(
        expected.nodes().weighted_value
    )


def test_partitioning_limits_folds_per_task_without_changing_fits(
    spark, training, monkeypatch
):
    settings = BoostingSettings(round_limit=3, max_leaves=2)
    fold_counts = []
    histograms = _BinnedRows.histograms

    def spy_histograms(binned_rows, *args):
        fold_counts.append(
            binned_rows.blocks.mapPartitions(
                lambda records: {key[0] for key, _, _ in records}
            ).count()
        )
        return histograms(binned_rows, *args)

    def compute_learning_curves():
        return [
            (result.fit.train_curve, result.fit.valid_curve)
            for result in fit_folds(training, settings).folds
        ]

    monkeypatch.setattr(_BinnedRows, "histograms", spy_histograms)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    repartitioned_curves = compute_learning_curves()
    assert fold_counts == [6, 6]
    monkeypatch.setattr("visitmill.models.binned.MAX_GATHERED_ROWS", 0)
    assert compute_learning_curves() == repartitioned_curves
    assert fold_counts[2:] == [10, 10]


def test_columnar_histograms_match_brute_force_for_all_node_sizes():
    rng = np.random.default_rng(5)
    sizes = [200, 40, 3]
    n_rows = 20_011
    bins = [rng.integers(size, size=n_rows) for size in sizes]
    offsets = np.cumsum([0, *sizes])
    codes = blocks.FeaturePacking(offsets, blocks.BYTE_CODES).codes(bins)
    residuals = rng.integers(9, size=n_rows) / 4
    assert codes[:, 0].flags.contiguous
    uneven_blocks = [
        (codes[rows], residuals[rows], []) for rows in (slice(13), slice(13, None))
    ]
    trees_by_path = {
        ((1, cut % 40, True), (0, cut, False)): [0, 1][: 1 + cut % 2]
        for cut in range(1, 200, 3)
    }
    histograms = dict(
        blocks.histograms(
            0, uneven_blocks, trees_by_path, offsets, 1.0, 1, blocks.BYTE_CODES
        )
    )
    assert len(histograms) == sum(map(len, trees_by_path.values()))
    for (_, (first_split, second_split)), histogram in histograms.items():
        mask = (bins[1] <= first_split[1]) & (bins[0] > second_split[1])
        for actual, weights in zip(histogram, [None, residuals[mask]]):
            expected = [
                np.bincount(column[mask], weights, size)
                for column, size in zip(bins, sizes)
            ]
            assert (actual == np.concatenate(expected)).all()


def test_best_split_uses_non_empty_bin_of_candidate_feature():
    histogram = np.array(
        [[0, 2, 0, 0, 6, 3, 0, 1, 4], [0, 8, 0, 0, 0, 6, 0, 1, 1]], float
    )
    total = np.array([8.0, 8.0])
    all_bins = np.ones(9, bool)

    def get_split_stats(candidate_mask, min_leaf_rows):
        bin_index, gain, left = find_best_split(
            histogram, total, candidate_mask, min_leaf_rows
        )
        return bin_index, gain, *left

    assert get_split_stats(all_bins, 1) == (1, 3.0, 2, 8)
    assert (
        get_split_stats(all_bins, 3)
        == get_split_stats(np.arange(9) >= 5, 1)
        == pytest.approx((5, 0.6, 3, 6))
    )
    assert find_best_split(histogram, total, all_bins, 5) is None
    assert find_best_split(histogram[[0, 0]], total, all_bins, 1) is None


def test_single_scan_sampling_matches_per_fold_sampling(spark, training):
    examples = training.examples()
    settings = BoostingSettings(max_bins=50)
    splits = [
        Split(20_800, examples.fold != fold, examples.fold == fold) for fold in range(3)
    ]
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    samples = [
        sample.to_pylist() for sample in sample_for_binning(examples, splits, settings)
    ]
    assert max(tracker.getJobIdsForGroup()) - last_job_id < len(splits)
    for sample, split in zip(samples, splits, strict=True):
        expected_df = examples.filter(split.is_train).sample(
            10_000 / split.n_train, settings.seed
        )
        assert sample == expected_df.toArrow()["features"].to_pylist()


def test_trees_are_converted_to_mllib_lazily(training, monkeypatch):
    calls, as_ensemble = [], boosting.as_ensemble
    monkeypatch.setattr(
        boosting, "as_ensemble", lambda *args: calls.append(1) or as_ensemble(*args)
    )
    result = fit_holdout(training, BoostingSettings(round_limit=1, max_leaves=2))
    assert (result.best_round, calls) == (1, [])
    assert compute_model_rmse(
        result.model, training.rows.filter("fold = 4")
    ) == pytest.approx(result.valid_rmse)
    assert (result.model.n_trees, calls) == (1, [1])


def test_bin_lookup_is_not_repeated_per_fit():
    search_sizes = []
    values = np.append(np.arange(-2, 12, 0.5), [np.inf, np.nan])

    class SpyArray(np.ndarray):
        def searchsorted(self, targets):
            search_sizes.append(len(targets))
            return np.asarray(self).searchsorted(np.asarray(targets))

    cuts = [np.array(edges, float) for edges in ([1, 4, 9], [0.5, 4, 4.5, 10], [])]
    rows = [
        {"label": 0.0, "features": [value], "sides": [True, False] * len(cuts)}
        for value in values
    ]
    packed = list(
        blocks.pack(
            [pa.RecordBatch.from_pylist(rows)],
            [[edges.view(SpyArray)] for edges in cuts],
        )
    )
    assert [list(block["codes"][0].as_py()) for block in packed] == [
        list(edges.searchsorted(values)) for edges in cuts
    ]
    assert search_sizes.count(len(values)) <= 1


def test_candidates_with_same_bins_share_blocks_and_match_standalone_fits(
    training, monkeypatch
):
    init_calls = []
    original_init = _BinnedRows.__init__
    base = BoostingSettings(round_limit=2, max_leaves=2)
    monkeypatch.setattr(
        _BinnedRows,
        "__init__",
        lambda *args: init_calls.append(1) or original_init(*args),
    )
    candidates = [
        base,
        replace(base, max_bins=4, round_limit=1),
        replace(base, learning_rate=0.3),
    ]
    rmses = [
        validation.pooled_rmse
        for validation in cross_validate_candidates(training, candidates)
    ]
    assert (len(init_calls), len(set(rmses))) == (2, 3)
    assert rmses[2] == fit_folds(training, candidates[2]).pooled_rmse


@pytest.mark.parametrize("most_bins", [200, 700])
def test_correlated_features_are_bundled_losslessly(most_bins):
    rng = np.random.default_rng(5)
    sizes = [200, most_bins, 150, 130, 3]
    n_rows = 40_000
    day, independent, low_cardinality = (
        rng.integers(size, size=n_rows) for size in (300, most_bins, 3)
    )
    bins = [day % 200, independent, day // 2, day % 130, low_cardinality]
    offsets = np.cumsum([0, *sizes])
    codes = blocks.FeaturePacking(offsets, blocks.BYTE_CODES).codes(bins)
    residuals = rng.integers(9, size=n_rows) / 4
    (record,) = blocks.bundled(
        [((0, 0, 0, 0), ((codes, residuals, []), None), [])], [offsets]
    )
    _, (block, bundle_mapping), _ = record
    _, ((restored, _, _), _), _ = blocks.unbundled(record, [offsets])
    assert (codes.shape[1], block[0].shape[1]) == (5, 3)
    assert restored.dtype == codes.dtype and (restored == codes).all()
    path = ((2, 70, True), (1, 20, False))
    mask = (bins[2] <= 70) & (bins[1] > 20)
    ((_, histogram),) = blocks.histograms(
        0, [block], {path: [0]}, offsets, 1.0, 1, blocks.BYTE_CODES, bundle_mapping
    )
    for actual, weights in zip(histogram, [None, residuals[mask]]):
        expected = [
            np.bincount(column[mask], weights, size)
            for column, size in zip(bins, sizes)
        ]
        assert (actual == np.concatenate(expected)).all()


def test_full_fit_overlaps_holdout_fit_and_matches_sequential_result(
    training, monkeypatch
):
    settings = BoostingSettings(
        patience=4, learning_rate=0.25, step_rate=1, feature_share=0.75
    )
    n_trees = fit_holdout(training, settings).best_round
    expected = boosting.fit_full_dataset(
        training, replace(settings, round_limit=n_trees)
    )
    sizes, subtract = [], _BinnedRows.subtract

    def spy_subtract(binned_rows, *args):
        sizes.append(binned_rows.sizes[0])
        return subtract(binned_rows, *args)

    monkeypatch.setattr(_BinnedRows, "subtract", spy_subtract)
    model = fit_on_full_dataset(training, settings)
    assert sizes != sorted(sizes)
    assert (model.n_trees, model.settings) == (n_trees, settings)
    assert list(map(list, model.nodes())) == list(map(list, expected.nodes()))


def test_vectorized_scoring_of_large_ensemble_matches_mllib(
    training, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 777)
    monkeypatch.setattr(predicting, "BLOCK_ROWS", 2_000)
    model = boosting.fit_full_dataset(
        training,
        BoostingSettings(round_limit=70, learning_rate=0.007, min_leaf_rows=900),
    )
    # Cover edge cases: values exactly on split thresholds, and NaNs.
    edge_cases = {
        "level": "level + row_id % 2 / 2",
        "fine": "IF(row_id % 7 = 0, double('NaN'), fine)",
    }
    input_df = training.rows.selectExpr(
        "row_id", *(f"{edge_cases.get(name, name)} AS {name}" for name in FEATURES)
    )
    scored_df = model.score(input_df)
    assert "ArrowEvalPython" in get_executed_plan(scored_df)
    assert model.score(input_df.filter("row_id < 0")).collect() == []
    monkeypatch.setattr(boosting, "MIN_COLUMNWISE_TREES", model.n_trees + 1)
    actual, expected = (
        dict(df.select("row_id", "prediction").collect())
        for df in (scored_df, model.score(input_df))
    )
    assert scored_df.dtypes == model.score(input_df).dtypes
    assert actual == pytest.approx(expected, rel=1e-12)
