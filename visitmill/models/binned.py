"""Histogram-based gradient boosting for large tables. Rows are binned once and cached with their residuals.

MLlib's random forest re-bins the rows at every boosting step and adds every row to every tree's histograms at every
level. Here each level still takes one pass, with Spark aggregating histograms by node, but only the smaller child of a
split is scanned; its sibling is derived by histogram subtraction. The driver receives only histograms, whose size is
independent of the row count. Fits on the same table, such as cross-validation folds, share every pass.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from copy import copy
from dataclasses import replace
from functools import partial
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, rand, when

from visitmill.models import blocks
from visitmill.models.blocks import Path
from visitmill.models.settings import BoostingSettings
from visitmill.models.tree_files import NODE
from visitmill.runtime import map_concurrently, get_shared_folder

_PARTITIONS_PER_REDUCER = 6
# Up to this many tasks, merging histograms on the driver is faster than launching a reduce stage.
MAX_UNREDUCED_TASKS = 16
# Repartition blocks to one task per core only if each task gets at most this many training rows.
MAX_GATHERED_ROWS = 2_000_000


class Split(NamedTuple):
    """A train/validation split: the training row count and the filter condition for each set."""

    n_train: int
    is_train: Column
    is_valid: Column


class BoostingResult(NamedTuple):
    """Fitted trees as ``NODE`` arrays, with the training and validation error after each tree."""

    trees: list[np.ndarray]
    curves: tuple[list[float], list[float]]


class _Bins:
    """Bin thresholds per feature. ``offsets`` gives each feature's start index in the flattened array of bins."""

    def __init__(self, sample: pa.ChunkedArray, max_bins: int) -> None:
        columns = (
            sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1).T
        )
        self.cuts = [_compute_bin_thresholds(column, max_bins) for column in columns]
        self.offsets = blocks.compute_bin_offsets(self.cuts)
        self.feature_of = np.repeat(np.arange(len(columns)), np.diff(self.offsets))


def sample_for_binning(
    examples: DataFrame, splits: Sequence[Split], settings: BoostingSettings
) -> Iterator:
    """Sample the training features of every split in a single scan, using MLlib's sample size for binning.

    The sample is only used to compute bin thresholds. Binning and training use all rows.
    """
    sample_size = max(settings.max_bins**2, 10_000)
    flags = {
        f"drawn_{fit}": when(split.is_train, rand(settings.seed))
        < sample_size / split.n_train
        for fit, split in enumerate(splits)
    }
    sample = (
        examples.withColumns(flags)
        .filter(" OR ".join(flags))
        .select("features", *flags)
        .toArrow()
    )
    return (sample["features"].filter(sample[flag]) for flag in flags)


def _compute_bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    # Cap each count at one bin's share of the rows so that frequent values leave bins for the others.
    ranks = np.minimum(counts, len(column) / max_bins).cumsum()
    return np.unique(
        midpoints.take(
            ranks.searchsorted(np.arange(1, max_bins) * ranks[-1] / max_bins),
            mode="clip",
        )
    )


class _BinnedRows:
    """Each split's labelled rows, binned and cached as blocks using at most one byte per feature."""

    def __init__(
        self, examples: DataFrame, splits: Sequence[Split], settings: BoostingSettings
    ) -> None:
        self.bins = [
            _Bins(sample, settings.max_bins)
            for sample in sample_for_binning(examples, splits, settings)
        ]
        self.offsets = [bins.offsets for bins in self.bins]
        self.settings = settings
        side_flags = array(
            *(
                condition.eqNullSafe(True)
                for split in splits
                for condition in (split.is_train, split.is_valid)
            )
        )
        packed_df = examples.select(
            "label", "features", side_flags.alias("sides")
        ).mapInArrow(
            partial(blocks.pack, cuts=[bins.cuts for bins in self.bins]),
            "fit bigint, side bigint, codes binary, labels binary",
        )
        dtypes = [
            blocks.FeaturePacking(offsets, blocks.BYTE_CODES).kind
            for offsets in self.offsets
        ]
        unpack = partial(
            blocks.unpack,
            kinds=dtypes,
            row_share=settings.row_share,
            seed=settings.seed_after(0),
        )
        rdd = packed_df.rdd.mapPartitionsWithIndex(unpack)
        self.sizes = {fit: split.n_train for fit, split in enumerate(splits)}
        self.n_packed = rdd.getNumPartitions()
        rdd = self._gathered(rdd) or self._bundled(rdd)
        self.blocks = rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.borrowed = None

    def lent_to(self, settings: BoostingSettings) -> "_BinnedRows":
        """Return a shallow copy for settings with the same ``binning``. It never unpersists the shared blocks."""
        clone = copy(self)
        clone.settings, clone.borrowed = settings, self.blocks
        return clone

    def _bundled(self, rdd: RDD) -> RDD:
        return rdd.mapPartitions(partial(blocks.bundled, offsets=self.offsets))

    def _gathered(self, rdd: RDD) -> RDD | None:
        """Repartition the active fits' blocks evenly across cores in fit order, or return None if they are too large.

        Co-locating a fit's blocks matters because a task emits a histogram per node for every fit it has any rows of.
        """
        sizes = self.sizes
        n_packed = self.n_packed
        n_rows = sum(self.sizes.values())
        n_tasks = min(rdd.context.defaultParallelism, len(sizes) * n_packed)
        if n_rows > n_tasks * MAX_GATHERED_ROWS:
            return None
        row_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))

        def get_partition(key: blocks.BlockKey) -> int:
            fit, _, partition, _ = key
            return int(
                (row_offsets[fit] + sizes[fit] * (partition + 0.5) / n_packed)
                * n_tasks
                / n_rows
            )

        active_rdd = rdd.filter(lambda record: record[0][0] in sizes).map(
            partial(blocks.unbundled, offsets=self.offsets)
        )
        partitioned_rdd = active_rdd.keyBy(itemgetter(0)).partitionBy(
            n_tasks, get_partition
        )
        return self._bundled(
            partitioned_rdd.values().mapPartitions(partial(sorted, key=itemgetter(0)))
        )

    def _in_step(self, func: Callable, n_trees: int, **kwargs: object) -> Callable:
        seed = self.settings.seed_after(n_trees)
        return partial(
            func,
            offsets=self.offsets,
            row_share=self.settings.row_share,
            seed=seed,
            **kwargs,
        )

    def histograms(
        self, pending_nodes: Mapping[int, Mapping[Path, Sequence[int]]], n_trees: int
    ) -> Iterable:
        """Aggregate ``blocks.histograms`` across all partitions, keyed and sorted by fit, tree and node."""
        n_partitions = self.blocks.getNumPartitions()
        sparse_histograms = self.blocks.mapPartitionsWithIndex(
            self._in_step(blocks.filled_histograms, n_trees, wanted=pending_nodes)
        )
        if (
            n_partitions <= MAX_UNREDUCED_TASKS
            and sum(self.sizes.values()) <= n_partitions * MAX_GATHERED_ROWS
        ):
            by_tree = groupby(
                sorted(sparse_histograms.collect(), key=itemgetter(0)), itemgetter(0)
            )
            return (
                node
                for _, group in by_tree
                for node in sorted(blocks.add_up(group, self.offsets))
            )
        return sorted(
            sparse_histograms.partitionBy(
                min(
                    n_partitions,
                    ceil(n_partitions * len(pending_nodes) / _PARTITIONS_PER_REDUCER),
                )
            )
            .mapPartitions(partial(blocks.add_up, offsets=self.offsets))
            .collect()
        )

    def subtract(
        self,
        trees: Mapping[int, Sequence[Mapping[Path, float]]],
        n_trees: int,
        should_checkpoint: bool,
    ) -> dict:
        """Update and optionally checkpoint the residuals. Return the RMSE after each tree, keyed by fit and side."""
        rdd = previous_rdd = self.blocks
        if len(trees) < len(self.sizes):
            self.sizes = {fit: self.sizes[fit] for fit in trees}
            rdd = self._gathered(previous_rdd) or previous_rdd
        update_residuals = self._in_step(
            blocks.subtract,
            n_trees,
            trees=trees,
            n_coming=self.settings.trees_after(n_trees),
        )
        self.blocks = rdd.mapPartitions(update_residuals).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if should_checkpoint:
            self.blocks.checkpoint()
        totals = defaultdict(float)
        # Sum in key order so that floating-point rounding does not depend on how blocks are partitioned.
        for key, *stats in sorted(
            self.blocks.map(
                lambda record: (record[0], len(record[1][0][0]), *record[2])
            ).collect()
        ):
            totals[key[:2]] += np.array(stats)
        self._release(previous_rdd)
        return {
            key: np.sqrt(stats[1:] / stats[0]).tolist() for key, stats in totals.items()
        }

    def _release(self, rdd: RDD) -> None:
        if rdd is not self.borrowed:
            rdd.unpersist()

    def close(self) -> None:
        self._release(self.blocks)


def find_best_split(
    histogram: np.ndarray,
    node_stats: np.ndarray,
    is_candidate: np.ndarray,
    min_leaf_rows: int,
) -> tuple[int, float, np.ndarray] | None:
    """Return the best split's bin, its gain and the left child's count and sum, or None if no split has any gain.

    Ties go to the first candidate bin. Empty bins are skipped because they give the same split as the preceding bin.
    """
    n_rows, label_sum = node_stats
    if n_rows < 2 * min_leaf_rows:
        return None
    (bin_indices,) = (is_candidate & (histogram[0] > 0)).nonzero()
    counts, sums = (values.take(bin_indices).cumsum() for values in histogram)
    # Each feature's bins cover all of the node's rows, so the cumulative sums include one total per completed feature.
    n_completed = np.floor(counts / n_rows)
    n_left = counts - n_completed * n_rows
    left_sum = sums - n_completed * label_sum
    (valid_indices,) = (
        (n_left >= min_leaf_rows) & (n_left <= n_rows - min_leaf_rows)
    ).nonzero()
    n_left = n_left.take(valid_indices)
    left_sum = left_sum.take(valid_indices)
    n_right = n_rows - n_left
    gains = (
        n_left
        * n_right
        * np.square((left_sum / n_left - (label_sum - left_sum) / n_right) / n_rows)
    )
    if not gains.any():
        return None
    best_idx = gains.argmax()
    return (
        bin_indices[valid_indices[best_idx]],
        gains[best_idx],
        np.array([n_left[best_idx], left_sum[best_idx]]),
    )


class _Tree:
    """A regression tree grown level-wise. ``wanted`` holds the nodes that need histograms for the next level."""

    def __init__(
        self, bins: _Bins, settings: BoostingSettings, rng: np.random.Generator
    ) -> None:
        self.bins = bins
        self.settings = settings
        self.rng = rng
        self.totals: dict[Path, np.ndarray] = {}
        self.splits: dict[Path, tuple[int, int, float]] = {}
        self.wanted: dict[Path, np.ndarray | None] = {(): None}

    def deepen(self, path: Path, histogram: np.ndarray) -> None:
        """Split a pending node and its sibling, deriving the sibling's histogram by subtraction."""
        parent_histogram = self.wanted.pop(path)
        self._split(path, histogram)
        if path:
            feature, last_bin, is_left = path[-1]
            self._split(
                (*path[:-1], (feature, last_bin, not is_left)),
                parent_histogram - histogram,
            )

    def _split(self, path: Path, histogram: np.ndarray) -> None:
        bins, settings = self.bins, self.settings
        node_stats = self.totals[path] = histogram[:, : bins.offsets[1]].sum(axis=1)
        feature_mask = self.rng.permutation(len(bins.cuts)) < ceil(
            settings.feature_share * len(bins.cuts)
        )
        if not (
            best_split := find_best_split(
                histogram,
                node_stats,
                feature_mask.take(bins.feature_of),
                settings.min_leaf_rows,
            )
        ):
            return
        bin_idx, gain, left_stats = best_split
        feature = int(bins.feature_of[bin_idx])
        condition = feature, int(bin_idx - bins.offsets[feature])
        self.splits[path] = (*condition, gain)
        children = {
            (*path, (*condition, True)): left_stats,
            (*path, (*condition, False)): node_stats - left_stats,
        }
        self.totals |= children
        if len(path) + 1 < settings.max_depth:
            self.wanted[min(children, key=lambda child: children[child][0])] = histogram

    def leaves(self, weight: float) -> dict[Path, float]:
        return {
            path: float(weight * total / n)
            for path, (n, total) in self.totals.items()
            if path not in self.splits
        }

    def nodes(self) -> np.ndarray:
        node_ids = {path: node_id for node_id, path in enumerate(self.totals)}
        nodes = [
            (*node_stats, -1.0, -1, -1, -1, 0.0) for node_stats in self.totals.values()
        ]
        for path, (feature, last_bin, gain) in self.splits.items():
            children = (
                node_ids[*path, (feature, last_bin, is_left)]
                for is_left in (True, False)
            )
            nodes[node_ids[path]] = (
                *self.totals[path],
                gain,
                *children,
                feature,
                self.bins.cuts[feature][last_bin],
            )
        return np.array(nodes, NODE)


def _grow_trees(
    rows: _BinnedRows, fits: Sequence[int], n_trees: int
) -> dict[int, list[_Tree]]:
    settings, trees = rows.settings, {}
    for fit in fits:
        rng = np.random.default_rng(settings.seed_after(n_trees) + 1)
        trees[fit] = [
            _Tree(rows.bins[fit], settings, rng)
            for _ in range(settings.trees_after(n_trees))
        ]
    for _ in range(settings.max_depth):
        pending_nodes = defaultdict(dict)
        for fit in fits:
            for tree_idx, tree in enumerate(trees[fit]):
                for path in tree.wanted:
                    pending_nodes[fit].setdefault(path, []).append(tree_idx)
        if not pending_nodes:
            break
        for (fit, tree_idx, path), histogram in rows.histograms(pending_nodes, n_trees):
            trees[fit][tree_idx].deepen(path, histogram)
    return trees


class _BoostingRun:
    """Training state for all fits on a binned dataset, advanced one boosting step at a time."""

    def __init__(
        self, rows: _BinnedRows, trees_per_checkpoint: int, has_ended: Callable
    ) -> None:
        self.rows = rows
        self.trees_per_checkpoint = trees_per_checkpoint
        self.has_ended = has_ended
        self.running = list(rows.sizes)
        self.grown = [BoostingResult([], ([], [])) for _ in rows.sizes]
        self.n_trees = self.n_stored = 0

    @property
    def is_done(self) -> bool:
        return not self.running or self.n_trees >= self.rows.settings.round_limit

    @property
    def n_after_step(self) -> int:
        return self.n_trees + self.rows.settings.trees_after(self.n_trees)

    def step(self) -> None:
        settings, results = self.rows.settings, self.grown
        trees = _grow_trees(self.rows, self.running, self.n_trees)
        weight = settings.learning_rate if self.n_trees else 1.0
        leaves = {
            fit: [tree.leaves(weight) for tree in trees[fit]] for fit in self.running
        }
        self.n_trees = self.n_after_step
        if (
            should_checkpoint := self.n_trees - self.n_stored
            >= self.trees_per_checkpoint
        ):
            self.n_stored = self.n_trees
        for (fit, side), errors in self.rows.subtract(
            leaves, self.n_trees, should_checkpoint
        ).items():
            results[fit].curves[side].extend(errors)
        for fit in self.running:
            results[fit].trees.extend(tree.nodes() for tree in trees[fit])
        self.running = [
            fit
            for fit in self.running
            if not self.has_ended(results[fit].curves[1], settings)
        ]

    def finish(self) -> list[BoostingResult]:
        with closing(self.rows):
            while not self.is_done:
                self.step()
        return self.grown


def boost(
    examples: DataFrame,
    splits: Sequence[Split],
    candidates: Sequence[BoostingSettings],
    trees_per_checkpoint: int,
    has_ended: Callable[[list[float], BoostingSettings], bool],
) -> list[list[BoostingResult]]:
    """Train boosted trees on labelled feature arrays for every combination of candidate settings and split.

    Each fit runs to the round limit, or stops early once ``has_ended`` is true for its validation curve. Candidates
    with the same ``binning`` reuse the same initial blocks.
    """
    spark, candidates_by_binning, results = examples.sparkSession, defaultdict(list), {}
    get_shared_folder(spark)
    for settings in candidates:
        candidates_by_binning[settings.binning].append(settings)
    for group in candidates_by_binning.values():
        with closing(_BinnedRows(examples, splits, group[0])) as rows:
            datasets = map(rows.lent_to, group) if len(group) > 1 else [rows]
            runs = [
                _BoostingRun(dataset, trees_per_checkpoint, has_ended)
                for dataset in datasets
            ]
            # Run two at a time to overlap one's Spark jobs with the other's split finding while limiting cached RDDs.
            results |= zip(
                group, map_concurrently(spark, _BoostingRun.finish, runs, at_once=2)
            )
    return [results[settings] for settings in candidates]


def boost_to_best_round(
    examples: DataFrame,
    splits: tuple[Split, Split],
    settings: BoostingSettings,
    trees_per_checkpoint: int,
    has_ended: Callable[[list[float], BoostingSettings], bool],
    get_best_round: Callable[[list[float]], int],
) -> BoostingResult:
    """Train on the second split, up to the best round on the validation curve of a trial fit on the first.

    The best round never decreases, so the final fit can advance to it before the trial finishes. This overlaps one
    fit's Spark jobs with the other's split finding.
    """
    spark = examples.sparkSession
    get_shared_folder(spark)
    with ExitStack() as stack:
        trial_rows, final_rows = (
            stack.enter_context(closing(_BinnedRows(examples, [split], settings)))
            for split in splits
        )
        trial = _BoostingRun(trial_rows, trees_per_checkpoint, has_ended)
        final = _BoostingRun(final_rows, trees_per_checkpoint, lambda *_: False)
        _, valid_curve = trial.grown[0].curves
        while not trial.is_done:
            should_step_final = final.n_after_step <= get_best_round(valid_curve)
            map_concurrently(
                spark,
                _BoostingRun.step,
                [trial, final] if should_step_final else [trial],
            )
        final_rows.settings = replace(settings, round_limit=get_best_round(valid_curve))
        return final.finish()[0]
