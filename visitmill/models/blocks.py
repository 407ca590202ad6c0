"""Executor-side operations on blocks of binned training rows."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import accumulate, chain, groupby, starmap
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split conditions from the root to a node, each as (feature, last bin of the left child, whether to go left).
Path = tuple[tuple[int, int, bool], ...]
# Packed bin codes, per-row residuals, and any precomputed row sampling bitmasks for the upcoming trees.
Block = tuple[np.ndarray, np.ndarray, list[np.ndarray]]
# Fit, side (training or validation), source partition, and block index within it. The last two seed row sampling.
BlockKey = tuple[int, int, int, int]
# Lookups from each bundled code to its packed codes, and from each packed column to its (bundle, position).
Codebook = tuple[np.ndarray, dict[int, tuple[int, int]]]
# A key, a block with its codebook (if bundled), and the sum of squared residuals after each tree of the latest step.
BlockRecord = tuple[BlockKey, tuple[Block, Codebook | None], list[float]]
# A tree's split conditions by level and node, and its leaf values. A node id has a bit set for each left branch taken.
Levels = tuple[list[dict[int, tuple[int, float]]], np.ndarray]
# A bitmask of a histogram's non-empty bins, with their counts and residual sums.
SparseHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]

TRAINING_SIDE = 0
BLOCK_ROWS = 1 << 16
BYTE_CODES = 255
_CODES_IN_CACHE = 1 << 14
# Every node's sums are expanded from bundled to packed codes, so a bundle should have far fewer codes than rows.
_BUNDLE_COLUMNS = 4
_BUNDLE_CODES = 1 << 13
_ROWS_PER_CODE = 100
# Sums of multiples of this step are exact, so they do not depend on task completion order.
_QUANTISATION_STEP = 2.0**-24


class FeaturePacking:
    """A mixed-radix encoding that packs features with few bins into shared columns to reduce additions per row.

    A shared column has at most ``capacity`` codes. ``starts`` gives each column's offset in the flattened code range.
    """

    def __init__(self, offsets: np.ndarray, capacity: int) -> None:
        self.sizes = np.diff(offsets).tolist()
        self.places = {}
        n_codes = []
        for feature, size in sorted(
            enumerate(self.sizes), key=itemgetter(1), reverse=True
        ):
            column = next(
                (column for column, n in enumerate(n_codes) if n * size <= capacity),
                len(n_codes),
            )
            if column == len(n_codes):
                n_codes.append(1)
            self.places[feature] = column, n_codes[column]
            n_codes[column] *= size
        self.offsets = offsets
        self.starts = np.cumsum([0, *n_codes])
        self.kind = np.min_scalar_type(max(n_codes))

    def codes(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Encode per-feature bin indices as a column-major matrix of packed codes, one row per input row."""
        codes = np.zeros((len(self.starts) - 1, len(bins[0])), self.kind)
        for feature, (column, stride) in self.places.items():
            codes[column] += bins[feature].astype(self.kind) * stride
        return codes.T

    def bins(self, codes: np.ndarray, feature: int) -> np.ndarray:
        """Decode one feature's bin index from each row of packed codes."""
        (column, stride), size = self.places[feature], self.sizes[feature]
        digits = codes[:, column] // stride
        return digits - digits // size * size

    def links(self) -> np.ndarray:
        """Return a 2 x N array that pairs each packed code (row 0) with every bin it encodes (row 1)."""
        pairs = []
        for feature, (column, stride) in self.places.items():
            codes = np.arange(self.starts[column + 1] - self.starts[column])
            pairs.append(
                [
                    self.starts[column] + codes,
                    self.offsets[feature] + codes // stride % self.sizes[feature],
                ]
            )
        return np.hstack(pairs)


def bundle_features(
    codes: np.ndarray, packing: FeaturePacking
) -> tuple[np.ndarray, Codebook]:
    """Dictionary-encode groups of packed columns that have few distinct combinations, such as date parts.

    This is lossless and reduces additions per row. Codes are numbered consecutively across bundles and stored in
    row-major order.
    """
    sizes = np.diff(packing.starts)
    max_codes = min(len(codes) // _ROWS_PER_CODE, _BUNDLE_CODES)
    # The sample only selects the next candidate column. The cardinality limit is checked on all rows.
    sample = slice(None, None, max(1, len(codes) // (2 * max_codes + 1)))
    remaining = {
        column: _count_distinct(values) for column, values in enumerate(codes[sample].T)
    }
    bundles, tables, positions = [], [], {}
    while remaining:
        bundle_codes, table = np.zeros(len(codes), int), np.full(
            (1, _BUNDLE_COLUMNS), packing.starts[-1]
        )
        for position in range(min(_BUNDLE_COLUMNS, len(remaining))):
            joint_cardinality = {
                column: _count_distinct(
                    bundle_codes[sample] * sizes[column] + codes[sample, column]
                )
                for column in remaining
            }
            column = min(
                remaining,
                key=lambda column: (
                    joint_cardinality[column] > max_codes,
                    joint_cardinality[column] / remaining[column],
                ),
            )
            combined = pa.array(
                bundle_codes * sizes[column] + codes[:, column]
            ).dictionary_encode()
            if position and len(combined.dictionary) > max_codes:
                break
            previous_codes, column_codes = np.divmod(
                combined.dictionary.to_numpy(), sizes[column]
            )
            bundle_codes, table = combined.indices.to_numpy(), table[previous_codes]
            table[:, position], positions[column] = packing.starts[
                column
            ] + column_codes, (len(bundles), position)
            del remaining[column]
        code_offset = sum(map(len, tables))
        bundles.append(
            (bundle_codes + code_offset).astype(
                np.min_scalar_type(code_offset + len(table))
            )
        )
        tables.append(table.astype(np.min_scalar_type(packing.starts[-1])))
    return np.column_stack(bundles), (np.concatenate(tables), positions)


def _count_distinct(values: np.ndarray) -> int:
    return 1 + np.count_nonzero(np.diff(np.sort(values)))


def _build_bin_lookups(
    features: Iterable[int], packing: FeaturePacking, codebook: Codebook
) -> dict[int, dict[int, np.ndarray]]:
    """Build lookup tables from bundled code to bin index, keyed by bundle and feature."""
    (code_table, positions), lookups = codebook, defaultdict(dict)
    # Rebase each column's codes to start at 0. The entries for other columns' codes are never read.
    local_codes = (
        (np.arange(packing.starts[-1] + 1) - packing.starts[:-1, None])
        .astype(packing.kind)
        .T
    )
    for feature in features:
        bundle_idx, position = positions[packing.places[feature][0]]
        lookups[bundle_idx][feature] = packing.bins(local_codes, feature).take(
            code_table[:, position]
        )
    return lookups


def _decode_bins(
    codes: np.ndarray, lookups: Mapping[int, Mapping[int, np.ndarray]]
) -> dict[int, np.ndarray]:
    """Decode bundled codes into per-feature bin indices using the tables from ``_build_bin_lookups``."""
    bins = {
        feature: np.empty(len(codes), table.dtype)
        for tables in lookups.values()
        for feature, table in tables.items()
    }
    for start in range(0, len(codes), _CODES_IN_CACHE):
        for bundle_idx, tables in lookups.items():
            column = codes[start : start + _CODES_IN_CACHE, bundle_idx].astype(np.intp)
            for feature, table in tables.items():
                table.take(
                    column,
                    out=bins[feature][start : start + _CODES_IN_CACHE],
                    mode="wrap",
                )
    return bins


def compute_bin_offsets(cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return each feature's start index in the flattened array of bins, followed by the total bin count."""
    return np.cumsum([0, *(len(thresholds) + 1 for thresholds in cuts)])


def pack(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[Sequence[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize labelled feature arrays into blocks whose boundaries are independent of the batch size.

    Each fit has its own ``cuts``, and a training and a validation flag in the ``sides`` column. Blocks with the same
    fit and side are emitted consecutively.
    """
    packings = [
        FeaturePacking(compute_bin_offsets(fit_cuts), BYTE_CODES) for fit_cuts in cuts
    ]
    chunks = defaultdict(list)
    # Binary-search each value once in the union of all fits' thresholds, then map its rank to a bin for each fit.
    merged_cuts = [
        np.unique(np.concatenate(feature_cuts)) for feature_cuts in zip(*cuts)
    ]
    bins_by_rank = [
        [
            np.append(thresholds.searchsorted(merged), len(thresholds)).astype(
                packing.kind
            )
            for thresholds, merged in zip(fit_cuts, merged_cuts)
        ]
        for fit_cuts, packing in zip(cuts, packings)
    ]
    for batch in filter(len, batches):
        columns = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        ranks = [
            merged.searchsorted(column) for merged, column in zip(merged_cuts, columns)
        ]
        side_flags = (
            batch["sides"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(cuts), -1)
        )
        for fit, packing in enumerate(packings):
            codes = packing.codes(
                [
                    bins.take(feature_ranks)
                    for bins, feature_ranks in zip(bins_by_rank[fit], ranks)
                ]
            )
            for side, rows in enumerate(map(np.flatnonzero, side_flags[:, fit].T)):
                chunks[fit, side].append(
                    (codes.T.take(rows, axis=1), batch["label"].to_numpy().take(rows))
                )
    for fit, side in sorted(chunks):
        columns, labels = map(np.hstack, zip(*chunks.pop((fit, side))))
        for start in range(0, len(labels), BLOCK_ROWS):
            payload = [
                [values[..., start : start + BLOCK_ROWS].copy().tobytes()]
                for values in (columns, labels)
            ]
            yield pa.record_batch(
                [[fit], [side], *payload], ["fit", "side", "codes", "labels"]
            )


def unpack(
    partition: int,
    packed: Iterable[Sequence],
    kinds: Sequence[np.dtype],
    row_share: float,
    seed: int,
) -> Iterator[BlockRecord]:
    """Deserialize the output of ``pack`` into block records and sample the rows for the first tree."""
    for (fit, side), group in groupby(packed, itemgetter(0, 1)):
        for block_idx, (_, _, code_bytes, label_bytes) in enumerate(group):
            labels = np.frombuffer(label_bytes)
            codes = np.frombuffer(code_bytes, kinds[fit]).reshape(
                len(labels), -1, order="F"
            )
            sample_masks = [
                _sample_row_mask(len(codes), row_share, seed, 0, partition, block_idx)
            ]
            yield (fit, side, partition, block_idx), (
                (codes, labels, sample_masks),
                None,
            ), []


def _group_by_side(
    parts: Iterable[BlockRecord],
) -> Iterator[tuple[tuple[int, int], Iterator[BlockRecord]]]:
    return groupby(parts, lambda part: part[0][:2])


def bundled(
    parts: Iterable[BlockRecord], offsets: Sequence[np.ndarray]
) -> Iterator[BlockRecord]:
    """Apply ``bundle_features`` to a partition's blocks, with one codebook per fit and side."""
    for (fit, _), group in _group_by_side(parts):
        keys, payloads, errors = zip(*group)
        packed, residuals, sample_masks = zip(*(block for block, _ in payloads))
        codes, codebook = bundle_features(
            np.hstack([block_codes.T for block_codes in packed]).T,
            FeaturePacking(offsets[fit], BYTE_CODES),
        )
        blocks = zip(
            np.split(codes, list(accumulate(map(len, packed)))), residuals, sample_masks
        )
        yield from zip(keys, ((block, codebook) for block in blocks), errors)


def unbundled(part: BlockRecord, offsets: Sequence[np.ndarray]) -> BlockRecord:
    """Restore a block record's packed codes so that it can be combined with blocks from another partition."""
    key, ((codes, *rest), codebook), errors = part
    if codebook:
        packing, (code_table, positions) = (
            FeaturePacking(offsets[key[0]], BYTE_CODES),
            codebook,
        )
        columns = [
            code_table[:, position].take(codes[:, bundle_idx])
            for _, (bundle_idx, position) in sorted(positions.items())
        ]
        codes = np.array(
            [
                (column - start).astype(packing.kind)
                for column, start in zip(columns, packing.starts)
            ]
        ).T
    return key, ((codes, *rest), None), errors


def _sample_row_mask(n_rows: int, row_share: float, *seeds: int) -> np.ndarray:
    return np.packbits(
        np.random.default_rng(seeds).random(n_rows, np.float32) < row_share
    )


def _pack_bitset(flags: np.ndarray) -> np.ndarray:
    bits = np.packbits(flags)
    return np.concatenate([bits, np.zeros(-len(bits) % 4, np.uint8)]).view(np.uint32)


def _set_bit_indices(bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. Most nodes have few rows, so sparse bitsets unpack only non-zero words."""
    (word_indices,) = (bitset != 0).nonzero()
    if 2 * len(word_indices) > len(bitset):
        return np.unpackbits(bitset.view(np.uint8)).view(bool).nonzero()[0]
    (bit_indices,) = (
        np.unpackbits(bitset.take(word_indices).view(np.uint8)).view(bool).nonzero()
    )
    return word_indices.take(bit_indices >> 5) << 5 | bit_indices & 31


def _sum_weights_by_code(
    codes: np.ndarray, rows: np.ndarray, get_weights: Callable, n_codes: int
) -> np.ndarray:
    """Sum the weights of ``rows`` by code. Each row contributes to every code it contains."""
    sums = np.zeros(n_codes, complex)
    width = codes.shape[1]
    chunk_size = 1 + _CODES_IN_CACHE // width
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        np.add.at(
            sums,
            codes.take(chunk, axis=0).ravel().astype(np.intp),
            get_weights(chunk).repeat(width),
        )
    return sums


def histograms(
    partition: int,
    blocks: Iterable[Block],
    wanted: Mapping[Path, Sequence[int]],
    offsets: np.ndarray,
    row_share: float,
    seed: int,
    capacity: int = 0,
    codebook: Codebook | None = None,
) -> Iterator[tuple[tuple[int, Path], np.ndarray]]:
    """Yield the row count and residual sum per feature bin for each tree and node in ``wanted``.

    Each tree independently samples a ``row_share`` fraction of the rows. When it is cheaper, a node shared by several
    trees is aggregated once and each tree subtracts its out-of-bag rows. ``capacity`` must match the blocks'
    ``FeaturePacking``; 0 means one column per feature. If no ``codebook`` is given, the codes are bundled first.
    """
    packing, (codes, residuals, sample_masks) = FeaturePacking(offsets, capacity), zip(
        *blocks
    )
    sizes, residuals = list(map(len, codes)), np.concatenate(
        [
            np.round(values / _QUANTISATION_STEP) * _QUANTISATION_STEP
            for values in residuals
        ]
    )
    codes, codebook = (
        (np.concatenate(codes), codebook)
        if codebook
        else bundle_features(np.concatenate(codes), packing)
    )
    bins = _decode_bins(
        codes,
        _build_bin_lookups(
            {feature for feature, _, _ in chain(*wanted)}, packing, codebook
        ),
    )
    (code_indices, bin_indices), code_table = packing.links(), codebook[0]
    all_rows_mask = _pack_bitset(np.ones(len(residuals), bool))

    @cache
    def get_sample_mask(tree: int) -> np.ndarray:
        flags = []
        for block_idx, (n_rows, block_masks) in enumerate(zip(sizes, sample_masks)):
            bits = (
                block_masks[tree]
                if block_masks
                else _sample_row_mask(
                    n_rows, row_share, seed, tree, partition, block_idx
                )
            )
            flags.append(np.unpackbits(bits, count=n_rows))
        return _pack_bitset(np.concatenate(flags))

    @cache
    def get_split_mask(feature: int, last_bin: int, is_left: bool) -> np.ndarray:
        return _pack_bitset(
            bins[feature] <= last_bin if is_left else bins[feature] > last_bin
        )

    def is_subtraction_cheaper(trees: Sequence[int]) -> bool:
        return 1 + len(trees) * (1 - row_share) < len(trees) * row_share

    def get_weights(rows: np.ndarray) -> np.ndarray:
        # Store the count in the real part and the residual in the imaginary part so that one addition updates both.
        weights = np.ones(len(rows), complex)
        weights.imag = residuals.take(rows)
        return weights

    def aggregate_rows(row_mask: np.ndarray) -> np.ndarray:
        bundle_sums = _sum_weights_by_code(
            codes, _set_bit_indices(row_mask), get_weights, len(code_table)
        )
        return _sum_weights_by_code(
            code_table,
            (bundle_sums.real > 0).nonzero()[0],
            bundle_sums.take,
            packing.starts[-1] + 1,
        )

    for path, trees in wanted.items():
        node_mask = reduce(and_, starmap(get_split_mask, path), all_rows_mask)
        node_sums = aggregate_rows(node_mask) if is_subtraction_cheaper(trees) else None
        for tree in trees:
            tree_sums = (
                aggregate_rows(node_mask & get_sample_mask(tree))
                if node_sums is None
                else node_sums - aggregate_rows(node_mask & ~get_sample_mask(tree))
            )
            bin_sums = np.zeros(offsets[-1], complex)
            np.add.at(bin_sums, bin_indices, tree_sums.take(code_indices))
            yield (tree, path), np.array([bin_sums.real, bin_sums.imag])


def filled_histograms(
    partition: int,
    parts: Iterable[BlockRecord],
    wanted: Mapping[int, Mapping[Path, Sequence[int]]],
    offsets: Sequence[np.ndarray],
    row_share: float,
    seed: int,
) -> Iterator[tuple[tuple[int, int], dict[Path, SparseHistogram]]]:
    """Yield the requested nodes' ``histograms`` per fit and tree. Most nodes are small, so empty bins are omitted."""
    for (fit, side), group in _group_by_side(parts):
        if side == TRAINING_SIDE and fit in wanted:
            sparse_histograms, (blocks, codebooks) = defaultdict(dict), zip(
                *map(itemgetter(1), group)
            )
            dense_histograms = histograms(
                partition,
                blocks,
                wanted[fit],
                offsets[fit],
                row_share,
                seed,
                BYTE_CODES,
                codebooks[0],
            )
            for (tree, path), (counts, sums) in dense_histograms:
                (bin_indices,) = (is_nonempty := counts > 0).nonzero()
                sparse_histograms[fit, tree][path] = (
                    np.packbits(is_nonempty),
                    counts.take(bin_indices).astype(np.uint32),
                    sums.take(bin_indices),
                )
            yield from sparse_histograms.items()


def add_up(
    trees: Iterable[tuple[tuple[int, int], Mapping[Path, SparseHistogram]]],
    offsets: Sequence[np.ndarray],
) -> Iterable:
    """Merge the partitions' ``filled_histograms`` into one dense histogram per fit, tree and node."""
    totals = {}
    for (fit, tree), nodes in trees:
        for path, (bin_mask, counts, sums) in nodes.items():
            if (fit, tree, path) not in totals:
                totals[fit, tree, path] = np.zeros((2, offsets[fit][-1]))
            (bin_indices,), (total_counts, total_sums) = (
                np.unpackbits(bin_mask).view(bool).nonzero(),
                totals[fit, tree, path],
            )
            np.add.at(total_counts, bin_indices, counts.astype(float))
            np.add.at(total_sums, bin_indices, sums.astype(float))
    return totals.items()


def branchless_where(
    condition: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``np.where`` for unsigned integers without branching on each row."""
    return right ^ (condition.view(np.uint8) * (left ^ right))


def _build_tree_levels(leaves: Mapping[Path, float]) -> Levels:
    levels = [{} for _ in range(max(map(len, leaves)))]
    leaf_values = np.zeros(1 << len(levels))
    for path, value in leaves.items():
        node = 0
        for depth, (feature, last_bin, is_left) in enumerate(path):
            levels[depth][node] = feature, last_bin
            node |= is_left << depth
        leaf_values[node] = value
    return levels, leaf_values


def predict_per_tree(
    trees: Iterable[Levels], columns: Mapping[int, np.ndarray], n_rows: int
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions, traversing it level by level with a row bitmask per node."""
    get_split_mask = cache(
        lambda feature, threshold: np.packbits(columns[feature] <= threshold)
    )
    all_rows_mask = np.packbits(np.ones(n_rows, bool))
    for levels, leaf_values in trees:
        node_masks = {0: all_rows_mask}
        leaf_ids = np.zeros(n_rows, np.min_scalar_type(len(leaf_values) - 1))
        for depth, conditions in enumerate(levels):
            level_left_mask = np.zeros_like(all_rows_mask)
            for node, condition in conditions.items():
                left_mask = node_masks[node | 1 << depth] = node_masks[
                    node
                ] & get_split_mask(*condition)
                node_masks[node] = node_masks[node] ^ left_mask
                level_left_mask |= left_mask
            leaf_ids |= np.unpackbits(
                level_left_mask, count=n_rows
            ) * leaf_ids.dtype.type(1 << depth)
        yield leaf_values.take(leaf_ids, mode="wrap")


def subtract(
    parts: Iterable[BlockRecord],
    trees: Mapping[int, Sequence[Mapping[Path, float]]],
    offsets: Sequence[np.ndarray],
    n_coming: int,
    row_share: float,
    seed: int,
) -> Iterator[BlockRecord]:
    """Subtract the predictions of each fit's ``trees``, given as leaf values, from its residuals. Drop all other fits.

    Row sampling masks for the next ``n_coming`` trees are precomputed here and reused at every level.
    """
    for (fit, side), group in _group_by_side(
        part for part in parts if part[0][0] in trees
    ):
        packing, next_trees = FeaturePacking(offsets[fit], BYTE_CODES), range(
            n_coming if side == TRAINING_SIDE else 0
        )
        split_features = {
            feature for leaves in trees[fit] for feature, _, _ in chain(*leaves)
        }
        levels = list(map(_build_tree_levels, trees[fit]))
        lookups = None
        for key, ((codes, previous_residuals, _), codebook), _ in group:
            lookups = lookups or _build_bin_lookups(split_features, packing, codebook)
            residuals = previous_residuals.copy()
            errors = []
            for predictions in predict_per_tree(
                levels, _decode_bins(codes, lookups), len(codes)
            ):
                residuals -= predictions
                errors.append(np.square(residuals, out=predictions).sum().item())
            sample_masks = [
                _sample_row_mask(len(codes), row_share, seed, tree, *key[2:])
                for tree in next_trees
            ]
            yield key, ((codes, residuals, sample_masks), codebook), errors
