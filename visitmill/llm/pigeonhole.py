"""Hamming-distance similarity join over 64-bit fingerprints, using the generalised pigeonhole principle.

Partition the bits and give partition i a threshold t_i >= -1, such that the t_i + 1 sum to the maximum distance plus
one. Two fingerprints within that distance then differ in at most t_i bits of some partition i. This holds for any
partitioning and threshold allocation, so both are fitted to the data: a non-selective partition gets -1 and is never
probed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import ceil, comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from visitmill.llm.batches import list_offsets
from visitmill.llm.components import EDGE_SCHEMA, Edges, compact_edges
from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint

N_BITS = 64
MAX_SUPPORTED_DISTANCE = 6
BUCKET_SIZE_LIMIT = 1024

# Bit partitions are built from four-bit groups, which are small enough for an exact histogram of their values.
_N_BIT_GROUPS = 16
# Shuffling one entry costs about as much as verifying this many candidates.
_ENTRY_COST = 200
_FINGERPRINTS_PER_TASK = 2_000_000


class BitPartition(NamedTuple):
    """A subset of fingerprint bits and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    threshold: int


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = BUCKET_SIZE_LIMIT
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprint`` values are deduplicated, bucketed by bit partition and value, and verified within each bucket.
    Fingerprints in buckets with more than ``max_bucket_size`` entries are searched again among themselves, using fewer,
    wider partitions fitted to them. In the worst case this ends at a single partition, whose buckets contain only near
    neighbours.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    edges_by_round, most_parts = [], max_distance + 1
    while fingerprints is not None:
        deduplicated = checkpoint(fingerprints.select("fingerprint").distinct())
        fingerprints = None
        partitions = choose_bit_partitions(deduplicated, max_distance, most_parts)
        entries = _build_bucket_entries(deduplicated, partitions)
        most_parts = len(partitions) - 1
        if most_parts:
            hot_buckets = checkpoint(
                entries.groupBy("part", "value")
                .count()
                .filter(col("count") > max_bucket_size)
            )
            if hot_buckets.count():
                entries = skew_aware_left_join(
                    entries, hot_buckets, ["part", "value"], ["fingerprint"]
                )
                entries, fingerprints = entries.filter("count IS NULL"), entries.filter(
                    "count IS NOT NULL"
                )
        edges_by_round.append(_verify_candidates(entries, max_distance))
    return checkpoint(reduce(DataFrame.union, edges_by_round))


def choose_bit_partitions(
    fingerprints: DataFrame, max_distance: int, most_parts: int
) -> list[BitPartition]:
    """Choose the bit partitions and thresholds with the lowest cost, estimated from all distinct ``fingerprints``."""
    n_rows = fingerprints.count()
    if n_rows < 2:
        return [BitPartition(tuple(range(N_BITS)), max_distance)]
    fingerprints = fingerprints.coalesce(ceil(n_rows / _FINGERPRINTS_PER_TASK))
    bit_groups = np.reshape(
        _order_bits_by_correlation(fingerprints, n_rows), (_N_BIT_GROUPS, -1)
    )
    distributions = _compute_distance_distributions(fingerprints, bit_groups)

    def estimate_costs(group_ids: np.ndarray) -> list[float]:
        distance_cdf = np.cumsum(
            reduce(
                np.convolve, distributions[group_ids], np.eye(1, max_distance + 1)[0]
            )
        )
        n_entries = np.cumsum(
            [
                comb(bit_groups[group_ids].size, radius)
                for radius in range(max_distance + 1)
            ]
        )
        return [
            _ENTRY_COST * n_rows * float(n_entries[ceil(threshold / 2)])
            + distance_cdf[threshold] * n_rows * n_rows / 2
            for threshold in range(max_distance + 1)
        ]

    plans = []
    for n_partitions in range(1, most_parts + 1):
        partitioning = np.array_split(np.arange(_N_BIT_GROUPS), n_partitions)
        cost, thresholds = allocate_thresholds(
            [estimate_costs(group_ids) for group_ids in partitioning], max_distance
        )
        bits = (
            tuple(bit_groups[group_ids].ravel().tolist()) for group_ids in partitioning
        )
        plans.append((cost, list(map(BitPartition, bits, thresholds))))
    return min(plans)[1]


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the cost and thresholds of the cheapest allocation with no false negatives.

    ``costs[i][t]`` is the cost of threshold ``t`` for bit partition ``i``.
    """
    # Keyed by the budget used: the sum of threshold + 1 over the partitions processed so far.
    best = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_budget = [0.0, *partition_costs]
        best = {
            budget: min(
                (
                    cost + cost_by_budget[budget - prev_budget],
                    (*thresholds, budget - prev_budget - 1),
                )
                for prev_budget, (cost, thresholds) in best.items()
                if prev_budget <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _order_bits_by_correlation(fingerprints: DataFrame, n_rows: int) -> list[int]:
    """Order bits greedily by correlation with the last few selected, so that correlated bits share a partition."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "pair": np.arange(cooccurrences.size),
                "n": cooccurrences.ravel().astype(np.int64),
            }
        )

    counts = (
        fingerprints.mapInArrow(count_pairs, "pair bigint, n bigint")
        .groupBy("pair")
        .sum("n")
    )
    joint_probs = (
        np.reshape([n for _, n in sorted(counts.collect())], (N_BITS, N_BITS)) / n_rows
    )
    marginal_probs = np.diag(joint_probs)
    # Uncentred, so that constant bits count as correlated and end up in the same non-selective partition.
    correlation = np.abs(
        1 - 2 * (marginal_probs[:, None] + marginal_probs - 2 * joint_probs)
    )

    bit_order = [int(correlation.sum(axis=0).argmax())]
    while len(bit_order) < N_BITS:
        affinity = correlation[bit_order[-N_BITS // _N_BIT_GROUPS :]].sum(axis=0)
        affinity[bit_order] = -1
        bit_order.append(int(affinity.argmax()))
    return bit_order


def _compute_distance_distributions(
    fingerprints: DataFrame, bit_groups: np.ndarray
) -> np.ndarray:
    """Compute each bit group's Hamming distance distribution over all pairs of fingerprints."""
    mask_exprs = ", ".join(
        f"fingerprint & {_bitmask_literal(bits)}" for bits in bit_groups.tolist()
    )
    histogram = (
        fingerprints.selectExpr(f"posexplode(array({mask_exprs}))")
        .groupBy("pos", "col")
        .count()
    )
    group_ids, values, counts = np.array(sorted(histogram.collect())).T
    distributions = np.zeros((len(bit_groups), bit_groups.shape[1] + 1))
    for group_id, distribution in enumerate(distributions):
        in_group = group_ids == group_id
        probs = counts[in_group] / counts[in_group].sum()
        np.add.at(
            distribution,
            _hamming_distance(values[in_group][:, None], values[in_group]),
            np.outer(probs, probs),
        )
    return distributions


def _bitmask_literal(bits: Sequence[int]) -> str:
    """Return the SQL literal for a 64-bit integer with the given bits set."""
    return f"({np.uint64(sum(1 << bit for bit in bits)).view(np.int64)}L)"


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Explode each fingerprint into index and probe entries. Each side covers half of a partition's threshold."""
    variant_exprs = ", ".join(
        f"named_struct('part', {partition_id}, 'mask', {_bitmask_literal(bits)}, 'flips', {_bitmask_literal(flipped)}, "
        f"'only_probes', {radius > threshold // 2})"
        for partition_id, (bits, threshold) in enumerate(partitions)
        if threshold >= 0
        for radius in range(ceil(threshold / 2) + 1)
        for flipped in combinations(bits, radius)
    )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({variant_exprs}))"
    ).selectExpr(
        "part", "(fingerprint & mask) ^ flips AS value", "only_probes", "fingerprint"
    )


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare each bucket's indexed fingerprints with its other entries and return a spanning forest of the matches."""

    def iter_matching_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        for batch in batches:
            members = batch["members"].flatten()
            offsets = list_offsets(batch["members"])
            values = members.field("fingerprint").to_numpy()
            bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
            indexed = np.flatnonzero(
                ~members.field("only_probes").to_numpy(zero_copy_only=False)
            )
            shift = 1
            while len(indexed := indexed[indexed + shift < bucket_ends[indexed]]):
                matches = indexed[
                    _hamming_distance(values[indexed], values[indexed + shift])
                    <= max_distance
                ]
                yield values[matches], values[matches + shift]
                shift += 1

    indexed_first = sort_array(collect_list(struct("only_probes", "fingerprint")))
    buckets = entries.groupBy("part", "value").agg(indexed_first.alias("members"))
    candidates = buckets.filter(
        "size(members) > 1 AND NOT members[0].only_probes"
    ).select("members")
    return candidates.mapInArrow(
        lambda batches: compact_edges(iter_matching_pairs(batches)), EDGE_SCHEMA
    )
