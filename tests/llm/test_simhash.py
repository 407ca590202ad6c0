"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import random
import re
from itertools import combinations, product

import pytest
import xxhash

from tests.llm.corpus import words
from visitmill.llm.components import connected_components
from visitmill.llm.pigeonhole import (
    allocate_thresholds,
    choose_bit_partitions,
    find_hamming_edges,
)
from visitmill.runtime import create_summary_df


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def create_fingerprints_df(spark, values):
    return create_summary_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(0, 1024), (2, 1024), (2, 3), (3, 8)]
)
def test_connects_all_pairs_within_max_distance_even_when_buckets_overflow(
    spark, max_distance, cell_limit
):
    rng = random.Random(8)
    values = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(60)),
    ]
    values += [values[5] ^ rng.getrandbits(14) for _ in range(200)]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(5)))
        )
    expected_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    edges = find_hamming_edges(
        create_fingerprints_df(spark, values), max_distance, cell_limit
    ).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected_edges)


def test_constant_bits_are_grouped_and_not_probed(spark):
    fingerprints = spark.range(50_000).selectExpr(
        f"xxhash64(id) & {0x5555555555555555} AS fingerprint"
    )
    parts = choose_bit_partitions(fingerprints, max_distance=2, most_parts=3)
    assert sorted(bit for part in parts for bit in part.bits) == list(range(64))
    assert sum(part.threshold + 1 for part in parts) == 3
    assert parts[0].threshold == -1
    assert all(bit % 2 for bit in parts[0].bits)


def test_allocates_lowest_cost_thresholds_with_full_recall():
    rng = random.Random(9)
    for n_parts, distance in product(range(1, 5), range(5)):
        costs = [
            sorted(rng.random() ** 3 for _ in range(distance + 1))
            for _ in range(n_parts)
        ]
        candidates = [
            (
                sum(
                    part[threshold]
                    for part, threshold in zip(costs, allocation)
                    if threshold >= 0
                ),
                allocation,
            )
            for allocation in product(range(-1, distance + 1), repeat=n_parts)
            if sum(allocation) == distance - n_parts + 1
        ]
        assert allocate_thresholds(costs, distance)[1] == min(candidates)[1]


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(10)
    nodes = rng.sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[61:100]),
        *[nodes[100:102]] * 2,
    ]
    rng.shuffle(edges)
    roots = connected_components(
        create_summary_df(spark, edges, "node bigint, root bigint"), links_per_task=30
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(roots.collect()) == sorted(expected)
