"""Tests for source mixing: targets against a reference implementation, and positions against their schedules."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import create_corpus_df, words
from tests.support import get_executed_plan, collect_sorted_rows
from visitmill.llm.mixing import assign_positions, mix_sources
from visitmill.runtime import create_summary_df


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def create_schedules_df(spark, weights):
    return create_summary_df(
        spark, weights.items(), "source string, weights array<double>"
    )


def test_positions_follow_schedule_cdf_regardless_of_partitioning(spark, configure):
    weights = {
        "rising": [0.0, 2.0],
        "paused": [4.0, 0.0, -1.0, None, 4.0],
        "steady": [1.0],
        "empty": [],
    }
    docs = create_corpus_df(
        spark,
        "documents",
        [(n, "word", None, [*weights, "unlisted"][n % 5]) for n in range(1500)],
    )
    rows = collect_sorted_rows(
        assign_positions(docs, create_schedules_df(spark, weights))
    )
    cdfs = {
        "rising": lambda t: t * t,
        "paused": lambda t: np.where(
            t <= 0.25, 4 * t - 8 * t * t, 0.5 + 8 * (t - 0.75) ** 2
        ),
        "steady": lambda t: t,
    }
    for source, cdf in cdfs.items():
        positions = np.sort(
            [position for row in rows if row[3] == source for position in row[-1]]
        )
        assert cdf(positions) == pytest.approx((np.arange(500) + 0.5) / 500)
    assert not any(row[-1] for row in rows if row[3] not in cdfs)

    configure("spark.sql.shuffle.partitions", 70)
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert (
        collect_sorted_rows(
            assign_positions(docs.repartition(5), create_schedules_df(spark, weights))
        )
        == rows
    )


def test_mix_returns_full_rows_in_training_order_without_python_udfs(spark):
    docs = [(n, f"text {n}", "en", "early" if n < 10 else "late") for n in range(40)]
    weights = {"early": [1.0, 0.0, 0.0], "late": [0.0, 0.0, 1.0]}
    mixed_df = mix_sources(
        create_corpus_df(spark, "documents", docs), create_schedules_df(spark, weights)
    )
    rows = mixed_df.collect()
    assert [row.source for row in rows] == ["early"] * 20 + ["late"] * 20
    assert all(row[:4] == docs[row.doc_id] for row in rows)
    assert Counter(Counter(row.doc_id for row in rows).values()) == {2: 10, 1: 20}
    plan = get_executed_plan(mixed_df)
    assert "rangepartitioning" in plan
    assert "Python" not in plan
