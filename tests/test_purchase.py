"""Test the purchase model against Newton's method on synthetic data with common and very rare categories."""

import numpy as np
import pytest

from visitmill.models.purchase import fit_purchase_model, with_purchase_probability


def test_rare_categories_do_not_slow_convergence_or_change_the_optimum(spark):
    n_examples, penalty = 100_000, 1e-3
    examples_df = spark.range(1, n_examples + 1, numPartitions=2).selectExpr(
        "string(int(2 * log2(id))) AS country",
        "log1p(id % 7) AS hits",
        "pmod(xxhash64(id), 100) < 2 * (id % 7) + int(2 * log2(id)) % 5 AS bought",
    )
    model = fit_purchase_model(examples_df, ["country", "hits"], penalty)
    assert model.stages[-1].summary.totalIterations < 40

    scored_df = with_purchase_probability(
        examples_df.groupBy(*examples_df.columns).count(), model
    )
    rows = model.stages[0].transform(scored_df).collect()
    features = np.array([[1, *row.features.toArray()] for row in rows])
    features = features[:, features.any(axis=0)]
    weights = np.array([row["count"] / n_examples for row in rows])
    labels = np.array([row.bought for row in rows])
    coefs = np.zeros(features.shape[1])
    penalties = np.diag([0] + [penalty] * (features.shape[1] - 1))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ coefs))
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
            + penalties
        )
        coefs -= np.linalg.solve(
            hessian,
            features.T @ (weights * (probabilities - labels)) + penalties @ coefs,
        )
    assert [row.probability for row in rows] == pytest.approx(probabilities, abs=1e-4)
