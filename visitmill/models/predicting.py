"""Vectorized executor-side scoring for large tree ensembles.

MLlib traverses every tree for one row at a time, and hundreds of trees do not fit in the CPU cache.
This module applies each tree to whole columns and evaluates split conditions shared by several trees only once.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from visitmill.models.blocks import Levels, predict_per_tree

# Pickle by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 30_000


def iter_tree_levels(nodes: Sequence[np.ndarray]) -> Iterator[Levels]:
    """Yield the per-level splits and leaf values of each tree in a model's ``EnsembleNodes``."""
    roots, feature, threshold, left, right, weighted_value = (
        array.tolist() for array in nodes
    )
    for root in roots:
        levels, frontier = [], {0: root}
        while internal_nodes := {
            path: node for path, node in frontier.items() if feature[node] >= 0
        }:
            for path, node in internal_nodes.items():
                frontier[path], frontier[path | 1 << len(levels)] = (
                    right[node],
                    left[node],
                )
            levels.append(
                {
                    path: (feature[node], threshold[node])
                    for path, node in internal_nodes.items()
                }
            )
        leaf_values = np.zeros(1 << len(levels))
        leaf_values[list(frontier)] = [
            weighted_value[node] for node in frontier.values()
        ]
        yield levels, leaf_values


def predict(batches: Iterable[pa.Array], trees: Sequence[Levels]) -> Iterator[pa.Array]:
    """Sum the tree predictions for each feature array. Results are independent of how rows are batched."""
    for block in _iter_feature_blocks(batches):
        predictions = np.zeros(block.shape[1])
        for tree_predictions in predict_per_tree(
            trees, dict(enumerate(block)), len(predictions)
        ):
            predictions += tree_predictions
        yield pa.array(predictions)


def _iter_feature_blocks(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch.flatten().to_numpy().reshape(len(batch), -1).T.copy())
        if sum(chunk.shape[1] for chunk in buffer) >= BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)
