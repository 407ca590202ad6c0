"""Convert trained trees to an MLlib model through its on-disk format, which avoids several Py4J calls per node."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from visitmill.sources.storage import claim_output_folder, write_bytes, write_text

# Parent nodes precede their children. Leaves use -1 for gain, children and feature.
NODE = np.dtype(
    {
        "names": [
            "n_rows",
            "label_sum",
            "gain",
            "left",
            "right",
            "feature",
            "threshold",
        ],
        "formats": ["i8", "f8", "f8", "i4", "i4", "i4", "f8"],
    }
)


def as_ensemble(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    n_features: int,
) -> GBTRegressionModel:
    """Build a model that predicts the weighted sum of ``trees``, each an array of dtype ``NODE``."""
    folder = claim_output_folder(spark, None, "trees")

    def build_metadata(class_name: str, **extra_metadata: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        parameters = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(header | {"timestamp": 0} | parameters | extra_metadata)

    tree_ids = np.arange(len(trees), dtype=np.int32)
    tree_metadata = [build_metadata("DecisionTreeRegressionModel")] * len(trees)
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": tree_metadata,
            "weights": np.array(weights, float),
        },
        "data": {
            "treeID": tree_ids.repeat([len(tree) for tree in trees]),
            "nodeData": _build_node_data(trees),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), buffer := pa.BufferOutputStream())
        write_bytes(
            spark, f"{folder}/{name}/part-0.parquet", buffer.getvalue().to_pybytes()
        )
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_features, numTrees=len(trees)
    )
    write_text(spark, f"{folder}/metadata/part-0", model_metadata)
    return GBTRegressionModel.load(folder)


def _build_node_data(trees: Sequence[np.ndarray]) -> pa.StructArray:
    nodes = np.concatenate(trees)
    # Use NaN for sums of squares: split selection, scoring and feature importances do not need them.
    nan_values = np.full(len(nodes), np.nan)

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
        return pa.record_batch(fields).to_struct_array()

    def to_list_array(*columns: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(nodes) + 1) * len(columns), np.column_stack(columns).ravel()
        )

    return to_struct_array(
        id=np.concatenate([np.arange(len(tree), dtype=np.int32) for tree in trees]),
        prediction=nodes["label_sum"] / nodes["n_rows"],
        impurity=nan_values,
        impurityStats=to_list_array(nodes["n_rows"], nodes["label_sum"], nan_values),
        rawCount=nodes["n_rows"],
        gain=nodes["gain"],
        leftChild=nodes["left"],
        rightChild=nodes["right"],
        split=to_struct_array(
            featureIndex=nodes["feature"],
            leftCategoriesOrThreshold=to_list_array(nodes["threshold"]),
            numCategories=np.full(len(nodes), -1, np.int32),
        ),
    )
