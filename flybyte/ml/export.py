"""Convert a fitted MLlib model to a node table that predicts the same probabilities."""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from flybyte.ml.nodes import LEAF, Node, collect_nodes
from flybyte.sources.scratch import new_scratch_path


def build_node_table(
    spark: SparkSession,
    model: GBTClassificationModel,
    features: Sequence[str],
    fill_values: Sequence[float | None],
) -> pa.Table:
    """Export the model's trees as a node table.

    For each model input, `features` gives its name and `fill_values` the sentinel that replaced its nulls,
    or None if there was none.
    """
    model_path = new_scratch_path(spark, "model")
    model.write().save(model_path)
    saved_rows = collect_nodes(spark.read.parquet(f"{model_path}/data"))
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in saved_rows
    }
    node_ids = {key: node_id for node_id, key in enumerate(sorted(nodes))}

    def traverse(
        tree: int, tree_weight: float, local_id: int, depth: int
    ) -> Iterator[Node]:
        node = nodes[tree, local_id]
        node_id = node_ids[tree, local_id]
        children = [
            child for child in (node["leftChild"], node["rightChild"]) if child >= 0
        ]
        if children:
            child_covers = {
                node_ids[tree, child]: _cover(nodes[tree, child]) for child in children
            }
            fields = _build_split_node(node, child_covers, features, fill_values)
        else:
            fields = _build_leaf_node(node, node_id, tree_weight)
        yield {"node_id": node_id, "tree_index": tree, "node_depth": depth, **fields}
        for child in children:
            yield from traverse(tree, tree_weight, child, depth + 1)

    weights = enumerate(model.treeWeights)
    return pa.Table.from_pylist(
        [row for tree, weight in weights for row in traverse(tree, weight, 0, 0)]
    )


def _cover(node: Mapping[str, Any]) -> float:
    return node["impurityStats"][0]


def _build_split_node(
    node: Mapping[str, Any],
    child_covers: Mapping[int, float],
    features: Sequence[str],
    fill_values: Sequence[float | None],
) -> Node:
    feature_index = node["split"]["featureIndex"]
    (threshold,) = node["split"]["leftCategoriesOrThreshold"]
    (left, right), fill_value, cover = (
        child_covers,
        fill_values[feature_index],
        _cover(node),
    )
    if fill_value is None:
        missing_node = max(child_covers, key=child_covers.get)
    else:
        missing_node = left if fill_value <= threshold else right
    return {
        "feature": features[feature_index],
        # MLlib branches left on value <= threshold, whereas node tables use value < threshold.
        "threshold": math.nextafter(threshold, math.inf),
        "yes_node": left,
        "no_node": right,
        "missing_node": missing_node,
        "leaf_value": 0.0,
        "gain": node["gain"] * cover,
        "cover": cover,
    }


def _build_leaf_node(node: Mapping[str, Any], node_id: int, tree_weight: float) -> Node:
    return {
        "feature": LEAF,
        "threshold": 0.0,
        "yes_node": node_id,
        "no_node": node_id,
        "missing_node": node_id,
        # MLlib's weighted tree predictions sum to half the log-odds.
        "leaf_value": 2 * tree_weight * node["prediction"],
        "gain": 0.0,
        "cover": _cover(node),
    }
