"""Node tables: the common storage format for all models, regardless of training backend."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_divide,
)

from flybyte.errors import MissingModelError
from flybyte.functions.trees import Ensemble, Split, Tree
from flybyte.schema import NODE_SCHEMA

LEAF = "leaf"

# Loaded trees are sent to every task, so their size is capped. 300 trees of depth 3 have 4,500 nodes.
MAX_LOADED_NODES = 1_000_000

Node = Mapping[str, Any]


def collect_nodes(nodes_df: DataFrame, max_nodes: int = MAX_LOADED_NODES) -> list[Node]:
    """Collect a node table to the driver, raising ValueError if it exceeds `max_nodes` rows."""
    table = nodes_df.drop("gain").limit(max_nodes + 1).toArrow()
    if table.num_rows > max_nodes:
        raise ValueError(f"cannot load more than {max_nodes} tree nodes at once")
    return table.to_pylist()


def build_ensemble(
    nodes: Sequence[Node], features: Sequence[str], base_margin: float
) -> Ensemble:
    """Build a tree ensemble from the nodes of a single model."""
    if not nodes:
        raise MissingModelError("the model has no trees")
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = sorted(
        (node["tree_index"], node["node_id"])
        for node in nodes
        if not node["node_depth"]
    )
    return Ensemble(
        float(base_margin),
        tuple(_build_tree(root, nodes_by_id) for _, root in roots),
        tuple(features),
    )


def feature_importance(
    nodes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate split count, gain and cover per model and split feature."""
    model_gain = F.sum("total_gain").over(Window.partitionBy(*group_cols))
    return (
        nodes_df.filter(col("feature") != LEAF)
        .groupBy(*group_cols, "feature")
        .agg(
            count("*").alias("n_splits"),
            avg("gain").alias("mean_gain"),
            F.sum("gain").alias("total_gain"),
            avg("cover").alias("mean_cover"),
        )
        .withColumn("gain_share", try_divide("total_gain", model_gain))
    )


def group_nodes_by_tree(nodes_df: DataFrame) -> DataFrame:
    """Return one row per `model_version` and `tree_index`, with the tree in a sorted `nodes` array."""
    tree_key = ("model_version", "tree_index")
    node_struct = struct(*(name for name in NODE_SCHEMA.names if name not in tree_key))
    return nodes_df.groupBy(*tree_key).agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )


def _build_tree(root_id: int, nodes_by_id: Mapping[int, Node]) -> Tree:
    leaf_values: list[float] = []
    split_features: set[str] = set()

    def build_subtree(node_id: int) -> Split | int:
        node = nodes_by_id[node_id]
        if node["feature"] == LEAF:
            leaf_values.append(node["leaf_value"])
            return len(leaf_values) - 1
        split_features.add(node["feature"])
        child_ids = (node["yes_node"], node["no_node"], node["missing_node"])
        children = {child: build_subtree(child) for child in dict.fromkeys(child_ids)}
        yes_cover, no_cover = (nodes_by_id[child]["cover"] for child in child_ids[:2])
        yes_fraction = (
            yes_cover / (yes_cover + no_cover) if yes_cover + no_cover else 0.5
        )
        return Split(
            node["feature"],
            node["threshold"],
            *(children[child] for child in child_ids),
            yes_fraction,
        )

    root = build_subtree(root_id)
    return Tree(root, tuple(leaf_values), frozenset(split_features))
