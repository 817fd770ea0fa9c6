"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from flybyte.operators.keyed import skew_aware_join
from flybyte.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest node in its component.

    `input_edges` has two node columns. The iteration count is logarithmic in component size. Each step is
    an aggregation and a join that Spark can split, so no task collects all edges of a high-degree node.
    """
    endpoint_cols = input_edges.columns
    edges = materialize(
        input_edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_aware_join(edges, min_neighbours, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = skew_aware_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root also appears in the `node` column."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("n_edges")
    )
    return degrees.filter((col("side") == 0) & (col("n_edges") > 1)).count() == 0
