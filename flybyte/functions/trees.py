"""Compute tree ensemble margins on Arrow batches.

As SQL expressions, 300 trees exceed the JVM's method size limit, which disables whole-stage code generation.
A vectorized comparison per split is faster and has no compilation overhead.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from flybyte.functions.tallies import ScoreSeries

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batch = Mapping[str, np.ndarray]


class Split(NamedTuple):
    """An internal tree node. Each branch is another split or an index into the tree's leaves.

    `share_below` is the fraction of the training weight routed to `below` rather than `otherwise`.
    """

    feature: str
    threshold: float
    below: "Split | int"
    otherwise: "Split | int"
    missing: "Split | int"
    share_below: float


class Tree(NamedTuple):
    """A decision tree: its root (possibly a leaf), leaf values and split features."""

    root: Split | int
    leaves: tuple[float, ...]
    splits_on: frozenset[str]


class Ensemble(NamedTuple):
    """A boosted model. A row's margin is `base_margin` plus its leaf value from each tree."""

    base_margin: float
    trees: tuple[Tree, ...]
    features: tuple[str, ...]


def margin(ensemble: Ensemble) -> Column:
    """Return the margin (log-odds) that `ensemble` predicts for each row."""
    return apply_batch_udf(
        lambda batch: _predict_margins(ensemble, batch), ensemble.features, "double"
    )


def margins(ensembles: Sequence[Ensemble]) -> Column:
    """Return an array column with one margin per ensemble, reading the features only once."""
    features = tuple(
        dict.fromkeys(name for ensemble in ensembles for name in ensemble.features)
    )

    def compute(batch: Batch) -> np.ndarray:
        return np.stack([_predict_margins(ensemble, batch) for ensemble in ensembles])

    return apply_batch_udf(compute, features, "array<double>")


def staged_margins(ensemble: Ensemble) -> ScoreSeries:
    """Return each row's cumulative margin after each tree. Only the running sum is held in memory."""

    def compute(table: pa.Table) -> Iterator[np.ndarray]:
        batch = {name: table[name].to_numpy() for name in ensemble.features}
        total = np.zeros(len(table))
        for tree in ensemble.trees:
            total += _leaf_values(tree, batch)
            yield ensemble.base_margin + total

    return ScoreSeries(
        [col(name).cast("double").alias(name) for name in ensemble.features], compute
    )


def permuted_margins(ensemble: Ensemble, permuted_cols: Mapping[str, str]) -> Column:
    """Return an array of the baseline margin, then the margin with each feature permuted in turn.

    `permuted_cols` maps each feature to its replacement column. Only trees that split on the feature
    are affected, so only those are re-evaluated.
    """

    def compute(batch: Batch) -> np.ndarray:
        baseline = _predict_margins(ensemble, batch)
        deltas = {feature: np.zeros_like(baseline) for feature in permuted_cols}
        for tree in ensemble.trees:
            baseline_leaf_values = _leaf_values(tree, batch)
            for feature in tree.splits_on.intersection(permuted_cols):
                permuted_batch = {**batch, feature: batch[permuted_cols[feature]]}
                deltas[feature] += (
                    _leaf_values(tree, permuted_batch) - baseline_leaf_values
                )
        return np.stack([baseline, *(baseline + delta for delta in deltas.values())])

    return apply_batch_udf(
        compute, (*ensemble.features, *permuted_cols.values()), "array<double>"
    )


def apply_batch_udf(
    compute: Callable[[Batch], np.ndarray], features: Sequence[str], result_type: str
) -> Column:
    """Apply `compute` as an Arrow UDF. It receives nulls as NaN and must return rows on the last axis."""

    @arrow_udf(result_type)
    def tree_margins(*columns: pa.Array) -> pa.Array:
        vectors = (column.to_numpy(zero_copy_only=False) for column in columns)
        result = compute(dict(zip(features, vectors, strict=True)))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(0, result.size + 1, len(result), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return tree_margins(*(col(name).cast("double") for name in features))


def _predict_margins(ensemble: Ensemble, batch: Batch) -> np.ndarray:
    return sum(
        (_leaf_values(tree, batch) for tree in ensemble.trees),
        start=ensemble.base_margin,
    )


def _leaf_values(tree: Tree, batch: Batch) -> np.ndarray:
    if isinstance(tree.root, int):
        return np.full_like(next(iter(batch.values())), tree.leaves[tree.root])
    return np.take(
        tree.leaves,
        _leaf_indices(tree.root, batch, np.min_scalar_type(len(tree.leaves)).type),
    )


def _leaf_indices(node: Split | int, batch: Batch, index_type: type) -> np.ndarray:
    if isinstance(node, int):
        return index_type(node)
    values = batch[node.feature]
    left = _leaf_indices(node.below, batch, index_type)
    right = _leaf_indices(node.otherwise, batch, index_type)
    # Both < and >= are false for NaN, so the choice of operator routes missing values.
    if node.missing == node.below:
        return _branchless_where(values >= node.threshold, right, left)
    indices = _branchless_where(values < node.threshold, left, right)
    if node.missing == node.otherwise:
        return indices
    return _branchless_where(
        np.isnan(values), _leaf_indices(node.missing, batch, index_type), indices
    )


def _branchless_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Compute `np.where` for small integers, avoiding per-element branch mispredictions."""
    return if_false ^ (condition.view(np.uint8) * (if_true ^ if_false))
