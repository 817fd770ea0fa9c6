"""Exact Shapley values of tree ensembles, evaluated on Arrow batches.

A split on a known feature routes rows normally; any other split averages its branches by training
weight. A leaf's contribution is then a product with one factor per feature on its path. In such a game,
a feature's Shapley value is the integral of a polynomial (Owen, 1972). Gauss-Legendre quadrature evaluates
it exactly with a few points, which avoids enumerating feature subsets.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss
from pyspark import cloudpickle
from pyspark.sql import Column

from flybyte.functions.trees import Batch, Ensemble, Split, apply_batch_udf

# Pickle this module by value with the UDF so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _PathElement(NamedTuple):
    """A mask of the rows satisfying a path's splits on one feature, and the weight fraction if it is unknown."""

    rows: np.ndarray | bool = True
    share: float = 1.0


def expected_margin(ensemble: Ensemble) -> float:
    """Return the SHAP base value: the expected margin when no feature is known."""
    empty_batch = dict.fromkeys(ensemble.features, np.empty(0))
    return ensemble.base_margin + sum(
        tree.leaves[leaf] * math.prod(element.share for element in path.values())
        for tree in ensemble.trees
        for leaf, path in _iter_leaf_paths(tree.root, empty_batch, {})
    )


def shap_values(ensemble: Ensemble) -> Column:
    """Return an array of per-feature contributions to each row's margin, relative to `expected_margin`."""
    # An n-point quadrature rule is exact for paths with up to 2n features.
    quadrature_rules = [
        leggauss(n_features // 2 + 1)
        for n_features in range(len(ensemble.features) + 1)
    ]

    def compute_contributions(batch: Batch) -> np.ndarray:
        contributions = {
            feature: np.zeros(len(values)) for feature, values in batch.items()
        }
        for tree in ensemble.trees:
            for leaf, path in _iter_leaf_paths(tree.root, batch, {}):
                for feature, values in zip(
                    path,
                    _path_shap_values(path, *quadrature_rules[len(path)]),
                    strict=True,
                ):
                    contributions[feature] += tree.leaves[leaf] * values
        return np.stack(list(contributions.values()))

    return apply_batch_udf(compute_contributions, ensemble.features, "array<double>")


def _iter_leaf_paths(
    node: Split | int, batch: Batch, path: dict[str, _PathElement]
) -> Iterator[tuple[int, dict]]:
    if isinstance(node, int):
        yield node, path
        return
    values = batch[node.feature]
    parent_element = path.get(node.feature, _PathElement())
    branches: dict[Split | int, _PathElement] = {}
    for child, row_mask, fraction in (
        (node.below, values < node.threshold, node.share_below),
        (node.otherwise, values >= node.threshold, 1 - node.share_below),
        (node.missing, np.isnan(values), 0.0),
    ):
        existing_branch = branches.get(child, _PathElement(False, 0.0))
        branches[child] = _PathElement(
            existing_branch.rows | row_mask, existing_branch.share + fraction
        )
    for child, (row_mask, fraction) in branches.items():
        child_element = _PathElement(
            parent_element.rows & row_mask, parent_element.share * fraction
        )
        yield from _iter_leaf_paths(child, batch, path | {node.feature: child_element})


def _path_shap_values(
    path: dict[str, _PathElement], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Shapley value for each path feature and row, assuming a leaf value of 1."""
    if not path:
        return np.empty((0, 0))
    # Rows differ only in which features' splits they satisfy, so evaluate each bitmask once.
    bitmasks = sum(
        element.rows.astype(np.intp) << bit for bit, element in enumerate(path.values())
    )
    if 1 << len(path) > len(bitmasks):
        unique_bitmasks, bitmasks = np.unique(bitmasks, return_inverse=True)
    else:
        unique_bitmasks = np.arange(1 << len(path))
    is_satisfied = unique_bitmasks >> np.arange(len(path))[:, None] & 1
    fractions = np.array([element.share for element in path.values()])[:, None]
    factors = fractions + (is_satisfied - fractions) * (points[:, None, None] + 1) / 2
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.where(
        factors == 0, 1, factors
    )
    values = (
        (is_satisfied - fractions)
        * (leave_one_out_products * weights[:, None, None]).sum(axis=0)
        / 2
    )
    return values.take(bitmasks, axis=1, mode="clip")
