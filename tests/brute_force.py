"""Brute-force reference implementations used to verify the optimized statistics."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import permutations
from statistics import fmean

import numpy as np


def pairwise_auc(labeled_scores: Iterable[tuple[int, float]]) -> float | None:
    labels, scores = map(np.array, zip(*labeled_scores, strict=True))
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return (signs.mean() + 1) / 2 if signs.size else None


def ks_statistic(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    pooled_values = np.union1d(sample_a, sample_b)
    ecdfs = [
        np.sort(sample).searchsorted(pooled_values, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def two_sample_p_value(n: int, m: int, statistic: float) -> float:
    """Compute the exact KS p-value from integer counts of lattice paths that stay below `statistic`."""
    scaled_statistic = round(statistic * n * m)
    inside_paths = [1] + [0] * m
    total_paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            if j:
                inside_paths[j] += inside_paths[j - 1]
                total_paths[j] += total_paths[j - 1]
            if abs(i * m - j * n) >= scaled_statistic:
                inside_paths[j] = 0
    return 1 - inside_paths[m] / total_paths[m]


def get_leaf_values(nodes: Sequence[dict], row: dict) -> list[float]:
    """Return the leaf value for `row` from each tree, ordered by tree index."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    leaf_values = {}
    for node in (node for node in nodes if node["node_depth"] == 0):
        while node["feature"] != "leaf":
            value = row[node["feature"]]
            if value is None or np.isnan(value):
                node = nodes_by_id[node["missing_node"]]
            else:
                node = nodes_by_id[
                    node["yes_node" if value < node["threshold"] else "no_node"]
                ]
        leaf_values[node["tree_index"]] = node["leaf_value"]
    return [leaf_values[tree_index] for tree_index in sorted(leaf_values)]


def shapley_values(nodes: Sequence[dict], row: dict) -> list[float]:
    """Return each feature's contribution to the expected margin, averaged over all feature permutations."""
    nodes_by_id = {node["node_id"]: node for node in nodes}

    def expected_margin(node, coalition):
        if node["feature"] == "leaf":
            return node["leaf_value"]
        yes = nodes_by_id[node["yes_node"]]
        no = nodes_by_id[node["no_node"]]
        value = row[node["feature"]]
        if node["feature"] in coalition:
            child = (
                nodes_by_id[node["missing_node"]]
                if value is None
                else yes if value < node["threshold"] else no
            )
            return expected_margin(child, coalition)
        yes_weight = (
            yes["cover"] / (yes["cover"] + no["cover"])
            if yes["cover"] or no["cover"]
            else 0.5
        )
        return yes_weight * expected_margin(yes, coalition) + (
            1 - yes_weight
        ) * expected_margin(no, coalition)

    @cache
    def coalition_value(coalition):
        return sum(
            expected_margin(node, coalition) for node in nodes if not node["node_depth"]
        )

    def marginal_contribution(feature, permutation):
        coalition = frozenset(permutation[: permutation.index(feature)])
        return coalition_value(coalition | {feature}) - coalition_value(coalition)

    return [
        fmean(
            marginal_contribution(feature, permutation)
            for permutation in permutations(row)
        )
        for feature in row
    ]
