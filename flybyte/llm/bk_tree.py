"""BK-trees of 64-bit fingerprints, with construction and search vectorized per level."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flybyte.llm.arrays import expand_ranges, lengths_to_offsets

_PROBES_PER_PASS = 256


class BkTree(NamedTuple):
    """A BK-tree stored in breadth-first order, with siblings sorted by Hamming distance to their parent."""

    fingerprints: np.ndarray
    edges: np.ndarray
    """One bitmask per node: bit d - 1 is set if the node has a child at distance d."""


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return _count_bits(left ^ right)


def build_tree(fingerprints: np.ndarray) -> BkTree:
    """Build a BK-tree from a non-empty array of int64 fingerprints, ignoring duplicates."""
    distinct = np.unique(fingerprints)
    nodes = distinct.copy()
    edges = np.zeros_like(distinct)
    pending = distinct[1:]
    parents = np.zeros(len(distinct) - 1, np.int64)
    n_nodes = 1
    while len(pending):
        # The first fingerprint on each edge becomes the child node; the rest go into its subtree.
        bits = hamming_distance(pending, nodes[parents]) - 1
        _, first_indices, children = np.unique(
            parents * 64 + bits, return_index=True, return_inverse=True
        )
        nodes[n_nodes : n_nodes + len(first_indices)] = pending[first_indices]
        np.bitwise_or.at(edges, parents[first_indices], 1 << bits[first_indices])
        pending = np.delete(pending, first_indices)
        parents = np.delete(n_nodes + children, first_indices)
        n_nodes += len(first_indices)
    return BkTree(nodes, edges)


def search_tree(
    tree: BkTree, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for all pairs within Hamming distance `radius`.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge
    distance is between d - radius and d + radius.
    """
    child_offsets = lengths_to_offsets(_count_bits(tree.edges)) + 1
    for start in range(0, len(probes), _PROBES_PER_PASS):
        probe_indices = np.arange(start, min(start + _PROBES_PER_PASS, len(probes)))
        nodes = np.zeros_like(probe_indices)
        matches = []
        while len(nodes):
            distances = hamming_distance(
                probes[probe_indices], tree.fingerprints[nodes]
            )
            matches.append(np.stack([probe_indices, nodes])[:, distances <= radius])
            edges = tree.edges[nodes]
            child_starts = child_offsets[nodes]
            frontier_indices, nodes = expand_ranges(
                child_starts + _count_edges_up_to(edges, distances - radius - 1),
                child_starts + _count_edges_up_to(edges, distances + radius),
            )
            probe_indices = probe_indices[frontier_indices]
        yield tuple(np.concatenate(matches, axis=1))


def _count_edges_up_to(edges: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return _count_bits(edges & ~(-1 << distances.clip(0, 64)))


def _count_bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)
