"""Train MLlib-equivalent gradient-boosted trees on a large table without MLlib's per-row overhead.

MLlib keeps several objects per row, reallocates two of them for every tree, and scans every row and feature
at each level. Here the rows are cached as columns of bin indices. At each level, tasks build partial histograms
for the smaller child of each split, and a shuffle merges them by node. The driver selects the splits
from one histogram per node, whose size is independent of the row and task counts.

Successive trees often share nodes, so the root pass also prefetches histograms for recurring nodes, and a fully
prefetched level needs no pass. Row counts of previously seen nodes are cached too. Neither affects the trees.
"""

import math
import operator
from collections import Counter, OrderedDict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from flybyte.functions import histograms
from flybyte.functions.histograms import BinSplit, Leaves, Path
from flybyte.ml.nodes import LEAF, Node

_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_000_000
# Tasks apply the latest trees on the fly. After this many, they are merged into the cached margins.
_TREES_PER_CACHE = 10
_TREES_PER_CHECKPOINT = 100
_NODES_PER_TASK = 4
# A node requested at least twice in this many recent trees is prefetched for the next tree.
_RECENT_TREES = 5
# Maximum number of nodes in the LRU cache of per-cell row counts.
_MAX_KEPT_COUNTS = 128


class SplitCandidates(NamedTuple):
    """Candidate thresholds for one feature, with missing values imputed as `stand_in` (None if there are none)."""

    feature: str
    stand_in: float | None
    thresholds: np.ndarray


class _NodeStats(NamedTuple):
    """Row count, total weight and weighted sum of residuals (label minus probability)."""

    n_rows: int
    weight: float
    residual: float


class _SplitOption(NamedTuple):
    feature: str
    stand_in: float | None
    at_most: float
    cut: BinSplit


class _Split(NamedTuple):
    option: _SplitOption
    gain: float
    left: _NodeStats
    right: _NodeStats


class _Node(NamedTuple):
    totals: _NodeStats
    split: _Split | None = None


class SplitSearch:
    """Holds the bins of all features and selects a node's best split from its histogram."""

    def __init__(
        self,
        candidates: Sequence[SplitCandidates],
        n_rows: int,
        positive_weight: float,
        min_node_weight: float,
        min_gain: float,
    ) -> None:
        self.features = list(
            dict.fromkeys(candidate.feature for candidate in candidates)
        )
        self.edges = [
            np.unique(
                np.concatenate(
                    [
                        candidate.thresholds
                        for candidate in candidates
                        if candidate.feature == name
                    ]
                )
            )
            for name in self.features
        ]
        self.offsets = histograms.cell_offsets(self.edges)
        self.n_rows = n_rows
        # The finest fixed-point resolution at which a block's sum fits in a double and the table's in a long.
        self.unit = 2.0 ** -min(37, 62 - n_rows.bit_length())
        self._positive_weight = positive_weight
        self._min_weight = min_node_weight
        self._min_gain = min_gain
        self._options = [
            option for candidate in candidates for option in self._options_of(candidate)
        ]
        features, first_bins, last_bins = (
            np.array([option.cut for option in self._options], int).reshape(-1, 3).T
        )
        self._starts, self._ends = (
            self.offsets[features] // 2 + bound for bound in (first_bins, last_bins + 1)
        )

    def totals(self, histogram: np.ndarray) -> _NodeStats:
        """Return aggregate statistics for all rows in a histogram."""
        return self._weighed(self._per_label(histogram))

    def best(self, histogram: np.ndarray, scale: int) -> _Split | None:
        """Return the first valid split that maximizes variance reduction of the scaled residuals, or None."""
        prefix_sums = np.pad(
            histogram.reshape(2, -1, 2).cumsum(axis=1), ((0, 0), (1, 0), (0, 0))
        )
        left_sums = prefix_sums.take(self._ends, axis=1) - prefix_sums.take(
            self._starts, axis=1
        )
        left = self._weighed(left_sums)
        right = self._weighed(self._per_label(histogram)[:, None] - left_sums)
        with np.errstate(invalid="ignore"):
            mean_diff = left.residual / left.weight - right.residual / right.weight
        gains = (
            left.weight
            * right.weight
            * (scale * mean_diff / (left.weight + right.weight)) ** 2
        )
        meets_min_weight = np.minimum(left.weight, right.weight) >= self._min_weight
        valid_indices = np.flatnonzero(
            (abs(mean_diff) > self.unit) & meets_min_weight & (gains >= self._min_gain)
        )
        if not len(valid_indices):
            return None
        best_index = valid_indices[gains[valid_indices].argmax()]
        child_stats = (
            _NodeStats(*(column[best_index] for column in child))
            for child in (left, right)
        )
        return _Split(self._options[best_index], gains[best_index], *child_stats)

    def _options_of(self, candidates: SplitCandidates) -> Iterator[_SplitOption]:
        name, fill_value, thresholds = candidates
        feature = self.features.index(name)
        last_bins = self.edges[feature].searchsorted(thresholds) + 1
        for threshold, last_bin in zip(
            thresholds.tolist(), last_bins.tolist(), strict=True
        ):
            missing_goes_left = fill_value is not None and fill_value <= threshold
            yield _SplitOption(
                name,
                fill_value,
                threshold,
                BinSplit(feature, 0 if missing_goes_left else 1, last_bin),
            )

    def _per_label(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self.offsets[1]].reshape(2, -1, 2).sum(axis=1)

    def _weighed(self, per_label: np.ndarray) -> _NodeStats:
        (n_negative, negative_errors), (n_positive, positive_errors) = (
            per_label[..., 0],
            per_label[..., 1],
        )
        residual = (
            self._positive_weight * positive_errors - negative_errors
        ) * self.unit
        return _NodeStats(
            n_negative + n_positive,
            n_negative + self._positive_weight * n_positive,
            residual,
        )


class _BinnedRows:
    """Cached, binned training rows with their log-odds under the current ensemble."""

    def __init__(self, rows: DataFrame, search: SplitSearch) -> None:
        encoded = rows.mapInArrow(
            partial(histograms.encode, search.edges), "cells binary"
        )
        n_tasks = _task_count(
            search.n_rows, rows.sparkSession.sparkContext.defaultParallelism
        )
        blocks = encoded.repartition(n_tasks).rdd.mapPartitions(
            partial(histograms.to_blocks, search.offsets)
        )
        self._caches = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._sum_nodes = partial(
            histograms.node_histograms, search.offsets, search.unit
        )
        self._newest: list[Leaves] = []
        self._n_trees = 0
        self._counts: OrderedDict[Path, np.ndarray] = OrderedDict()
        self._summed: dict[Path, np.ndarray] = {}
        self._asked: list[Path] = []
        self._asked_before: deque[list[Path]] = deque(maxlen=_RECENT_TREES)

    def histograms(self, nodes: Sequence[Path]) -> list[np.ndarray]:
        """Return histograms for the given nodes of the next tree, using at most one pass over the rows."""
        paths_to_fetch = nodes if self._asked else [*nodes, *self._recurring()]
        self._asked += nodes
        if uncached_paths := [
            path for path in paths_to_fetch if path not in self._summed
        ]:
            self._sum(uncached_paths)
        return [self._summed.pop(path) for path in nodes]

    def add(self, leaves: Leaves) -> None:
        """Add a tree's contribution to every row's log-odds."""
        self._asked_before.append(self._asked)
        self._asked, self._summed = [], {}
        self._newest.append(leaves)
        self._n_trees += 1
        if self._n_trees % _TREES_PER_CACHE == 0:
            blocks = self._caches[-1].map(
                partial(histograms.update_margins, self._newest)
            )
            self._caches.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._newest = []
            if self._n_trees % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        for blocks in self._caches:
            blocks.unpersist()

    def _recurring(self) -> list[Path]:
        request_counts = Counter(
            path for requested_paths in self._asked_before for path in requested_paths
        )
        return [path for path, n_requests in request_counts.items() if n_requests > 1]

    def _sum(self, paths: Sequence[Path]) -> None:
        nodes = {path: path not in self._counts for path in paths}
        partial_sums = self._caches[-1].mapPartitions(
            partial(self._sum_nodes, self._newest, nodes)
        )
        sums = partial_sums.reduceByKey(
            operator.add, math.ceil(len(nodes) / _NODES_PER_TASK)
        ).collectAsMap()
        while len(self._caches) > 1:
            self._caches.pop(0).unpersist()
        for index, (path, needs_counts) in enumerate(nodes.items()):
            self._counts[path] = (
                sums[index][0].copy() if needs_counts else self._counts.pop(path)
            )
            self._summed[path] = np.stack([self._counts[path], sums[index][-1]])
        while len(self._counts) > _MAX_KEPT_COUNTS:
            self._counts.popitem(last=False)


def fit_boosted_trees(
    rows: DataFrame, search: SplitSearch, n_trees: int, depth: int, learning_rate: float
) -> pa.Table:
    """Fit boosted trees on all `rows` (label column first, then features) and return the node table."""
    nodes: list[Node] = []
    with closing(_BinnedRows(rows, search)) as binned:
        for tree_index in range(n_trees):
            # MLlib fits its first tree to labels of -1 and 1 without shrinkage, and later trees to the negative
            # gradient of twice the log loss. These targets are 2x and 4x (label - probability), respectively.
            scale, rate = (4, learning_rate) if tree_index else (2, 1)
            tree = _grow_tree(binned.histograms, search, depth, scale)
            # MLlib's tree outputs sum to half the log-odds.
            leaf_values = {
                path: float(2 * rate * scale * totals.residual / totals.weight)
                for path, (totals, split) in tree.items()
                if not split
            }
            nodes.extend(_node_rows(tree, leaf_values, tree_index, first_id=len(nodes)))
            binned.add(list(leaf_values.items()))
    return pa.Table.from_pylist(nodes)


def _grow_tree(
    get_histograms: Callable[[list[Path]], list[np.ndarray]],
    search: SplitSearch,
    depth: int,
    scale: int,
) -> dict[Path, _Node]:
    (root_histogram,) = get_histograms([()])
    tree = {(): _Node(search.totals(root_histogram))}
    level = {(): root_histogram} if depth else {}
    while level:
        sibling_pairs = []
        for path, histogram in level.items():
            if split := search.best(histogram, scale):
                left, right = _child_paths(path, split)
                tree[path] = _Node(tree[path].totals, split)
                tree |= {left: _Node(split.left), right: _Node(split.right)}
                if len(left) < depth:
                    children_by_size = (
                        (left, right)
                        if split.left.n_rows <= split.right.n_rows
                        else (right, left)
                    )
                    sibling_pairs.append((*children_by_size, histogram))
        level = {}
        smaller_histograms = (
            get_histograms([smaller for smaller, _, _ in sibling_pairs])
            if sibling_pairs
            else []
        )
        for (smaller, larger, parent_histogram), histogram in zip(
            sibling_pairs, smaller_histograms, strict=True
        ):
            level |= {smaller: histogram, larger: parent_histogram - histogram}
    return tree


def _child_paths(path: Path, split: _Split) -> list[Path]:
    return [(*path, (split.option.cut, is_left)) for is_left in (True, False)]


def _node_rows(
    tree: Mapping[Path, _Node],
    leaf_values: Mapping[Path, float],
    tree_index: int,
    first_id: int,
) -> Iterator[Node]:
    preorder_paths = sorted(tree, key=lambda path: [not is_left for _, is_left in path])
    node_ids = {path: node_id for node_id, path in enumerate(preorder_paths, first_id)}
    for path, node_id in node_ids.items():
        totals, split = tree[path]
        left = right = missing = node_id
        if split:
            left, right = (node_ids[child] for child in _child_paths(path, split))
            if split.option.stand_in is None:
                missing = left if split.left.weight >= split.right.weight else right
            else:
                missing = (
                    left if split.option.stand_in <= split.option.at_most else right
                )
        yield {
            "node_id": node_id,
            "tree_index": tree_index,
            "node_depth": len(path),
            "feature": split.option.feature if split else LEAF,
            "threshold": (
                math.nextafter(split.option.at_most, math.inf) if split else 0.0
            ),
            "yes_node": left,
            "no_node": right,
            "missing_node": missing,
            "leaf_value": leaf_values.get(path, 0.0),
            "gain": float(split.gain * totals.weight) if split else 0.0,
            "cover": float(totals.weight),
        }


def _task_count(n_rows: int, n_cores: int) -> int:
    """Choose a task count that fills whole waves, since each of the many passes waits for its last task."""
    n_waves = math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS))
    return min(n_waves * n_cores, math.ceil(n_rows / _MIN_TASK_ROWS))
