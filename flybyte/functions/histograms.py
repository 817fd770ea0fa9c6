"""Encode training rows as blocks of bin indices and build residual histograms per tree node.

Residuals are quantized to integer multiples of a small unit, so sums are exact. They don't depend on
partitioning, and a node's histogram can be computed by subtracting its sibling's from its parent's.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with the job so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to amortize NumPy call overhead, and small enough for block sums to be exact as doubles.
_BLOCK_ROWS = 1 << 16

# A (feature, row) matrix of cells, each encoded as 2 * bin + label, and each row's current log-odds.
Block = tuple[np.ndarray, np.ndarray]


class BinSplit(NamedTuple):
    """A split that sends rows left if their feature bin is in [`first`, `last`]. Bin 0 holds missing values."""

    feature: int
    first: int
    last: int


# The (split, is_left) pairs from the root to a node.
Path = tuple[tuple[BinSplit, bool], ...]
# The (path, log-odds contribution) pair for each leaf of a tree.
Leaves = Sequence[tuple[Path, float]]


def cell_offsets(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each feature's start offset in a histogram, followed by the total length."""
    return np.cumsum([0, *(2 * (len(feature_edges) + 2) for feature_edges in edges)])


def encode(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode batches of (label, *features) rows as a binary `cells` column. Bins include their upper edge."""
    cell_dtype = _cell_dtype(cell_offsets(edges))
    for batch in batches:
        labels, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        bins = [
            np.where(np.isnan(values), 0, feature_edges.searchsorted(values) + 1)
            for feature_edges, values in zip(edges, columns, strict=True)
        ]
        yield pa.record_batch(
            {"cells": [(2 * np.stack(bins) + labels).astype(cell_dtype).tobytes()]}
        )


def to_blocks(offsets: np.ndarray, encoded: Iterable[tuple[bytes]]) -> Iterator[Block]:
    """Group encoded rows into fixed-size blocks with zero initial log-odds. The last block may be smaller."""
    buffer = np.empty((len(offsets) - 1, 0), _cell_dtype(offsets))
    for (cells,) in encoded:
        buffer = np.hstack(
            [buffer, np.frombuffer(cells, buffer.dtype).reshape(len(buffer), -1)]
        )
        while buffer.shape[1] >= _BLOCK_ROWS:
            yield buffer[:, :_BLOCK_ROWS].copy(), np.zeros(_BLOCK_ROWS)
            buffer = buffer[:, _BLOCK_ROWS:]
    if buffer.size:
        yield buffer.copy(), np.zeros(buffer.shape[1])


def update_margins(trees: Sequence[Leaves], block: Block) -> Block:
    """Return a new block with the leaf values of `trees` added to its log-odds."""
    cells, log_odds = block[0], block[1].copy()
    for leaves in trees:
        leaf_ids = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
        paths, values = zip(*leaves, strict=True)
        log_odds += np.take(
            values, _leaf_indices(list(zip(paths, leaf_ids, strict=True)), cells)
        )
    return cells, log_odds


def node_histograms(
    offsets: np.ndarray,
    unit: float,
    trees: Sequence[Leaves],
    nodes: Mapping[Path, bool],
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Return (node index, histogram) pairs of per-cell error sums in multiples of `unit`, after applying `trees`.

    A row's error is the predicted probability of the incorrect label. If a node's value in `nodes` is
    true, its histogram has a row of per-cell counts before the error sums.
    """
    histograms = [
        np.zeros((1 + with_counts, offsets[-1]), np.int64)
        for with_counts in nodes.values()
    ]
    for cells, log_odds in blocks:
        all_errors = (
            _quantized_errors(unit, trees, (cells, log_odds)) if () in nodes else None
        )
        for path, histogram in zip(nodes, histograms, strict=True):
            node_cells, errors = cells, all_errors
            if path:
                row_indices = _node_row_indices(path, cells)
                node_cells = cells.take(row_indices, axis=1)
                errors = (
                    all_errors[row_indices]
                    if () in nodes
                    else _quantized_errors(
                        unit, trees, (node_cells, log_odds[row_indices])
                    )
                )
            _accumulate_histograms(histogram, offsets, node_cells, errors)
    return enumerate(histograms)


def _quantized_errors(unit: float, trees: Sequence[Leaves], block: Block) -> np.ndarray:
    cells, log_odds = update_margins(trees, block)
    with np.errstate(over="ignore"):
        return np.rint(1 / unit / (1 + np.exp(log_odds * (2.0 * (cells[0] & 1) - 1))))


def _accumulate_histograms(
    histogram: np.ndarray, offsets: np.ndarray, cells: np.ndarray, errors: np.ndarray
) -> None:
    weights_per_stat = (None, errors)[-len(histogram) :]
    for start, end, feature_cells in zip(offsets[:-1], offsets[1:], cells, strict=True):
        cell_indices = feature_cells.astype(np.intp)
        for totals, weights in zip(histogram, weights_per_stat, strict=True):
            totals[start:end] += np.bincount(cell_indices, weights, end - start).astype(
                np.int64
            )


def _node_row_indices(path: Path, cells: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.all([_goes_left(split, cells) == is_left for split, is_left in path], axis=0)
    )


def _leaf_indices(
    leaves: Sequence[tuple[Path, np.integer]], cells: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, given a tree's (path, leaf index) pairs."""
    path, first_leaf_id = leaves[0]
    if not path:
        return first_leaf_id
    split, _ = path[0]
    left, right = (
        _leaf_indices(
            [
                (leaf_path[1:], leaf_id)
                for leaf_path, leaf_id in leaves
                if leaf_path[0] == (split, is_left)
            ],
            cells,
        )
        for is_left in (True, False)
    )
    # Branchless equivalent of `np.where`, avoiding per-row branch mispredictions.
    return right ^ (_goes_left(split, cells).view(np.uint8) * (left ^ right))


def _goes_left(split: BinSplit, cells: np.ndarray) -> np.ndarray:
    feature, first_bin, last_bin = split
    # Cells are unsigned, so those below the first bin wrap around and fail the comparison.
    return cells[feature] - 2 * first_bin < 2 * (last_bin - first_bin + 1)


def _cell_dtype(offsets: np.ndarray) -> np.dtype:
    return np.min_scalar_type(np.diff(offsets).max())
