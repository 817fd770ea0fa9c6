"""Assign values to bins defined by sorted cut points."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value with the UDF so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CutPoints = Mapping[str, Sequence[float]]


def bin_indices(cut_points: CutPoints) -> Column:
    """Return an array with the bin index of each column in `cut_points`. Indices increase with the value.

    Each cut point has its own odd-numbered bin. Values between two cut points share an even-numbered bin.
    """
    sorted_points = [
        np.unique(np.asarray(points, dtype=float)) for points in cut_points.values()
    ]

    @arrow_udf("array<int>")
    def assign_bins_udf(*columns: pa.Array) -> pa.Array:
        indices = np.stack(list(map(_assign_bins, columns, sorted_points)), axis=1)
        offsets = np.arange(0, indices.size + 1, len(columns), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, indices.ravel())

    return assign_bins_udf(*(col(name).cast("double") for name in cut_points))


def is_cut_point_bin(bin_col: str) -> Column:
    """Return whether the bin index corresponds to a cut point."""
    return col(bin_col) % 2 == 1


def _assign_bins(column: pa.Array, points: np.ndarray) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    n_below = points.searchsorted(values)
    is_cut_point = np.append(points, np.nan)[n_below] == values
    return (2 * n_below + is_cut_point).astype(np.int32)
