"""Count positive and negative labels per distinct score on Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_KEY_FIELDS = {"position": pa.int32(), "slice": pa.int32()}
SCORE_COUNTS_SCHEMA = pa.schema(
    {
        **_SLICE_KEY_FIELDS,
        "label": pa.int32(),
        "scores": pa.list_(pa.float64()),
        "counts": pa.list_(pa.int32()),
    }
)
SLICE_TOTALS_SCHEMA = pa.schema(
    {
        **_SLICE_KEY_FIELDS,
        "n_positive": pa.int64(),
        "n_negative": pa.int64(),
        "wins": pa.float64(),
    }
)

_BUFFER_BYTES = 8 << 20

Scorer = Callable[[pa.Table], Iterable[np.ndarray]]


class ScoreSeries(NamedTuple):
    """A series of scores per row. `compute` takes a table of `inputs` and yields one array per position."""

    inputs: Sequence[Column]
    compute: Scorer


class SliceBoundaries(NamedTuple):
    """Ascending score boundaries (`knots`) per position. Each interval is split into `steps` slices."""

    knots: np.ndarray
    steps: int

    def numbers(self, position: int, scores: np.ndarray) -> np.ndarray:
        """Return the slice id of each score. Ids are non-decreasing in the score."""
        knots = self.knots[position]
        intervals = knots[1:-1].searchsorted(scores, "right")
        widths = np.diff(knots)[intervals]
        fractions = np.divide(
            scores - knots[intervals],
            widths,
            out=np.zeros(len(scores)),
            where=widths > 0,
        )
        return intervals * self.steps + (fractions * self.steps).clip(
            0, self.steps - 1
        ).astype(int)


def array_series(scores_col: Column) -> ScoreSeries:
    """Build a `ScoreSeries` from a column of equal-length score arrays."""

    def compute(table: pa.Table) -> np.ndarray:
        return pc.list_flatten(table["scores"]).to_numpy().reshape(len(table), -1).T

    return ScoreSeries([scores_col.alias("scores")], compute)


def pack_score_counts(
    compute: Scorer, slicing: SliceBoundaries | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate (label, *inputs) rows into `SCORE_COUNTS_SCHEMA` rows by position, slice and label."""
    for table in _coalesce_batches(batches):
        for label in table[0].unique().drop_null().to_pylist():
            for position, scores in enumerate(
                compute(table.filter(pc.equal(table[0], label)))
            ):
                yield _count_scores(slicing, label, position, scores)


def count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    """Return one slice's class counts and concordant pair count as a `SLICE_TOTALS_SCHEMA` row.

    A pair is concordant if the positive scores higher than the negative. Ties count as half.
    """
    (neg_scores, neg_counts), (pos_scores, pos_counts) = (
        _sorted_score_counts(tallies, label) for label in (0, 1)
    )
    neg_cumsum = np.concatenate(([0.0], np.cumsum(neg_counts)))
    n_below, n_at_or_below = (
        neg_cumsum[neg_scores.searchsorted(pos_scores, side)]
        for side in ("left", "right")
    )
    totals = (
        pos_counts.sum(),
        neg_counts.sum(),
        np.sum(pos_counts * (n_below + n_at_or_below)) / 2,
    )
    key_columns = tallies["position"][:1], tallies["slice"][:1]
    return pa.table(
        [*key_columns, *([total] for total in totals)], schema=SLICE_TOTALS_SCHEMA
    )


def _count_scores(
    slicing: SliceBoundaries | None, label: int, position: int, raw_scores: np.ndarray
) -> pa.RecordBatch:
    scores, counts = np.unique(raw_scores, return_counts=True)
    slice_ids = (
        slicing.numbers(position, scores) if slicing else np.zeros(len(scores), int)
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    offsets = np.append(starts, len(scores)).astype(np.int32)
    key_columns = (
        key.astype(np.int32)
        for key in np.broadcast_arrays(position, slice_ids[starts], label)
    )
    list_columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (scores, counts.astype(np.int32))
    )
    return pa.record_batch([*key_columns, *list_columns], schema=SCORE_COUNTS_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches so more duplicate scores are aggregated and each output row holds more scores."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sorted_score_counts(
    tallies: pa.Table, label: int
) -> tuple[np.ndarray, np.ndarray]:
    label_rows = tallies.filter(pc.equal(tallies["label"], label))
    scores, counts = (
        pc.list_flatten(label_rows[name]).to_numpy() for name in ("scores", "counts")
    )
    order = np.argsort(scores)
    return scores[order], counts[order]
