"""Utilities for running Arrow code in Spark tasks with bounded memory."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flybyte.llm.arrays import bounded_slices

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 256
_BATCH_BYTES = 3 * SLICE_BYTES
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class CachedBroadcast:
    """A broadcast object deserialized once per Python worker, so that its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._holder = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        """Return this worker's copy, deserializing it on first access."""
        cache = self._holder.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    Each task keeps several off-heap copies of a batch, and Spark's default allows 64 MB per batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `limit` bytes of `text`. A longer text gets its own slice."""
    for batch in _release_memory_after(batches):
        yield from (
            batch[row_slice] for row_slice in _slice_by_size(batch["text"], limit)
        )


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to size-bounded slices of a binary or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _release_memory_after(batches):
            yield from (
                function(values[row_slice])
                for row_slice in _slice_by_size(values, SLICE_BYTES)
            )

    return arrow_udf(apply, return_type)


def _slice_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(lengths.fill_null(0).to_numpy() + _ROW_BYTES, limit)


def _release_memory_after[Item](batches: Iterable[Item]) -> Iterator[Item]:
    """Run garbage collection, yield the batches, then release unused Arrow memory.

    Workers are reused across jobs and would otherwise retain an earlier job's data, such as its model.
    """
    gc.collect()
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
