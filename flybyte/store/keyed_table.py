"""Named, versioned Parquet tables with one row per key.

Each write goes to a new directory and then commits a small index file listing the parts (files or directories)
that make up the table. Nothing is overwritten, so a failed write leaves the table unchanged and previously
read DataFrames stay valid. `DailyTable` and `LayeredTable` implement the storage layouts.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    isnull,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from flybyte.dates import ALL_DATES, DateRange
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    estimate_broadcast_bytes,
    keep_last,
)
from flybyte.schema import LONG, struct_type
from flybyte.sources.files import Location, NumberedFiles
from flybyte.sources.scratch import materialize_with_metrics, create_small_df

log = logging.getLogger(__name__)

# Loads a table's initial rows. It may omit rows outside the requested date range.
InitialLoader = Callable[[DateRange], DataFrame]

# Contents of an index file: its `number`, and `parts` with layout metadata for each active part.
Index = dict | None

# Stored with every row: the sequence number of the write that added it.
WRITE_COLUMN = "_write"

_INDEX = "index"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and merge rules.

    When two rows share a key, the one with greater `precedence` values is kept; ties go to the incoming row.
    A row whose `tombstone` column is true hides its key from readers.
    """

    name: str
    version: int
    schema: StructType
    key: tuple[str, ...]
    event_time: str | None = None
    precedence: tuple[str, ...] = ()
    tombstone: str | None = None

    @property
    def is_keyed_by_time(self) -> bool:
        """Whether the event time is part of the key, so a row's date never changes."""
        return self.event_time in self.key


@dataclass(frozen=True)
class Batch:
    """Rows materialized for an upsert, with statistics collected in the same pass.

    A batch can be reused for any table whose key is a subset of the key it was built for.
    """

    rows: DataFrame
    n_rows: int
    key_bytes: int
    days: list[int]
    """Sorted distinct dates in the row keys, as days since the Unix epoch."""
    report: dict[str, Any]

    @classmethod
    def of(
        cls, rows: DataFrame | Batch, spec: TableSpec, *report_aggs: Column
    ) -> Batch:
        """Stage rows in shared storage unless already staged. `report_aggs` are extra named aggregates to collect."""
        if isinstance(rows, Batch):
            return rows
        epoch_day = (
            unix_date(spec.event_time)
            if spec.is_keyed_by_time
            else lit(None).cast("int")
        )
        aggs = {
            "_n_rows": count("*"),
            "_key_bytes": estimate_broadcast_bytes(spec.key),
            "_days": collect_set(epoch_day),
            "_has_null_key": bool_or(
                array_contains(array(*map(isnull, spec.key)), True)
            ),
        }
        staged_df, metrics = materialize_with_metrics(
            rows, *(aggs[name].alias(name) for name in aggs), *report_aggs
        )
        n_rows, key_bytes, days, has_null_key = map(metrics.pop, aggs)
        if has_null_key:
            raise ValueError(f"a row for {spec.name} has a null in its key {spec.key}")
        return cls(staged_df, n_rows, key_bytes, sorted(days), metrics)


class KeyedTable(ABC):
    """A table that is created on first use and supports one writer at a time.

    Until the first write, reads fall back to `initial`, so read-only jobs can use existing data
    without copying it. `on_change` is called after each write.
    """

    def __init__(
        self,
        folder: Location,
        spec: TableSpec,
        initial: InitialLoader | None = None,
        broadcast_limit: int = MAX_BROADCAST_BYTES,
        on_change: Callable[[TableSpec], None] = lambda _: None,
    ) -> None:
        self.spec = spec
        self._spark = folder.spark
        self._folder = folder / f"{spec.name}_v{spec.version}"
        self._indexes = NumberedFiles(self._folder / _INDEX)
        self._initial = initial or (lambda _: self._scan([]))
        self._broadcast_limit = broadcast_limit
        self._on_change = on_change

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._indexes.last_entry() is not None

    def create(self) -> None:
        """Write the initial rows if the table does not exist."""
        if not self.exists():
            self._create(self._stamped(self.read(), None))

    def read(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read the rows whose event time is within `dates`."""
        if dates != ALL_DATES and self.spec.event_time is None:
            raise ValueError(f"{self.spec.name} has no event time")
        index = self._indexes.last_entry()
        return self._served(
            self._stored(index, dates) if index else self._initial(dates), dates
        )

    def read_for_join(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return the same rows as `read`, optimized for a join on the table key."""
        return self.read(dates)

    def upsert(self, rows: DataFrame | Batch) -> int:
        """Insert or replace whole rows by key and return the batch row count. An empty batch writes nothing."""
        batch = Batch.of(rows, self.spec)
        if not batch.n_rows:
            log.warning("%s: empty batch, nothing written", self.spec.name)
            return 0
        self._merge(self._indexes.last_entry(), batch)
        log.info("%s: upserted %d rows", self.spec.name, batch.n_rows)
        return batch.n_rows

    @abstractmethod
    def compact(self) -> int:
        """Compact the parts added by small upserts and return how many were merged. The rows are unchanged."""

    @abstractmethod
    def _create(self, rows: DataFrame) -> None:
        """Write the initial rows."""

    @abstractmethod
    def _stored(self, index: Index, dates: DateRange) -> DataFrame:
        """Read the current rows. Implementations may prune rows outside `dates`."""

    @abstractmethod
    def _merge(self, index: Index, batch: Batch) -> None:
        """Merge a non-empty batch into the table."""

    def _served(self, df: DataFrame, dates: DateRange) -> DataFrame:
        df = self._living(df).select(*self.spec.schema.names)
        return (
            df
            if dates == ALL_DATES
            else df.filter(dates.contains(self.spec.event_time))
        )

    def _living(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(~col(self.spec.tombstone).eqNullSafe(True))
            if self.spec.tombstone
            else df
        )

    def _stamped(self, df: DataFrame, index: Index) -> DataFrame:
        """Cast `df` to the table schema and add the write number that follows `index`."""
        typed_df = df.select(*self.spec.schema.names).to(self.spec.schema)
        return typed_df.withColumn(
            WRITE_COLUMN, lit(_next_write_number(index)).cast("long")
        )

    def _unwritten_rows(self) -> DataFrame:
        """Return the initial rows with a write number that precedes all writes."""
        return self._stamped(self._initial(ALL_DATES), None).withColumn(
            WRITE_COLUMN, col(WRITE_COLUMN) - 1
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.spec.key, (*self.spec.precedence, WRITE_COLUMN))

    def _bloom_filter(self, df: DataFrame, key_bytes: int) -> BloomFilter:
        return BloomFilter.of(
            df.select(*self.spec.key), key_bytes // ROW_OVERHEAD_BYTES
        )

    def _stored_schema(self) -> StructType:
        return struct_type(self.spec.schema, **{WRITE_COLUMN: LONG})

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_small_df(self._spark, [], self._stored_schema())
        paths = ((self._folder / name).path for name in parts)
        return self._spark.read.schema(self._stored_schema()).parquet(*paths)

    def _commit(self, parts: dict, index: Index, **layout: int) -> None:
        replaced_parts = [name for name in get_index_parts(index) if name not in parts]
        self._indexes.add_entry(
            {"parts": parts, "replaced": replaced_parts, **layout}, after=index
        )
        self._on_change(self.spec)


def get_index_parts(index: Index) -> dict:
    """Return the metadata for each active part in `index`."""
    return index["parts"] if index else {}


def new_folder_name(index: Index) -> str:
    """Generate a unique directory name for the write that follows `index`."""
    return f"{_next_write_number(index)}-{uuid.uuid4().hex}"


def superseded_paths(folder: Location) -> list[str]:
    """List the files and directories replaced by later writes, across all tables under `folder`."""
    return [
        (folder / table / part).path
        for table in folder.names()
        for entry in NumberedFiles(folder / table / _INDEX).entries()
        for part in entry["replaced"]
    ]


def _next_write_number(index: Index) -> int:
    return index["number"] + 1 if index else 0
