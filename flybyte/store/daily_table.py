"""Keyed tables whose key includes a date. An upsert rewrites only the files that contain matching keys.

Rows are sorted by date, so each file covers a narrow date range, which is recorded in the index. An upsert
prunes files by date range, then reads their key columns and uses Spark's file metadata to locate matches.

Files that mostly contain other dates are split during the upsert: out-of-range rows are copied to separate
files without a shuffle. A stream that repeatedly updates one day therefore soon rewrites only that day.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    expr,
    lit,
    substring_index,
    unix_date,
)

from flybyte.dates import DateRange
from flybyte.store.keyed_table import (
    WRITE_COLUMN,
    Batch,
    Index,
    KeyedTable,
    new_folder_name,
    get_index_parts,
)

# Caps the write amplification of a single-row change. Overridden by `spark.sql.files.maxRecordsPerFile`.
ROWS_PER_FILE = 2_000_000

# Once this many writes have left small files on a batch's days, the upsert compacts the smaller half of them.
MAX_SMALL_WRITES = 32

# Split files that extend past a batch's date range if together they exceed this multiple of its row count.
SPLIT_RATIO = 4


class FileStats(NamedTuple):
    """Per-file statistics stored in the index. Dates are days since the Unix epoch."""

    first_day: int
    last_day: int
    n_rows: int

    def may_have(self, days: Sequence[int]) -> bool:
        """Return whether any of `days`, which must be sorted, falls within the file's date range."""
        position = bisect_left(days, self.first_day)
        return position < len(days) and days[position] <= self.last_day


class DailyTable(KeyedTable):
    """A date-sorted keyed table whose index maps each active file, as `folder/name`, to its `FileStats`."""

    def read_around(self, batch: Batch) -> DataFrame:
        """Read the stored rows for the days in `batch`."""
        files = self._files_with(self._indexes.last_entry(), batch.days)
        return (
            self._living(self._scan([*files]))
            .filter(self._is_on(batch.days))
            .drop(WRITE_COLUMN)
        )

    def replace_around(self, batch: Batch, rows: DataFrame) -> None:
        """Overwrite every day present in `batch` or `rows` with `rows`, which must be unique by key."""
        index = self._indexes.last_entry()
        new_batch = Batch.of(rows, self.spec)
        days = sorted({*batch.days, *new_batch.days})
        candidate_files = self._files_with(index, days)
        matched_files = self._files_of(
            self._located([*candidate_files]).filter(self._is_on(days))
        )
        existing_df, split_dfs = self._cut(
            {name: candidate_files[name] for name in matched_files},
            days,
            max(batch.n_rows, new_batch.n_rows),
        )
        updated_df = existing_df.filter(~self._is_on(days)).unionByName(
            self._stamped(new_batch.rows, index)
        )
        self._replace_files(index, matched_files, self._spread(updated_df), *split_dfs)

    def compact(self) -> int:
        """Compact files with under half the maximum row count, and return the number of files compacted."""
        index = self._indexes.last_entry()
        small_files = [*self._small(self._files_with(index, DateRange().day_numbers()))]
        if len(small_files) <= self._least_files():
            return 0
        self._replace_files(index, small_files, self._spread(self._scan(small_files)))
        return len(small_files)

    def _create(self, rows: DataFrame) -> None:
        self._replace_files(None, [], self._spread(rows))

    def _stored(self, index: Index, dates: DateRange) -> DataFrame:
        return self._scan([*self._files_with(index, dates.day_numbers())])

    def _merge(self, index: Index, batch: Batch) -> None:
        candidate_files = self._files_with(index, batch.days)
        replaced = sorted(
            {
                *self._files_holding([*candidate_files], batch),
                *self._piled_up(candidate_files),
            }
        )
        existing_df, split_dfs = self._cut(
            {name: candidate_files[name] for name in replaced}, batch.days, batch.n_rows
        )
        existing_df = existing_df if index else self._unwritten_rows()
        # A single shuffle both co-locates matching keys and partitions the output files.
        combined_df = self._spread(
            existing_df.unionByName(self._stamped(batch.rows, index))
        )
        self._replace_files(index, replaced, self._winners(combined_df), *split_dfs)

    def _cut(
        self, files: dict[str, FileStats], days: Sequence[int], n_changes: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the rows of `files` to merge with the changes, and any earlier or later rows to split off."""
        earlier_files = [
            name for name, stats in files.items() if stats.first_day < days[0]
        ]
        later_files = [
            name for name, stats in files.items() if stats.last_day > days[-1]
        ]
        if (
            sum(files[name].n_rows for name in {*earlier_files, *later_files})
            <= SPLIT_RATIO * n_changes
        ):
            return self._scan([*files]), []
        day = col(self.spec.event_time)
        splits = (earlier_files, day < _epoch_day_to_date(days[0])), (
            later_files,
            day > _epoch_day_to_date(days[-1]),
        )
        split_dfs = [
            self._scan(names).filter(is_out_of_range)
            for names, is_out_of_range in splits
            if names
        ]
        return self._scan([*files]).filter(self._is_within(days)), split_dfs

    def _files_with(self, index: Index, days: Sequence[int]) -> dict[str, FileStats]:
        file_stats = {
            name: FileStats(*stats) for name, stats in get_index_parts(index).items()
        }
        return {
            name: stats for name, stats in file_stats.items() if stats.may_have(days)
        }

    def _files_holding(self, files: list[str], batch: Batch) -> list[str]:
        """Find the files that contain any of the batch's keys.

        Stored keys are shuffled only if the batch's keys are too large to broadcast, and are then
        pre-filtered with a Bloom filter.
        """
        if not files:
            return []
        stored_keys = self._located(files).filter(self._is_within(batch.days))
        batch_keys = batch.rows.select(*self.spec.key)
        if batch.key_bytes <= self._broadcast_limit:
            batch_keys = broadcast(batch_keys)
        else:
            stored_keys = self._bloom_filter(batch_keys, batch.key_bytes).passing(
                stored_keys
            )
        return self._files_of(
            stored_keys.join(batch_keys, batch_keys.columns, "left_semi")
        )

    def _piled_up(self, files: dict[str, FileStats]) -> list[str]:
        """Select small files to compact. Merging the smallest writes first limits write amplification."""
        small_files = self._small(files)
        rows_per_write = Counter()
        for name, stats in small_files.items():
            rows_per_write[get_write_folder(name)] += stats.n_rows
        if len(rows_per_write) < MAX_SMALL_WRITES:
            return []
        smallest_writes = sorted(rows_per_write, key=rows_per_write.get)[
            : len(rows_per_write) // 2
        ]
        return [
            name for name in small_files if get_write_folder(name) in smallest_writes
        ]

    def _small(self, files: dict[str, FileStats]) -> dict[str, FileStats]:
        max_rows = self._file_rows()
        return {
            name: stats for name, stats in files.items() if 2 * stats.n_rows < max_rows
        }

    def _located(self, parts: list[str]) -> DataFrame:
        """Read the key columns of the given files or folders, with each row's source file in `_file`."""
        source_file = (
            substring_index("_metadata.file_path", "/", -2) if parts else lit("")
        )
        return self._scan(parts).select(*self.spec.key, source_file.alias("_file"))

    def _files_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select("_file").distinct().collect()]

    def _is_within(self, days: Sequence[int]) -> Column:
        """Build a range predicate spanning the sorted `days`, which lets Parquet skip out-of-range pages."""
        return col(self.spec.event_time).between(
            _epoch_day_to_date(days[0]), _epoch_day_to_date(days[-1])
        )

    def _is_on(self, days: Sequence[int]) -> Column:
        if not days:
            return lit(False)
        days_sql = ",".join(map(str, days))
        return self._is_within(days) & expr(
            f"unix_date(`{self.spec.event_time}`) IN ({days_sql})"
        )

    def _replace_files(
        self, index: Index, replaced: list[str], *dfs: DataFrame
    ) -> None:
        """Write each DataFrame to its own folder, then atomically commit the new files in place of `replaced`."""
        folders = [new_folder_name(index) for _ in dfs]
        removed_files = set(replaced)
        for name, df in zip(folders, dfs, strict=True):
            self._save(df, (self._folder / name).path)
        day = unix_date(self.spec.event_time)
        new_file_stats = (
            self._located(folders)
            .groupBy("_file")
            .agg(F.min(day), F.max(day), count("*"))
            .collect()
        )
        retained_files = {
            file: stats
            for file, stats in get_index_parts(index).items()
            if file not in removed_files
        }
        self._commit(
            retained_files | {file: stats for file, *stats in new_file_stats}, index
        )

    def _order(self) -> list[str]:
        return [*dict.fromkeys((self.spec.event_time, *self.spec.key))]

    def _file_rows(self) -> int:
        return (
            int(self._spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or ROWS_PER_FILE
        )

    def _least_files(self) -> int:
        return 1

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows, so adjacent days share a partition and a high-volume day spans several."""
        return rows.repartitionByRange(*self._order())

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").option(
            "maxRecordsPerFile", self._file_rows()
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        self._writer(rows.sortWithinPartitions(*self._order())).save(path)


def get_write_folder(file: str) -> str:
    """Return the folder of the write that produced `file`."""
    return file.partition("/")[0]


def _epoch_day_to_date(day: int) -> Column:
    return date_from_unix_date(lit(day))
