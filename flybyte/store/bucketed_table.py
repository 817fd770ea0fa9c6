"""Daily tables that are also bucketed by key, so that they can be joined without a shuffle.

Spark reads bucketing metadata only from its catalog. Files are therefore written through a temporary external
table, and read for joins through a persistent one with a partition per write. The index remains the source of
truth for active files: if a session loses its catalog, the entries are recreated on demand.
"""

import hashlib
import logging
import uuid
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from flybyte.dates import ALL_DATES, DateRange
from flybyte.sources.files import Location, NumberedFiles
from flybyte.store.daily_table import DailyTable, FileStats, get_write_folder
from flybyte.store.keyed_table import Batch, Index, TableSpec, get_index_parts

log = logging.getLogger(__name__)

# A join sorts each bucket in one task. A table that exceeds this many rows per bucket needs more buckets.
BUCKET_ROWS = 20_000_000

# At this many batch rows per bucket, bucket pruning would skip fewer than 2% of buckets.
_FULL_SCAN_ROWS_PER_BUCKET = 4

_FOLDER_COLUMN = "write_folder"


class BucketedTable(DailyTable):
    """A bucketed daily table. All such tables in a folder share one bucket count, set by the first write.

    The count is `n_buckets`, by default the core count rounded up to a power of two. Writes and joins run one
    task per bucket. The full key is hashed, so high-volume days or objects don't cause skew.

    Only `rebucket` changes the count. Each index records the bucket count of its own files, so reads stay
    consistent during rebucketing.
    """

    def __init__(
        self,
        folder: Location,
        spec: TableSpec,
        n_buckets: int | None = None,
        **kwargs: Any,
    ) -> None:
        super().__init__(folder, spec, **kwargs)
        self._wanted_buckets = n_buckets
        self._layouts = NumberedFiles(folder / "_buckets")

    def read_for_join(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read rows with an event time in `dates` through the catalog, so Spark knows they are bucketed by key."""
        index = self._indexes.last_entry()
        files = self._files_with(index, dates.day_numbers())
        if not files:
            return self.read(dates)
        folders = sorted({*map(get_write_folder, files)})
        file_names = (file.partition("/")[2] for file in files)
        # Spark prunes its file listing with both predicates, so superseded files are never opened.
        is_active = f"{_FOLDER_COLUMN} IN ({_to_sql_literals(folders)}) AND _metadata.file_name IN ({_to_sql_literals(file_names)})"
        table_name = self._catalog_table(folders, index["n_buckets"])
        return self._served(self._spark.table(table_name).filter(is_active), dates)

    def rebucket(self, n_buckets: int) -> None:
        """Rewrite the table into `n_buckets`. Other tables in the folder are rebucketed on their next write."""
        if not 1 <= n_buckets <= self._max_buckets():
            raise ValueError(
                f"a table takes 1 to {self._max_buckets()} buckets, not {n_buckets}"
            )
        layout = self._layouts.last_entry()
        index = self._indexes.last_entry()
        if not layout or layout["n_buckets"] != n_buckets:
            self._layouts.add_entry({"n_buckets": n_buckets}, after=layout)
        self._wanted_buckets = n_buckets
        if index and index["n_buckets"] != n_buckets:
            self._replace_files(index, [])

    def fitting_buckets(self) -> int:
        """Return the bucket count, doubled (within Spark's limit) until buckets average at most `BUCKET_ROWS`."""
        n_rows = sum(
            FileStats(*stats).n_rows
            for stats in get_index_parts(self._indexes.last_entry()).values()
        )
        n_buckets = self._n_buckets()
        while n_rows > n_buckets * BUCKET_ROWS and 2 * n_buckets <= self._max_buckets():
            n_buckets *= 2
        return n_buckets

    def _n_buckets(self) -> int:
        """Return the bucket count for new writes, persisting it on first use."""
        if not (layout := self._layouts.last_entry()):
            default_buckets = (
                1 << (self._spark.sparkContext.defaultParallelism - 1).bit_length()
            )
            layout = {"n_buckets": self._wanted_buckets or default_buckets}
            self._layouts.add_entry(layout, after=None)
        stored_buckets = layout["n_buckets"]
        if self._wanted_buckets not in (None, stored_buckets):
            raise ValueError(
                f"this store was written with {stored_buckets} buckets, not {self._wanted_buckets}"
            )
        return stored_buckets

    def _max_buckets(self) -> int:
        return int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def _files_holding(self, files: list[str], batch: Batch) -> list[str]:
        """Find the files that contain any of the batch's keys, using bucket pruning for small batches."""
        index = self._indexes.last_entry()
        if files and batch.n_rows < _FULL_SCAN_ROWS_PER_BUCKET * index["n_buckets"]:
            bucket_expr = pmod(F.hash(*self._order()), lit(index["n_buckets"]))
            batch_buckets = {
                bucket_id
                for (bucket_id,) in self._stamped(batch.rows, index)
                .select(bucket_expr)
                .collect()
            }
            files = [file for file in files if _parse_bucket_id(file) in batch_buckets]
        return super()._files_holding(files, batch)

    def _replace_files(
        self, index: Index, replaced: list[str], *dfs: DataFrame
    ) -> None:
        if index and index["n_buckets"] != self._n_buckets():
            remaining_files = sorted(get_index_parts(index).keys() - replaced)
            full_df = reduce(DataFrame.unionByName, dfs, self._scan(remaining_files))
            replaced = [*replaced, *remaining_files]
            dfs = (self._spread(full_df),)
        super()._replace_files(index, replaced, *dfs)
        if self.fitting_buckets() > self._n_buckets():
            log.warning(
                "%s has outgrown its buckets; compact the store", self.spec.name
            )

    def _commit(self, parts: dict, index: Index, **layout: int) -> None:
        super()._commit(parts, index, **layout, n_buckets=self._n_buckets())

    def _least_files(self) -> int:
        return self._n_buckets() if self.exists() else 1

    def _spread(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._n_buckets(), *self._order())

    def _save(self, rows: DataFrame, path: str) -> None:
        table_name = f"{self.spec.name}_{uuid.uuid4().hex}"
        bucket_columns = self._order()
        self._writer(rows).bucketBy(self._n_buckets(), *bucket_columns).sortBy(
            *bucket_columns
        ).saveAsTable(table_name, path=path)
        self._spark.sql(f"DROP TABLE {table_name}")

    def _catalog_table(self, folders: list[str], n_buckets: int) -> str:
        """Register an external table over all files in `folders` and return its name."""
        bucket_columns = ", ".join(self._order())
        table_hash = hashlib.sha256(
            f"{n_buckets} {self._folder.path}".encode()
        ).hexdigest()[:16]
        table_name = f"{self.spec.name}_files_{table_hash}"
        location = self._folder.qualified()
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self._stored_schema().toDDL()}, {_FOLDER_COLUMN} STRING)
            USING parquet PARTITIONED BY ({_FOLDER_COLUMN})
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {n_buckets} BUCKETS
            LOCATION {_to_sql_literals([location])}"""
        )
        partitions = (
            f"PARTITION ({_FOLDER_COLUMN} = '{folder}') LOCATION {_to_sql_literals([f'{location}/{folder}'])}"
            for folder in folders
        )
        self._spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        return table_name


def _parse_bucket_id(file: str) -> int:
    """Parse the bucket ID that Spark appends to a file name, as in `part-00003-<id>_00003.c000.parquet`."""
    return int(file.partition(".")[0].rpartition("_")[2])


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(
        "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
        for value in values
    )
