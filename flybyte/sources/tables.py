"""Input tables, stored in a folder with one file or subfolder per table.

Each table is stored as `<table>.parquet`. Responses may instead be landed as JSON Lines in `<table>.json`,
or as one file per response in `<table>.documents`.
"""

import re
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from flybyte import schema
from flybyte.functions.values import replace_nan_with_null
from flybyte.operators.responses import DAMAGE, DAMAGE_COLUMNS, drop_corrupt_records
from flybyte.sources.documents import scan_documents
from flybyte.sources.files import Location
from flybyte.sources.landing import scan_lines

PARQUET = "parquet"
LINES = "json"
DOCUMENTS = "documents"

FEED = "feed_responses"
LOOKUPS = "lookup_responses"
CATALOG = "catalog_responses"
PARSED = "parsed_approaches"
HISTORY = "approach_history"
PREDICTIONS = "stored_predictions"
MODELS = "model_registry"
NODES = "model_nodes"

SCHEMAS = {
    FEED: schema.FEED_RESPONSE_SCHEMA,
    LOOKUPS: schema.LOOKUP_RESPONSE_SCHEMA,
    CATALOG: schema.CATALOG_RESPONSE_SCHEMA,
    PARSED: schema.PARSED_SCHEMA,
    HISTORY: schema.FLAT_SCHEMA,
    PREDICTIONS: schema.PREDICTION_SCHEMA,
    MODELS: schema.MODEL_SCHEMA,
    NODES: schema.NODE_SCHEMA,
}

Reader = DataFrameReader | DataStreamReader


class InputTables:
    """Reads each table with its declared schema, replacing NaN with null."""

    feed = cached_property(lambda self: self.read(FEED))
    lookups = cached_property(lambda self: self.read(LOOKUPS))
    catalog = cached_property(lambda self: self.read(CATALOG))
    parsed = cached_property(lambda self: self.read(PARSED))
    history = cached_property(lambda self: self.read(HISTORY))
    predictions = cached_property(lambda self: self.read(PREDICTIONS))
    nodes = cached_property(lambda self: self.read(NODES))

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Location(spark, folder)

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input folder."""
        return self._location(table).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table, dropping the records that `scan` flags as corrupt."""
        df = self._load(self.spark.read, table, self._location(table))
        df = drop_corrupt_records(df) if DAMAGE in df.columns else df
        return (
            repartition_for_parallelism(df, "response_id")
            if "body" in df.columns
            else df
        )

    def scan(self, table: str) -> DataFrame:
        """Read all landed records of a response table, with the columns that flag corrupt records."""
        if self._format(table) == PARQUET:
            return self.read(table).withColumns(
                dict.fromkeys(DAMAGE_COLUMNS, lit(None).cast("string"))
            )
        return self._load(self.spark.read, table, self._location(table))

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files.

        By default a micro-batch reads up to 1 GiB per core, so a large backlog is committed incrementally.
        JSON responses include corrupt records, as in `scan`, which the library's streaming jobs quarantine.
        """
        if max_files_per_batch:
            reader = self.spark.readStream.option(
                "maxFilesPerTrigger", max_files_per_batch
            )
        else:
            parallelism = self.spark.sparkContext.defaultParallelism
            reader = self.spark.readStream.option(
                "maxBytesPerTrigger", parallelism << 30
            )
        location = self._location(table)
        if location.is_file():
            location = Location(self.spark, _to_glob_pattern(location.path))
        return self._load(reader, table, location)

    def _load(self, reader: Reader, table: str, location: Location) -> DataFrame:
        if self._format(table) == PARQUET:
            return replace_nan_with_null(
                reader.load(location.path, PARQUET, SCHEMAS[table])
            )
        if self._format(table) == LINES:
            return scan_lines(reader, location.path, SCHEMAS[table])
        return scan_documents(reader, location, SCHEMAS[table])

    def _format(self, table: str) -> str:
        landing_formats = (
            fmt for fmt in (LINES, DOCUMENTS) if "body" in SCHEMAS[table].names
        )
        return next(
            (
                fmt
                for fmt in landing_formats
                if (self._folder / f"{table}.{fmt}").exists()
            ),
            PARQUET,
        )

    def _location(self, table: str) -> Location:
        return self._folder / f"{table}.{self._format(table)}"


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition if `df` has fewer partitions than cores, as small Parquet files can hold much text to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def _to_glob_pattern(path: str) -> str:
    """Return a glob that matches only `path`, because the streaming file source rejects a plain file path."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
