"""API responses stored as JSON Lines, with one line per call and the response body as a string.

A truncated or multi-line body therefore can't corrupt adjacent lines. If a line itself was corrupted during
landing, scans return it with `damage` set so that the caller can quarantine it, while reads drop it.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flybyte.dates import ALL_DATES, DateRange
from flybyte.operators.catalog import select_pages
from flybyte.operators.responses import DAMAGE, DAMAGED_TEXT, FILE, drop_corrupt_records
from flybyte.schema import (
    CATALOG_RESPONSE_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    STRING,
    request_fields,
    struct_type,
)

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CORRUPT_RECORD_COLUMN = "unreadable_line"


def land_feed(responses: DataFrame, folder: str) -> None:
    """Append feed responses to `folder`, partitioned by the requested start date."""
    # Range partitioning keeps a low-volume day in one file and splits a high-volume day across tasks.
    n_partitions = max(responses.rdd.getNumPartitions(), 1)
    partitioned_df = responses.repartitionByRange(
        n_partitions, "start_date", "response_id"
    )
    _writer(partitioned_df).partitionBy("start_date").json(folder)


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append catalog or lookup responses to `folder`."""
    _writer(responses).json(folder)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, schema: StructType
) -> DataFrame:
    """Read each line with its `file` path, setting `damage` if it is malformed or lacks a required field."""
    read_schema = struct_type(schema, **{_CORRUPT_RECORD_COLUMN: STRING})
    lines_df = reader.json(
        folder,
        read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    required_columns = (
        "response_id",
        *(field.name for field in request_fields(schema)),
    )
    is_incomplete = array_contains(array(*map(isnull, required_columns)), True)
    error_reason = when(isnotnull(_CORRUPT_RECORD_COLUMN), _CORRUPT_RECORD_COLUMN).when(
        is_incomplete, "incomplete_line"
    )
    corrupt_text = when(
        error_reason.isNotNull(),
        coalesce(_CORRUPT_RECORD_COLUMN, to_json(struct(*schema.names))),
    )
    file_path = col("_metadata.file_path")
    return lines_df.select(
        *schema.names,
        file_path.alias(FILE),
        error_reason.alias(DAMAGE),
        corrupt_text.alias(DAMAGED_TEXT)
    )


def filter_feed_by_date(responses: DataFrame, dates: DateRange) -> DataFrame:
    """Keep responses whose request window is within `dates`, plus corrupt records in those date partitions."""
    return responses.filter(
        dates.contains("start_date") & (isnotnull(DAMAGE) | dates.contains("end_date"))
    )


def read_feed(
    spark: SparkSession, folder: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read landed feed responses whose request window is within `dates`, pruning other partitions."""
    return drop_corrupt_records(
        filter_feed_by_date(scan_lines(spark.read, folder, FEED_RESPONSE_SCHEMA), dates)
    )


def read_catalog(
    spark: SparkSession, folder: str, start_page: int = 0, max_pages: int | None = None
) -> DataFrame:
    """Read landed catalog responses for up to `max_pages` pages, starting at `start_page`."""
    return select_pages(
        drop_corrupt_records(scan_lines(spark.read, folder, CATALOG_RESPONSE_SCHEMA)),
        start_page,
        max_pages,
    )


def _writer(responses: DataFrame) -> DataFrameWriter:
    return responses.write.mode("append").option("timestampFormat", _MICROSECOND_FORMAT)
