"""Parse feed responses, which list the approaching objects for each day of a requested date window.

Bodies are parsed before any shuffle. Redelivered responses are deduplicated afterwards, on the smaller results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    flatten,
    map_keys,
    map_values,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from flybyte.dates import DateRange
from flybyte.functions.objects import (
    OBJECT_SCHEMA,
    VARIANT,
    validation_error,
    first_approach,
    is_hazardous,
)
from flybyte.operators.entries import (
    ENTRY,
    WELL_FORMED,
    rejected_entries,
    filter_well_formed,
    with_flat_columns,
)
from flybyte.operators.responses import (
    extract_body_field,
    is_usable,
    parse_usable_responses,
    parse_responses,
)
from flybyte.schema import LABEL, OBJECT_ID, STRING, struct_type

# An entry's position in the feed. Among duplicates of an approach, the later position is the newer.
FEED_POSITION = ("response_id", "date_key", "list_position")

_ID_ONLY = struct_type(id=STRING)


def requested_within(date_range: DateRange) -> Column:
    """Check whether a response's request window falls entirely within `date_range`."""
    return date_range.contains("start_date") & date_range.contains("end_date")


def flatten_feed(responses: DataFrame) -> DataFrame:
    """Flatten the feed to one row per well-formed entry, position columns first."""
    return filter_well_formed(feed_entries(responses)).distinct()


def feed_entries(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each entry's position, well-formed flag and flat columns, without a shuffle.

    Redelivered responses produce duplicate rows. A usable response with no entries produces a malformed
    row with a null `list_position`. `passthrough_columns` are extra response columns to include.
    """
    entries_df = _entries(
        responses, OBJECT_SCHEMA, *passthrough_columns, with_empty=True
    )
    return with_flat_columns(entries_df, fallback_date=col("date_key"))


def intake_counts() -> list[Column]:
    """Build aggregates over distinct `feed_entries`: objects received, rows parsed and hazardous parsed rows."""
    return [
        count("list_position").alias("objects_received"),
        count_if(WELL_FORMED).alias("rows_parsed"),
        count_if(col(WELL_FORMED) & (col(LABEL) == 1)).alias("hazardous_rows"),
    ]


def total_intake(entries_df: DataFrame) -> DataFrame:
    """Aggregate `feed_entries` into one row of `intake_counts`, counting redelivered responses once.

    Duplicate responses are identical, so each list's counts are divided by the occurrences of its first entry.
    This shuffles one row per list instead of one per object.
    """
    n_copies = count_if(col("list_position") == 0).alias("n_copies")
    list_counts_df = entries_df.groupBy("response_id", "date_key").agg(
        n_copies, struct(*intake_counts()).alias("seen")
    )
    count_names = list_counts_df.schema["seen"].dataType.names
    deduplicated_totals = (
        zeroifnull(F.sum(expr(f"seen.{name} div n_copies"))).alias(name)
        for name in count_names
    )
    return list_counts_df.filter("n_copies > 0").agg(*deduplicated_totals)


def feed_ids(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the position and id of every entry with a non-null id, including malformed entries.

    `passthrough_columns` are extra response columns to include.
    """
    ids_df = _entries(responses, _ID_ONLY, *passthrough_columns).withColumn(
        OBJECT_ID, col(ENTRY)["id"]
    )
    return ids_df.filter(col(OBJECT_ID).isNotNull()).drop(ENTRY).distinct()


def rejected_feed_objects(responses: DataFrame) -> DataFrame:
    """Return the malformed entries that `flatten_feed` drops."""
    return rejected_entries(_entries(responses, VARIANT))


def describe_feed(responses: DataFrame) -> DataFrame:
    """Return the request window, date count and object count of each usable response."""
    return describe_documents(parse_usable_responses(responses)).distinct()


def describe_documents(documents_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the `describe_feed` columns plus `passthrough_columns` for every parsed response row."""
    return documents_df.withColumn("days", _listing(struct_type())).select(
        "response_id",
        "start_date",
        "end_date",
        zeroifnull(array_size(map_keys("days"))).alias("n_dates"),
        zeroifnull(array_size(_flatten_listing(col("days"))))
        .cast("long")
        .alias("n_objects"),
        *passthrough_columns,
    )


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Count the responses and the received, parsed, hazardous and unique objects per request window."""
    entry = col(ENTRY)
    position = col("position")
    parsed_id = col("parsed_id")
    # The outer explode keeps one row per empty response, so the bodies are read only once.
    exploded_entries = posexplode_outer(
        _flatten_listing(_listing(OBJECT_SCHEMA))
    ).alias("position", ENTRY)
    entries_df = (
        parse_responses(responses)
        .withColumn("usable", is_usable())
        .select("response_id", "start_date", "end_date", "usable", exploded_entries)
        .withColumn(
            "parsed_id",
            when(validation_error(entry, first_approach(entry)).isNull(), entry["id"]),
        )
        .withColumn("hazardous", is_hazardous(entry) == 1)
        .drop(ENTRY)
        .distinct()
    )
    is_first_in_response = zeroifnull(position) == 0
    return entries_df.groupBy("start_date", "end_date").agg(
        count_if(is_first_in_response).alias("n_responses"),
        count_if(is_first_in_response & col("usable")).alias("n_usable"),
        count(position).alias("objects_received"),
        count(parsed_id).alias("rows_parsed"),
        count_if(parsed_id.isNotNull() & col("hazardous")).alias("hazardous_rows"),
        count_distinct(parsed_id).alias("unique_objects"),
    )


def _listing(entry_type: DataType) -> Column:
    return extract_body_field(
        "near_earth_objects", MapType(STRING, ArrayType(entry_type))
    )


def _flatten_listing(listing: Column) -> Column:
    return flatten(array_compact(map_values(listing)))


def _entries(
    responses: DataFrame,
    entry_type: DataType,
    *passthrough_columns: str,
    with_empty: bool = False,
) -> DataFrame:
    response_columns = ("response_id", *passthrough_columns)
    entries_df = (
        parse_usable_responses(responses)
        .select(
            *response_columns,
            explode_outer(_listing(entry_type)).alias("date_key", "listed"),
        )
        .select(
            *response_columns,
            "date_key",
            posexplode_outer("listed").alias("list_position", ENTRY),
        )
    )
    return (
        entries_df
        if with_empty
        else entries_df.filter(col("list_position").isNotNull())
    )
