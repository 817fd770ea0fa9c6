"""Parse paginated catalogue responses, in which each object includes its orbital data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from flybyte.functions.objects import OBJECT_SCHEMA, VARIANT
from flybyte.operators.entries import (
    ENTRY,
    keep_latest_responses,
    rejected_entries,
    with_flat_columns,
)
from flybyte.operators.keyed import keep_first
from flybyte.operators.ordered import with_previous
from flybyte.operators.responses import extract_body_field, parse_responses
from flybyte.schema import FLAT_COLUMNS, LONG, OBJECT_ID, struct_type
from flybyte.sources.scratch import materialize

PAGE = "page_number"
CATALOG_POSITION = (PAGE, "list_position")


def select_pages(
    responses: DataFrame, start_page: int = 0, max_pages: int | None = None
) -> DataFrame:
    """Filter responses to `max_pages` pages starting at `start_page`; None or 0 means no limit."""
    if start_page < 0 or (max_pages or 0) < 0:
        raise ValueError("the start page and the page limit must not be negative")
    selected_df = responses.filter(col(PAGE) >= start_page)
    return (
        selected_df.filter(col(PAGE) < start_page + max_pages)
        if max_pages
        else selected_df
    )


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """Flatten each page's current response to one row per well-formed object, position columns first.

    The current response is the latest usable one whose total page count includes that page.
    """
    exploded_entries = posexplode_outer(_listing(OBJECT_SCHEMA)).alias(
        "list_position", ENTRY
    )
    entries_df = (
        parse_responses(responses)
        .filter(_is_page_in_range())
        .select(PAGE, "response_id", exploded_entries)
    )
    return keep_latest_responses(with_flat_columns(entries_df), PAGE).drop(
        "response_id"
    )


def deduplicate_catalog(responses: DataFrame) -> DataFrame:
    """Keep each object's first row in page order, even if incomplete, and count its occurrences."""
    deduplicated_df = keep_first(
        flatten_catalog(responses), [OBJECT_ID], CATALOG_POSITION, n_copies=count("*")
    )
    return deduplicated_df.select(*FLAT_COLUMNS, *CATALOG_POSITION, "n_copies")


def rejected_catalog_objects(responses: DataFrame) -> DataFrame:
    """Return the malformed objects from all usable responses, including superseded ones."""
    return rejected_entries(
        parse_responses(responses).select("response_id", _explode_listing(VARIANT))
    )


def describe_pages(responses: DataFrame) -> DataFrame:
    """Return the response summary and fetch count for each page that has a current response."""
    pages_df = _fetched_pages(responses).filter(col("current").isNotNull())
    return pages_df.select(PAGE, "current.*", "n_fetches")


def find_page_gaps(responses: DataFrame) -> DataFrame:
    """Return the page ranges with no current response, as arguments for restarting a backfill."""
    page = col(PAGE)
    pages_df = materialize(
        _fetched_pages(responses).select(
            page.cast("long"),
            col("current").isNotNull().alias("present"),
            "current.total_pages",
        )
    )
    n_pages = pages_df.agg(F.max("total_pages")).first()[0] or 0
    # Add a sentinel page just past the end so that a trailing gap is detected like any other.
    sentinel_df = pages_df.sparkSession.range(
        n_pages, n_pages + 1, numPartitions=1
    ).select("id", lit(True))
    page_status_df = (
        pages_df.filter(page.between(0, n_pages - 1))
        .select(PAGE, "present")
        .union(sentinel_df)
    )

    present_page = when(col("present"), page)
    return (
        with_previous(page_status_df, (), [PAGE], present_page, "last_present")
        .groupBy(zeroifnull(col("last_present") + 1).alias("start_page"))
        .agg(
            F.max(present_page).alias("next_present"),
            count_if(~col("present")).alias("n_failed_pages"),
        )
        .withColumn("max_pages", col("next_present") - col("start_page"))
        .filter(col("max_pages") > 0)
        .select("start_page", "max_pages", "n_failed_pages")
    )


def _is_page_in_range() -> Column:
    return extract_body_field("page.total_pages", LONG) > col(PAGE)


def _listing(entry_type: DataType) -> Column:
    return extract_body_field("near_earth_objects", ArrayType(entry_type))


def _explode_listing(entry_type: DataType) -> Column:
    return posexplode(_listing(entry_type)).alias("list_position", ENTRY)


def _fetched_pages(responses: DataFrame) -> DataFrame:
    """Return one row per requested page, with a summary of its `current` response, if any."""
    summary = struct(
        "response_id",
        extract_body_field("page.total_pages", LONG).alias("total_pages"),
        extract_body_field("page.total_elements", LONG).alias("total_elements"),
        zeroifnull(array_size(_listing(struct_type()))).alias("n_objects"),
    )
    return (
        parse_responses(responses)
        .select(
            PAGE, "response_id", when(_is_page_in_range(), summary).alias("summary")
        )
        .groupBy(PAGE)
        .agg(
            F.max("summary").alias("current"),
            count_distinct("response_id").alias("n_fetches"),
        )
    )
