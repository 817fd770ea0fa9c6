"""Queries that read, flatten and audit the landed API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flybyte.dates import ALL_DATES, DateRange, feed_week, single_day
from flybyte.operators import catalog, feed, orbits, responses
from flybyte.operators.features import enforce_types
from flybyte.plans.rejects import inspect_feed, quarantine_rejected_objects
from flybyte.queries import RUN_DATE
from flybyte.schema import FEED_RESPONSE_SCHEMA, FLAT_COLUMNS
from flybyte.sources import landing
from flybyte.sources.scratch import new_scratch_path
from flybyte.sources.tables import InputTables
from flybyte.store.workspace import Workspace


def feed_scan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Land the feed as JSON files, summarize each usable response and flag its ingestion windows."""
    workspace = Workspace(spark, data_dir)
    landing_dir = new_scratch_path(spark, "feed")
    landing.land_feed(workspace.tables.feed, landing_dir)
    scanned_df = landing.filter_feed_by_date(
        landing.scan_lines(spark.read, landing_dir, FEED_RESPONSE_SCHEMA), dates
    )
    return inspect_feed(workspace.store, scanned_df, f"feed_{dates}").withColumns(
        {
            "in_daily_window": feed.requested_within(single_day(run_date)),
            "in_weekly_window": feed.requested_within(feed_week(run_date)),
        }
    )


def catalog_scan(
    spark: SparkSession,
    data_dir: str,
    start_page: int = 0,
    max_pages: int | None = None,
) -> DataFrame:
    """Land the catalog as JSON files and summarize the latest usable response for each page."""
    landing_dir = new_scratch_path(spark, "catalog")
    landing.land_responses(InputTables(spark, data_dir).catalog, landing_dir)
    return catalog.describe_pages(
        landing.read_catalog(spark, landing_dir, start_page, max_pages)
    )


def feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every asteroid ID in the feed with its position, to determine which lookups are needed."""
    return feed.feed_ids(InputTables(spark, data_dir).feed)


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed to one row per well-formed object."""
    return feed.flatten_feed(InputTables(spark, data_dir).feed)


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each catalog page to one row per well-formed object, keeping duplicates."""
    return catalog.flatten_catalog(InputTables(spark, data_dir).catalog)


def lookup_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten lookups to one row per past or future approach of each object."""
    return orbits.flatten_lookups(InputTables(spark, data_dir).lookups)


def catalog_first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flattened catalog, keeping each object's first row in page order."""
    return catalog.deduplicate_catalog(InputTables(spark, data_dir).catalog)


def catalog_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of catalog pages that still need to be fetched."""
    return catalog.find_page_gaps(InputTables(spark, data_dir).catalog)


def orbital_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orbit of every usable lookup, including superseded ones to track revisions."""
    return enforce_types(
        orbits.usable_orbits(InputTables(spark, data_dir).lookups)
    ).distinct()


def orbital_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orbit of every object in the feed, with nulls where the lookup failed."""
    tables = InputTables(spark, data_dir)
    return orbits.orbits_for_feed_objects(tables.feed, tables.lookups)


def orbital_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the flattened feed with orbits from the latest lookups, replacing any embedded ones."""
    tables = InputTables(spark, data_dir)
    flattened_df = feed.flatten_feed(tables.feed)
    enriched_df = orbits.attach_orbits(
        flattened_df, orbits.latest_orbits(tables.lookups)
    )
    return enriched_df.select(*feed.FEED_POSITION, orbits.LOOKUP_ID, *FLAT_COLUMNS)


def point_in_time_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed object to its orbit as of fetch time, so later revisions don't leak into replays."""
    tables = InputTables(spark, data_dir)
    return orbits.orbits_as_of_fetch(tables.feed, tables.lookups)


def orbit_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows that were missing an orbit, backfilled from any successful lookup."""
    tables = InputTables(spark, data_dir)
    return orbits.backfill_missing_orbits(tables.parsed, tables.lookups)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, parsed, hazardous and unique objects per feed request window."""
    return feed.ingest_summary(InputTables(spark, data_dir).feed)


def rejected_objects(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine the feed and catalog objects that fail parsing and return their rejection reasons."""
    workspace = Workspace(spark, data_dir)
    quarantined_df = quarantine_rejected_objects(
        workspace.store, workspace.tables.feed, workspace.tables.catalog, run_date
    )
    return quarantined_df.drop("object_json")


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed and redelivered responses per endpoint and day."""
    tables = InputTables(spark, data_dir)
    return responses.summarize_response_health(
        {"feed": tables.feed, "lookup": tables.lookups, "catalog": tables.catalog}
    )
