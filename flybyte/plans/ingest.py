"""Ingestion jobs that load raw responses or parsed rows into the feature store.

All jobs are idempotent: a rerun, even after an interruption, leaves both feature tables in the same state.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from flybyte.dates import ALL_DATES, DateRange, feed_week, single_day
from flybyte.errors import EmptyBatchError, InvalidDateError
from flybyte.operators.catalog import deduplicate_catalog, select_pages
from flybyte.operators.entries import filter_well_formed
from flybyte.operators.features import (
    build_feature_rows,
    invalid_date_rows,
    filter_storable_rows,
)
from flybyte.operators.feed import (
    FEED_POSITION,
    feed_entries,
    requested_within,
    total_intake,
)
from flybyte.operators.history import latest_per_approach
from flybyte.operators.keyed import keep_last, prefilter_by_keys
from flybyte.operators.ledger import LEDGER_ROWS, feed_ledger
from flybyte.operators.orbits import attach_orbits, latest_orbits, revised_rows
from flybyte.schema import APPROACH_DATE, APPROACH_KEY, LABEL, OBJECT_ID, ORBIT_COLUMNS
from flybyte.sources.scratch import materialize, materialize_with_metrics
from flybyte.store.feature_store import HISTORY_SPEC, FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec

log = logging.getLogger(__name__)

LEDGER = TableSpec(
    "feed_ledger", 1, LEDGER_ROWS, key=("run_date",), event_time="run_date"
)


class FeedStats(NamedTuple):
    """Feed counts taken before any rows are rejected. Redelivered responses are counted once."""

    objects_received: int
    rows_parsed: int
    hazardous_rows: int


@dataclass(frozen=True)
class IngestResult:
    """The upserted feature rows (one per approach), their counts, and optional feed stats in `intake`."""

    batch: DataFrame
    n_rows: int
    n_objects: int
    n_hazardous: int
    intake: FeedStats | None = None


def ingest_day(
    store: FeatureStore,
    feed: DataFrame,
    lookups: DataFrame,
    run_date: date,
    strict: bool = False,
) -> IngestResult:
    """Ingest the feed for the run date. Raise `EmptyBatchError` if it has no storable rows."""
    result = ingest_feed(store, feed, lookups, single_day(run_date), strict)
    if not result.n_rows:
        raise EmptyBatchError(f"the feed of {run_date} holds no storable row")
    return result


def ingest_week(
    store: FeatureStore,
    feed: DataFrame,
    lookups: DataFrame,
    run_date: date,
    start: date | None = None,
    strict: bool = False,
) -> IngestResult:
    """Ingest seven days of the feed from `start`, defaulting to the week before the run date."""
    return ingest_feed(store, feed, lookups, feed_week(run_date, start), strict)


def ingest_feed(
    store: FeatureStore,
    feed: DataFrame,
    lookups: DataFrame,
    date_range: DateRange = ALL_DATES,
    strict: bool = False,
) -> IngestResult:
    """Ingest the feed responses requested within `date_range`, enriched with orbits from `lookups`."""
    flattened_df, feed_stats = flatten_feed_with_stats(
        feed.filter(requested_within(date_range))
    )
    quarantine_invalid_dates(store, flattened_df, f"feed_{date_range}", strict)
    orbits_df = latest_orbits(
        prefilter_by_keys(lookups, flattened_df.select(OBJECT_ID).distinct())
    )
    features_df = build_feature_rows(
        attach_orbits(deduplicate_feed(flattened_df), orbits_df, "inner")
    )
    return replace(merge_batch(features_df, store.add_features), intake=feed_stats)


def backfill_catalog(
    store: FeatureStore,
    catalog: DataFrame,
    start_page: int = 0,
    max_pages: int | None = None,
    strict: bool = False,
) -> IngestResult:
    """Upsert one row per object from `max_pages` pages, starting at `start_page`. None or 0 means no limit."""
    flattened_df = materialize(
        deduplicate_catalog(select_pages(catalog, start_page, max_pages))
    )
    quarantine_invalid_dates(
        store, flattened_df, f"catalog_{start_page}_{max_pages or 'all'}", strict
    )
    return merge_batch(build_feature_rows(flattened_df), store.add_features)


def ingest_parsed(
    store: FeatureStore, parsed: DataFrame, strict: bool = False
) -> IngestResult:
    """Upsert the latest record for each approach in the parsed log."""
    quarantine_invalid_dates(store, parsed, "parsed", strict)
    return merge_batch(latest_per_approach(parsed), store.add_features)


def refresh_revisions(store: FeatureStore, lookups: DataFrame) -> IngestResult:
    """Apply revised sizes, orbits and labels to all stored approaches. Only changed rows are written."""
    return merge_batch(revised_rows(store.history.read(), lookups), store.add_features)


def record_ledger(
    store: FeatureStore, feed: DataFrame, lookups: DataFrame, history: DataFrame
) -> DataFrame:
    """Record in `LEDGER` how each daily fetch affects a prior `history`. Rows are upserted by run date."""
    ledger = store.table(LEDGER)
    ledger.upsert(feed_ledger(feed, lookups, history))
    return ledger.read()


def flatten_feed_with_stats(feed: DataFrame) -> tuple[DataFrame, FeedStats]:
    """Flatten feed responses once, log their stats, and return the well-formed rows and the stats."""
    entries_df = materialize(feed_entries(feed))
    feed_stats = FeedStats(*total_intake(entries_df).first())
    log.info(
        "received %d objects and parsed %d rows, of which %d are hazardous", *feed_stats
    )
    return filter_well_formed(entries_df), feed_stats


def deduplicate_feed(flattened_df: DataFrame) -> DataFrame:
    """Keep the last storable row for each approach in a flattened feed, ignoring the orbit columns.

    All rows of an object join to the same orbit, so it is safe to deduplicate first. This limits the
    join input to one row per object and day, however many duplicates the feed contains.
    """
    return keep_last(
        filter_storable_rows(flattened_df.drop(*ORBIT_COLUMNS)),
        APPROACH_KEY,
        FEED_POSITION,
    )


def quarantine_invalid_dates(
    store: FeatureStore, df: DataFrame, run_id: str, strict: bool = False
) -> None:
    """Quarantine rows with an invalid approach date. If any exist and `strict` is set, also raise."""
    example_agg = F.min(struct(APPROACH_DATE, OBJECT_ID)).alias("example")
    invalid_df, metrics = materialize_with_metrics(invalid_date_rows(df), example_agg)
    if (example := metrics["example"]) is None:
        return
    store.quarantine.write("invalid_dates", run_id, invalid_df)
    message = f"{run_id} has invalid approach dates, such as {example[APPROACH_DATE]!r} of {example[OBJECT_ID]}"
    if strict:
        raise InvalidDateError(message)
    log.warning("%s; those rows are set aside", message)


def merge_batch(features_df: DataFrame, upsert: Callable[[Batch], int]) -> IngestResult:
    """Materialize a batch of feature rows, write it with `upsert` and return it with its counts."""
    batch = Batch.of(
        features_df, HISTORY_SPEC, count_if(col(LABEL) == 1).alias("n_hazardous")
    )
    # Only the distinct object count needs its own action, as it can't be an observed metric.
    counts = (
        upsert(batch),
        batch.rows.select(OBJECT_ID).distinct().count(),
        batch.report["n_hazardous"],
    )
    log.info("stored %d rows of %d unique objects; %d rows are hazardous", *counts)
    return IngestResult(batch.rows, *counts)
