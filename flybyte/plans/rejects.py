"""Jobs that quarantine corrupt records and malformed objects for inspection instead of silently dropping them."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, left, lit

from flybyte.operators.catalog import rejected_catalog_objects
from flybyte.operators.feed import (
    FEED_POSITION,
    describe_documents,
    rejected_feed_objects,
)
from flybyte.operators.responses import (
    DAMAGE,
    DAMAGE_COLUMNS,
    DAMAGED_TEXT,
    FILE,
    drop_corrupt_records,
    is_usable,
    parse_responses,
)
from flybyte.schema import OBJECT_ID, STRING, struct_type
from flybyte.sources.scratch import materialize_with_count
from flybyte.sources.tables import InputTables
from flybyte.store.feature_store import FeatureStore

log = logging.getLogger(__name__)

CORRUPT_INPUT = "damaged_input"

_MAX_EXAMPLE_LENGTH = 200


def quarantine_corrupt_records(
    store: FeatureStore, raw_df: DataFrame, run_id: str
) -> dict[str, int]:
    """Quarantine corrupt lines or files with their location and raw text, and return counts by reason."""
    corrupt_df, n_corrupt = materialize_with_count(
        raw_df.filter(isnotnull(DAMAGE)).select(*DAMAGE_COLUMNS)
    )
    if not n_corrupt:
        return {}
    quarantined_df = store.quarantine.write(
        CORRUPT_INPUT, run_id, corrupt_df.hint("rebalance")
    )
    counts = dict(quarantined_df.groupBy(DAMAGE).count().collect())
    log.warning("%s has damaged input, which is set aside: %s", run_id, counts)
    return counts


def quarantine_corrupt_responses(
    store: FeatureStore, tables: InputTables, table_names: Iterable[str], run_id: object
) -> dict[str, dict[str, int]]:
    """Run `quarantine_corrupt_records` on each named response table, skipping any that don't exist."""
    existing = filter(tables.has, table_names)
    return {
        name: quarantine_corrupt_records(store, tables.scan(name), f"{name}_{run_id}")
        for name in existing
    }


def build_quarantine_report(store: FeatureStore) -> DataFrame:
    """Return the corrupt record count and an example for each `run`, `file` and `damage`.

    The report covers batch and streaming jobs and identifies the files to refetch. A line quarantined
    by several runs is counted once per run.
    """
    corrupt_df = store.quarantine.read_all(
        CORRUPT_INPUT, struct_type(**dict.fromkeys(DAMAGE_COLUMNS, STRING))
    )
    example = F.min(left(DAMAGED_TEXT, lit(_MAX_EXAMPLE_LENGTH)))
    return corrupt_df.groupBy("run", FILE, DAMAGE).agg(
        count("*").alias("n_damaged"), example.alias("example")
    )


def inspect_feed(store: FeatureStore, raw_df: DataFrame, run_id: str) -> DataFrame:
    """Summarize each usable feed response and quarantine corrupt records in a single scan of the files."""
    responses_df = parse_responses(raw_df).filter(is_usable() | isnotnull(DAMAGE))
    summary_df, n_corrupt = materialize_with_count(
        describe_documents(responses_df, *DAMAGE_COLUMNS), count(DAMAGE)
    )
    if n_corrupt:
        quarantine_corrupt_records(store, summary_df, run_id)
    return drop_corrupt_records(summary_df).distinct()


def quarantine_rejected_objects(
    store: FeatureStore, feed: DataFrame, catalog: DataFrame, run_id: object
) -> DataFrame:
    """Quarantine the feed and catalog objects rejected during parsing, with their position, reason and JSON."""
    feed_rejects_df = rejected_feed_objects(feed).withColumn("origin", lit("feed"))
    catalog_rejects_df = rejected_catalog_objects(catalog).withColumns(
        {"origin": lit("catalog"), "date_key": lit("")}
    )
    rejects_df = feed_rejects_df.unionByName(catalog_rejects_df).select(
        "origin", *FEED_POSITION, OBJECT_ID, "reason", "object_json"
    )
    return store.quarantine.write("rejected_objects", run_id, rejects_df)
