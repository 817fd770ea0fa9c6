"""Helpers for running streaming queries that upsert micro-batches into the feature store.

Spark replays interrupted batches and every handler here is idempotent, so a restart neither loses nor
duplicates rows. The latest record per key is tracked in keyed tables rather than in streaming state:
lateness is unbounded, so that state could never be evicted and would duplicate the table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from flybyte.operators.keyed import prefilter_by_keys
from flybyte.operators.responses import DAMAGE, drop_corrupt_records
from flybyte.plans.rejects import quarantine_corrupt_records
from flybyte.schema import APPROACH_DATE, APPROACH_KEY
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, KeyedTable, TableSpec


def start(
    store: FeatureStore,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. "5 minutes"), or with `availableNow` if it is unset.

    Corrupt records and files never reach `batch_handler`. They are quarantined by stream name and
    batch ID before the batch is committed, so a replay neither loses nor duplicates them.
    """

    def handle_with_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_corrupt_records(store, batch_df, f"{name}_stream_{batch_id}")
        batch_handler(drop_corrupt_records(batch_df), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            handle_with_quarantine if DAMAGE in stream_df.columns else batch_handler
        )
        .outputMode(output_mode)
        .option("checkpointLocation", (store.root / "streams" / name).path)
        .trigger(**trigger)
        .start()
    )


def make_upsert_handler(
    table: KeyedTable, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], object]:
    """Return a `foreachBatch` handler that applies `transform` and upserts the result into `table`."""
    return lambda batch_df, _: table.upsert(transform(batch_df))


def drop_outdated(
    store: FeatureStore, name: str, batch_df: DataFrame, order_by: Sequence[str]
) -> Batch:
    """Drop rows superseded by an earlier batch, and store the highest `order_by` values for each key.

    Use this for target tables with no ordering column to distinguish late, stale rows from newer ones.
    `batch_df` must have one row per approach. A replayed row ties with its stored values and is kept.
    """
    key_cols = list(APPROACH_KEY)
    schema = batch_df.select(*key_cols, *order_by).schema.toNullable()
    ranks_table = store.table(
        TableSpec(f"{name}_ranks", 1, schema, APPROACH_KEY, APPROACH_DATE)
    )
    updates = Batch.of(batch_df, ranks_table.spec)
    if ranks_table.exists():
        existing_df = prefilter_by_keys(
            ranks_table.read_around(updates), updates.rows.select(*key_cols)
        )
        applied_df = existing_df.select(*key_cols, struct(*order_by).alias("applied"))
        is_latest = coalesce(struct(*order_by) >= col("applied"), lit(True))
        latest_df = (
            updates.rows.join(applied_df, key_cols, "left")
            .filter(is_latest)
            .drop("applied")
        )
        updates = Batch.of(latest_df, ranks_table.spec)
    ranks_table.upsert(updates)
    return updates
