"""Streaming queries that update the feature, orbit and prediction tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flybyte.ml.scoring import predict
from flybyte.operators.features import (
    enforce_types,
    build_feature_rows,
    filter_storable_rows,
    with_derived_features,
)
from flybyte.operators.feed import FEED_POSITION
from flybyte.operators.history import latest_per_approach
from flybyte.operators.keyed import keep_last, prefilter_by_keys
from flybyte.operators.orbits import (
    LOOKUP_ID,
    attach_orbits,
    latest_orbits,
    usable_orbits,
)
from flybyte.plans.ingest import (
    deduplicate_feed,
    quarantine_invalid_dates,
    flatten_feed_with_stats,
)
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    BOOLEAN,
    FEATURE_SCHEMA,
    FLAT_SCHEMA,
    INT,
    LONG,
    LOOKUP_RESPONSE_SCHEMA,
    OBJECT_ID,
    ORBIT_COLUMNS,
    ORBIT_SCHEMA,
    PREDICTION_COLUMNS,
    STRING,
    struct_type,
)
from flybyte.sources.scratch import materialize
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.store.registry import ModelRegistry
from flybyte.streaming.runner import drop_outdated, start, make_upsert_handler

LATEST_PARSED_SPEC = TableSpec(
    name="latest_parsed_approaches",
    version=1,
    schema=struct_type(FEATURE_SCHEMA, ingest_seq=LONG),
    key=(OBJECT_ID,),
    event_time=APPROACH_DATE,
    precedence=(APPROACH_DATE, "ingest_seq"),
)
ORBITS_SPEC = TableSpec(
    "orbits", 1, ORBIT_SCHEMA, key=(OBJECT_ID,), precedence=("response_id",)
)
AWAITING_ORBIT_SPEC = TableSpec(
    name="feed_rows_awaiting_orbit",
    version=1,
    schema=struct_type(
        StructType([field for field in FLAT_SCHEMA if field.name not in ORBIT_COLUMNS]),
        response_id=LONG,
        date_key=STRING,
        list_position=INT,
        is_served=BOOLEAN,
    ),
    key=APPROACH_KEY,
    precedence=FEED_POSITION,
    tombstone="is_served",
)


def stream_feed(
    store: FeatureStore,
    feed_df: DataFrame,
    lookups: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of feed responses into both feature tables.

    Static `lookups` are deduplicated to one orbit per object at query start, which suits backfills.
    A long-running query requires streaming `lookups`. It then maintains the `ORBITS_SPEC` table in place of
    `stream_orbits`, and buffers rows with no orbit in the `AWAITING_ORBIT_SPEC` table until their lookup arrives.
    """
    if lookups.isStreaming:
        responses = feed_df.withColumn("is_feed", lit(True)).unionByName(
            lookups.withColumn("is_feed", lit(False)), allowMissingColumns=True
        )
        return start(
            store,
            "feed_with_lookups",
            responses,
            partial(_ingest_with_lookups, store),
            interval,
        )
    if interval:
        raise ValueError(
            "static lookups would lose every object that is looked up later; pass a stream"
        )
    orbits_df = materialize(latest_orbits(lookups))

    def ingest_batch(responses: DataFrame, batch_id: int) -> None:
        _upsert_feed_features(
            store, _join_orbits(_listings(store, responses, batch_id), orbits_df)
        )

    return start(store, "feed", feed_df, ingest_batch)


def stream_latest(
    store: FeatureStore, parsed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each object's latest approach into the `LATEST_PARSED_SPEC` table."""

    def get_latest(batch_df: DataFrame) -> DataFrame:
        valid_df = filter_storable_rows(batch_df.drop("landed_at"))
        return with_derived_features(
            keep_last(valid_df, [OBJECT_ID], LATEST_PARSED_SPEC.precedence)
        )

    return start(
        store,
        "latest",
        parsed_df,
        make_upsert_handler(store.table(LATEST_PARSED_SPEC), get_latest),
        interval,
    )


def stream_orbits(
    store: FeatureStore, lookups: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each object's latest valid orbit into the `ORBITS_SPEC` table. Failed lookups never overwrite one."""
    return start(
        store,
        "orbits",
        lookups,
        make_upsert_handler(store.table(ORBITS_SPEC), _get_latest_valid_orbits),
        interval,
    )


def stream_predictions(
    store: FeatureStore,
    registry: ModelRegistry,
    parsed_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of parsed rows with the champion model loaded at query start."""
    model = registry.load_champion()

    def score_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = predict(latest_per_approach(batch_df), model).select(
            *PREDICTION_COLUMNS, "ingest_seq"
        )
        store.add_predictions(
            drop_outdated(store, "scoring", scored_df, ["ingest_seq"])
        )

    return start(store, "scoring", parsed_df, score_batch, interval)


def _get_latest_valid_orbits(lookups: DataFrame) -> DataFrame:
    orbits_df = usable_orbits(lookups).withColumnRenamed(LOOKUP_ID, "response_id")
    return keep_last(enforce_types(orbits_df), [OBJECT_ID], ORBITS_SPEC.precedence)


def _listings(store: FeatureStore, responses: DataFrame, batch_id: int) -> DataFrame:
    flat_df, _ = flatten_feed_with_stats(responses)
    quarantine_invalid_dates(store, flat_df, f"feed_stream_{batch_id}")
    return deduplicate_feed(flat_df)


def _join_orbits(approaches_df: DataFrame, orbits_df: DataFrame) -> DataFrame:
    filtered_orbits_df = prefilter_by_keys(
        orbits_df, approaches_df.select(OBJECT_ID).distinct()
    )
    return attach_orbits(
        approaches_df, filtered_orbits_df.select(OBJECT_ID, *ORBIT_COLUMNS)
    )


def _upsert_feed_features(store: FeatureStore, enriched_df: DataFrame) -> None:
    store.add_features(
        drop_outdated(store, "feed", build_feature_rows(enriched_df), FEED_POSITION)
    )


def _ingest_with_lookups(
    store: FeatureStore, responses: DataFrame, batch_id: int
) -> None:
    orbits_table = store.table(ORBITS_SPEC)
    pending_table = store.table(AWAITING_ORBIT_SPEC)
    lookups = responses.filter("not is_feed").select(*LOOKUP_RESPONSE_SCHEMA.names)
    orbits_batch = Batch.of(_get_latest_valid_orbits(lookups), ORBITS_SPEC)
    orbits_table.upsert(orbits_batch)
    new_orbits_df = orbits_batch.rows.filter("moid_au is not null")
    retry_df = materialize(
        pending_table.read()
        .join(new_orbits_df, OBJECT_ID, "left_semi")
        .drop("is_served")
    )
    approaches_df = _listings(store, responses.filter("is_feed"), batch_id).unionByName(
        retry_df
    )
    enriched_df = materialize(
        _join_orbits(materialize(deduplicate_feed(approaches_df)), orbits_table.read())
    )
    _upsert_feed_features(store, enriched_df)
    # Tombstone pending rows only after their features are written, so a replayed batch retries them.
    flagged_df = enriched_df.withColumn("is_served", isnotnull("moid_au"))
    tombstones_df = flagged_df.filter("is_served").join(
        retry_df, list(APPROACH_KEY), "left_semi"
    )
    pending_table.upsert(flagged_df.filter("not is_served").unionByName(tombstones_df))
