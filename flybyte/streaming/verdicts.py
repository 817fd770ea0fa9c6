"""Streaming job that logs when new measurements change the champion model's classification of an approach.

A late-arriving row can add, update or retract a change record, so the full classification history is stored
and changes are recomputed for the approach dates affected by each batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from flybyte.ml.scoring import with_scores
from flybyte.operators.features import build_feature_rows
from flybyte.operators.ordered import with_previous
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PREDICTED,
    PROBABILITY,
    STRING,
    struct_type,
)
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.store.registry import ModelRegistry
from flybyte.streaming.runner import start

_VERSION_SCHEMA = struct_type(
    asteroid_id=STRING, close_approach_date=DATE, ingest_seq=LONG
)

CLASSIFICATIONS_SPEC = TableSpec(
    name="verdicts",
    version=1,
    schema=struct_type(
        _VERSION_SCHEMA, hazard_probability=DOUBLE, predicted_hazardous=INT
    ),
    key=tuple(_VERSION_SCHEMA.names),
    event_time=APPROACH_DATE,
)
CLASSIFICATION_CHANGES_SPEC = TableSpec(
    name="verdict_changes",
    version=1,
    schema=struct_type(
        _VERSION_SCHEMA,
        previous_seq=LONG,
        old_probability=DOUBLE,
        old_class=INT,
        new_probability=DOUBLE,
        new_class=INT,
    ),
    key=tuple(_VERSION_SCHEMA.names),
    event_time=APPROACH_DATE,
)


def stream_classification_changes(
    store: FeatureStore,
    registry: ModelRegistry,
    parsed_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `CLASSIFICATION_CHANGES_SPEC` table, using the champion model loaded at stream start."""
    ensemble = registry.load_champion().ensemble
    classifications_table = store.table(CLASSIFICATIONS_SPEC)
    changes_table = store.table(CLASSIFICATION_CHANGES_SPEC)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored_batch = Batch.of(
            with_scores(build_feature_rows(batch_df), ensemble).select(
                *CLASSIFICATIONS_SPEC.schema.names
            ),
            CLASSIFICATIONS_SPEC,
        )
        if classifications_table.upsert(scored_batch):
            changes_table.replace_around(
                scored_batch,
                _detect_classification_changes(
                    classifications_table.read_around(scored_batch)
                ),
            )

    return start(store, "verdicts", parsed_df, process_batch, interval)


def _detect_classification_changes(classifications_df: DataFrame) -> DataFrame:
    classification = struct(
        col("ingest_seq").alias("previous_seq"),
        col(PROBABILITY).alias("old_probability"),
        col(PREDICTED).alias("old_class"),
    )
    return (
        with_previous(
            classifications_df, APPROACH_KEY, ["ingest_seq"], classification, "previous"
        )
        .filter(col(PREDICTED) != col("previous.old_class"))
        .select(*_VERSION_SCHEMA.names, "previous.*", PROBABILITY, PREDICTED)
        .toDF(*CLASSIFICATION_CHANGES_SPEC.schema.names)
    )
