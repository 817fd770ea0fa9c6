"""Streaming job that updates per-model confusion matrix counts as predictions and labels arrive.

A stream-stream join cannot handle unbounded lateness or retract a corrected label. Instead, both streams
are upserted into one keyed outcomes table, and only the periods affected by a batch are re-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from flybyte.operators.features import enforce_types
from flybyte.operators.keyed import prefilter_by_keys
from flybyte.operators.metrics import CONFUSION_COLUMNS, confusion_counts, with_rates
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    DATE,
    DOUBLE,
    INT,
    LABEL,
    LONG,
    PREDICTED,
    STRING,
    struct_type,
)
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.streaming.runner import start

_CONFUSION_SCHEMA = struct_type(
    model_version=STRING, **dict.fromkeys(CONFUSION_COLUMNS, LONG)
)

OUTCOMES_SPEC = TableSpec(
    name="prediction_outcomes",
    version=1,
    schema=struct_type(
        asteroid_id=STRING,
        close_approach_date=DATE,
        prediction=struct_type(model_version=STRING, predicted_hazardous=INT),
        label=struct_type(ingest_seq=LONG, is_potentially_hazardous=INT),
    ),
    key=APPROACH_KEY,
    event_time=APPROACH_DATE,
)
DAILY_CONFUSION_SPEC = TableSpec(
    name="daily_confusion",
    version=1,
    schema=struct_type(close_approach_date=DATE, models=ArrayType(_CONFUSION_SCHEMA)),
    key=(APPROACH_DATE,),
    event_time=APPROACH_DATE,
)
MODEL_CONFUSION_SPEC = TableSpec(
    "model_confusion", 1, struct_type(_CONFUSION_SCHEMA, f1=DOUBLE), ("model_version",)
)


def stream_performance(
    store: FeatureStore,
    predictions_df: DataFrame,
    parsed_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `MODEL_CONFUSION_SPEC` table, using one prediction and the latest label per approach."""
    outcomes_table, daily_table, totals_table = map(
        store.table, (OUTCOMES_SPEC, DAILY_CONFUSION_SPEC, MODEL_CONFUSION_SPEC)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = Batch.of(_merge_predictions_and_labels(batch_df), OUTCOMES_SPEC)
        if outcomes_table.exists():
            existing_df = prefilter_by_keys(
                outcomes_table.read_around(updates), updates.rows.select(*APPROACH_KEY)
            )
            updates = Batch.of(
                _merge_predictions_and_labels(existing_df.unionByName(updates.rows)),
                OUTCOMES_SPEC,
            )
        if outcomes_table.upsert(updates):
            daily_table.upsert(
                _aggregate_daily_confusion(outcomes_table.read_around(updates))
            )
            totals_table.upsert(_aggregate_model_confusion(daily_table.read()))

    prediction_events_df = predictions_df.select(
        *APPROACH_KEY, struct("model_version", PREDICTED).alias("prediction")
    )
    label_events_df = enforce_types(parsed_df).select(
        *APPROACH_KEY, struct("ingest_seq", LABEL).alias("label")
    )
    events_df = prediction_events_df.unionByName(
        label_events_df, allowMissingColumns=True
    ).dropna(subset=APPROACH_KEY)
    return start(store, "performance", events_df, process_batch, interval)


def _merge_predictions_and_labels(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*APPROACH_KEY).agg(
        F.max("prediction").alias("prediction"), F.max("label").alias("label")
    )


def _aggregate_daily_confusion(outcomes_df: DataFrame) -> DataFrame:
    """Return one row per approach date with an array of confusion counts by model version."""
    return (
        outcomes_df.select(APPROACH_DATE, "prediction.*", "label.*")
        .dropna(subset=[PREDICTED, LABEL])
        .groupBy(APPROACH_DATE, "model_version")
        .agg(*confusion_counts())
        .groupBy(APPROACH_DATE)
        .agg(collect_list(struct(*_CONFUSION_SCHEMA.names)).alias("models"))
    )


def _aggregate_model_confusion(daily_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
    return with_rates(
        daily_df.select(inline("models")).groupBy("model_version").agg(*sum_exprs)
    )
