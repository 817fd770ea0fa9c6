"""Jobs that score stored feature rows with the champion or a given model `version` and upsert the predictions."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from flybyte.dates import parse_date, shift
from flybyte.ml.scoring import predict
from flybyte.operators.predictions import scoring_counts
from flybyte.schema import (
    APPROACH_KEY,
    FIRST_OBSERVED,
    LABEL,
    PREDICTED,
    PREDICTION_SCHEMA,
)
from flybyte.sources.scratch import materialize, materialize_with_metrics
from flybyte.store.feature_store import INFERENCE_VIEW, PREDICTIONS_SPEC, FeatureStore
from flybyte.store.keyed_table import Batch
from flybyte.store.registry import ModelRegistry

log = logging.getLogger(__name__)

_ROLLBACK_COLUMNS = ("action", "old_version", "old_class")


@dataclass(frozen=True)
class ScoringResult:
    """The rows scored by a run, including their features, and summary counts."""

    scored: DataFrame
    total: int = 0
    n_new: int = 0
    n_known: int = 0
    n_hazardous: int = 0
    n_new_hazardous: int = 0


@dataclass(frozen=True)
class RollbackResult:
    """The keys of the affected predictions, with `action`, `old_version` and `old_class`, and summary counts."""

    affected: DataFrame
    n_rescored: int
    n_stranded: int
    n_overturned: int


def score_day(
    store: FeatureStore,
    registry: ModelRegistry,
    run_date: date | str,
    version: str | None = None,
) -> ScoringResult:
    """Score the approaches on the run date."""
    return score_range(store, registry, run_date, run_date, version)


def score_range(
    store: FeatureStore,
    registry: ModelRegistry,
    start: date | str,
    end: date | str,
    version: str | None = None,
) -> ScoringResult:
    """Score the approaches from `start` to `end` inclusive. Both bounds are required."""
    features_df = store.read_view(
        INFERENCE_VIEW, parse_date(start), shift(parse_date(end), 1)
    )
    return _score(store, registry, features_df, version)


def score_unscored_approaches(
    store: FeatureStore, registry: ModelRegistry, version: str | None = None
) -> ScoringResult:
    """Score only the approaches that have no prediction from any model."""
    features_df = store.history.read_for_join().drop(LABEL)
    unscored_df = features_df.join(
        store.predictions.read_for_join(), list(APPROACH_KEY), "left_anti"
    )
    return _score(store, registry, materialize(unscored_df), version)


def score_discoveries(
    store: FeatureStore,
    registry: ModelRegistry,
    discovered_after: date,
    version: str | None = None,
) -> ScoringResult:
    """Score every approach of the objects first observed after `discovered_after`."""
    features_df = store.read_view(INFERENCE_VIEW).filter(
        col(FIRST_OBSERVED) > discovered_after
    )
    return _score(store, registry, features_df, version)


def roll_back(
    store: FeatureStore, registry: ModelRegistry, version: str
) -> RollbackResult:
    """Restore `version` as the champion and use it to rescore the predictions made by later versions.

    Orphaned predictions, whose approach is no longer in the history table, are left unchanged and
    reported as `stranded`. All models remain registered.
    """
    model = registry.load_version(version)
    registry.promote(version)
    newer_versions = [
        record.version
        for record in registry.records()
        if int(record.version) > int(version)
    ]
    stale_df = (
        store.predictions.read_for_join()
        .filter(col("model_version").isin(newer_versions))
        .select(*APPROACH_KEY, "model_version", PREDICTED)
        .toDF(*APPROACH_KEY, "old_version", "old_class")
    )
    features_df = (
        store.history.read_for_join().drop(LABEL).withColumn("action", lit("rescored"))
    )
    joined_df = stale_df.join(features_df, list(APPROACH_KEY), "left").fillna(
        "stranded", ["action"]
    )
    is_rescored = col("action") == "rescored"
    affected_df, metrics = materialize_with_metrics(
        predict(joined_df, model).select(*PREDICTION_SCHEMA.names, *_ROLLBACK_COLUMNS),
        count_if(is_rescored).alias("n_rescored"),
        count_if(~is_rescored).alias("n_stranded"),
        count_if(is_rescored & (col(PREDICTED) != col("old_class"))).alias(
            "n_overturned"
        ),
    )
    store.add_predictions(affected_df.filter(is_rescored))
    counts = metrics.values()
    log.info(
        "rolled back to v%s: %d rows rescored, %d stranded, %d verdicts overturned",
        version,
        *counts
    )
    return RollbackResult(
        affected_df.select(*APPROACH_KEY, *_ROLLBACK_COLUMNS), *counts
    )


def _score(
    store: FeatureStore, registry: ModelRegistry, df: DataFrame, version: str | None
) -> ScoringResult:
    """Score `df` and upsert the predictions. If it is empty, skip both the model load and the write."""
    if df.isEmpty():
        missing_fields = (
            field for field in PREDICTION_SCHEMA if field.name not in df.columns
        )
        return ScoringResult(
            df.withColumns({f.name: lit(None).cast(f.dataType) for f in missing_fields})
        )
    model = registry.load_version(version) if version else registry.load_champion()
    scored_batch = Batch.of(predict(df, model), PREDICTIONS_SPEC, *scoring_counts())
    store.add_predictions(scored_batch)
    log.info("scored with model v%s: %s", model.record.version, scored_batch.report)
    return ScoringResult(scored_batch.rows, **scored_batch.report)
