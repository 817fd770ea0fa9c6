"""Multi-stage pipelines. Stages share state only through the store, so each can be rerun independently."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from flybyte.dates import ALL_DATES, last_sunday, training_cutoff
from flybyte.ml.splits import SplitFractions
from flybyte.ml.training import BoostingParams
from flybyte.operators.predictions import scoring_summary
from flybyte.plans.ingest import IngestResult, backfill_catalog, ingest_day, ingest_feed
from flybyte.plans.monitoring import monitor
from flybyte.plans.reporting import build_dashboard
from flybyte.plans.scoring import ScoringResult, score_day, score_unscored_approaches
from flybyte.plans.training import train_model
from flybyte.sources.scratch import create_small_df
from flybyte.store.feature_store import STANDARD_VIEWS, FeatureStore
from flybyte.store.registry import ModelRegistry


def ingest_and_score_day(
    store: FeatureStore,
    registry: ModelRegistry,
    feed: DataFrame,
    lookups: DataFrame,
    run_date: date,
    strict: bool = False,
) -> ScoringResult:
    """Ingest the feed for the run date, then score all of that day's approaches in the history table."""
    ingest_day(store, feed, lookups, run_date, strict)
    return score_day(store, registry, run_date)


def cold_start(
    store: FeatureStore,
    registry: ModelRegistry,
    catalog: DataFrame,
    feed: DataFrame,
    lookups: DataFrame,
    run_date: date,
    params: BoostingParams = BoostingParams(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Bootstrap an empty store and return each stage's metrics as (`stage`, `metric`, `value`) rows."""
    backfill_result = backfill_catalog(store, catalog)
    ingest_result = ingest_feed(store, feed, lookups)
    for view in STANDARD_VIEWS:
        store.create_view(view)
    training_result = train_model(
        store, registry, training_cutoff(last_sunday(run_date)), params, shares=shares
    )
    scoring_result = score_unscored_approaches(store, registry)
    stage_metrics = {
        "backfill": _build_ingest_metrics(backfill_result),
        "ingest": _build_ingest_metrics(ingest_result),
        "training": training_result.summary,
        "scoring": scoring_summary(scoring_result.scored),
        "monitoring": monitor(store, run_date),
        "report": build_dashboard(store, registry, {"all_history": ALL_DATES}),
    }
    return reduce(
        DataFrame.union, map(_unpivot_metrics, stage_metrics, stage_metrics.values())
    )


def _build_ingest_metrics(result: IngestResult) -> DataFrame:
    batch_counts = {
        "n_rows": result.n_rows,
        "n_objects": result.n_objects,
        "n_hazardous": result.n_hazardous,
    }
    metrics = (result.intake._asdict() if result.intake else {}) | batch_counts
    schema = ", ".join(f"{name} bigint" for name in metrics)
    return create_small_df(result.batch.sparkSession, [tuple(metrics.values())], schema)


def _unpivot_metrics(stage: str, figures: DataFrame) -> DataFrame:
    metric_structs = [
        struct(lit(name).alias("metric"), col(name).cast("double").alias("value"))
        for name, dtype in figures.dtypes
        if dtype not in ("string", "date")
    ]
    return figures.select(lit(stage).alias("stage"), inline(array(*metric_structs)))
