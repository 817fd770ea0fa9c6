"""Jobs that train, evaluate, register and promote models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flybyte.dates import DateRange, training_cutoff
from flybyte.ml.evaluation import evaluate, validation_curve
from flybyte.ml.nodes import feature_importance
from flybyte.ml.promotion import Metrics, PromotionPolicy
from flybyte.ml.splits import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    SplitFractions,
    filter_by_cutoff,
    part,
    with_split,
)
from flybyte.ml.studies import STUDY_PARAMS, search_parameters
from flybyte.ml.training import BoostingParams, FittedModel, fit, run_concurrently
from flybyte.operators.history import latest_features
from flybyte.operators.metrics import CONFUSION_COLUMNS, METRIC_COLUMNS
from flybyte.schema import BOOLEAN, DATE, DOUBLE, LONG, STRING, struct_type
from flybyte.sources.scratch import materialize, create_small_df
from flybyte.store.feature_store import FeatureStore
from flybyte.store.registry import ModelRecord, ModelRegistry

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionDecision:
    """A newly registered model, the champion it was compared with, and whether it was promoted."""

    record: ModelRecord
    champion: ModelRecord | None
    promoted: bool


@dataclass(frozen=True)
class TrainingResult:
    """A run's promotion decision, train/validation/test splits (in one DataFrame) and single-row summary."""

    verdict: PromotionDecision
    sets: DataFrame
    summary: DataFrame


def write_training_sets(
    store: FeatureStore, cutoff: date, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Write train/validation/test splits of the objects known by `cutoff`, tagged with the cutoff date."""
    splits_df = with_split(filter_by_cutoff(store.latest.read(), cutoff), shares)
    output_df = splits_df.withColumn("training_cutoff_date", lit(cutoff))
    return store.runs.write("training_sets", cutoff, output_df, partition_by=[SPLIT])


def train_model(
    store: FeatureStore,
    registry: ModelRegistry,
    cutoff: date,
    params: BoostingParams = BoostingParams(),
    policy: PromotionPolicy = PromotionPolicy(),
    shares: SplitFractions = SplitFractions(),
) -> TrainingResult:
    """Train and evaluate a model, register it regardless of its metrics, and promote it if the policy allows.

    The validation curve, feature importances and summary are written to the run log under the model version.
    """
    splits_df = write_training_sets(store, cutoff, shares)
    model = fit(part(splits_df, TRAIN), params)
    metrics = evaluate(part(splits_df, TEST), model.ensemble).first().asDict()
    decision = _register(registry, model, metrics, cutoff, policy)

    version = decision.record.version
    curve_df = validation_curve(part(splits_df, VALIDATION), model.ensemble)
    store.runs.write("validation_curve", version, curve_df)
    store.runs.write("feature_importance", version, feature_importance(model.nodes))
    summary_df = store.runs.write(
        "training", version, _build_training_summary(splits_df, model, decision, policy)
    )
    return TrainingResult(decision, splits_df, summary_df)


def tune_model(
    store: FeatureStore,
    registry: ModelRegistry,
    cutoff: date,
    params: BoostingParams = STUDY_PARAMS,
) -> DataFrame:
    """Tune depth and learning rate, log all candidates and register the best model without promoting it."""
    search = search_parameters(
        filter_by_cutoff(store.latest.read(), cutoff), params=params
    )
    manual_policy = PromotionPolicy(automatic=False)
    decision = _register(
        registry, search.winner, search.test_metrics, cutoff, manual_policy
    )
    return store.runs.write(
        "parameter_search", decision.record.version, search.candidates
    )


def backtest_retraining(
    store: FeatureStore,
    registry: ModelRegistry,
    run_dates: Sequence[date],
    params: BoostingParams = STUDY_PARAMS,
) -> DataFrame:
    """Backtest retraining for each run date, using only the history dated up to that day.

    The models are independent and are trained concurrently; only promotion runs sequentially, in date order.
    """

    def retrain(run_date: date) -> tuple[int, FittedModel, Metrics]:
        features_df = latest_features(store.history.read(DateRange(last=run_date)))
        splits_df = materialize(
            with_split(filter_by_cutoff(features_df, training_cutoff(run_date)))
        )
        model = fit(part(splits_df, TRAIN), params)
        return (
            splits_df.count(),
            model,
            evaluate(part(splits_df, TEST), model.ensemble).first().asDict(),
        )

    run_dates = sorted(run_dates)
    rows = []
    for run_date, result in zip(
        run_dates, run_concurrently(store.spark, retrain, run_dates), strict=True
    ):
        n_eligible, model, metrics = result
        cutoff = training_cutoff(run_date)
        decision = _register(registry, model, metrics, cutoff, PromotionPolicy())
        champion_f1 = decision.champion and decision.champion.metrics.get("f1")
        rows.append(
            (
                run_date,
                cutoff,
                n_eligible,
                metrics["f1"],
                champion_f1,
                decision.promoted,
            )
        )
    return create_small_df(
        store.spark,
        rows,
        "run_date date, training_cutoff_date date, n_eligible bigint, "
        "f1 double, champion_f1 double, promoted boolean",
    )


def _register(
    registry: ModelRegistry,
    model: FittedModel,
    metrics: Metrics,
    cutoff: date,
    policy: PromotionPolicy,
) -> PromotionDecision:
    champion = registry.champion()
    record = registry.register(
        model.nodes, model.ensemble, asdict(model.params), metrics, cutoff
    )
    promoted = policy.approves(metrics, champion and champion.metrics)
    if promoted:
        registry.promote(record.version)
    else:
        log.info("model v%s is not promoted", record.version)
    return PromotionDecision(record, champion, promoted)


def _build_training_summary(
    splits_df: DataFrame,
    model: FittedModel,
    decision: PromotionDecision,
    policy: PromotionPolicy,
) -> DataFrame:
    split_counts = dict(splits_df.groupBy(SPLIT).count().collect())
    record = decision.record
    champion = decision.champion
    fields = [
        ("model_version", STRING, record.version),
        ("training_cutoff_date", DATE, record.training_cutoff),
        ("n_eligible", LONG, sum(split_counts.values())),
        *(
            (f"n_{split}", LONG, split_counts.get(split, 0))
            for split in (TRAIN, VALIDATION, TEST)
        ),
        ("train_positives", LONG, model.balance.n_positive),
        ("class_weight", DOUBLE, model.balance.weight),
        *(
            (name, LONG if name in CONFUSION_COLUMNS else DOUBLE, record.metrics[name])
            for name in METRIC_COLUMNS
        ),
        (
            f"champion_{policy.metric}",
            DOUBLE,
            policy.value(champion and champion.metrics),
        ),
        ("promoted", BOOLEAN, decision.promoted),
    ]
    schema = struct_type(**{name: dtype for name, dtype, _ in fields})
    return create_small_df(
        splits_df.sparkSession, [tuple(value for _, _, value in fields)], schema
    )
