"""Decide whether a candidate model should replace the champion."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from flybyte.functions.trees import margins
from flybyte.ml.scoring import predict_class, sigmoid
from flybyte.operators.metrics import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    RATE_COLUMNS,
    classification_metrics,
)
from flybyte.schema import LABEL, PREDICTED, PROBABILITY
from flybyte.sources.scratch import materialize
from flybyte.store.registry import Model

Metrics = Mapping[str, float | None]


@dataclass(frozen=True)
class PromotionPolicy:
    """Rules for promoting a candidate model.

    `force` always promotes. `automatic` promotes if there is no champion, or if the candidate scores at
    least as well as the champion on `metric`.
    """

    metric: str = "f1"
    automatic: bool = True
    force: bool = False

    def __post_init__(self) -> None:
        if self.metric not in RATE_COLUMNS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose among {RATE_COLUMNS}"
            )

    def value(self, metrics: Metrics | None) -> float:
        """Return the value of the promotion metric, or 0 if it is missing."""
        return (metrics or {}).get(self.metric) or 0.0

    def approves(self, candidate: Metrics, champion: Metrics | None) -> bool:
        """Return whether the `candidate` metrics qualify for promotion. Ties favour the candidate."""
        return self.force or (
            self.automatic and self.value(candidate) >= self.value(champion)
        )


def evaluate_promotion(
    rows: DataFrame,
    batches: Iterable[Sequence[Model]],
    champion_version: str | None,
    policy: PromotionPolicy = PromotionPolicy(),
) -> DataFrame:
    """Evaluate models on the same labelled rows, one pass per batch, and apply the policy to each model."""
    evaluate = partial(_metrics_per_model, rows, with_area=policy.metric == "roc_auc")
    metrics_df = reduce(
        DataFrame.union,
        [materialize(evaluate(models)) for models in batches] or [evaluate([])],
    )
    by_version = {row.model_version: row.asDict() for row in metrics_df.collect()}
    champion = by_version.get(champion_version)
    approved = [
        version
        for version, metrics in by_version.items()
        if policy.approves(metrics, champion)
    ]
    version = col("model_version")
    return metrics_df.select(
        version,
        version.eqNullSafe(champion_version).alias("is_champion"),
        *CONFUSION_COLUMNS,
        policy.metric,
        lit(champion and champion[policy.metric])
        .cast("double")
        .alias(f"champion_{policy.metric}"),
        version.isin(approved).alias("promote"),
    )


def _metrics_per_model(
    rows: DataFrame, models: Sequence[Model], with_area: bool
) -> DataFrame:
    """Return one row of classification metrics per model, even if the input is empty."""
    versions = lit([model.record.version for model in models]).cast("array<string>")
    versions_df = rows.sparkSession.range(1, numPartitions=1).select(
        posexplode(versions).alias("position", "model_version")
    )
    all_margins = (
        margins([model.ensemble for model in models]) if models else array(lit(0.0))
    )
    scored_df = (
        rows.select(LABEL, posexplode(all_margins).alias("position", "margin"))
        .withColumn(PROBABILITY, sigmoid(col("margin")))
        .withColumn(PREDICTED, predict_class(col(PROBABILITY)))
    )
    metrics_df = classification_metrics(
        scored_df, ["position"], score=PROBABILITY if with_area else None
    )
    zero_fill_cols = [name for name in METRIC_COLUMNS if name != "roc_auc"]
    return versions_df.join(metrics_df, "position", "left").fillna(0, zero_fill_cols)
