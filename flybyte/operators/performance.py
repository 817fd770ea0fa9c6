"""Evaluate stored predictions against the current labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when

from flybyte.dates import LABEL_LAG_DAYS, DateRange
from flybyte.operators.calendar import (
    RUN_DATE,
    fill_missing_run_dates,
    explode_run_dates,
)
from flybyte.operators.metrics import (
    CONFUSION_COLUMNS,
    classification_metrics,
    outcome_conditions,
)
from flybyte.schema import APPROACH_KEY, LABEL, PREDICTED, PROBABILITY

MIN_BOOTSTRAP_POSITIVES = 30


def join_labels(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    join_keys: Sequence[str] = APPROACH_KEY,
    label: str = LABEL,
) -> DataFrame:
    """Inner join predictions to their labels."""
    return predictions_df.join(labels_df.select(*join_keys, label), list(join_keys))


def with_outcome(labelled_df: DataFrame) -> DataFrame:
    """Add each labelled prediction's confusion matrix `outcome`."""
    outcome_exprs = (
        when(condition, outcome) for outcome, condition in outcome_conditions().items()
    )
    return labelled_df.withColumn("outcome", coalesce(*outcome_exprs))


def performance(
    labelled_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    predicted: str = PREDICTED,
    probability: str = PROBABILITY,
) -> DataFrame:
    """Compute F1, precision, recall and ROC AUC per group. All are null if there are no rows to evaluate."""
    score_col = probability if probability in labelled_df.columns else None
    has_rows = col("n_evaluated") > 0
    return classification_metrics(labelled_df, by, label, predicted, score_col).select(
        *by,
        "n_evaluated",
        *(
            when(has_rows, col(name)).alias(name)
            for name in ("f1", "precision", "recall")
        ),
        col("roc_auc").alias("auc"),
    )


def performance_per_run_date(labelled_df: DataFrame, run_dates: DateRange) -> DataFrame:
    """Compute the lagged-performance monitor's metrics for each run date."""
    metrics_df = performance(
        explode_run_dates(labelled_df, run_dates, LABEL_LAG_DAYS), [RUN_DATE]
    )
    return fill_missing_run_dates(metrics_df, run_dates).fillna({"n_evaluated": 0})


def f1_interval(
    labelled_df: DataFrame,
    by: Sequence[str] = (),
    n_resamples: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Compute F1 per group with a 95% bootstrap confidence interval (null if there are too few positives).

    F1 depends only on the confusion counts, and resampling rows with replacement is equivalent to sampling
    those counts from a multinomial distribution. The input is scanned once, regardless of `n_resamples`.
    """

    @arrow_udf("array<double>")
    def compute_f1_bounds(confusion_batch: pa.Array) -> pa.Array:
        def bootstrap_interval(counts: list[int]) -> np.ndarray:
            rng = np.random.default_rng([seed, *counts])
            probabilities = np.divide(counts, sum(counts))
            tp, fp, _, fn = rng.multinomial(sum(counts), probabilities, n_resamples).T
            return np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), [0.025, 0.975])

        intervals = [
            counts and bootstrap_interval(counts)
            for counts in confusion_batch.to_pylist()
        ]
        return pa.array(intervals, pa.list_(pa.float64()))

    has_enough_positives = (
        col("true_positives") + col("false_negatives") >= MIN_BOOTSTRAP_POSITIVES
    )
    return (
        classification_metrics(labelled_df, by, score=None)
        .withColumn(
            "bounds",
            compute_f1_bounds(when(has_enough_positives, array(*CONFUSION_COLUMNS))),
        )
        .withColumns({"f1_low": col("bounds")[0], "f1_high": col("bounds")[1]})
        .select(*by, "n_evaluated", "f1", "f1_low", "f1_high")
    )
