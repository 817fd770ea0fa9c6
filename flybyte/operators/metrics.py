"""Exact binary classification metrics, computed globally or per group."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flybyte.functions.tallies import (
    SCORE_COUNTS_SCHEMA,
    SLICE_TOTALS_SCHEMA,
    ScoreSeries,
    SliceBoundaries,
    array_series,
    count_concordant_pairs,
    pack_score_counts,
)
from flybyte.functions.values import ratio_or_zero
from flybyte.operators.ordered import (
    SLICE,
    preceding_rows_window,
    sliced,
    with_running_totals,
)
from flybyte.schema import LABEL, PREDICTED, PROBABILITY

# Maps each confusion matrix outcome to its (predicted class, true label).
OUTCOMES = {
    "true_positive": (1, 1),
    "false_positive": (1, 0),
    "true_negative": (0, 0),
    "false_negative": (0, 1),
}
CONFUSION_COLUMNS = tuple(f"{outcome}s" for outcome in OUTCOMES)
RATE_COLUMNS = ("accuracy", "precision", "recall", "f1", "roc_auc")
METRIC_COLUMNS = (*CONFUSION_COLUMNS, *RATE_COLUMNS)

# These cap the sample collected to estimate quantile knots. The number of slices between knots is not capped.
_MAX_KNOTS = 2_000
_SAMPLES_PER_KNOT = 20


def outcome_conditions(
    label_col: str = LABEL, prediction_col: str = PREDICTED
) -> dict[str, Column]:
    """Return a boolean condition for each confusion matrix outcome."""
    return {
        outcome: (col(prediction_col) == predicted) & (col(label_col) == actual)
        for outcome, (predicted, actual) in OUTCOMES.items()
    }


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = PREDICTED
) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    conditions = outcome_conditions(label_col, prediction_col)
    return [
        count_if(condition).alias(f"{outcome}s")
        for outcome, condition in conditions.items()
    ]


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add the row count, accuracy and the positive class's precision, recall and F1."""
    tp, fp, tn, fn = map(col, CONFUSION_COLUMNS)
    return confusion_df.withColumns(
        {
            "n_evaluated": tp + fp + tn + fn,
            "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label_col: str = LABEL,
    prediction_col: str = PREDICTED,
    score: str | None = PROBABILITY,
) -> DataFrame:
    """Compute `n_evaluated` and `METRIC_COLUMNS` per group in one pass. ROC AUC is null if `score` is None."""
    confusion_aggs = confusion_counts(label_col, prediction_col)
    if score is None:
        counts_df = df.groupBy(*by).agg(
            *confusion_aggs, lit(None).cast("double").alias("roc_auc")
        )
    else:
        score_counts_df = df.groupBy(*by, score).agg(
            *_class_counts(label_col), *confusion_aggs
        )
        counts_df = roc_auc_from_counts(score_counts_df, by, score)
    return with_rates(counts_df).select(*by, "n_evaluated", *METRIC_COLUMNS)


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label_col: str = LABEL,
    score: str = PROBABILITY,
) -> DataFrame:
    """Compute class counts and ROC AUC (the probability that a positive outscores a negative) per group.

    Tied pairs count as 0.5. The AUC is null unless both classes are present.
    """
    return roc_auc_from_counts(
        df.groupBy(*by, score).agg(*_class_counts(label_col)), by, score
    )


def roc_auc_from_counts(
    score_counts_df: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    """Compute `roc_auc` from `n_positive` and `n_negative` per distinct score. Other counts are summed."""
    tied_pairs_df = sliced(score_counts_df, by, [score]).withColumn(
        "wins", _pair_count() / 2
    )
    slice_totals_df = _merge_score_ranges(tied_pairs_df, [*by, SLICE], score)
    return _with_roc_auc(_merge_score_ranges(slice_totals_df, by, SLICE))


def roc_auc_per_position(
    df: DataFrame,
    scores: Column | ScoreSeries,
    label_col: str = LABEL,
    rows_per_slice: int = 250_000,
) -> DataFrame:
    """Compute `roc_auc` for each `position` in a score array or series. Scans `df` more than once.

    With hundreds of scores per row, shuffling one row per score would dominate the cost. Instead, each
    task pre-aggregates its scores and shuffles them as arrays, in ranges of about `rows_per_slice` rows.
    """
    input_cols, compute_scores = (
        array_series(scores) if isinstance(scores, Column) else scores
    )
    n_rows, boundaries = df.count(), None
    if (n_slices := math.ceil(n_rows / rows_per_slice)) > 1:
        n_intervals = min(n_slices, _MAX_KNOTS)
        sample_fraction = min(1.0, _SAMPLES_PER_KNOT * n_intervals / n_rows)
        sampled_scores = compute_scores(
            df.sample(sample_fraction, seed=0).select(*input_cols).toArrow()
        )
        quantile_levels = np.linspace(0, 1, n_intervals + 1)
        knots = np.array(
            [
                np.quantile(sample, quantile_levels, method="lower")
                for sample in sampled_scores
            ]
        )
        boundaries = SliceBoundaries(knots, steps=math.ceil(n_slices / n_intervals))
    slice_totals_df = (
        df.select(col(label_col).alias("_label"), *input_cols)
        .mapInArrow(
            partial(pack_score_counts, compute_scores, boundaries),
            from_arrow_schema(SCORE_COUNTS_SCHEMA),
        )
        .groupBy("position", "slice")
        .applyInArrow(count_concordant_pairs, from_arrow_schema(SLICE_TOTALS_SCHEMA))
    )
    return _with_roc_auc(_merge_score_ranges(slice_totals_df, ["position"], "slice"))


def roc_curve(
    df: DataFrame, label_col: str = LABEL, score: str = PROBABILITY
) -> DataFrame:
    """Compute the ROC and precision-recall points at every distinct score, along with the ROC AUC."""
    score_counts_df = df.groupBy(col(score).alias("threshold")).agg(
        *_class_counts(label_col)
    )
    cumulative_df = with_running_totals(
        score_counts_df, desc("threshold"), ["n_positive", "n_negative"]
    )
    tp = col("n_positive_before") + col("n_positive")
    fp = col("n_negative_before") + col("n_negative")

    height = try_divide(tp - col("n_positive") / 2, "n_positive_overall")
    width = try_divide("n_negative", "n_negative_overall")
    auc = cumulative_df.agg(F.sum(height * width)).first()[0]
    return cumulative_df.select(
        "threshold",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "n_positive_overall").alias("recall"),
        try_divide(fp, "n_negative_overall").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
        lit(auc).cast("double").alias("roc_auc"),
    )


def calibration(df: DataFrame, by: Sequence[str] = (), n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per group and probability bin."""
    bin_index = least(floor(col(PROBABILITY) * n_bins), lit(n_bins - 1)).cast("int")
    return (
        df.groupBy(*by, bin_index.alias("band"))
        .agg(
            count("*").alias("n_evaluated"),
            count_if(col(LABEL) == 1).alias("n_hazardous"),
            avg(PROBABILITY).alias("mean_proba"),
        )
        .withColumn("observed_share", col("n_hazardous") / col("n_evaluated"))
    )


def _merge_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum counts across score ranges, adding the concordant pairs formed with negatives in lower ranges."""
    negatives_below = zeroifnull(
        F.sum("n_negative").over(preceding_rows_window(by, [order_col]))
    ).cast("double")
    count_cols = (name for name in ranges_df.columns if name not in (*by, order_col))
    return (
        ranges_df.withColumn("wins", col("wins") + col("n_positive") * negatives_below)
        .groupBy(*by)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def _pair_count() -> Column:
    """Count positive-negative pairs as a double, since billions of rows would overflow a long."""
    return col("n_positive").cast("double") * col("n_negative")


def _with_roc_auc(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("roc_auc", try_divide("wins", _pair_count())).drop(
        "wins"
    )


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    ]
