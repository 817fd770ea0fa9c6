"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows.

The quantile sketches bound rank error, so the bound holds for any distribution, including those with
many ties, long tails or scores concentrated near 0 and 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from flybyte.functions.values import nan_to_null, utc_date, week_start
from flybyte.operators.calendar import WEEK, explode_comparison_weeks
from flybyte.operators.distributions import ks_from_histograms
from flybyte.operators.metrics import roc_auc_from_counts
from flybyte.schema import APPROACH_DATE, LABEL, MODEL_FEATURES, OBJECT_ID, PROBABILITY

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def compute_quantile_sketches(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    probabilities: Column,
    accuracy: int,
) -> DataFrame:
    """Compute `n_values` and `quantiles` at `probabilities` for each group and `feature` that has values.

    The relative rank error is at most 1 / `accuracy`.
    """

    def build_sketch(feature: str) -> Column:
        value = nan_to_null(col(feature).cast("double"))
        return struct(
            lit(feature).alias("feature"),
            count(value).alias("n_values"),
            percentile_approx(value, probabilities, accuracy).alias("quantiles"),
        )

    sketches_df = df.groupBy(*by).agg(
        array(*map(build_sketch, features)).alias("sketches")
    )
    return sketches_df.select(*by, inline("sketches")).filter(col("n_values") > 0)


def evenly_spaced_probabilities(n: int) -> Column:
    """Return the array 1/n, 2/n, ..., 1, built from a single literal to keep the query plan small."""
    probabilities_csv = ",".join(repr(step / n) for step in range(1, n + 1))
    return split(lit(probabilities_csv), ",").cast("array<double>")


def approx_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate each feature's percentiles, with a rank error of at most 0.05 percentage points."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    return (
        compute_quantile_sketches(df, (), features, probabilities, accuracy=2_000)
        .select(
            "feature", "n_values", posexplode("quantiles").alias("position", "value")
        )
        .withColumn("percent", lit(list(percentiles))[col("position")])
        .select("feature", "percent", "n_values", "value")
    )


def approx_weekly_drift(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Estimate each feature's week-over-week Kolmogorov-Smirnov statistic to within 0.01."""
    weekly_df = df.withColumn(WEEK, week_start(APPROACH_DATE))
    histograms_df = _compress_distributions(weekly_df, [WEEK], features, n_points=128)
    return ks_from_histograms(
        explode_comparison_weeks(histograms_df), [WEEK, "feature"], "value"
    )


def approx_roc_auc(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact class counts and estimate its ROC AUC to within 0.002."""
    score_counts_df = (
        _compress_distributions(
            labelled_df, [*by, LABEL], [PROBABILITY], n_points=1_024
        )
        .groupBy(*by, "value")
        .agg(
            F.sum(col("weight") * col(LABEL)).alias("n_positive"),
            F.sum(col("weight") * (1 - col(LABEL))).alias("n_negative"),
        )
    )
    return roc_auc_from_counts(score_counts_df, by, "value")


def approx_weekly_objects(parsed_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct objects (total, hazardous and cumulative) per landing week."""
    object_hash = xxhash64(OBJECT_ID)
    hazardous_hash = when(col(LABEL) == 1, object_hash)
    weekly_df = (
        parsed_df.filter(col(OBJECT_ID).isNotNull())
        .groupBy(week_start(utc_date("landed_at")).alias(WEEK))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(object_hash, _HLL_LOG_REGISTERS).alias("objects"),
            hll_sketch_agg(hazardous_hash, _HLL_LOG_REGISTERS).alias("hazardous"),
        )
    )
    # The unpartitioned window is safe because it only processes one sketch per week.
    cumulative_sketch = hll_union_agg("objects").over(Window.orderBy(WEEK))
    return weekly_df.select(
        WEEK,
        "n_rows",
        hll_sketch_estimate("objects").alias("n_objects"),
        hll_sketch_estimate("hazardous").alias("n_hazardous_objects"),
        hll_sketch_estimate(cumulative_sketch).alias("n_objects_to_date"),
    )


def _compress_distributions(
    df: DataFrame, by: Sequence[str], features: Sequence[str], n_points: int
) -> DataFrame:
    """Approximate each distribution with at most `n_points` values, weighted by the ranks they cover."""
    sketches_df = compute_quantile_sketches(
        df, by, features, evenly_spaced_probabilities(n_points), accuracy=8 * n_points
    )
    position = col("position")

    def rank_at(point_index: Column) -> Column:
        return ceil(point_index / n_points * col("n_values"))

    return (
        sketches_df.select(
            *by,
            "feature",
            "n_values",
            posexplode("quantiles").alias("position", "value"),
        )
        .select(
            *by,
            "feature",
            "value",
            (rank_at(position + 1) - rank_at(position)).alias("weight"),
        )
        .filter(col("weight") > 0)
    )
