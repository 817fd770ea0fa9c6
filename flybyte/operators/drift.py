"""Exact two-sample Kolmogorov-Smirnov tests for feature and score drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from flybyte.dates import BASELINE_DAYS, MONITOR_DAYS, DateRange, drift_baseline_window
from flybyte.functions.kolmogorov import ks_p_value
from flybyte.functions.values import week_start
from flybyte.operators.calendar import RUN_DATE, WEEK, explode_comparison_weeks
from flybyte.operators.distributions import (
    sample_cut_points,
    ks_statistics,
    bucketize_values,
    with_feature_names,
)
from flybyte.schema import (
    APPROACH_DATE,
    FIRST_OBSERVED,
    IDENTITY_COLUMNS,
    LABEL,
    MODEL_FEATURES,
    OBJECT_ID,
    PREDICTED,
    PROBABILITY,
)
from flybyte.sources.scratch import materialize, create_small_df

# Feature drift is flagged below this p-value; dataset drift at or above this share of drifted features.
P_VALUE_THRESHOLD = 0.05
DATASET_DRIFT_SHARE = 0.5
ALERT_SHARE = 0.5

FEATURE_TESTS = (
    "feature string, n_baseline bigint, n_current bigint, "
    "ks_stat double, p_value double, drifted boolean"
)


def feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Run a KS test on each numeric column in both DataFrames, excluding identity and label columns."""
    features = [
        field.name
        for field in baseline_df.schema
        if isinstance(field.dataType, NumericType)
        and field.name in current_df.columns
        and field.name not in (*IDENTITY_COLUMNS, LABEL)
    ]
    samples_df = baseline_df.select(
        *features, lit(False).alias("is_current")
    ).unionByName(current_df.select(*features, lit(True).alias("is_current")))
    return _test_features(samples_df, features, threshold)


def dataset_drift(
    test_results_df: DataFrame, alert_share: float = ALERT_SHARE
) -> DataFrame:
    """Aggregate per-feature tests into one dataset-level result. Features too sparse to test are excluded."""
    drifted_share = col("share_drifted")
    return test_results_df.agg(
        count("*").cast("int").alias("tested_features"),
        count_if("drifted").cast("int").alias("drifted_features"),
        zeroifnull(avg(col("drifted").cast("int"))).alias("share_drifted"),
    ).withColumns(
        {
            "dataset_drift": drifted_share >= DATASET_DRIFT_SHARE,
            "alert": drifted_share >= alert_share,
        }
    )


def discovery_drift(objects_df: DataFrame, cutoff: date | None) -> DataFrame:
    """Test for drift between objects discovered after `cutoff` and those discovered on or before it."""
    is_new = col(FIRST_OBSERVED) > lit(cutoff).cast("date")
    samples_df = objects_df.withColumn("is_current", is_new).filter(is_new.isNotNull())
    return _test_features(samples_df, MODEL_FEATURES, P_VALUE_THRESHOLD)


def drift_per_run_date(history_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Test feature drift for each run date, using each object's latest row as of that date for the baseline.

    A row remains the latest until its object's next approach, so all baselines can be built in one
    pass over the history.
    """
    scan_range = DateRange(drift_baseline_window(min(run_dates)).first, max(run_dates))
    # An object has at most one row per day, which bounds the window partition size.
    object_window = Window.partitionBy(OBJECT_ID).orderBy(APPROACH_DATE)

    def is_included_in_run(run_date: Column) -> Column:
        age_days = datediff(run_date, APPROACH_DATE)
        is_latest = coalesce(col("superseded_on") > run_date, lit(True))
        return age_days.between(
            1, MONITOR_DAYS + when(is_latest, BASELINE_DAYS).otherwise(0)
        )

    with_runs_df = (
        history_df.filter(scan_range.contains(APPROACH_DATE))
        .withColumn("superseded_on", lead(APPROACH_DATE).over(object_window))
        .withColumn("runs", F.filter(lit(sorted(set(run_dates))), is_included_in_run))
    )
    binned_df = (
        _located(with_runs_df, [APPROACH_DATE, "runs"], MODEL_FEATURES)
        .withColumn(RUN_DATE, explode("runs"))
        .withColumn("is_current", datediff(RUN_DATE, APPROACH_DATE) <= MONITOR_DAYS)
    )
    # Repartition explicitly: the results are small, but their p-values are expensive to compute.
    parallelism = history_df.sparkSession.sparkContext.defaultParallelism
    stats_df = ks_statistics(binned_df, [RUN_DATE, "feature"]).repartition(parallelism)
    return _with_drift_flags(stats_df, MODEL_FEATURES, P_VALUE_THRESHOLD)


def score_drift(predictions_df: DataFrame) -> DataFrame:
    """Compare each week's predicted probabilities and hazardous share with the previous week's."""
    weekly_df = materialize(
        predictions_df.select(
            week_start(APPROACH_DATE).alias(WEEK), PROBABILITY, PREDICTED
        )
    )
    sample_filters = {"baseline": ~col("is_current"), "current": col("is_current")}
    means_df = (
        explode_comparison_weeks(weekly_df)
        .groupBy(WEEK)
        .agg(
            *(
                avg(when(in_sample, col(column))).alias(f"{metric}_{sample}")
                for metric, column in (("mean", PROBABILITY), ("hazardous", PREDICTED))
                for sample, in_sample in sample_filters.items()
            )
        )
    )
    binned_df = bucketize_values(
        weekly_df, [WEEK], sample_cut_points(weekly_df, [PROBABILITY])
    )
    return ks_statistics(explode_comparison_weeks(binned_df), [WEEK]).join(
        means_df, WEEK
    )


def _located(
    df: DataFrame, passthrough_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    projected_df = materialize(df.select(*passthrough_columns, *features))
    return bucketize_values(
        projected_df, passthrough_columns, sample_cut_points(projected_df, features)
    )


def _test_features(
    samples_df: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    if not features:
        return create_small_df(samples_df.sparkSession, [], FEATURE_TESTS)
    stats_df = ks_statistics(
        _located(samples_df, ["is_current"], features), ["feature"]
    )
    return _with_drift_flags(stats_df, features, threshold)


def _with_drift_flags(
    stats_df: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    return (
        with_feature_names(stats_df, features)
        .withColumn("p_value", ks_p_value("n_baseline", "n_current", "ks_stat"))
        .withColumn("drifted", col("p_value") < threshold)
    )
