"""Daily monitoring job for data quality, feature drift, predictions and lagged model performance."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flybyte.dates import (
    DateRange,
    drift_baseline_window,
    lagged_week,
    monitoring_window,
)
from flybyte.operators.drift import ALERT_SHARE, dataset_drift, feature_drift
from flybyte.operators.performance import performance
from flybyte.operators.predictions import prediction_profile
from flybyte.operators.quality import compute_quality_metrics
from flybyte.schema import BOOLEAN, DATE, DOUBLE, INT, LONG, struct_type
from flybyte.store.feature_store import INFERENCE_VIEW, TRAINING_VIEW, FeatureStore

log = logging.getLogger(__name__)

MONITORING_RECORD_SCHEMA = struct_type(
    window_start=DATE,
    window_end=DATE,
    dq_rows=LONG,
    dq_nulls=LONG,
    dq_duplicates=LONG,
    dq_null_ratio=DOUBLE,
    dq_is_healthy=BOOLEAN,
    drifted_features=INT,
    share_drifted=DOUBLE,
    dataset_drift=BOOLEAN,
    n_predictions=LONG,
    mean_proba=DOUBLE,
    std_proba=DOUBLE,
    pct_hazardous=DOUBLE,
    perf_n_evaluated=LONG,
    perf_f1=DOUBLE,
    perf_precision=DOUBLE,
    perf_recall=DOUBLE,
    perf_auc=DOUBLE,
    alert=BOOLEAN,
)


def check_quality(store: FeatureStore, run_date: date) -> DataFrame:
    """Count rows, nulls and duplicates in the monitoring window (the week before the run date)."""
    return compute_quality_metrics(_read_current_window(store, run_date))


def check_drift(store: FeatureStore, run_date: date) -> DataFrame:
    """Test the monitoring window for feature drift against objects last seen in the preceding 90 days."""
    baseline_window = drift_baseline_window(run_date)
    baseline_df = store.read_view(
        TRAINING_VIEW, baseline_window.first, baseline_window.end
    )
    return feature_drift(baseline_df, _read_current_window(store, run_date))


def check_predictions(store: FeatureStore, run_date: date) -> DataFrame:
    """Profile the predictions from the start of the monitoring window onward."""
    return prediction_profile(
        store.predictions.read(DateRange(monitoring_window(run_date).first))
    )


def check_performance(store: FeatureStore, run_date: date) -> DataFrame:
    """Evaluate predictions from a month ago against the current labels."""
    return performance(store.labelled_predictions(lagged_week(run_date)))


def monitor(
    store: FeatureStore, run_date: date, alert_share: float = ALERT_SHARE
) -> DataFrame:
    """Run all four checks and return the results as a single row.

    Writes that row to the run log as `monitoring` and the per-feature tests as `feature_drift`.
    `drift_alert` records whether at least `alert_share` of the features drifted. It is written on
    every run so that a rerun can clear the alert.
    """
    drift_df = store.runs.write("feature_drift", run_date, check_drift(store, run_date))
    quality_df = check_quality(store, run_date)
    result_dfs = [
        quality_df.toDF(
            *(f"dq_{name.removeprefix('n_')}" for name in quality_df.columns)
        ),
        dataset_drift(drift_df, alert_share),
        check_predictions(store, run_date),
    ]
    lagged_window = lagged_week(run_date)
    if store.predictions.read(
        DateRange(lagged_window.first, lagged_window.end)
    ).isEmpty():
        log.warning(
            "no predictions from %s to %s: performance is skipped",
            lagged_window.first,
            lagged_window.end,
        )
    else:
        performance_df = check_performance(store, run_date)
        result_dfs.append(
            performance_df.toDF(*(f"perf_{name}" for name in performance_df.columns))
        )

    window = monitoring_window(run_date)
    window_columns = {"window_start": lit(window.first), "window_end": lit(window.end)}
    metrics_df = (
        _combine_single_row_results(result_dfs)
        .withColumns(window_columns)
        .to(MONITORING_RECORD_SCHEMA)
    )
    metrics_df = store.runs.write("monitoring", run_date, metrics_df)
    alert_df = metrics_df.select(
        *window_columns, "drifted_features", "share_drifted", "alert"
    )
    store.runs.write("drift_alert", run_date, alert_df)
    if (metrics := metrics_df.first()).alert:
        log.warning(
            "drift alert: %.0f%% of the features drifted", 100 * metrics.share_drifted
        )
    return metrics_df


def list_open_alerts(store: FeatureStore) -> list[str]:
    """Return the run dates whose latest monitoring run raised a drift alert."""
    run_ids = store.runs.runs("drift_alert")
    return [
        run_id
        for run_id in run_ids
        if store.runs.read("drift_alert", run_id).first().alert
    ]


def _read_current_window(store: FeatureStore, run_date: date) -> DataFrame:
    window = monitoring_window(run_date)
    return store.read_view(INFERENCE_VIEW, window.first, window.end)


def _combine_single_row_results(result_dfs: list[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames into one wide row. Using one query lets their stages run concurrently."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
