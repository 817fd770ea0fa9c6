from statistics import correlation

import pytest

from flybyte.dates import DateRange
from flybyte.operators.correlation import rank_correlations
from flybyte.operators.quality import (
    compute_quality_metrics,
    profile_features,
    compute_quality_by_run_date,
)
from flybyte.plans.monitoring import monitor, list_open_alerts
from tests.builders import (
    NAN,
    TODAY,
    day,
    features,
    flat_row,
    only,
    prediction,
    predictions,
    table,
    values,
)


def make_numeric_df(*numbers):
    return table((("", number) for number in numbers), "label string, x double")


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([], (0, 0, 0, None, False)),
        ([1.0, 2.0, 3.0, 4.0], (4, 0, 0, 0.0, False)),
        ([1.0] * 5, (5, 0, 4, 0.0, True)),
        ([None] + [1.0] * 9, (10, 1, 8, 0.05, False)),
        ([None, NAN, 1.0, 2.0, 3.0], (5, 2, 1, 0.2, False)),
    ],
)
def test_health_check_requires_five_rows_and_low_null_ratio_but_ignores_duplicates(
    numbers, expected
):
    assert values(compute_quality_metrics(make_numeric_df(*numbers))) == [expected]


def test_health_check_thresholds_are_configurable():
    metrics_df = compute_quality_metrics(
        make_numeric_df(None), min_rows=1, max_null_ratio=0.6
    )
    assert values(metrics_df, "is_healthy") == [True]


def test_quality_metrics_include_row_on_next_seven_run_dates():
    metrics_df = compute_quality_by_run_date(
        features(flat_row(on=TODAY)), DateRange(TODAY, day(8))
    )
    assert [n_rows for _, n_rows in values(metrics_df, "run_date", "n_rows")] == [
        0,
        *[1] * 7,
        0,
    ]


def test_profile_statistics_exclude_missing_values():
    profile = profile_features(make_numeric_df(1.0, NAN, None, 4.0), features=["x"])
    assert values(profile) == [("x", 4, 2, 1.0, 2.5, 4.0)]


@pytest.mark.usefixtures("many_partitions")
def test_columns_are_ranked_once_and_correlated_on_pairwise_complete_rows():
    rows = [
        (1, 1.0, 5.0, 7, None),
        (2, 2.0, NAN, 0, None),
        (3, 3.0, 6.0, 7, None),
        (4, 3.0, 9.0, 7, None),
    ]
    actual = rank_correlations(
        table(rows, "id int, a double, b double, c int, d double"), "id", "abcd"
    )
    assert values(actual) == [
        ("a", "b", 3, pytest.approx(correlation([1, 3.5, 3.5], [1, 2, 3]))),
        ("a", "c", 4, pytest.approx(correlation([1, 2, 3.5, 3.5], [3, 1, 3, 3]))),
        ("a", "d", 0, None),
        ("b", "c", 3, None),
        ("b", "d", 0, None),
        ("c", "d", 0, None),
    ]


def test_monitor_records_metrics_and_triggered_alert(store):
    baseline = [flat_row(f"old{n}", day(-31 - n), moid_au=0.1 + n) for n in range(6)]
    current = [flat_row(f"new{n}", day(-1 - n), moid_au=9.0 + n) for n in range(6)]
    store.add_features(features(*baseline, *current, flat_row("today", TODAY)))
    store.add_predictions(
        predictions(prediction("old0", day(-31)), prediction("future", day(9), 0.2))
    )

    record = only(monitor(store, TODAY, alert_share=0.05))
    assert (record.pop("window_start"), record.pop("window_end")) == (day(-7), TODAY)
    assert record == pytest.approx(
        {
            "dq_rows": 6,
            "dq_nulls": 0,
            "dq_duplicates": 0,
            "dq_null_ratio": 0.0,
            "dq_is_healthy": True,
            "drifted_features": 1,
            "share_drifted": 1 / 18,
            "dataset_drift": False,
            "n_predictions": 1,
            "mean_proba": 0.2,
            "std_proba": None,
            "pct_hazardous": 0.0,
            "perf_n_evaluated": 1,
            "perf_f1": 1.0,
            "perf_precision": 1.0,
            "perf_recall": 1.0,
            "perf_auc": None,
            "alert": True,
        }
    )
    assert values(
        store.runs.read("feature_drift", TODAY).filter("drifted"), "feature"
    ) == ["moid_au"]
    assert store.runs.runs("monitoring") == list_open_alerts(store) == ["2025-06-30"]

    monitor(store, TODAY, alert_share=0.5)
    assert list_open_alerts(store) == []


@pytest.mark.parametrize(("predicted_on", "n_evaluated"), [(-29, None), (-30, 0)])
def test_performance_is_skipped_only_without_lagged_predictions(
    store, predicted_on, n_evaluated
):
    store.add_predictions(predictions(prediction(on=day(predicted_on))))
    record = only(monitor(store, TODAY))
    assert (record["perf_n_evaluated"], record["perf_f1"]) == (n_evaluated, None)
    assert (record["dq_is_healthy"], record["alert"]) == (False, False)
    assert list_open_alerts(store) == []
