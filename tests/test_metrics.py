import random

import numpy as np
import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit

from flybyte.dates import DateRange
from flybyte.functions.tallies import SliceBoundaries
from flybyte.operators.metrics import (
    calibration,
    classification_metrics,
    roc_auc,
    roc_auc_per_position,
    roc_curve,
)
from flybyte.operators.performance import (
    f1_interval,
    join_labels,
    performance,
    performance_per_run_date,
)
from flybyte.operators.sketches import approx_roc_auc
from tests.brute_force import pairwise_auc
from tests.builders import (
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

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_labelled_predictions(rows):
    return table(
        ((group, label, int(score > 0.5), score) for group, label, score in rows),
        "g string, is_potentially_hazardous int, predicted_hazardous int, hazard_probability double",
    )


@pytest.fixture(scope="module")
def scored():
    """Return skewed (group, label, score) rows: most share one group, and a third share one score."""
    rng = random.Random(4)
    rows = [("one class", 1, 0.7)]
    for _ in range(900):
        score = rng.choice([0.5, rng.random(), round(rng.random(), 1)])
        rows.append(
            (rng.choice(["hot"] * 5 + ["a", "z"]), int(rng.random() < score), score)
        )
    return rows


def test_classification_metrics_on_small_dataset():
    pairs = [(1, 0.9), (1, 0.8), (1, 0.3), (1, 0.2), (0, 0.8), (0, 0.1)]
    assert only(
        classification_metrics(
            make_labelled_predictions(("g", *pair) for pair in pairs)
        )
    ) == pytest.approx(
        {
            "n_evaluated": 6,
            "true_positives": 2,
            "false_positives": 1,
            "true_negatives": 1,
            "false_negatives": 2,
            "accuracy": 1 / 2,
            "precision": 2 / 3,
            "recall": 1 / 2,
            "f1": 4 / 7,
            "roc_auc": 5.5 / 8,
        }
    )


def test_single_class_has_correct_counts_and_null_auc():
    assert values(
        classification_metrics(make_labelled_predictions([("g", 0, 0.1)]))
    ) == [(1, 0, 0, 1, 0, 1, 0, 0, 0, None)]


def test_roc_auc_matches_pairwise_brute_force(scored):
    auc_by_group = dict(
        values(roc_auc(make_labelled_predictions(scored), ["g"]), "g", "roc_auc")
    )
    expected = {
        group: pairwise_auc(row[1:] for row in scored if row[0] == group)
        for group in auc_by_group
    }
    assert len(auc_by_group) == 4
    assert auc_by_group == pytest.approx(expected, abs=1e-12)


def test_slice_boundaries_subdivide_evenly_between_knots():
    scores = np.linspace(0, 1, 8_000, endpoint=False)
    sizes = np.bincount(
        SliceBoundaries(np.array([[0.0, 0.5, 1.0]]), steps=40).numbers(0, scores)
    )
    assert sizes.tolist() == pytest.approx([100] * 80, abs=1)


@pytest.mark.parametrize(
    ("rows_per_slice", "max_knots"), [(40, 2_000), (40, 2), (10_000, 2_000)]
)
def test_roc_auc_per_position_is_exact_for_any_score_slicing(
    scored, monkeypatch, rows_per_slice, max_knots
):
    monkeypatch.setattr("flybyte.operators.metrics._MAX_KNOTS", max_knots)
    score = col("hazard_probability")
    variants = array(score, -score, floor(score * 3).cast("double"), lit(0.0))
    auc_df = roc_auc_per_position(
        make_labelled_predictions(scored), variants, rows_per_slice=rows_per_slice
    )
    expected_auc = pairwise_auc(row[1:] for row in scored)
    binned_auc = pairwise_auc((label, int(score * 3)) for _, label, score in scored)
    assert dict(values(auc_df, "position", "roc_auc")) == pytest.approx(
        {0: expected_auc, 1: 1 - expected_auc, 2: binned_auc, 3: 0.5}, abs=1e-12
    )


def test_roc_curve_counts_rows_at_or_above_each_threshold(scored):
    def count_at_or_above(threshold, target_label):
        return sum(
            label == target_label and score >= threshold for _, label, score in scored
        )

    curve = roc_curve(make_labelled_predictions(scored))
    assert values(curve, "threshold", "true_positives", "false_positives") == [
        (score, count_at_or_above(score, 1), count_at_or_above(score, 0))
        for score in sorted({row[2] for row in scored})
    ]
    assert values(curve.select("roc_auc").distinct(), "roc_auc") == pytest.approx(
        [pairwise_auc(row[1:] for row in scored)]
    )


def test_approx_roc_auc_is_accurate_for_tightly_clustered_scores():
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(6_000)]
    rows = [("g", label, 1 - 1e-12 * rng.random() ** (1 + label)) for label in labels]
    estimate = only(approx_roc_auc(make_labelled_predictions(rows), ["g"]))
    assert (estimate["n_positive"], estimate["n_negative"]) == (
        sum(labels),
        6_000 - sum(labels),
    )
    assert estimate["roc_auc"] == pytest.approx(
        pairwise_auc(row[1:] for row in rows), abs=0.002
    )


def test_probability_of_one_falls_in_top_calibration_bin():
    df = make_labelled_predictions(
        [("g", 0, 0.0), ("g", 0, 0.1), ("g", 0, 0.9), ("g", 1, 1.0)]
    )
    assert values(calibration(df)) == [
        (0, 1, 0, 0.0, 0.0),
        (1, 1, 0, 0.1, 0.0),
        (9, 2, 1, 0.95, 0.5),
    ]


def test_performance_supports_custom_join_keys_without_probability_column():
    predictions_df = table([(1, 1), (2, 0), (3, 1)], "k int, said int")
    labels_df = table([(1, 1), (2, 1), (4, 0)], "k int, truth int")
    metrics_df = performance(
        join_labels(predictions_df, labels_df, ["k"], "truth"),
        label="truth",
        predicted="said",
    )
    assert values(metrics_df) == [(2, 2 / 3, 1.0, 0.5, None)]


def test_performance_metrics_are_null_without_matching_labels():
    joined_df = join_labels(
        predictions(prediction("a")), features(flat_row("a", day(1)))
    )
    assert values(performance(joined_df)) == [(0, None, None, None, None)]


def test_prediction_is_evaluated_on_seven_run_dates_after_lag():
    joined_df = join_labels(
        predictions(prediction(on=TODAY)), features(flat_row(on=TODAY))
    )
    metrics_df = performance_per_run_date(joined_df, DateRange(day(30), day(38)))
    assert values(metrics_df, "run_date", "n_evaluated", "f1") == [
        (day(30), 0, None),
        *((day(n), 1, 1.0) for n in range(31, 38)),
        (day(38), 0, None),
    ]


def test_f1_interval_matches_bootstrap_resampling(scored):
    y_true, y_pred = np.array(
        [(label, score > 0.5) for group, label, score in scored if group == "hot"]
    ).T
    indices = np.random.default_rng(0).integers(len(y_true), size=(4_000, len(y_true)))
    bootstrap_f1 = (
        2
        * (y_true * y_pred)[indices].sum(axis=1)
        / (y_true + y_pred)[indices].sum(axis=1)
    )
    low, high = np.quantile(bootstrap_f1, [0.025, 0.975])

    intervals = values(
        f1_interval(make_labelled_predictions(scored), ["g"]), "g", "f1_low", "f1_high"
    )
    bounds = {group: interval for group, *interval in intervals}
    assert bounds["hot"] == pytest.approx([low, high], abs=(high - low) / 15)
    assert bounds["one class"] == [None, None]
    assert intervals == values(
        f1_interval(make_labelled_predictions(scored[::-1]), ["g"]),
        "g",
        "f1_low",
        "f1_high",
    )
