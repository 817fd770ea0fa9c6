import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flybyte.operators import drift, sketches
from flybyte.operators.distributions import ks_statistics, bucketize_values
from tests.brute_force import ks_statistic, two_sample_p_value
from tests.builders import (
    NAN,
    NOON,
    TODAY,
    day,
    features,
    flat_row,
    parsed,
    parsed_row,
    prediction,
    predictions,
    table,
    values,
)

DISTRIBUTIONS_SCHEMA = "smooth double, tied double, flag int, wild double"


def make_edge_case_rows(n_rows, offset, seed):
    rng = random.Random(seed)
    return [
        (
            rng.gauss(offset, 1),
            rng.choice([0.0, -0.0, rng.random() - offset]),
            int(rng.random() < 0.05 + offset / 4),
            rng.choice([None, NAN, math.inf, -1e300, 1 + 1e-15 * rng.random()]),
        )
        for _ in range(n_rows)
    ]


def present(rows, col_index):
    return [
        row[col_index]
        for row in rows
        if row[col_index] is not None and not math.isnan(row[col_index])
    ]


def test_feature_drift_matches_brute_force():
    baseline = make_edge_case_rows(600, 0, seed=1)
    current = make_edge_case_rows(150, 0.3, seed=2)
    drift_df = drift.feature_drift(
        table(baseline, DISTRIBUTIONS_SCHEMA), table(current, DISTRIBUTIONS_SCHEMA)
    )
    actual = {feature: stats for feature, *stats in values(drift_df)}
    for col_index, feature in enumerate(("smooth", "tied", "flag", "wild")):
        samples = present(baseline, col_index), present(current, col_index)
        statistic = ks_statistic(*samples)
        p = two_sample_p_value(*map(len, samples), statistic)
        assert actual[feature] == pytest.approx(
            [*map(len, samples), statistic, p, p < 0.05], abs=1e-10
        )


@pytest.mark.parametrize(
    "cuts", [[], [0.0], [-99.0, 99.0], list(np.linspace(-1, 1, 15))]
)
def test_ks_statistic_is_exact_for_any_bucket_boundaries(cuts):
    baseline = make_edge_case_rows(300, 0, seed=3)
    current = make_edge_case_rows(200, 0, seed=4)
    rows = [
        (*row, is_current)
        for is_current, sample in ((False, baseline), (True, current))
        for row in sample
    ]
    bucketed_df = bucketize_values(
        table(rows, f"{DISTRIBUTIONS_SCHEMA}, is_current boolean"),
        ["is_current"],
        {"tied": cuts},
    )
    expected = ks_statistic(present(baseline, 1), present(current, 1))
    assert values(ks_statistics(bucketed_df, ["feature"]), "ks_stat") == pytest.approx(
        [expected], abs=1e-14
    )


def test_feature_drift_only_tests_shared_numeric_columns_with_at_least_two_values_per_sample():
    schema = "x int, sparse double, text string, is_potentially_hazardous int"
    current = table([(1, 1.0, "a", 0), (2, None, "b", 1)], schema)
    drift_df = drift.feature_drift(current.withColumn("extra", lit(1)), current)
    assert values(drift_df) == [("x", 2, 2, 0.0, 1.0, False)]
    assert drift.feature_drift(current, current.limit(0)).isEmpty()
    assert (
        drift.feature_drift(current, current.select("text")).dtypes == drift_df.dtypes
    )


@pytest.mark.parametrize(
    ("drifted", "expected"),
    [
        ([], (0, 0, 0.0, False, False)),
        ([True, False], (2, 1, 0.5, True, False)),
        ([True, True, True, False], (4, 3, 0.75, True, True)),
    ],
)
def test_dataset_drift_and_alert_use_separate_thresholds(drifted, expected):
    drift_df = table(zip(drifted), "drifted boolean")
    assert values(drift.dataset_drift(drift_df, alert_share=0.75)) == [expected]


def test_discovery_drift_splits_objects_at_cutoff():
    observations = [
        (day(-1), 0.1),
        (TODAY, 0.2),
        (day(1), 0.3),
        (day(2), 0.4),
        (None, 0.0),
    ]
    objects = features(
        *(
            flat_row(first_observation_date=obs_date, moid_au=moid)
            for obs_date, moid in observations
        )
    )
    drift_df = drift.discovery_drift(objects, TODAY).filter("feature = 'moid_au'")
    assert values(drift_df, "n_baseline", "n_current", "ks_stat") == [(2, 2, 1.0)]
    assert drift.discovery_drift(objects, None).isEmpty()


def test_drift_uses_baseline_as_of_each_run_date():
    rng = random.Random(6)
    moids = {
        (f"o{rng.randrange(150)}", -rng.randrange(130)): rng.random()
        for _ in range(500)
    }
    history = features(
        *(
            flat_row(asteroid_id, day(n), moid_au=moid)
            for (asteroid_id, n), moid in moids.items()
        )
    )
    drift_df = drift.drift_per_run_date(history, [day(-21), day(-7), TODAY]).filter(
        "feature = 'moid_au'"
    )

    actual = values(drift_df, "run_date", "n_baseline", "n_current", "ks_stat")
    for offset, (run_date, *stats) in zip((-21, -7, 0), actual, strict=True):
        latest = dict(sorted(key for key in moids if key[1] <= offset))
        baseline = [
            moids[key] for key in latest.items() if offset - 97 <= key[1] < offset - 7
        ]
        current = [moid for (_, n), moid in moids.items() if offset - 7 <= n < offset]
        assert run_date == day(offset)
        assert stats == pytest.approx(
            [len(baseline), len(current), ks_statistic(baseline, current)]
        )


def test_score_drift_compares_only_consecutive_calendar_weeks():
    weeks = {-21: (0.1, 0.2), -7: (0.2, 0.4), 0: (0.4, 0.8), 7: (0.9,)}
    rows = [
        prediction(on=day(n + i), p=p)
        for n, scores in weeks.items()
        for i, p in enumerate(scores)
    ]
    ((week, *stats),) = values(drift.score_drift(predictions(*rows)))
    assert week == TODAY
    assert stats == pytest.approx([2, 2, 0.5, 0.3, 0.6, 0.0, 0.5])


def test_approx_weekly_drift_is_within_tolerance_for_large_and_small_samples():
    weeks = [
        make_edge_case_rows(n, 0.2 * i, seed=i)
        for i, n in enumerate((5_000, 3_000, 3, 130))
    ]
    rows = [(*row, day(7 * i + 6)) for i, week in enumerate(weeks) for row in week]
    columns = ["smooth", "tied", "flag"]
    actual = values(
        sketches.approx_weekly_drift(
            table(rows, f"{DISTRIBUTIONS_SCHEMA}, close_approach_date date"), columns
        )
    )
    assert len(actual) == 9
    for week_start, feature, *stats in actual:
        i = (week_start - TODAY).days // 7
        samples = [
            present(week, columns.index(feature)) for week in weeks[i - 1 : i + 1]
        ]
        assert stats == pytest.approx(
            [*map(len, samples), ks_statistic(*samples)], abs=0.01
        )


def test_approx_quantiles_are_sample_values_within_rank_tolerance():
    rows = make_edge_case_rows(20_000, 0, seed=7)
    columns = ["smooth", "tied", "flag", "wild"]
    actual = values(
        sketches.approx_feature_quantiles(table(rows, DISTRIBUTIONS_SCHEMA), columns)
    )
    assert len(actual) == 28
    for feature, percentile, n_values, value in actual:
        sample = np.array(present(rows, columns.index(feature)))
        assert n_values == len(sample)
        assert value in sample
        assert (
            100 * np.mean(sample < value) - 0.1
            <= percentile
            <= 100 * np.mean(sample <= value) + 0.1
        )


def test_approx_object_counts_accumulate_across_weeks():
    first = [
        parsed_row(n, asteroid_id, is_potentially_hazardous=0)
        for n, asteroid_id in enumerate(["a", "a", "", None])
    ]
    later = [
        parsed_row(9, asteroid_id, landed_at=NOON + timedelta(days=20))
        for asteroid_id in ("a", "b")
    ]
    assert values(sketches.approx_weekly_objects(parsed(*first, *later))) == [
        (TODAY, 3, 2, 0, 2),
        (day(14), 2, 2, 2, 3),
    ]
