import math
import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from flybyte.operators import history
from flybyte.operators.features import (
    enforce_types,
    feature_matrix,
    build_feature_rows,
    validation_report,
)
from flybyte.schema import DERIVED_FEATURES, FEATURE_COLUMNS
from tests.builders import (
    NAN,
    NOON,
    TODAY,
    day,
    features,
    flat_row,
    only,
    parsed,
    parsed_row,
    table,
    values,
)


def compute_derived_values(**overrides):
    row = only(build_feature_rows(parsed(parsed_row(1, **overrides))))
    return [row[name] for name in DERIVED_FEATURES]


def test_computes_derived_features_for_default_row():
    assert compute_derived_values() == pytest.approx(
        [0.2, 2e-7, 2e7, 13.815511558, 16.811242882]
    )


def test_ratio_is_finite_for_zero_miss_distance():
    _, ratio, _, log_distance, _ = compute_derived_values(miss_distance_km=0.0)
    assert (ratio, log_distance) == pytest.approx((2e8, 0.0))


@pytest.mark.parametrize(
    ("changes", "missing"),
    [
        ({"est_diameter_max_km": NAN}, [0, 1, 2, 4]),
        ({"miss_distance_km": None}, [1, 3]),
        ({"miss_distance_km": -1.0}, [3]),
        ({"relative_velocity_kmh": 1e200}, [2, 4]),
        ({"relative_velocity_kmh": math.inf}, [2, 4]),
    ],
)
def test_derived_feature_is_null_for_missing_input_or_non_finite_result(
    changes, missing
):
    assert [
        i for i, value in enumerate(compute_derived_values(**changes)) if value is None
    ] == missing


def test_drops_rows_with_missing_or_invalid_required_fields():
    invalid_dates = [
        None,
        "",
        "2025-02-30",
        "2025-6-30",
        "2025-06-30 ",
        "2025-06-30\n",
        "0000-01-01",
    ]
    invalid_rows = [
        parsed_row(0, None),
        *(parsed_row(0, on=date_str) for date_str in invalid_dates),
        *(
            parsed_row(0, **{column: missing_value})
            for column in ("est_diameter_min_km", "absolute_magnitude_h", "moid_au")
            for missing_value in (None, NAN)
        ),
    ]
    valid_row = parsed_row(
        1, "", on="2024-02-29", eccentricity=NAN, first_observation_date="2019-??-??"
    )
    features_df = build_feature_rows(parsed(*invalid_rows, valid_row, valid_row))
    assert features_df.columns == ["ingest_seq", "landed_at", *FEATURE_COLUMNS]
    columns = (
        "ingest_seq",
        "close_approach_date",
        "eccentricity",
        "first_observation_date",
    )
    assert values(features_df, *columns) == [(1, date(2024, 2, 29), None, None)] * 2


def test_enforce_types_casts_mismatched_columns():
    df = table(
        [(12345, True, 3)], "asteroid_id bigint, is_sentry_object boolean, moid_au int"
    )
    assert values(enforce_types(df)) == [("12345", 1, 3.0)]


def test_feature_matrix_preserves_null_positions():
    row = only(
        feature_matrix(features(flat_row(eccentricity=None, is_sentry_object=1)))
    )
    assert row["features"][:10] == [0.1, 0.3, 21.0, 5e4, 1e6, 1.0, 0.04, 1.0, 1.0, None]
    assert (len(row["features"]), row["label"]) == (18, 1)


def test_validation_report_counts_distinct_rows_per_rule():
    duplicate = parsed_row(5, None, on="", moid_au=NAN)
    df = parsed(
        duplicate,
        duplicate,
        parsed_row(3, moid_au=None),
        parsed_row(4, moid_au=None),
        parsed_row(1),
    )
    report = {rule: stats for rule, *stats in values(validation_report(df))}
    assert len(report) == 7
    assert report["missing_moid"] == [3, 1, 0.75, 3, True]
    assert report["invalid_approach_date"] == report["null_id"] == [1, 0, 0.25, 5, True]
    assert report["invalid_first_observation_date"] == [0, 0, 0.0, None, False]


def test_latest_per_object_returns_entire_row_including_nulls():
    df = features(
        flat_row("a", day(400), name=None), flat_row("a", TODAY), flat_row("A", day(-1))
    )
    latest = values(
        history.latest_per_object(df), "asteroid_id", "close_approach_date", "name"
    )
    assert latest == [("A", day(-1), "Pebble"), ("a", day(400), None)]


def test_history_as_of_excludes_rows_landed_at_or_after_cutoff():
    before_cutoff = NOON - timedelta(microseconds=1)
    latest_valid = parsed_row(2, name="known", landed_at=before_cutoff)
    df = parsed(
        parsed_row(1, landed_at=before_cutoff),
        latest_valid,
        latest_valid,
        parsed_row(3, moid_au=None, landed_at=before_cutoff),
        parsed_row(4, landed_at=NOON),
    )
    assert values(history.history_as_of(df, NOON), "name", "n_versions") == [
        ("known", 2)
    ]


def test_change_report_treats_all_missing_values_as_equal():
    stored = features(
        flat_row("same", eccentricity=None, first_observation_date=None),
        flat_row("new"),
    )
    batch = parsed(
        parsed_row(1, "same", eccentricity=NAN, first_observation_date="unknown"),
        parsed_row(2, "new", name="pebble", is_potentially_hazardous=0),
        parsed_row(3, "unseen"),
    )
    report = history.change_report(batch, stored)
    assert values(report, "ingest_seq", "action", "n_changed", "label_changed") == [
        (1, "unchanged", 0, False),
        (2, "update", 2, True),
        (3, "insert", None, None),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_label_revisions_handle_skewed_key_across_partitions():
    rng = random.Random(2)
    log = [
        (seq, rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randrange(2))
        for seq in range(300)
    ]
    rows = [
        parsed_row(seq, asteroid_id, is_potentially_hazardous=label)
        for seq, asteroid_id, label in log
    ]
    expected = [
        (after[0], before[0], before[2], after[2])
        for asteroid_id in ("hot", "a", "z")
        for before, after in pairwise(entry for entry in log if entry[1] == asteroid_id)
        if before[2] != after[2]
    ]
    revisions = history.label_revisions(parsed(*reversed(rows), *rows[:40]))
    assert values(
        revisions, "ingest_seq", "previous_seq", "old_label", "new_label"
    ) == sorted(expected)
