import random

import pytest

from flybyte.operators.predictions import (
    get_daily_top_hazards,
    summarize_object_risk,
    prediction_profile,
    rank_predictions_by_risk,
    tag_source,
)
from flybyte.plans.reporting import build_dashboard, resolve_preset_ranges
from flybyte.schema import SOURCE_KNOWN, SOURCE_NEW
from tests.builders import TODAY, day, prediction, predictions, register, table, values


def test_only_discoveries_strictly_after_cutoff_are_tagged_new():
    df = table(
        enumerate([None, day(-1), TODAY, day(1)]), "n int, first_observation_date date"
    )
    assert values(tag_source(df, TODAY).filter(f"source = '{SOURCE_NEW}'"), "n") == [3]
    assert values(tag_source(df, None), "source") == [SOURCE_KNOWN] * 4
    assert values(tag_source(df.select("n"), TODAY), "source") == [SOURCE_KNOWN] * 4


@pytest.mark.parametrize(
    ("rows", "columns", "expected"),
    [
        (
            [(0.2, 0), (0.4, 0), (0.6, 1)],
            "score double, prediction int",
            (3, 0.4, 0.2, 1 / 3),
        ),
        (
            [(0.9, 1)],
            "hazard_probability double, predicted_hazardous int",
            (1, 0.9, None, 1.0),
        ),
        ([], "hazard_probability double, predicted_hazardous int", (0, 0.0, None, 0.0)),
        ([(1,), (2,)], "other int", (2, 0.0, 0.0, 0.0)),
    ],
)
def test_prediction_profile_resolves_columns_by_name(rows, columns, expected):
    assert values(prediction_profile(table(rows, columns))) == [pytest.approx(expected)]


@pytest.mark.usefixtures("many_partitions")
def test_predictions_are_sorted_by_risk_rank_and_ties_share_rank():
    rng = random.Random(8)
    scores = {f"o{n:03}": rng.choice([0.5, rng.random()]) for n in range(300)}
    ranked_df = rank_predictions_by_risk(
        predictions(*(prediction(name, p=p) for name, p in scores.items()))
    )
    expected_ranks = [
        (1 + sum(other > p for other in scores.values()), name)
        for name, p in scores.items()
    ]
    assert [(row.risk_rank, row.id) for row in ranked_df.collect()] == sorted(
        expected_ranks
    )


def test_hazard_percentages_round_half_to_even():
    ranked_df = rank_predictions_by_risk(
        predictions(prediction(p=1 / 32), prediction(p=19 / 32))
    )
    assert values(ranked_df, "hazard_pct", "status") == [
        (3.12, "Safe"),
        (59.38, "Hazardous"),
    ]
    assert rank_predictions_by_risk(predictions()).dtypes == ranked_df.dtypes


def test_top_hazards_break_ties_by_code_point():
    tied = [prediction(name, p=0.5) for name in ("a", "Z", "9", "10")]
    top_df = get_daily_top_hazards(
        predictions(*tied, prediction("x", p=0.6), prediction("y", day(1), 0.0)), n=3
    )
    assert values(top_df, "day_rank", "asteroid_id") == [
        (1, "x"),
        (1, "y"),
        (2, "10"),
        (3, "9"),
    ]


def test_object_risk_summary_aggregates_predictions():
    rows = [prediction(on=day(n), p=p) for n, p in enumerate([0.1, 0.8, 0.8])]
    latest = prediction(on=day(3), p=0.2, name=None, model_version="7")
    assert values(summarize_object_risk(predictions(latest, *rows))) == [
        ("a", None, 4, 2, 0.8, day(1), day(3), 0.2, "7", 2)
    ]


def test_dashboard_shows_champion_only_for_ranges_with_predictions(store, registry):
    empty_summary = (0, 0, 0, 0, 0.0, "—")
    initial_rows = values(
        build_dashboard(store, registry, resolve_preset_ranges(TODAY))
    )
    assert initial_rows[0] == ("all_history", *empty_summary, "unknown", 0)

    register(registry, cutoff=day(-8))
    store.add_predictions(
        predictions(
            prediction(on=day(-7), p=0.75, source=SOURCE_NEW),
            prediction(on=day(-16), p=0.25),
        )
    )
    assert values(build_dashboard(store, registry, resolve_preset_ranges(TODAY))) == [
        ("all_history", 2, 1, 1, 1, 0.5, "v1", "2025-06-22", 10),
        ("last_7_days", 1, 1, 0, 1, 0.75, "v1", "2025-06-22", 10),
        ("today", *empty_summary, "2025-06-22", 10),
    ]
