"""Tests for streaming query restarts, with late, duplicate and stale rows arriving between runs."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flybyte.queries import streams
from flybyte.sources.landing import land_feed
from flybyte.sources.tables import FEED, HISTORY, LOOKUPS, PARSED, PREDICTIONS
from flybyte.store.workspace import Workspace
from flybyte.streaming import monitors
from flybyte.streaming.ingest import AWAITING_ORBIT_SPEC, stream_feed
from flybyte.streaming.monitors import stream_quality
from tests.brute_force import ks_statistic
from tests.builders import (
    NAN,
    NOON,
    TODAY,
    day,
    feed,
    feed_response,
    flat_row,
    append_input_file,
    lookup_response,
    neo,
    orbit,
    parsed_row,
    prediction,
    register,
    values,
)


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def work(spark, data, tmp_path):
    return Workspace(spark, str(data), str(tmp_path / "store"))


@pytest.fixture
def resume(spark, data, work):
    return lambda query: query(spark, str(data), work.root)


def test_late_feed_response_does_not_overwrite_newer_response(data, work, resume):
    append_input_file(
        data, LOOKUPS, lookup_response(1, neo("a")), lookup_response(2, neo("b"))
    )
    append_input_file(
        data, HISTORY, flat_row("a", name="stored"), flat_row("c", name="stored")
    )
    newer_response = feed_response(5, neo("a", name="newer"))
    append_input_file(data, FEED, newer_response)
    resume(streams.stream_feed_ingest)
    append_input_file(
        data, FEED, feed_response(4, neo("a", name="older"), neo("b", name="older"))
    )

    expected = [("a", "newer"), ("b", "older"), ("c", "stored")]
    assert values(resume(streams.stream_feed_ingest), "asteroid_id", "name") == expected
    assert values(work.store.latest.read(), "asteroid_id", "name") == expected


def test_feed_batch_is_replayed_after_partial_failure(data, work, resume, monkeypatch):
    append_input_file(data, LOOKUPS, lookup_response(1, neo("a")))
    append_input_file(data, FEED, feed_response(5, neo("a")))

    def raise_interrupted(_):
        raise InterruptedError

    monkeypatch.setattr(work.store, "add_features", raise_interrupted)
    with pytest.raises(StreamingQueryException):
        stream_feed(
            work.store, work.tables.stream(FEED), work.tables.lookups
        ).awaitTermination()
    assert values(resume(streams.stream_feed_ingest), "asteroid_id") == ["a"]


def test_running_stream_ingests_new_files_and_waits_for_lookups(data, work):
    def land_daily_feed(response_id, asteroid_ids, feed_date):
        response = feed_response(
            response_id,
            *map(neo, asteroid_ids),
            start_date=feed_date,
            end_date=feed_date,
        )
        land_feed(feed(response), str(data / f"{FEED}.json"))

    append_input_file(data, LOOKUPS, lookup_response(1, neo("a")))
    land_daily_feed(1, "acd", day(-1))
    daily_feed_df = work.tables.stream(FEED).filter("start_date = end_date")
    with pytest.raises(ValueError, match="static lookups"):
        stream_feed(
            work.store, daily_feed_df, work.tables.lookups, interval="200 milliseconds"
        )
    query = stream_feed(
        work.store,
        daily_feed_df,
        work.tables.stream(LOOKUPS),
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_input_file(
            data, LOOKUPS, lookup_response(2, neo("b")), lookup_response(3, neo("c"))
        )
        land_daily_feed(2, "b", TODAY)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(work.store.history.read(), "asteroid_id") == ["a", "b", "c"]
    assert values(work.store.table(AWAITING_ORBIT_SPEC).read(), "asteroid_id") == ["d"]


def test_keeps_latest_approach_regardless_of_arrival_order(data, resume):
    append_input_file(
        data, PARSED, parsed_row(5, "a"), parsed_row(6, "b"), parsed_row(7, "c")
    )
    resume(streams.stream_latest_per_object)
    append_input_file(
        data,
        PARSED,
        parsed_row(9, "a", "2020-01-01"),
        parsed_row(1, "b"),
        parsed_row(2, "c", "2030-01-01"),
    )
    latest_df = resume(streams.stream_latest_per_object)
    assert values(latest_df, "asteroid_id", "ingest_seq") == [
        ("a", 5),
        ("b", 6),
        ("c", 2),
    ]


def test_failed_or_stale_lookup_does_not_overwrite_orbit(data, resume):
    append_input_file(
        data, LOOKUPS, lookup_response(5, neo("a")), lookup_response(6, neo("b"))
    )
    resume(streams.stream_orbit_table)
    append_input_file(
        data,
        LOOKUPS,
        lookup_response(1, neo("a", orbital_data=orbit(0.9))),
        lookup_response(8, neo("a"), http_status=500),
        lookup_response(9, neo("b", orbital_data=None)),
    )
    orbits = values(
        resume(streams.stream_orbit_table), "asteroid_id", "response_id", "moid_au"
    )
    assert orbits == [("a", 5, 0.04), ("b", 9, None)]


def test_scoring_uses_latest_version_of_each_approach(data, work, resume):
    register(work.registry)
    append_input_file(data, PARSED, parsed_row(5, "a"), parsed_row(6, "b"))
    resume(streams.stream_scoring)
    append_input_file(
        data, PARSED, parsed_row(1, "a", moid_au=0.3), parsed_row(9, "b", moid_au=0.3)
    )
    scored_df = resume(streams.stream_scoring)
    assert values(scored_df, "asteroid_id", "predicted_hazardous") == [
        ("a", 1),
        ("b", 0),
    ]


def test_quality_monitor_deduplicates_redelivered_rows_and_counts_late_rows(
    data, resume
):
    redelivered = parsed_row(1, eccentricity=NAN, name="")
    append_input_file(data, PARSED, redelivered)
    resume(streams.stream_quality_monitor)
    append_input_file(
        data,
        PARSED,
        redelivered,
        parsed_row(2, None),
        parsed_row(3, landed_at=NOON - timedelta(days=400)),
    )
    windows = values(resume(streams.stream_quality_monitor))
    assert len(windows) == 14
    assert windows[-7:] == [
        (day(n), day(n + 7), 2, 2, 2 / 36, False) for n in range(-6, 1)
    ]


def test_quality_monitor_is_idempotent_on_replay_without_streaming_state(
    data, work, resume, monkeypatch
):
    append_input_file(data, PARSED, parsed_row(1), parsed_row(2))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "with_health", raise_interrupted)
        resume(streams.stream_quality_monitor)
    replay_query = stream_quality(work.store, work.tables.stream(PARSED))
    replay_query.awaitTermination()
    assert [progress.stateOperators for progress in replay_query.recentProgress] == [[]]
    assert values(resume(streams.stream_quality_monitor), "n_rows") == [2] * 7


def test_late_row_adds_updates_or_retracts_classification_change(data, work, resume):
    def make_row(seq, asteroid_id, hazardous):
        return parsed_row(
            seq,
            asteroid_id,
            f"2025-06-{len(asteroid_id):02d}",
            moid_au=0.01 if hazardous else 0.3,
        )

    def collect_changes():
        return values(
            resume(streams.stream_verdict_changes),
            "asteroid_id",
            "previous_seq",
            "ingest_seq",
        )

    register(work.registry)
    initial_rows = [
        make_row(10, "added", True),
        make_row(12, "added", True),
        make_row(20, "altered", True),
    ]
    append_input_file(
        data,
        PARSED,
        *initial_rows,
        make_row(22, "altered", False),
        make_row(30, "withdrawn", True),
    )
    append_input_file(data, PARSED, make_row(32, "withdrawn", False))
    assert collect_changes() == [("altered", 20, 22), ("withdrawn", 30, 32)]
    append_input_file(
        data,
        PARSED,
        *initial_rows,
        make_row(11, "added", False),
        make_row(21, "altered", True),
    )
    append_input_file(data, PARSED, make_row(31, "withdrawn", False))
    assert collect_changes() == [
        ("added", 10, 11),
        ("added", 11, 12),
        ("altered", 21, 22),
        ("withdrawn", 30, 31),
    ]


def test_prediction_profile_merges_batches_within_window(data, resume):
    append_input_file(data, PREDICTIONS, prediction("a", TODAY, 0.2))
    resume(streams.stream_prediction_profile)
    append_input_file(
        data, PREDICTIONS, prediction("b", day(-6), 0.4), prediction("c", day(-6), 0.6)
    )
    profiles = {
        start: stats
        for start, _, *stats in values(resume(streams.stream_prediction_profile))
    }
    assert len(profiles) == 13
    assert profiles[day(-6)] == pytest.approx([3, 0.4, 0.2, 1 / 3])
    assert profiles[TODAY] == [1, 0.2, None, 0.0]


def test_drift_monitor_approximates_ks_statistic_against_fixed_baseline(data, resume):
    rng = random.Random(12)
    baseline = [rng.choice([0.5, rng.random()]) for _ in range(2_000)]
    current = [rng.choice([0.5, rng.uniform(0.4, 0.41)]) for _ in range(300)]
    rows = [parsed_row(1, moid_au=moid) for moid in current]
    append_input_file(
        data,
        HISTORY,
        *(flat_row(str(n), moid_au=moid) for n, moid in enumerate(baseline)),
    )
    append_input_file(data, PARSED, *rows[:100])
    resume(streams.stream_drift_monitor)
    append_input_file(data, HISTORY, flat_row("stored after the start"))
    append_input_file(data, PARSED, *rows[100:])

    drift_df = resume(streams.stream_drift_monitor).filter("feature = 'moid_au'")
    expected_ks = pytest.approx(ks_statistic(baseline, current), abs=0.007)
    assert values(drift_df) == [(TODAY, "moid_au", 2_000, 300, expected_ks)]


def test_label_join_handles_either_arrival_order_and_label_updates(data, resume):
    def make_label(seq, asteroid_id, hazardous, approach_date="2025-06-30"):
        return parsed_row(
            seq,
            asteroid_id,
            approach_date,
            is_potentially_hazardous=hazardous,
            moid_au=None,
        )

    append_input_file(
        data,
        PREDICTIONS,
        prediction("revised"),
        prediction("unlabelled"),
        prediction("past", day(-365)),
    )
    append_input_file(
        data,
        PARSED,
        make_label(5, "revised", 1),
        make_label(6, "early", 1),
        make_label(7, "past", 1, "2024-06-30"),
    )
    assert values(resume(streams.stream_label_performance)) == [("1", 2, 0, 0, 0, 1.0)]

    append_input_file(
        data,
        PREDICTIONS,
        prediction("early", p=0.1, model_version="2"),
        prediction("revised"),
    )
    append_input_file(
        data, PARSED, make_label(8, "revised", 0), make_label(1, "early", 0)
    )
    assert values(resume(streams.stream_label_performance)) == [
        ("1", 1, 1, 0, 0, 2 / 3),
        ("2", 0, 0, 0, 1, 0.0),
    ]
