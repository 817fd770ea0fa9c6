from datetime import timedelta

import pytest

from flybyte.errors import EmptyBatchError, InvalidDateError
from flybyte.plans import ingest
from tests.builders import (
    ABSENT,
    NOON,
    TODAY,
    approach,
    catalog,
    catalog_response,
    day,
    features,
    feed,
    feed_response,
    flat_row,
    lookup_response,
    lookups,
    neo,
    orbit,
    parsed,
    parsed_row,
    values,
)


@pytest.fixture
def orbits():
    return lookups(
        *(
            lookup_response(ord(asteroid_id), neo(asteroid_id, orbital_data=orbit(0.5)))
            for asteroid_id in "abc"
        )
    )


def test_ingest_day_stores_latest_valid_record_enriched_with_orbit(store, orbits):
    responses = feed(
        feed_response(1, neo("a", name="first"), neo("never looked up")),
        feed_response(2, neo("a", name="second"), neo("a", name="last")),
        feed_response(3, neo("a", name="incomplete", absolute_magnitude_h=None)),
        feed_response(4, neo("b"), start_date=day(-1)),
    )
    result = ingest.ingest_day(store, responses, orbits, TODAY)
    assert (result.n_rows, result.n_objects, result.n_hazardous) == (1, 1, 1)
    assert values(store.history.read(), "asteroid_id", "name", "moid_au") == [
        ("a", "last", 0.5)
    ]
    assert values(store.latest.read()) == values(store.history.read())


def test_ingest_day_reports_received_parsed_and_stored_counts(store, orbits, caplog):
    non_hazardous = neo("b", is_potentially_hazardous_asteroid=False)
    malformed = neo("c", name=ABSENT), None
    response = feed_response(
        1, neo("a"), neo("a"), non_hazardous, neo("never looked up"), *malformed
    )
    with caplog.at_level("INFO", "flybyte"):
        result = ingest.ingest_day(
            store, feed(response, response, feed_response(2)), orbits, TODAY
        )
    assert result.intake == (6, 4, 3)
    assert (result.n_rows, result.n_hazardous) == (2, 1)
    assert (
        "received 6 objects and parsed 4 rows, of which 3 are hazardous" in caplog.text
    )


def test_feed_stats_count_duplicate_responses_once():
    duplicate = feed_response(1, None, neo("a"), neo("a"))
    unique = feed_response(2, neo("a"))
    assert ingest.flatten_feed_with_stats(
        feed(duplicate, unique, duplicate, *[feed_response(3)] * 2, duplicate)
    )[1] == (4, 3, 3)
    assert ingest.flatten_feed_with_stats(feed())[1] == (0, 0, 0)


def test_ledger_counts_each_object_once_and_is_overwritten_on_rerun(store, orbits):
    invalid_date_neo = neo("c", close_approach_data=[approach("soon")])
    rejected = [
        None,
        neo("never looked up"),
        neo("c", absolute_magnitude_h=None),
        invalid_date_neo,
    ]
    first = feed_response(1, neo("a"), neo("b"), neo("b"), *rejected)
    later = [
        feed_response(2, neo("b"), neo("c"), fetched_at=NOON + timedelta(days=1)),
        feed_response(3, fetched_at=NOON + timedelta(days=2)),
        feed_response(
            4, neo("a"), fetched_at=NOON + timedelta(days=3), http_status=500
        ),
    ]
    history = features(flat_row("a"))
    ingest.record_ledger(store, feed(later[0]), orbits, history)
    assert values(
        ingest.record_ledger(store, feed(first, first, *later), orbits, history)
    ) == [
        (TODAY, 7, 6, 6, 1, 1, 1, 1, 1, 1, 1, 2),
        (day(1), 2, 2, 2, 0, 0, 0, 0, 0, 1, 1, 3),
        (day(2), 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3),
    ]


def test_refresh_revisions_updates_all_approaches_idempotently_and_skips_invalid_lookups(
    store, tmp_path
):
    store.add_features(
        features(
            flat_row("a", day(-9), miss_distance_km=5.0), flat_row("a"), flat_row("b")
        )
    )
    revised = neo(
        "alias",
        name="other",
        orbital_data=orbit(0.3),
        is_potentially_hazardous_asteroid=False,
    )
    invalid = [neo("a", orbital_data=orbit(None)), neo("a", name=ABSENT)]
    responses = lookups(
        lookup_response(1, revised, asteroid_id="a"),
        *map(lookup_response, (2, 3), invalid)
    )
    updated_df = ingest.refresh_revisions(store, responses).batch
    assert values(updated_df, "lookup_response_id", "old_label") == [(1, 1)] * 2
    feature_columns = (
        "miss_distance_km",
        "moid_au",
        "jupiter_tisserand",
        "est_diameter_mean_km",
    )
    columns = "asteroid_id", "name", *feature_columns
    latest = [
        ("a", "Pebble", 1e6, 0.3, None, 0.4),
        ("b", "Pebble", 1e6, 0.04, 1.0, 0.2),
    ]
    assert values(store.history.read(), *columns) == [
        ("a", "Pebble", 5.0, 0.3, None, 0.4),
        *latest,
    ]
    assert values(store.latest.read(), *columns) == latest

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert ingest.refresh_revisions(store, responses).n_rows == 0
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_empty_batch_fails_daily_but_not_weekly_ingest(store, orbits):
    responses = feed(feed_response(1, neo("never looked up")))
    with pytest.raises(EmptyBatchError):
        ingest.ingest_day(store, responses, orbits, TODAY)
    assert ingest.ingest_week(store, responses, orbits, TODAY).n_rows == 0
    assert not store.history.exists()
    assert not store.latest.exists()


def test_ingest_week_only_includes_responses_fully_within_window(store, orbits):
    responses = feed(
        feed_response(1, neo("a"), start_date=day(-20), end_date=day(-14)),
        feed_response(2, neo("b"), start_date=day(-19), end_date=day(-13)),
    )
    result = ingest.ingest_week(store, responses, orbits, TODAY, start=day(-20))
    assert values(result.batch, "asteroid_id") == ["a"]


def test_invalid_dates_are_quarantined_and_raise_in_strict_mode(store, orbits):
    invalid = [
        neo(asteroid_id, close_approach_data=[approach(date_str)])
        for asteroid_id, date_str in [("b", "soon"), ("c", None)]
    ]
    responses = feed(feed_response(1, neo("a"), *invalid))
    with pytest.raises(InvalidDateError, match="soon"):
        ingest.ingest_day(store, responses, orbits, TODAY, strict=True)
    assert not store.history.exists()

    ingest.ingest_day(store, responses, orbits, TODAY)
    assert values(store.history.read(), "asteroid_id") == ["a"]
    (run,) = store.quarantine.runs("invalid_dates")
    assert values(store.quarantine.read("invalid_dates", run), "asteroid_id") == ["b"]


def test_rerun_after_failure_between_writes_completes_both_tables(store, monkeypatch):
    store.add_features(features(flat_row("a", day(-3))))
    pending_df = parsed(parsed_row(1, "a"), parsed_row(2, "b"))

    def fail_upsert(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.latest, "upsert", fail_upsert)
        ingest.ingest_parsed(store, pending_df)
    history_after_failure = values(store.history.read())

    ingest.ingest_parsed(store, pending_df)
    assert values(store.history.read()) == history_after_failure
    assert values(store.latest.read(), "close_approach_date") == [TODAY, TODAY]


def test_backfill_resumes_from_next_page(store):
    pages = catalog(
        catalog_response(
            1, 0, neo("a", name="page 0"), neo("hidden", orbital_data=ABSENT)
        ),
        catalog_response(2, 1, neo("hidden"), neo("a", name="page 1")),
        catalog_response(3, 3, neo("a", name="page 3"), neo("b")),
    )
    assert ingest.backfill_catalog(store, pages, max_pages=2).n_objects == 1
    assert values(store.latest.read(), "asteroid_id", "name") == [("a", "page 0")]
    ingest.backfill_catalog(store, pages, start_page=2)
    assert values(store.latest.read(), "asteroid_id", "name") == [
        ("a", "page 3"),
        ("b", "Pebble"),
    ]
