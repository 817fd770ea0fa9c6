import random
from datetime import date, timedelta

import pytest

from flybyte.operators import orbits
from flybyte.operators.feed import flatten_feed
from tests.builders import (
    ABSENT,
    NAN,
    NOON,
    approach,
    feed,
    feed_response,
    lookup_response,
    lookups,
    neo,
    orbit,
    parsed,
    parsed_row,
    values,
)


@pytest.fixture
def looked_up():
    return lookups(
        lookup_response(1, neo("revised", orbital_data=orbit("0.1"))),
        lookup_response(
            2, neo("revised", orbital_data=orbit("0.2", first_observation_date="?"))
        ),
        lookup_response(3, neo("failed", orbital_data=orbit("0.3"))),
        lookup_response(4, neo("failed"), http_status=500),
    )


def test_flatten_lookups_returns_one_row_per_approach():
    approaches = [
        approach("2020-01-01", "1"),
        approach(velocity="n/a"),
        approach(ABSENT, "3"),
    ]
    responses = lookups(
        lookup_response(1, neo("a")),
        lookup_response(
            2, neo("renamed", close_approach_data=approaches), asteroid_id="a"
        ),
        lookup_response(3, neo("a"), body="{"),
        lookup_response(4, neo("b", is_sentry_object=None)),
    )
    columns = (
        "list_position",
        "asteroid_id",
        "close_approach_date",
        "relative_velocity_kmh",
    )
    assert values(orbits.flatten_lookups(responses), *columns) == [
        (0, "renamed", "2020-01-01", 1.0),
        (2, "renamed", None, 3.0),
    ]


def test_latest_lookup_overwrites_embedded_orbit_even_on_failure(looked_up):
    flat_df = flatten_feed(
        feed(feed_response(9, neo("revised"), neo("failed"), neo("unknown")))
    )
    enriched_df = orbits.attach_orbits(flat_df, orbits.latest_orbits(looked_up))
    assert values(enriched_df, "asteroid_id", "lookup_response_id", "moid_au") == [
        ("failed", 4, None),
        ("revised", 2, 0.2),
        ("unknown", None, None),
    ]


def test_feed_objects_without_successful_lookup_are_preserved(looked_up):
    feed_df = feed(
        feed_response(9, neo("revised"), neo("revised", name=ABSENT), neo("REVISED"))
    )
    orbits_df = orbits.orbits_for_feed_objects(feed_df, looked_up)
    assert values(
        orbits_df, "asteroid_id", "n_mentions", "moid_au", "first_observation_date"
    ) == [
        ("REVISED", 1, None, None),
        ("revised", 2, 0.2, None),
    ]


def test_missing_orbits_are_backfilled_from_any_lookup_with_moid(looked_up):
    missing_moid_row = parsed_row(1, "failed", moid_au=NAN)
    df = parsed(
        missing_moid_row,
        missing_moid_row,
        parsed_row(2, "failed"),
        parsed_row(3, "unknown", moid_au=None),
        parsed_row(4, "revised", moid_au=None, absolute_magnitude_h=None),
    )
    backfilled_df = orbits.backfill_missing_orbits(df, looked_up)
    columns = "ingest_seq", "moid_au", "jupiter_tisserand", "first_observation_date"
    assert values(backfilled_df, *columns) == [(1, 0.3, None, date(2011, 3, 4))]


@pytest.mark.usefixtures("many_partitions")
def test_orbit_as_of_join_matches_brute_force():
    rng = random.Random(1)

    def generate_event():
        asteroid_id = rng.choice(["hot"] * 8 + ["b", "c"])
        return asteroid_id, NOON + timedelta(hours=rng.randrange(40))

    feed_events = {n: generate_event() for n in range(150)}
    lookup_events = {
        n: (*generate_event(), rng.choice([200, 200, 500])) for n in range(25)
    }
    joined_df = orbits.orbits_as_of_fetch(
        feed(
            *(
                feed_response(n, neo(asteroid_id), fetched_at=ts)
                for n, (asteroid_id, ts) in feed_events.items()
            )
        ),
        lookups(
            *(
                lookup_response(n, neo(asteroid_id), fetched_at=ts, http_status=status)
                for n, (asteroid_id, ts, status) in lookup_events.items()
            )
        ),
    )

    def find_latest_lookup_id(asteroid_id, as_of):
        candidates = [
            (ts, n)
            for n, (lookup_asteroid_id, ts, status) in lookup_events.items()
            if lookup_asteroid_id == asteroid_id and ts <= as_of and status == 200
        ]
        return max(candidates, default=(None, None))[1]

    expected = [(n, find_latest_lookup_id(*event)) for n, event in feed_events.items()]
    assert values(joined_df, "response_id", "lookup_response_id") == expected
