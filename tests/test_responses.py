"""Tests for parsing feed responses. All malformed response bodies are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from flybyte.dates import DateRange
from flybyte.operators.feed import (
    describe_feed,
    feed_ids,
    flatten_feed,
    ingest_summary,
    rejected_feed_objects,
)
from flybyte.operators.responses import (
    summarize_response_health,
    parse_usable_responses,
)
from flybyte.plans.rejects import quarantine_rejected_objects
from flybyte.sources import landing
from flybyte.sources.tables import InputTables
from tests.builders import (
    ABSENT,
    TODAY,
    approach,
    catalog,
    catalog_response,
    day,
    diameter,
    feed,
    feed_response,
    neo,
    only,
    orbit,
    values,
)

INVALID_OBJECT_CASES = [
    ("no_approach", neo(close_approach_data=ABSENT)),
    ("no_approach", neo(close_approach_data=None)),
    ("no_approach", neo(close_approach_data=[], name=ABSENT)),
    ("no_approach", neo(close_approach_data="soon")),
    ("no_approach", None),
    ("no_approach", "text instead of an object"),
    ("no_diameter", neo(estimated_diameter=ABSENT)),
    ("no_diameter", neo(estimated_diameter={"kilometers": None})),
    ("no_diameter", neo(estimated_diameter=diameter(least=ABSENT))),
    ("no_diameter", neo(None, estimated_diameter=diameter(greatest=ABSENT))),
    ("no_id", neo(ABSENT)),
    ("no_id", neo(None, name=ABSENT)),
    ("no_name", neo(name=ABSENT, is_sentry_object=None)),
    ("bad_motion", neo(close_approach_data=[approach(velocity=ABSENT), approach()])),
    ("bad_motion", neo(close_approach_data=[approach(velocity=True)])),
    ("bad_motion", neo(close_approach_data=[approach(distance=None)])),
    ("bad_motion", neo(close_approach_data=[approach(distance="NaN")])),
    ("bad_motion", neo(close_approach_data=[None])),
    ("bad_flag", neo(is_sentry_object=None)),
    ("bad_flag", neo(is_sentry_object=1)),
    ("bad_flag", neo(is_potentially_hazardous_asteroid="true")),
]


def collect_flattened_rows(*objects):
    return (
        flatten_feed(feed(feed_response(1, *objects)))
        .orderBy("list_position")
        .collect()
    )


def test_usable_response_requires_status_200_and_single_valid_json_object():
    valid_bodies = ["{}", ' \n{\n "a": [1, {"b": "}"}]\n}\n']
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        "<html>",
        '{"a": {"b": 1}',
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ]
    body_cases = [
        feed_response(n, body=body)
        for n, body in enumerate(valid_bodies + invalid_bodies)
    ]
    status_cases = [
        feed_response(99, http_status=status) for status in (None, 429, 500)
    ]
    assert values(
        parse_usable_responses(feed(*body_cases, *status_cases)), "response_id"
    ) == [0, 1]


def test_object_is_flattened_to_one_row_using_first_approach():
    obj = neo(close_approach_data=[approach(), approach("2031-01-01", "1", "2")])
    (row,) = collect_flattened_rows(obj)
    assert row.asDict() == {
        "response_id": 1,
        "date_key": "2025-06-30",
        "list_position": 0,
        "asteroid_id": "a",
        "name": "Pebble",
        "close_approach_date": "2025-06-30",
        "first_observation_date": "2011-03-04",
        "est_diameter_min_km": 0.2,
        "est_diameter_max_km": 0.6,
        "absolute_magnitude_h": 21.0,
        "relative_velocity_kmh": 40_000.0,
        "miss_distance_km": 2_000_000.0,
        "is_sentry_object": 0,
        "moid_au": 0.04,
        "perihelion_dist_au": None,
        "aphelion_dist_au": None,
        "eccentricity": 0.3,
        "semi_major_axis_au": None,
        "inclination_deg": 7.0,
        "jupiter_tisserand": None,
        "is_potentially_hazardous": 1,
    }


def test_each_object_is_flattened_or_rejected_with_first_validation_error():
    responses = feed(feed_response(1, *(obj for _, obj in INVALID_OBJECT_CASES), neo()))
    assert values(flatten_feed(responses), "list_position") == [
        len(INVALID_OBJECT_CASES)
    ]
    rejected = values(
        rejected_feed_objects(responses), "list_position", "reason", "object_json"
    )
    assert [
        (reason, json.loads(object_json)) for _, reason, object_json in rejected
    ] == INVALID_OBJECT_CASES


def test_flatten_feed_tolerates_missing_optional_fields_and_unusual_values():
    cases = [
        (neo(12345), "asteroid_id", "12345"),
        (neo(" é\t"), "asteroid_id", " é\t"),
        (neo(name=None), "name", None),
        (neo(name="null"), "name", "null"),
        (neo(name="☄" * 5_000), "name", "☄" * 5_000),
        (neo(estimated_diameter=diameter(None)), "est_diameter_min_km", None),
        (neo(absolute_magnitude_h=ABSENT), "absolute_magnitude_h", None),
        (neo(is_potentially_hazardous_asteroid=ABSENT), "is_potentially_hazardous", 0),
        (neo(is_sentry_object=True), "is_sentry_object", 1),
        (neo(orbital_data=ABSENT), "moid_au", None),
        (neo(orbital_data="none"), "first_observation_date", None),
        (
            neo(close_approach_data=[approach(ABSENT)]),
            "close_approach_date",
            "2025-06-30",
        ),
        (neo(close_approach_data=[approach(None)]), "close_approach_date", None),
        (neo(close_approach_data=[approach("soon")]), "close_approach_date", "soon"),
    ]
    rows = collect_flattened_rows(*(obj for obj, _, _ in cases))
    assert [row[column] for row, (_, column, _) in zip(rows, cases, strict=True)] == [
        expected for _, _, expected in cases
    ]


def test_numeric_fields_parse_only_numbers_and_decimal_strings():
    valid = [
        (2, 2.0),
        (0, 0.0),
        (1e-30, 1e-30),
        (".41", 0.41),
        (" 7.5 ", 7.5),
        ("-4.2E4", -42e3),
    ]
    invalid = [None, "", "n/a", "NaN", "Infinity", "1.5d", "0x1p3", "1,5", True, [], {}]
    rows = collect_flattened_rows(
        *(neo(orbital_data=orbit(moid)) for moid in [raw for raw, _ in valid] + invalid)
    )
    assert [row.moid_au for row in rows] == [value for _, value in valid] + [
        None
    ] * len(invalid)


def test_deduplicates_redelivered_responses_but_keeps_repeated_objects():
    response = feed_response(1, neo("a"), neo(None), neo("a"), neo("b", name=ABSENT))
    responses = feed(response, response)
    assert values(flatten_feed(responses), "list_position") == [0, 2]
    assert values(feed_ids(responses), "asteroid_id") == ["a", "a", "b"]


def test_summaries_include_empty_responses():
    objects_by_date = {
        "d1": [neo("a"), 7],
        "d2": None,
        "d3": [neo("a", is_potentially_hazardous_asteroid=False)],
    }
    response = feed_response(
        1, body=json.dumps({"near_earth_objects": objects_by_date})
    )
    responses = feed(
        response, response, feed_response(2, body="{}"), feed_response(3, body="{")
    )
    summary_rows = values(
        describe_feed(responses), "response_id", "n_dates", "n_objects"
    )
    assert summary_rows == [(1, 3, 3), (2, 0, 0)]
    assert values(ingest_summary(responses)) == [(TODAY, TODAY, 3, 2, 3, 2, 1, 1)]


def test_response_health_counts_each_response_in_one_category_by_utc_day():
    end_of_day = datetime(2025, 6, 30, 23, 59, tzinfo=UTC)
    outcomes = [
        {},
        {"body": ""},
        *({"http_status": status} for status in (None, 429, 404, 503)),
    ]
    responses = [
        feed_response(n, fetched_at=end_of_day, **outcome)
        for n, outcome in enumerate(outcomes)
    ]
    health_df = summarize_response_health(
        {"feed": feed(*responses, responses[0], responses[0])}
    )
    assert values(health_df) == [("feed", TODAY, 6, 2, 1, 1, 2, 1, 1)]


def test_feed_responses_round_trip_through_landing_files(spark, tmp_path):
    responses = feed(
        feed_response(1, neo(name='"☄"\n'), start_date=day(-7), end_date=day(-1)),
        feed_response(
            2, body='{\n"cut', fetched_at=datetime(2025, 6, 30, 1, 2, 3, 456789, UTC)
        ),
        feed_response(3, body="", http_status=None),
    )
    landing_dir = tmp_path / "feed_responses.json"
    landing.land_feed(responses, str(landing_dir))
    (landing_dir / "start_date=2025-06-30" / "torn.json").write_text(
        '{"response_id": 4, "bo'
    )

    assert values(landing.read_feed(spark, str(landing_dir))) == values(responses)
    assert values(InputTables(spark, str(tmp_path)).feed, *responses.columns) == values(
        responses
    )
    last_week_df = landing.read_feed(
        spark, str(landing_dir), DateRange(day(-7), day(-1))
    )
    assert values(last_week_df, "response_id") == [1]


@pytest.mark.parametrize(
    ("start_page", "max_pages", "pages"),
    [(1, 2, [1, 2]), (2, 0, [2, 3]), (0, None, [0, 1, 2, 3])],
)
def test_read_catalog_filters_by_page_range(
    spark, tmp_path, start_page, max_pages, pages
):
    landing_dir = str(tmp_path / "pages")
    landing.land_responses(
        catalog(*(catalog_response(n, n) for n in range(4))), landing_dir
    )
    assert (
        values(
            landing.read_catalog(spark, landing_dir, start_page, max_pages),
            "page_number",
        )
        == pages
    )


def test_rejected_objects_are_quarantined(store):
    unnamed_obj = neo("b", name=ABSENT)
    catalog_df = catalog(catalog_response(7, 0, neo(), unnamed_obj))
    quarantine_rejected_objects(store, feed(feed_response(1, neo())), catalog_df, TODAY)
    quarantined_row = only(store.quarantine.read("rejected_objects", TODAY))
    assert json.loads(quarantined_row.pop("object_json")) == unnamed_obj
    assert tuple(quarantined_row.values()) == ("catalog", 7, "", 1, "b", "no_name")


def test_body_with_forged_end_sentinel_is_rejected():
    forged = feed_response(1, body='{"a":1},"end of body"] junk')
    assert parse_usable_responses(feed(forged)).isEmpty()
