import pytest

from flybyte.operators.catalog import (
    describe_pages,
    deduplicate_catalog,
    find_page_gaps,
    select_pages,
)
from tests.builders import ABSENT, catalog, catalog_response, neo, values


def test_uses_latest_valid_response_per_page():
    latest_valid = catalog_response(2, 0, neo("new"), None)
    responses = catalog(
        catalog_response(1, 0, neo("old")),
        latest_valid,
        latest_valid,
        catalog_response(3, 0, neo("failed"), http_status=500),
        catalog_response(4, 10, neo("beyond the end")),
        catalog_response(5, 1, body="{}"),
    )
    assert values(describe_pages(responses)) == [(0, 2, 10, None, 2, 3)]
    assert values(deduplicate_catalog(responses), "asteroid_id") == ["new"]


def test_deduplication_keeps_first_well_formed_record_even_if_incomplete():
    responses = catalog(
        catalog_response(1, 1, neo("a"), neo("b")),
        catalog_response(
            2, 0, neo("b", name=ABSENT), neo("a", orbital_data=ABSENT), neo("a")
        ),
    )
    columns = "asteroid_id", "page_number", "list_position", "moid_au", "n_copies"
    assert values(deduplicate_catalog(responses), *columns) == [
        ("a", 0, 1, None, 3),
        ("b", 1, 1, 0.04, 1),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_finds_leading_middle_and_trailing_page_gaps():
    successful = [catalog_response(page, page, total_pages=12) for page in (2, 3, 7)]
    failed = [
        catalog_response(20 + n, page, body="")
        for n, page in enumerate((3, 4, 4, 6, 11, 15))
    ]
    assert values(find_page_gaps(catalog(*successful, *failed))) == [
        (0, 2, 0),
        (4, 3, 2),
        (8, 4, 1),
    ]


def test_finds_gaps_without_enumerating_all_pages():
    responses = catalog(catalog_response(1, 0, total_pages=10**15))
    assert values(find_page_gaps(responses)) == [(1, 10**15 - 1, 0)]


@pytest.mark.parametrize("changes", [{"total_pages": 1}, {"http_status": 429}])
def test_no_gaps_when_catalog_is_complete_or_page_count_is_unknown(changes):
    assert find_page_gaps(catalog(catalog_response(1, 0, **changes))).isEmpty()


def test_rejects_negative_start_page():
    with pytest.raises(ValueError, match="negative"):
        select_pages(catalog(), start_page=-1)
