from datetime import date

import pytest

from flybyte import dates
from flybyte.dates import DateRange
from flybyte.errors import InvalidDateError
from tests.builders import TODAY, day, table, values


@pytest.mark.parametrize(
    ("window", "first", "last"),
    [
        (dates.single_day, 0, 0),
        (dates.feed_week, -7, -1),
        (dates.last_days, -7, 0),
        (dates.monitoring_window, -7, -1),
        (dates.drift_baseline_window, -97, -8),
        (dates.lagged_week, -37, -31),
    ],
)
def test_job_windows(window, first, last):
    assert window(TODAY) == DateRange(day(first), day(last))


def test_feed_week_accepts_custom_start_date():
    assert dates.feed_week(TODAY, start=day(-30)) == DateRange(day(-30), day(-24))


@pytest.mark.parametrize(
    "run_date", [date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 5)]
)
def test_training_cutoff_is_one_week_before_last_sunday(run_date):
    assert dates.training_cutoff(dates.last_sunday(run_date)) == date(2025, 6, 22)


@pytest.mark.parametrize(
    "text", [None, "", "20250630", "2025-6-30", "2025-02-30", "2025-W27-1"]
)
def test_rejects_malformed_dates(text):
    with pytest.raises(InvalidDateError):
        dates.parse_date(text)


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (DateRange.inclusive("2025-06-29", "2025-06-30"), [-1, 0]),
        (DateRange.half_open("2025-06-29", "2025-06-30"), [-1]),
        (DateRange.half_open(None, TODAY), [-2, -1]),
        (DateRange.half_open(TODAY, None), [0, 1]),
        (DateRange(), [-2, -1, 0, 1]),
    ],
)
def test_date_range_filters_by_bounds(window, expected):
    dates_df = table(((n, day(n)) for n in range(-2, 2)), "n int, d date")
    assert values(dates_df.filter(window.contains("d")), "n") == expected
