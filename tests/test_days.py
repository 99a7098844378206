from datetime import date, timedelta

import pytest

from orderloom.days import DayRange, parse_day


@pytest.mark.parametrize(
    "text",
    ["", "2025-1-05", "20251005", "2025-W40-7", "2025-02-30", "2025-10-05\n", "today"],
)
def test_rejects_malformed_and_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_defaults():
    yesterday = date.today() - timedelta(days=1)
    assert parse_day(None) == date.today()
    assert list(DayRange.parse()) == [yesterday]
    assert list(DayRange.parse("2025-10-05")) == [date(2025, 10, 5)]


def test_range_bounds_are_inclusive():
    assert [day.day for day in DayRange.parse("2024-02-28", "2024-03-01")] == [
        28,
        29,
        1,
    ]


def test_rejects_start_after_end():
    with pytest.raises(ValueError, match="after the end"):
        DayRange.parse("2025-10-02", "2025-10-01")
