"""Date parsing and date ranges for load jobs."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def parse_day(day: str | date | None, default: date | None = None) -> date:
    """Parse and validate a yyyy-mm-dd date. If `day` is None, fall back to `default`, then to today."""
    if day is None:
        return default or date.today()
    date_str = str(day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str):
        raise ValueError(f"{date_str!r} is not a day in the form yyyy-mm-dd")
    try:
        return date.fromisoformat(date_str)
    except ValueError as error:
        raise ValueError(f"{date_str!r} is not a day of the calendar") from error


def with_adjacent_days(day: date) -> list[date]:
    """Return the previous day, `day` and the next day, bounded by `date.min` and `date.max`."""
    return list(
        DayRange(
            day - ONE_DAY if day > date.min else day,
            day + ONE_DAY if day < date.max else day,
        )
    )


@dataclass(frozen=True)
class DayRange:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the start {self.first} lies after the end {self.last}")

    @classmethod
    def parse(
        cls, start: str | date | None = None, end: str | date | None = None
    ) -> "DayRange":
        """Parse a date range. `start` defaults to yesterday and `end` defaults to `start`."""
        start_date = parse_day(start, default=date.today() - ONE_DAY)
        return cls(start_date, parse_day(end, default=start_date))

    def stretches(self, chunk_size: int) -> list["DayRange"]:
        """Split the range into chunks of `chunk_size` days. The last chunk may be shorter."""
        days = list(self)
        return [
            DayRange(days[i], days[i : i + chunk_size][-1])
            for i in range(0, len(days), chunk_size)
        ]

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"
