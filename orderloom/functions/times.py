"""Parsing and duration helpers for timezone-naive timestamps.

Feed timestamps have no time zone, and nothing here depends on the session time zone. `timestampdiff` and `date_trunc`
are avoided because they convert through it and give wrong results around daylight saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.days import DayRange

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}


def parse_timestamp(column: str) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss string as a timestamp, returning null for invalid values.

    The regex validates the format and the cast validates the calendar values. Together they are cheaper than a
    formatter, which throws on every invalid value.
    """
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast(`{column}` AS timestamp_ntz) END"
    )


def parse_date_prefix(column: str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, ignoring the rest. Return null if they are invalid."""
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_DATE_PATTERN}' THEN try_cast(left(`{column}`, 10) AS date) END"
    )


def is_garbled_time(column: str) -> Column:
    """Check whether a value is non-null but cannot be parsed by `parse_timestamp`."""
    return F.isnotnull(column) & F.isnull(parse_timestamp(column))


def timestamp_text_in_days(column: str, days: DayRange) -> Column:
    """Build a string range predicate for `days`. Unlike a filter on the parsed timestamp, it pushes down to Parquet."""
    prefix = str(days.last)
    upper_bound = prefix[:-1] + chr(ord(prefix[-1]) + 1)
    return (F.col(column) >= str(days.first)) & (F.col(column) < upper_bound)


def as_of_timestamp_sql(as_of: datetime | None) -> str:
    """Return SQL for `as_of` as a timezone-naive timestamp, or for the query's execution time if it is None."""
    return (
        f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'" if as_of else "localtimestamp()"
    )


def as_of_timestamp(as_of: datetime | None) -> Column:
    return F.expr(as_of_timestamp_sql(as_of))


def truncated_duration_sql(start: str, end: str, unit: str) -> str:
    """Return SQL for `end` minus `start` in whole seconds, minutes, hours or 24-hour days, truncated toward zero."""
    return f"(({end} - {start}) div INTERVAL '1' {unit})"


def fractional_duration_sql(start: str, end: str, unit: str) -> str:
    """Return SQL for `end` minus `start` in `unit`, including the fractional part."""
    return f"((({end} - {start}) div INTERVAL '0.000001' second) / {_SECONDS_PER_UNIT[unit]}e6)"


def truncated_duration(start: str, end: str, unit: str) -> Column:
    return F.expr(truncated_duration_sql(start, end, unit))


def fractional_duration(start: str, end: str, unit: str) -> Column:
    return F.expr(fractional_duration_sql(start, end, unit))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def hour_start(column: str) -> Column:
    return F.expr(
        f"`{column}` - make_dt_interval(0, 0, minute(`{column}`), extract(second FROM `{column}`))"
    )
