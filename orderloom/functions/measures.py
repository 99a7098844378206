"""The forty dashboard measures, each defined by a row-level expression and an aggregate.

Expressions are SQL strings so that DataFrame code and the published SQL view share one definition. `no_key` is 1 on one
row per order and 0 on the rest, so each order is counted once; measures that count `ROWS` ignore it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from orderloom.functions.categories import FOOD
from orderloom.functions.statuses import (
    CANCELLED,
    DELIVERED,
    IN_PROCESS,
    PART_DELIVERED,
)
from orderloom.functions.times import (
    fractional_duration_sql,
    as_of_timestamp_sql,
    truncated_duration_sql,
)

ORDERS = "no_key"
ROWS = "1"

IS_DELIVERED = f"order_status = '{DELIVERED}'"
IS_FOOD_DELIVERY = f"{IS_DELIVERED} AND category = '{FOOD}'"


@dataclass(frozen=True)
class Measure:
    name: str
    row_value: str
    is_additive: bool = True

    @property
    def aggregate(self) -> str:
        """SQL that aggregates the measure's fact view column: a sum with nulls as 0, or an average ignoring nulls."""
        return (
            f"coalesce(sum({self.name}), 0)"
            if self.is_additive
            else f"avg({self.name})"
        )


def get_definitions(as_of: datetime | None = None) -> dict[str, Measure]:
    """Return all measures keyed by name. Open orders are measured up to `as_of`, which defaults to query time."""
    return {
        measure.name: measure
        for family in _measures_by_family(as_of).values()
        for measure in family
    }


def names_in(family: str) -> list[str]:
    """Return the measure names for a dashboard page: volume, punctuality, breach, ageing, food_speed or delays."""
    return [measure.name for measure in _measures_by_family(None)[family]]


def _measures_by_family(as_of: datetime | None) -> dict[str, Iterator[Measure]]:
    return {
        "volume": _volume_measures(),
        "punctuality": _punctuality_measures(),
        "breach": _breach_measures(as_of),
        "ageing": _ageing_measures(),
        "food_speed": _food_speed_measures(),
        "delays": _delay_measures(),
    }


def _count_measure(name: str, *conditions: str, of: str = ORDERS) -> Measure:
    return Measure(name, f"if({' AND '.join(conditions)}, {of}, 0)")


def _mean_measure(name: str, value_sql: str, *conditions: str) -> Measure:
    return Measure(
        name, f"if({' AND '.join(conditions)}, {value_sql}, NULL)", is_additive=False
    )


def _bucket_conditions(
    column: str, upper_bounds: Mapping[str, int | None], above: int | None = None
) -> Iterator[tuple[str, str]]:
    """Yield each bucket's name and SQL predicate. A bucket covers the interval (previous upper bound, upper bound]."""
    for name, upper_bound in upper_bounds.items():
        predicates = [
            f"{column} {op} {bound}"
            for op, bound in ((">", above), ("<=", upper_bound))
            if bound is not None
        ]
        yield name, " AND ".join(predicates)
        above = upper_bound


def _volume_measures() -> Iterator[Measure]:
    yield Measure("confirmed", ORDERS)
    for status in (DELIVERED, CANCELLED, IN_PROCESS, PART_DELIVERED):
        yield _count_measure(
            status.lower().replace(" ", "_"), f"order_status = '{status}'"
        )
    yield _count_measure(
        "cancellation_code_cal", "cancellation_code IS NOT NULL", of=ROWS
    )
    yield _count_measure("shipped_mark", "shipped_at IS NOT NULL")


def _punctuality_measures() -> Iterator[Measure]:
    """Yield on-time measures. Early deliveries count in `dbo`, not `delivered_with_tat` or `delivered_beyond_tat`."""
    delay = "coalesce(tat_dif, 0)"
    yield Measure("tat_breach", delay)
    yield _count_measure("delivered_with_tat", IS_DELIVERED, f"{delay} = 0")
    yield _count_measure("delivered_beyond_tat", IS_DELIVERED, f"{delay} > 0")
    yield _count_measure("dbo", IS_DELIVERED, "updated_at <= promised_at")
    yield Measure("on_time_deliveries", "coalesce(on_time_del, 0)")


def _breach_measures(as_of: datetime | None) -> Iterator[Measure]:
    end_time = (
        f"if(order_status = '{IN_PROCESS}', {as_of_timestamp_sql(as_of)}, updated_at)"
    )
    is_eligible = f"order_status IN ('{DELIVERED}', '{CANCELLED}', '{IN_PROCESS}')"
    for name, unit in {
        "breach_mins": "minute",
        "breach_hrs": "hour",
        "breach_days": "day",
    }.items():
        yield _mean_measure(
            name, fractional_duration_sql("promised_at", end_time, unit), is_eligible
        )


def _ageing_measures() -> Iterator[Measure]:
    yield _count_measure("same_day", IS_DELIVERED, "day_diff = 0")
    for name, condition in _bucket_conditions(
        "day_diff", {"next_day": 1, "day_plus_2": 2, "more_than_2_days": None}, above=0
    ):
        yield _count_measure(name, IS_DELIVERED, condition, of=ROWS)
    yield _mean_measure("avg_tat_mins", "tat_time", IS_DELIVERED)
    yield _mean_measure("avg_delivery_mins", "min_diff", IS_DELIVERED, "min_diff > 0")
    elapsed_days = (
        f"double({truncated_duration_sql('created_at', 'updated_at', 'day')})"
    )
    yield _mean_measure(
        "non_fnb_days_diff", elapsed_days, IS_DELIVERED, f"category != '{FOOD}'"
    )


def _food_speed_measures() -> Iterator[Measure]:
    yield _mean_measure(
        "fnb_mins_diff",
        fractional_duration_sql("created_at", "updated_at", "minute"),
        IS_FOOD_DELIVERY,
    )
    first_hour_bounds = {
        "within_15_mins": 15,
        "mins_15_30": 30,
        "mins_30_45": 45,
        "mins_45_60": 60,
    }
    for name, condition in _bucket_conditions("min_diff", first_hour_bounds):
        yield _count_measure(name, IS_FOOD_DELIVERY, condition)
    for name, condition in _bucket_conditions(
        "min_diff", {"mins_60_120": 120, "above_120_mins": None}, above=60
    ):
        yield _count_measure(name, IS_FOOD_DELIVERY, condition, of=ROWS)


def _delay_measures() -> Iterator[Measure]:
    bounds_seconds = {
        "tat_under_5_mins": 300,
        "tat_5_15_mins": 900,
        "tat_15_30_mins": 1800,
        "tat_30_60_mins": 3600,
        "tat_over_60_mins": None,
    }
    bounds_days = {
        "tat_plus_1": 1,
        "tat_plus_2": 2,
        "tat_plus_3": 3,
        "tat_plus_4": 4,
        "tat_over_4": None,
    }
    for name, condition in (
        *_bucket_conditions("tat_dif", bounds_seconds, above=0),
        *_bucket_conditions("tat_diff_days", bounds_days, above=0),
    ):
        yield _count_measure(name, IS_DELIVERED, condition)
    yield _count_measure(
        "tat_same_day", IS_DELIVERED, "tat_diff_days < 1", "promised_at < updated_at"
    )
