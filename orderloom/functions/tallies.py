"""Aggregates that count orders rather than rows, for reports that query the order table directly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.statuses import DELIVERED


def orders(condition: str = "true") -> Column:
    """Count orders whose `no_key = 1` row satisfies a SQL condition. Never null."""
    return F.expr(f"coalesce(sum(if({condition}, no_key, 0)), 0)")


def count_orders_with_status(status: str) -> Column:
    return orders(f"order_status = '{status}'")


def count_on_time_orders() -> Column:
    return orders(f"order_status = '{DELIVERED}' AND on_time_del = 1")


def sum_counts(*columns: str) -> list[Column]:
    """Sum pre-aggregated count columns, preserving their names. Never null."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
