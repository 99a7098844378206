"""Derive item and order statuses and their associated timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.categories import FOOD
from orderloom.functions.text import strip_whitespace

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
IN_PROCESS = "In Process"
PART_DELIVERED = "Part Delivered"

COMPLETED = "Completed"
RETURN_TO_ORIGIN = "RTO"
FOOD_GRACE_MINUTES = 5


def repaired_status() -> Column:
    """Correct a stale order status when the timestamps indicate either completion or cancellation, but not both.

    Uses the raw timestamp strings, since a malformed completion timestamp still indicates completion. Null and terminal
    statuses are unchanged.
    """
    status = F.col("order_status")
    has_completion = F.isnotnull(F.coalesce("o_completed_at", "f_delivered_at"))
    has_cancellation = F.isnotnull("o_cancelled_at")
    is_terminal = status.isin(CANCELLED, COMPLETED) | status.contains("Return")
    inferred_status = F.when(has_completion, COMPLETED).otherwise(CANCELLED)
    return F.when(
        ~is_terminal & (has_completion != has_cancellation), inferred_status
    ).otherwise(status)


def item_status(status: Column) -> Column:
    """Map a repaired status to Delivered, Cancelled or In Process. A return or liquidation implies prior delivery."""
    is_delivered = (
        status.endswith("leted")
        | status.startswith("Return")
        | status.startswith("Liquid")
        | (F.lower(status) == "delivered")
    )
    is_rto = (status != "") & F.col("fulfillment_status").startswith(RETURN_TO_ORIGIN)
    return (
        F.when(is_delivered, DELIVERED)
        .when((status == CANCELLED) | is_rto, CANCELLED)
        .otherwise(IN_PROCESS)
    )


def order_status(item_statuses: Column) -> Column:
    """Roll up distinct item statuses to an order status: the shared status if all match, otherwise In Process."""
    return F.when(F.size(item_statuses) == 1, item_statuses[0]).otherwise(IN_PROCESS)


def promised_at(category: Column) -> Column:
    """Return the promised time (confirmed, else quoted) plus a grace period for food. Falls back to creation time."""
    grace_minutes = F.when(category == FOOD, FOOD_GRACE_MINUTES).otherwise(0)
    promised_time = F.coalesce("promised_on_confirm", "promised_on_select")
    return F.coalesce(
        promised_time + F.make_dt_interval(mins=grace_minutes), F.col("o_created_at")
    )


def completed_at(status: Column) -> Column:
    """Return the completion timestamp for items that were completed, or returned after delivery.

    This condition is stricter than `item_status`, so a Delivered item can have a null completion timestamp.
    """
    was_delivered = (strip_whitespace(status) == COMPLETED) | (
        status.contains("Return") & ~_is_return_to_origin()
    )
    return F.when(was_delivered, F.coalesce("f_delivered_at", "o_completed_at"))


def cancelled_at(status: Column) -> Column:
    """Return the cancellation timestamp for cancelled or return-to-origin items, even if they were also completed."""
    return F.when(
        _is_return_to_origin() | (F.lower(strip_whitespace(status)) == "cancelled"),
        F.col("o_cancelled_at"),
    )


def _is_return_to_origin() -> Column:
    return (
        strip_whitespace("fulfillment_status")
        .startswith(RETURN_TO_ORIGIN)
        .eqNullSafe(True)
    )
