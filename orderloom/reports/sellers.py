"""Seller performance reports. Orders are aggregated before lookups so high-volume sellers do not skew the joins."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import tallies
from orderloom.functions.statuses import CANCELLED, DELIVERED, IN_PROCESS
from orderloom.functions.text import first_match
from orderloom.functions.times import as_of_timestamp
from orderloom.operators.facts import summarise
from orderloom.operators.lookups import UNLISTED, UNMAPPED, look_up

_SCORECARD_MEASURES = (
    "confirmed",
    "delivered",
    "cancelled",
    "in_process",
    "dbo",
    "delivered_beyond_tat",
    "avg_delivery_mins",
    "breach_mins",
)
_OVERDUE_BANDS = {
    "not due": timedelta(0),
    "up to 1 day": timedelta(days=1),
    "up to 7 days": timedelta(days=7),
}


def build_scorecard(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's display name, order volumes and on-time delivery metrics."""
    seller_measures = summarise(facts, ["seller_np"], _SCORECARD_MEASURES)
    enriched = look_up(
        seller_measures,
        "seller_np",
        sellers,
        "seller_np_name",
        display_name="seller_np",
    )
    return enriched.selectExpr(
        "seller_np",
        "display_name",
        *_SCORECARD_MEASURES,
        "try_divide(dbo, delivered) AS on_time_rate"
    )


def attribute_cancellations(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Count cancellations per seller and code, with the reason, responsible party and share of the seller's total."""
    cancellation_counts = (
        orders.filter(F.col("order_status") == CANCELLED)
        .groupBy("seller_np", "cancellation_code")
        .agg(tallies.orders().alias("cancelled"))
    )
    lookup_columns = {
        "reason": "reason_for_cancellation",
        "attributed_to": "attributed_to",
    }
    enriched = look_up(
        cancellation_counts,
        "cancellation_code",
        codes,
        "code",
        UNMAPPED,
        **lookup_columns
    )
    share = F.try_divide(
        "cancelled", F.sum("cancelled").over(Window.partitionBy("seller_np"))
    )
    return enriched.select(
        "seller_np",
        "cancellation_code",
        *lookup_columns,
        "cancelled",
        share.alias("seller_share")
    )


def build_masked_benchmark(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers by on-time rate within each category, exposing only their masked names."""
    delivery_counts = (
        orders.filter((F.col("order_status") == DELIVERED) & F.isnotnull("category"))
        .groupBy("category", "seller_np")
        .agg(
            tallies.orders().alias("delivered"),
            tallies.count_on_time_orders().alias("on_time"),
        )
    )
    masked_rates = (
        look_up(
            delivery_counts,
            "seller_np",
            sellers,
            "seller_np_name",
            UNLISTED,
            seller_mask="snp_mask",
        )
        .groupBy("category", "seller_mask")
        .agg(*tallies.sum_counts("delivered", "on_time"))
        .filter("delivered > 0")
        .withColumn("on_time_rate", F.col("on_time") / F.col("delivered"))
    )
    category_window = Window.partitionBy("category")
    return masked_rates.withColumns(
        {
            "category_rate": F.sum("on_time").over(category_window)
            / F.sum("delivered").over(category_window),
            "rate_rank": F.rank().over(category_window.orderBy(F.desc("on_time_rate"))),
        }
    ).drop("on_time")


def compute_open_order_ageing(
    orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count each seller's open orders by fulfilment stage and overdue band at `as_of` (default: now)."""
    progress = first_match(
        [
            (F.isnotnull("shipped_at"), "shipped"),
            (F.isnotnull("ready_to_ship_at"), "packed"),
        ],
        otherwise="waiting",
    )
    delay = as_of_timestamp(as_of) - F.col("promised_at")
    band = first_match(
        [
            (delay.isNull(), "no promise"),
            *((delay <= limit, name) for name, limit in _OVERDUE_BANDS.items()),
        ],
        otherwise="over 7 days",
    )
    return (
        orders.filter(F.col("order_status") == IN_PROCESS)
        .groupBy("seller_np", progress.alias("progress"), band.alias("overdue_band"))
        .agg(
            tallies.orders().alias("orders"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
