"""Order volumes and delivery times by geography."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import tallies
from orderloom.functions.feed_rules import UNDEFINED
from orderloom.functions.statuses import CANCELLED, DELIVERED
from orderloom.functions.text import has_text
from orderloom.operators.lookups import UNMAPPED, look_up
from orderloom.operators.percentiles import exact_percentiles


def delivery_geography(orders: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Compute order counts, on-time rate and distinct pincodes per destination state and city tier."""
    pincode_totals = orders.groupBy("delivery_pincode").agg(
        tallies.orders().alias("orders"),
        tallies.count_orders_with_status(DELIVERED).alias("delivered"),
        tallies.count_orders_with_status(CANCELLED).alias("cancelled"),
        tallies.count_on_time_orders().alias("on_time"),
    )
    enriched = _place(
        pincode_totals, "delivery_pincode", pincodes, statename="statename", tier="tier"
    )
    return enriched.groupBy("statename", "tier").agg(
        *tallies.sum_counts("orders", "delivered", "cancelled"),
        F.try_divide(F.sum("on_time"), F.sum("delivered")).alias("on_time_rate"),
        F.count_if(F.col("delivery_pincode") != UNDEFINED).alias("pincodes"),
    )


def compute_zone_lane_times(orders: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Compute the exact median and p90 delivery minutes per seller zone, delivery zone and category."""
    deliveries = orders.filter(
        f"order_status = '{DELIVERED}' AND no_key = 1 AND min_diff > 0"
    )
    with_origin_zone = _place(deliveries, "seller_pincode", pincodes, from_zone="zones")
    lanes = _place(with_origin_zone, "delivery_pincode", pincodes, to_zone="zones")
    return exact_percentiles(
        lanes,
        ["from_zone", "to_zone", "category"],
        "min_diff",
        count_as="deliveries",
        median_mins=50,
        p90_mins=90,
    )


def _place(
    df: DataFrame, join_key: str, pincodes: DataFrame, **lookup_columns: str
) -> DataFrame:
    return look_up(
        df,
        join_key,
        pincodes.filter(has_text("pincode")),
        "pincode",
        UNMAPPED,
        **lookup_columns,
    )
