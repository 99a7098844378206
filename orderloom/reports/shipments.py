"""Shipment outcomes, on-time performance and reconciliation against retail orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.statuses import (
    CANCELLED,
    COMPLETED,
    DELIVERED,
    RETURN_TO_ORIGIN,
)
from orderloom.functions.text import any_of, first_match, has_text
from orderloom.functions.times import (
    fractional_duration,
    week_start,
    truncated_duration,
)

RETURNED = "Returned"
OPEN = "Open"

SHIPMENT_ID_COLUMNS = ("bpp_id", "order_id", "transaction_id", "order_created_at")
DISTANCE_KM_SQL = r"CASE WHEN motorable_distance RLIKE r'^[0-9]+(\.[0-9]+)?\z' THEN double(motorable_distance) END"

_MAX_AGG_COLUMNS = (
    "retail_order_id",
    "retail_category",
    "shipment_type",
    "cod_order",
    "motorable_distance",
    "f_agent_assigned_at_date",
    "picked_date",
    "delivered_date",
    "pickup_tat",
    "promised_time_to_deliver",
)
_DISTANCE_BANDS = {
    "0-3": 3,
    "3-10": 10,
    "10-100": 100,
    "100-1000": 1000,
    "over 1000": float("inf"),
}
_LEGS = {
    "assign_mins": ("order_created_at", "f_agent_assigned_at_date"),
    "pickup_mins": ("f_agent_assigned_at_date", "picked_date"),
    "transit_mins": ("picked_date", "delivered_date"),
}


def shipment_fact(shipment_master: DataFrame) -> DataFrame:
    """Build one row per shipment with its milestones, outcome and on-time flags.

    Shipments with a null key column or any rejected row are excluded.
    """
    status = F.col("latest_order_status")
    outcome = first_match(
        [
            (
                F.bool_or(F.col("fulfillment_status").startswith(RETURN_TO_ORIGIN)),
                RETURNED,
            ),
            (
                F.bool_or((status == COMPLETED) | F.isnotnull("delivered_date")),
                DELIVERED,
            ),
            (F.bool_or(status == CANCELLED), CANCELLED),
        ],
        otherwise=OPEN,
    )
    shipments = (
        shipment_master.dropna(subset=SHIPMENT_ID_COLUMNS)
        .groupBy("transaction_id", "order_id", "bpp_id", "order_created_at")
        .agg(
            *(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS),
            outcome.alias("outcome"),
            F.count_if(F.col("drop_row") == 1).alias("rejections"),
        )
    )
    return shipments.filter("rejections = 0").selectExpr(
        *SHIPMENT_ID_COLUMNS,
        *_MAX_AGG_COLUMNS,
        "outcome",
        "picked_date <= pickup_tat AS pickup_on_time",
        "delivered_date <= promised_time_to_deliver AS delivered_on_time",
    )


def carrier_scorecard(shipments: DataFrame) -> DataFrame:
    """Compute shipment outcome counts, on-time rates and the COD return rate per carrier and booking week."""
    outcome = F.col("outcome")
    outcomes = {
        "delivered": DELIVERED,
        "returned": RETURNED,
        "cancelled": CANCELLED,
        "still_open": OPEN,
    }
    return shipments.groupBy(
        "bpp_id", week_start(F.to_date("order_created_at")).alias("week_start")
    ).agg(
        F.count("*").alias("shipments"),
        *(F.count_if(outcome == value).alias(name) for name, value in outcomes.items()),
        _fraction_true(F.col("pickup_on_time")).alias("pickup_on_time_rate"),
        _fraction_true(F.col("delivered_on_time")).alias("delivery_on_time_rate"),
        _fraction_true(
            F.when(F.lower("cod_order") == "yes", outcome == RETURNED)
        ).alias("cod_return_rate"),
    )


def _fraction_true(flag: Column) -> Column:
    return F.avg(flag.cast("int"))


def compute_leg_times(shipments: DataFrame) -> DataFrame:
    """Compute the mean minutes per leg of delivered shipments, by shipment type and distance band.

    Negative durations are excluded from the means, and the affected shipments are counted in `backward_shipments`.
    """
    distance_km = F.expr(DISTANCE_KM_SQL)
    band = first_match(
        ((distance_km <= limit, name) for name, limit in _DISTANCE_BANDS.items()),
        otherwise="unknown",
    )
    leg_durations = {
        name: fractional_duration(start, end, "minute")
        for name, (start, end) in _LEGS.items()
    }
    return (
        shipments.filter(F.col("outcome") == DELIVERED)
        .groupBy("shipment_type", band.alias("distance_band"))
        .agg(
            F.count("*").alias("shipments"),
            *(
                F.avg(F.when(duration >= 0, duration)).alias(name)
                for name, duration in leg_durations.items()
            ),
            F.count_if(
                any_of(duration < 0 for duration in leg_durations.values())
            ).alias("backward_shipments"),
        )
    )


def reconcile_deliveries(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compare delivery status and compute the delivery time gap in seconds for each retail order ID in either input.

    The inputs are unioned and aggregated to avoid the fan-out of a many-to-many join.
    """

    def to_common_schema(
        df: DataFrame,
        is_order: bool,
        id_column: str,
        status_column: str,
        time_column: str,
    ) -> DataFrame:
        return df.filter(has_text(id_column)).select(
            F.lower(id_column).alias("order_ref"),
            F.lit(is_order).alias("is_order"),
            F.col(status_column).eqNullSafe(DELIVERED).alias("is_delivered"),
            F.col(time_column).alias("at"),
        )

    combined = to_common_schema(
        orders, True, "network_order_id", "order_status", "updated_at"
    ).union(
        to_common_schema(
            shipments, False, "retail_order_id", "outcome", "delivered_date"
        )
    )
    order_delivered = F.expr("is_delivered AND is_order")
    shipment_delivered = F.expr("is_delivered AND NOT is_order")
    order_summary = combined.groupBy("order_ref").agg(
        F.count_if("is_order").alias("order_rows"),
        F.count_if(~F.col("is_order")).alias("shipments"),
        F.bool_or(order_delivered).alias("by_order"),
        F.bool_or(shipment_delivered).alias("by_carrier"),
        F.max(F.when(order_delivered, F.col("at"))).alias("order_time"),
        F.max(F.when(shipment_delivered, F.col("at"))).alias("carrier_time"),
    )
    match_status = first_match(
        [
            (F.col("shipments") == 0, "no shipment"),
            (F.col("order_rows") == 0, "no order"),
            (F.col("by_order") == F.col("by_carrier"), "agree"),
            (F.col("by_order"), "delivered by order only"),
        ],
        otherwise="delivered by carrier only",
    )
    gap = truncated_duration("carrier_time", "order_time", "second")
    return order_summary.select(
        "order_ref",
        "order_rows",
        "shipments",
        match_status.alias("verdict"),
        gap.alias("gap_seconds"),
    )
