"""Transform the raw logistics feed into staged shipment rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.cancellation import shipment_code
from orderloom.functions.feed_rules import is_rejected, clean_pincode
from orderloom.functions.keys import SHIPMENT_KEY
from orderloom.functions.times import parse_date_prefix, parse_timestamp
from orderloom.operators.rows import empty_to_null

# Carriers report a milestone in one of several fields, listed here from most to least reliable.
_MILESTONE_SOURCES = {
    "delivered_date": (
        "f_at_delivery_from_date",
        "o_completed_on_date",
        "f_order_delivered_at_date",
    ),
    "cancelled_date": ("f_cancelled_at_date", "o_cancelled_at_date"),
    "picked_date": (
        "f_order_picked_up_date_from_fulfillment",
        "f_order_picked_up_date",
        "f_out_for_delivery_since_date",
    ),
}

# A shipment has one staged row per day for each distinct combination of these columns.
_SHIPMENT_STATE = (
    "bap_id",
    "fulfillment_status",
    "cod_order",
    "order_date",
    "cancellation_code",
    "latest_order_status",
    "retail_order_id",
    "pick_up_pincode",
    "delivery_pincode",
    "retail_category",
)


def clean(feed: DataFrame) -> DataFrame:
    """Parse timestamps and coalesce milestone fields. Rejected rows are kept and flagged by `drop_row`."""
    parsed = feed.withColumns(
        {
            name: parse_timestamp(name)
            for name in schemas.LOGISTICS_FEED_TIMESTAMP_COLUMNS
        }
    )
    return parsed.withColumns(
        {
            **{
                milestone: F.coalesce(*sources)
                for milestone, sources in _MILESTONE_SOURCES.items()
            },
            "order_date": F.to_date("order_created_at"),
            "row_updated": parse_date_prefix("row_updated_at"),
            "cancellation_code": shipment_code(),
            "pick_up_pincode": clean_pincode("pick_up_pincode"),
            "delivery_pincode": clean_pincode(
                "delivery_pincode", mask_in_any_case=True
            ),
            "drop_row": is_rejected().cast("int"),
            "retail_order_id": F.col("network_retail_order_id"),
            "retail_category": F.col("network_retail_order_category"),
        }
    ).selectExpr("record_id", *schemas.SHIPMENTS.names)


def stage(items: DataFrame) -> DataFrame:
    """Aggregate to one row per feed day, shipment and state, taking the maximum of every other column."""
    keys = [*SHIPMENT_KEY.columns, "row_updated", *_SHIPMENT_STATE]
    max_exprs = [
        F.max(name).alias(name) for name in schemas.SHIPMENTS.names if name not in keys
    ]
    states = items.filter("row_updated IS NOT NULL").groupBy(*keys).agg(*max_exprs)
    return empty_to_null(states.selectExpr(*schemas.SHIPMENTS.names))
