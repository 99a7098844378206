"""Transform the raw order feed into standardised items. All transformations are row-level and need no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions import cancellation, statuses
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules, item_category
from orderloom.functions.feed_rules import is_rejected, clean_pincode
from orderloom.functions.text import strip_whitespace
from orderloom.functions.times import parse_timestamp


def land(feed: DataFrame) -> DataFrame:
    """Return valid rows with parsed timestamps, `load_day` and `order_date`.

    A row is valid if its confirmation was not rejected and its update timestamp can be parsed.
    """
    return _filter_valid_rows(feed).selectExpr(*schemas.LANDED_ORDER_ITEMS.names)


def clean(feed: DataFrame, rules: CategoryRules = DEFAULT_RULES) -> DataFrame:
    """Accepted rows with their category, canonical status, cancellation code, settled times and tidy text."""
    items = _filter_valid_rows(
        feed.withColumns(
            {
                "order_status": statuses.repaired_status(),
                "category": item_category(rules),
            }
        )
    )
    status = F.col("order_status")
    return items.withColumns(
        {
            "seller_name": F.lower(strip_whitespace("seller_name")),
            "seller_pincode": clean_pincode("seller_pincode"),
            "delivery_pincode": clean_pincode(
                "delivery_pincode", mask_in_any_case=True
            ),
            "item_status": statuses.item_status(status),
            "cancellation_code": cancellation.item_code(status),
            "created_at": F.col("o_created_at"),
            "ready_to_ship_at": F.col("f_packed_at"),
            "shipped_at": F.col("f_picked_up_at"),
            "promised_at": statuses.promised_at(F.col("category")),
            "completed_at": statuses.completed_at(status),
            "cancelled_at": statuses.cancelled_at(status),
        }
    ).selectExpr(*schemas.CLEAN_ORDER_ITEMS.names)


def _filter_valid_rows(feed: DataFrame) -> DataFrame:
    parsed = feed.filter(~is_rejected()).withColumns(
        {name: parse_timestamp(name) for name in schemas.ORDER_FEED_TIMESTAMP_COLUMNS}
    )
    return parsed.filter("row_updated_at IS NOT NULL").selectExpr(
        "*", "date(row_updated_at) AS load_day", "date(o_created_at) AS order_date"
    )
