"""Aggregate standardised items into staged order rows, for any number of load days at once.

Items may be heavily skewed by order, so they are only processed through aggregations: one for the order-level lists,
and one to a row per order, seller and category. The rows for each order and seller then go to one partition, but their
count is bounded by the length of the order's category list. The lists are joined last, once there is one row per store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.categories import order_category
from orderloom.functions.statuses import CANCELLED, DELIVERED, order_status
from orderloom.functions.text import join_sorted
from orderloom.functions.times import truncated_duration
from orderloom.operators.joins import join_summary
from orderloom.operators.rows import empty_to_null, latest_per_key

ORDER_DAY_KEYS = ("network_transaction_id", "network_order_id", "load_day")
_MAX_AGG_COLUMNS = (
    "seller_pincode",
    "delivery_pincode",
    "order_date",
    "created_at",
    "ready_to_ship_at",
    "shipped_at",
    "promised_at",
    "completed_at",
    "cancelled_at",
    "row_updated_at",
)

# Turnaround time (TAT) metrics as (start column, end column, unit). Durations are truncated to whole units.
_TAT_COLUMN_SPECS = {
    "tat_dif": ("promised_at", "completed_at", "second"),
    "tat_diff_days": ("promised_at", "completed_at", "day"),
    "day_diff": ("created_at", "completed_at", "day"),
    "min_diff": ("created_at", "completed_at", "minute"),
    "tat_time": ("created_at", "promised_at", "minute"),
}


def aggregate_order_lists(items: DataFrame) -> DataFrame:
    """Collect item domains, statuses and categories per order and load day, and derive its status and category."""
    order_sets = (
        _drop_null_order_ids(items)
        .groupBy(*ORDER_DAY_KEYS)
        .agg(
            F.collect_set("domain_code").alias("domains"),
            F.collect_set("item_status").alias("statuses"),
            F.collect_set("category").alias("categories"),
        )
    )
    return order_sets.select(
        "load_day",
        "network_order_id",
        "network_transaction_id",
        join_sorted("domains").alias("domain_code"),
        join_sorted("statuses").alias("status_list"),
        join_sorted("categories").alias("consolidated_category"),
        order_status(F.col("statuses")).alias("order_status"),
    ).withColumn("category", order_category(F.col("consolidated_category")))


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest item per load day, order, seller and category."""
    keys = [*ORDER_DAY_KEYS, "seller_np", "category"]
    return latest_per_key(
        _drop_null_order_ids(items), keys, ["row_updated_at", "record_id"]
    ).selectExpr(*items.columns)


def roll_up_orders(items: DataFrame) -> DataFrame:
    """Aggregate the latest items to one row per load day, order, buyer, seller and store.

    The domain list, category list, status and category are order-level and also include superseded items.
    """
    return _aggregate_stores_with_lists(items).selectExpr(
        *schemas.ROLLED_UP_ORDERS.names
    )


def stage(items: DataFrame) -> DataFrame:
    """Return rolled-up orders with turnaround time metrics, ready to be merged into the order table.

    `no_key` is 1 on one row per order and seller, so summing it counts an order once however many stores fulfil it.
    """
    status = F.col("order_status")
    is_on_time = (status == DELIVERED) & (F.col("completed_at") <= F.col("promised_at"))
    orders = _aggregate_stores_with_lists(items).withColumns(
        {
            **{
                name: truncated_duration(*spec).cast("double")
                for name, spec in _TAT_COLUMN_SPECS.items()
            },
            "on_time_del": F.when(is_on_time, 1.0).otherwise(0.0),
            "updated_at": F.when(status == DELIVERED, F.col("completed_at"))
            .when(status == CANCELLED, F.col("cancelled_at"))
            .otherwise(F.col("created_at")),
        }
    )
    return empty_to_null(orders.selectExpr(*schemas.STAGED_ORDERS.names))


def _aggregate_stores_with_lists(items: DataFrame) -> DataFrame:
    order_seller_keys = (*ORDER_DAY_KEYS, "seller_np")
    provider_key = F.concat("seller_np", F.lit("_"), F.lower("provider_id")).alias(
        "provider_key"
    )
    stores = (
        get_latest_items(items.drop("domain_code", "item_status"))
        .repartition(*order_seller_keys)
        .groupBy(*order_seller_keys, "buyer_np", provider_key)
        .agg(
            join_sorted(F.collect_set("provider_id")).alias("provider_id"),
            join_sorted(F.collect_set("seller_name")).alias("seller_name"),
            F.min("cancellation_code").alias("cancellation_code"),
            *(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS),
            F.max("record_id").alias("last_record_id"),
        )
    )
    recency = F.struct("order_date", "last_record_id")
    flagged = stores.withColumn(
        "no_key",
        (recency == F.max(recency).over(Window.partitionBy(*order_seller_keys))).cast(
            "int"
        ),
    )
    return join_summary(flagged, aggregate_order_lists(items), ORDER_DAY_KEYS)


def _drop_null_order_ids(items: DataFrame) -> DataFrame:
    return items.filter(
        "network_order_id IS NOT NULL AND network_transaction_id IS NOT NULL"
    )
