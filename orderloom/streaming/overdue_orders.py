"""Track open orders and report those past their promised time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.categories import DEFAULT_RULES, CategoryRules
from orderloom.functions.keys import ORDER_HASH_SQL
from orderloom.functions.statuses import IN_PROCESS
from orderloom.functions.text import all_of, has_text
from orderloom.functions.times import as_of_timestamp_sql, truncated_duration
from orderloom.jobs.incremental import (
    FINGERPRINT_PARTITIONING,
    compute_fingerprints,
    part_holding,
)
from orderloom.operators import order_items
from orderloom.operators.rows import latest_per_key
from orderloom.schemas import TIMESTAMP_NTZ, schema, string_schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import runner

_ORDER_KEYS = ["network_order_id", "network_transaction_id"]

OPEN_ORDERS = TableSpec(
    "open_orders",
    schema(
        string_schema(*_ORDER_KEYS, "seller_np"),
        promised_at=TIMESTAMP_NTZ,
        row_updated_at=TIMESTAMP_NTZ,
    ),
    FINGERPRINT_PARTITIONING,
    ORDER_HASH_SQL,
)


def start(
    warehouse: Warehouse,
    feed: DataFrame,
    rules: CategoryRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `OPEN_ORDERS`, the orders whose latest item is in process.

    The streaming state holds each order's latest item. It includes closed orders so that a stale, late-arriving row
    cannot reopen them; the table contains only open orders.
    """
    table = warehouse.table(OPEN_ORDERS)

    def update_open_orders(batch_df: DataFrame) -> None:
        open_orders = batch_df.filter(F.col("item_status") == IN_PROCESS).select(
            *OPEN_ORDERS.schema.names
        )
        table_slice = part_holding(table, compute_fingerprints(batch_df, table))
        table_slice.replace_candidates(
            table_slice.candidates()
            .join(batch_df, _ORDER_KEYS, "left_anti")
            .unionByName(open_orders)
        )

    items = (
        order_items.clean(feed, rules)
        .filter(all_of(map(has_text, _ORDER_KEYS)))
        .withColumns({name: F.lower(name) for name in _ORDER_KEYS})
        .select(*OPEN_ORDERS.schema.names, "record_id", "item_status")
    )
    latest_items = latest_per_key(items, _ORDER_KEYS, ["row_updated_at", "record_id"])
    return runner.start_stateful(
        warehouse, "overdue_orders", latest_items, update_open_orders, every
    )


def overdue(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return open orders due before `as_of` (default: now), with the number of whole minutes overdue.

    An order can become overdue without any new data, so this is evaluated at read time rather than per micro-batch.
    """
    as_of_sql = as_of_timestamp_sql(as_of)
    overdue_orders = warehouse.read(OPEN_ORDERS).filter(f"promised_at < {as_of_sql}")
    return overdue_orders.withColumn(
        "overdue_mins", truncated_duration("promised_at", as_of_sql, "minute")
    )
