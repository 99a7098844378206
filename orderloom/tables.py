"""Specs for datasets and tables shared across jobs. Single-writer tables are declared in their job's module."""

from orderloom import schemas
from orderloom.functions.keys import ORDER_HASH_SQL, SHIPMENT_HASH_SQL
from orderloom.functions.statuses import IN_PROCESS
from orderloom.sources.table import Partitioning, TableSpec

# Partition column: the Monday of the order's week, with an '-open' suffix for rows still in progress.
ORDER_WEEK = "order_week"


def _partition_by_order_week(is_closed_sql: str) -> Partitioning:
    """Partition by order week and open status. Updates affect open or recent rows, so loads skip most of the table."""
    return Partitioning(
        ORDER_WEEK,
        f"concat(trunc(order_date, 'week'), if({is_closed_sql}, '', '-open'))",
        schemas.STRING,
    )


_ORDER_PARTITIONING = _partition_by_order_week(f"order_status != '{IN_PROCESS}'")
_SHIPMENT_PARTITIONING = _partition_by_order_week(
    "latest_order_status IN ('Completed', 'Cancelled')"
)

ORDER_ITEMS = TableSpec("order_items", schemas.ORDER_FEED)
LOGISTICS_ITEMS = TableSpec("logistics_items", schemas.LOGISTICS_FEED)
SHEET_ROWS = TableSpec("sheet_rows", schemas.SHEET_ROWS)
MEASURE_LINES = TableSpec("measure_lines", schemas.MEASURE_LINES)

ORDER_LEVEL = TableSpec(
    "order_level", schemas.ORDERS, _ORDER_PARTITIONING, ORDER_HASH_SQL
)
ORDER_STAGE = TableSpec("order_stage", schemas.STAGED_ORDERS, Partitioning("load_day"))
ORDER_HANDOVER = TableSpec("stage_order_level", schemas.ORDER_HANDOVER)

LOGISTICS_MASTER = TableSpec(
    "logistics_master", schemas.SHIPMENTS, _SHIPMENT_PARTITIONING, SHIPMENT_HASH_SQL
)
LOGISTICS_STAGE = TableSpec(
    "logistics_stage", schemas.SHIPMENTS, Partitioning("row_updated")
)

DIMENSIONS = {
    name: TableSpec(f"dim_{name}", schemas.string_schema(name))
    for name in ("seller_np", "buyer_np", "category", "provider_key")
}
