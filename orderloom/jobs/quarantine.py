"""Quarantine invalid feed records, unchanged, for their senders to investigate."""

from pyspark.sql import DataFrame

from orderloom import schemas
from orderloom.operators import validation
from orderloom.schemas import LONG, STRING_ARRAY, schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

ORDER_QUARANTINE = TableSpec(
    "order_quarantine", schema(schemas.ORDER_FEED, problems=STRING_ARRAY, copies=LONG)
)
LOGISTICS_QUARANTINE = TableSpec(
    "logistics_quarantine",
    schema(schemas.LOGISTICS_FEED, problems=STRING_ARRAY, copies=LONG),
)


def quarantine_orders(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite the order quarantine with the feed's invalid records and return one row per record and failed check."""
    invalid_df = warehouse.store(
        ORDER_QUARANTINE,
        validation.find_invalid_records(feed, validation.build_order_checks()),
    )
    return invalid_df.selectExpr(
        "record_id", "explode(problems) AS problem", "seller_np", "copies"
    )


def quarantine_logistics(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite the logistics quarantine with the feed's invalid records and return failure counts per carrier."""
    invalid_df = warehouse.store(
        LOGISTICS_QUARANTINE,
        validation.find_invalid_records(feed, validation.build_logistics_checks()),
    )
    return validation.count_failures_by_carrier(feed, invalid_df)
