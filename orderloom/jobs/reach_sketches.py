"""Stored daily sketches for estimating reach over any period without rescanning the orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.days import DayRange
from orderloom.reports import estimates
from orderloom.schemas import BINARY, DATE, LONG, STRING, schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

REACH_SKETCHES = TableSpec(
    "reach_sketches",
    schema(
        order_date=DATE,
        category=STRING,
        order_rows=LONG,
        **dict.fromkeys(estimates.REACH_EXPRESSIONS, BINARY)
    ),
)


def refresh_sketches(
    warehouse: Warehouse, orders: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Recompute the sketches for `days` (all days by default), retain the rest, and return the stored table."""
    if days is None:
        return warehouse.store(
            REACH_SKETCHES, estimates.build_daily_reach_sketches(orders)
        )
    in_range = F.col("order_date").between(days.first, days.last)
    retained_df = warehouse.read(REACH_SKETCHES).filter(~in_range)
    return warehouse.store(
        REACH_SKETCHES,
        retained_df.unionByName(
            estimates.build_daily_reach_sketches(orders.filter(in_range))
        ),
    )
