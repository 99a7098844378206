"""Order counts per day and category, maintained incrementally with each order load."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.days import parse_day
from orderloom.functions import tallies
from orderloom.functions.statuses import CANCELLED, DELIVERED, IN_PROCESS
from orderloom.jobs import order_load
from orderloom.operators import merge, order_changes
from orderloom.schemas import DATE, INT, LONG, STRING, schema
from orderloom.sources.table import Partitioning, TableSpec
from orderloom.sources.warehouse import Warehouse

# The source order table version, stored per summary row and, for the summary as a whole, in the table metadata.
_ORDER_VERSION = "order_version"

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    schema(
        order_date=DATE,
        category=STRING,
        order_rows=LONG,
        confirmed=LONG,
        delivered=LONG,
        cancelled=LONG,
        in_process=LONG,
        order_version=INT,
    ),
    Partitioning("order_date"),
)


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild the summary from the full order table."""
    order_table = warehouse.table(tables.ORDER_LEVEL)
    version = order_table.current()
    summary_df = _summarise(order_table.read(version), version.number)
    warehouse.table(DAILY_SUMMARY).overwrite(
        summary_df, {_ORDER_VERSION: version.number}
    )


def merge_and_refresh(
    warehouse: Warehouse, stage: DataFrame, run_date: str | date | None = None
) -> None:
    """Upsert staged rows into the order table and recompute the summary for the affected order dates only.

    If the summary is stale because another job changed the table or a run was interrupted, it is fully rebuilt.
    """
    affected = order_load.orders_matching(warehouse, stage)
    existing_df = affected.candidates()
    dates = [
        row.order_date
        for row in order_changes.affected_order_dates(existing_df, stage).collect()
    ]
    new_version = affected.replace_candidates(
        merge.upsert_orders(existing_df, stage, parse_day(run_date))
    )

    summary = warehouse.table(DAILY_SUMMARY)
    base = summary.current()
    if base.notes.get(_ORDER_VERSION) != affected.base.number:
        rebuild(warehouse)
        return
    week_starts = tuple(str(day - timedelta(days=day.weekday())) for day in dates)
    pruned_version = new_version.only(
        week for week in new_version.partitions if week.startswith(week_starts)
    )
    orders = affected.table.read(pruned_version).filter(
        F.col("order_date").cast("string").isin(*map(str, dates))
    )
    summary.replace_partitions(
        _summarise(orders, new_version.number),
        dates,
        base,
        {_ORDER_VERSION: new_version.number},
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the summary with a `refreshed` flag marking the rows written by its latest commit."""
    summary = warehouse.table(DAILY_SUMMARY)
    version = summary.current()
    refreshed = F.col(_ORDER_VERSION) == version.notes.get(_ORDER_VERSION)
    return summary.read(version).withColumn("refreshed", refreshed).drop(_ORDER_VERSION)


def _summarise(orders: DataFrame, order_version: int) -> DataFrame:
    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date", "category")
        .agg(
            F.count("*").alias("order_rows"),
            tallies.orders().alias("confirmed"),
            tallies.count_orders_with_status(DELIVERED).alias("delivered"),
            tallies.count_orders_with_status(CANCELLED).alias("cancelled"),
            tallies.count_orders_with_status(IN_PROCESS).alias("in_process"),
            F.lit(order_version).alias(_ORDER_VERSION),
        )
    )
