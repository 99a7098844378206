"""Queries that create, write, export and read stored tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.days import ONE_DAY, DayRange
from orderloom.functions import tallies
from orderloom.functions.statuses import DELIVERED
from orderloom.jobs import csv_handover, daily_refresh, upkeep, views
from orderloom.jobs.bulk_write import TableExistsError, WriteMode, bulk_write
from orderloom.plans.period import FEED_DAYS, RECENT_DAYS
from orderloom.plans.trial import create_trial_environment, generate_trial_database_name
from orderloom.sources import bulk_csv
from orderloom.sources.lake import Lake
from orderloom.sources.records import from_records
from orderloom.sources.table import TableSpec
from orderloom.tables import LOGISTICS_MASTER, ORDER_ITEMS, ORDER_LEVEL

TRIAL_DATABASE_SETTING = "spark.orderloom.trialDatabase.url"

DELAYED_ORDERS_SQL = """
SELECT network_order_id, network_transaction_id, provider_id, buyer_np, order_date, promised_at, updated_at, tat_dif
FROM {orders}
WHERE seller_np = :seller
  AND order_status = :status
  AND order_date BETWEEN :first_day AND :last_day
  AND tat_dif > :delay_seconds
"""


def warehouse_bootstrap(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the bootstrap twice on a warehouse with only the order table, and return the base tables' columns."""
    _, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    upkeep.bootstrap(warehouse)
    upkeep.bootstrap(warehouse)
    return upkeep.describe_tables(warehouse)


def warehouse_daily_refresh(
    spark: SparkSession, lake_dir: str, day: date = FEED_DAYS.first
) -> DataFrame:
    """Return table and view row counts before and after a daily refresh, as read from a second session."""
    lake, warehouse = create_trial_environment(
        spark, lake_dir, ORDER_LEVEL, LOGISTICS_MASTER
    )
    database = generate_trial_database_name()
    reader_session = spark.newSession()
    object_names = upkeep.publish(warehouse, RECENT_DAYS.first, database)

    def snapshot_row_counts(suffix: str) -> DataFrame:
        counts_df = views.row_counts(reader_session, database, object_names)
        snapshot_df = from_records(
            spark, (row.asDict() for row in counts_df.collect()), counts_df.schema
        )
        return snapshot_df.toDF("object_name", f"rows_{suffix}", f"delivered_{suffix}")

    before_df = snapshot_row_counts("before")
    daily_refresh.refresh_day(lake, warehouse, day, run_date=day + ONE_DAY)
    joined_df = before_df.join(snapshot_row_counts("after"), "object_name")
    return joined_df.select(
        "object_name",
        "rows_before",
        "rows_after",
        "delivered_before",
        "delivered_after",
    )


def table_write_modes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run five bulk writes of the orders, covering every write mode, and return the table's state after each."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    orders = lake.read(ORDER_LEVEL)
    table = warehouse.table(TableSpec("order_copy", ORDER_LEVEL.schema))
    writes = [
        (WriteMode.FAIL, orders),
        (WriteMode.APPEND, orders),
        (WriteMode.FAIL, orders),
        (WriteMode.TRUNCATE_APPEND, orders),
        (WriteMode.REPLACE, orders.drop("modified_date")),
    ]
    table_states = []
    for step, (mode, source_df) in enumerate(writes, start=1):
        try:
            bulk_write(table, source_df, mode)
            outcome = "written"
        except TableExistsError:
            outcome = "refused"
        target_df = table.read()
        table_states.append(
            target_df.select(
                F.lit(step).alias("step"),
                F.lit(mode.value).alias("write_mode"),
                F.lit(outcome).alias("outcome"),
                F.count("*").alias("table_rows"),
                F.lit(len(target_df.columns)).alias("table_columns"),
                tallies.orders().alias("orders"),
            )
        )
    return reduce(DataFrame.union, table_states)


def order_level_csv_transfer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export the order table to bulk-load CSV files and return the reimported table."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    export_path = warehouse.path("exports", ORDER_LEVEL.name)
    bulk_csv.write_csv(lake.read(ORDER_LEVEL), export_path)
    return csv_handover.import_orders(warehouse, export_path)


def order_lookup_by_parameters(
    spark: SparkSession,
    lake_dir: str,
    seller: str = "api.ovenquill.example/network",
    status: str = DELIVERED,
    days: DayRange = RECENT_DAYS,
    delay_seconds: int = 900,
) -> DataFrame:
    """Return orders delayed by more than `delay_seconds`, filtered by seller, status and date range."""
    parameters = {
        "seller": seller,
        "status": status,
        "first_day": days.first,
        "last_day": days.last,
        "delay_seconds": delay_seconds,
    }
    return views.run_query(
        spark,
        DELAYED_ORDERS_SQL,
        parameters,
        orders=Lake(spark, lake_dir).read(ORDER_LEVEL),
    )
