"""Queries that run a streaming job over all available data in its feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.days import ONE_DAY
from orderloom.plans.period import FEED_AS_OF, FEED_DAYS
from orderloom.plans.trial import create_trial_environment
from orderloom.streaming import (
    booking_waits,
    feed_health,
    loads,
    new_providers,
    overdue_orders,
)
from orderloom.tables import (
    DIMENSIONS,
    LOGISTICS_ITEMS,
    LOGISTICS_MASTER,
    ORDER_ITEMS,
    ORDER_LEVEL,
)


def stream_order_load(
    spark: SparkSession, lake_dir: str, run_date: date = FEED_DAYS.last + ONE_DAY
) -> DataFrame:
    """Stream the order feed into the order table and return the updated table."""
    lake, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    loads.start_order_load(
        warehouse, lake.stream(ORDER_ITEMS), run_date
    ).awaitTermination()
    return warehouse.read(ORDER_LEVEL)


def stream_logistics_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the logistics feed into the shipment master and return the updated table."""
    lake, warehouse = create_trial_environment(spark, lake_dir, LOGISTICS_MASTER)
    loads.start_logistics_load(
        warehouse, lake.stream(LOGISTICS_ITEMS)
    ).awaitTermination()
    return warehouse.read(LOGISTICS_MASTER)


def stream_hourly_feed_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count records, redeliveries and rejections per seller and hour."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    feed_health.start(warehouse, lake.stream(ORDER_ITEMS)).awaitTermination()
    return warehouse.read(feed_health.HOURLY_FEED_HEALTH)


def stream_new_providers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the stores that the stream added to the provider dimension, with the first occurrence of each."""
    lake, warehouse = create_trial_environment(
        spark, lake_dir, DIMENSIONS["provider_key"]
    )
    new_providers.start(warehouse, lake.stream(ORDER_ITEMS)).awaitTermination()
    return warehouse.read(new_providers.NEW_PROVIDERS)


def stream_overdue_orders(
    spark: SparkSession, lake_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Return the open orders that are past their promised delivery time at `as_of`."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    overdue_orders.start(warehouse, lake.stream(ORDER_ITEMS)).awaitTermination()
    return overdue_orders.overdue(warehouse, as_of)


def stream_order_shipment_match(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join orders to their carrier bookings made within a day, with the wait time for each booking."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    booking_waits.start(
        warehouse, lake.stream(ORDER_ITEMS), lake.stream(LOGISTICS_ITEMS)
    ).awaitTermination()
    return warehouse.read(booking_waits.BOOKING_WAITS)
