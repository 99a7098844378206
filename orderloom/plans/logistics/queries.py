"""Queries for the logistics pipeline and the shipment master."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.days import DayRange
from orderloom.jobs import logistics_load
from orderloom.operators import logistics
from orderloom.plans.period import FEED_DAYS
from orderloom.plans.trial import create_trial_environment
from orderloom.reports import shipments
from orderloom.sources.lake import Lake
from orderloom.tables import LOGISTICS_ITEMS, LOGISTICS_MASTER, ORDER_LEVEL


def logistics_items_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the standardised logistics items."""
    return logistics.clean(Lake(spark, lake_dir).read(LOGISTICS_ITEMS))


def logistics_stage_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stage every day of the feed and return the staging table."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return logistics_load.stage_shipments(warehouse, lake.read(LOGISTICS_ITEMS))


def logistics_daily_load(
    spark: SparkSession, lake_dir: str, day: date = FEED_DAYS.first
) -> DataFrame:
    """Load one day and return the updated shipment master."""
    lake, warehouse = create_trial_environment(spark, lake_dir, LOGISTICS_MASTER)
    return logistics_load.load_day(warehouse, lake.read(LOGISTICS_ITEMS), day)


def logistics_backfill(
    spark: SparkSession, lake_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Backfill a date range and return the updated shipment master."""
    lake, warehouse = create_trial_environment(spark, lake_dir, LOGISTICS_MASTER)
    return logistics_load.load_days(
        warehouse, lake.read(LOGISTICS_ITEMS), days.first, days.last
    )


def shipment_fact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return one row per shipment with its outcome and on-time performance."""
    return shipments.shipment_fact(Lake(spark, lake_dir).read(LOGISTICS_MASTER))


def carrier_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarise shipment outcomes and SLA compliance per carrier and week."""
    return shipments.carrier_scorecard(shipment_fact(spark, lake_dir))


def shipment_leg_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the leg durations of delivered shipments, per shipment type and distance band."""
    return shipments.compute_leg_times(shipment_fact(spark, lake_dir))


def order_shipment_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile retail orders with carrier shipments, reporting mismatches and records missing from either side."""
    return shipments.reconcile_deliveries(
        Lake(spark, lake_dir).read(ORDER_LEVEL), shipment_fact(spark, lake_dir)
    )
