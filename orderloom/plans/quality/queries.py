"""Queries that validate and repair data."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.days import ONE_DAY, DayRange
from orderloom.jobs import quarantine, upkeep
from orderloom.operators import order_items, order_rollup, sheets, validation
from orderloom.plans.period import FEED_DAYS
from orderloom.plans.trial import create_trial_environment
from orderloom.reports import coverage
from orderloom.sources.lake import Lake
from orderloom.tables import (
    LOGISTICS_ITEMS,
    LOGISTICS_MASTER,
    ORDER_ITEMS,
    ORDER_LEVEL,
    SHEET_ROWS,
)


def order_feed_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine invalid order feed records and return their validation failures."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return quarantine.quarantine_orders(warehouse, lake.read(ORDER_ITEMS))


def logistics_feed_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine invalid logistics feed records and return each carrier's failure counts by check."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return quarantine.quarantine_logistics(warehouse, lake.read(LOGISTICS_ITEMS))


def order_load_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count dropped feed rows by reason, and merged order rows, per load day."""
    feed = Lake(spark, lake_dir).read(ORDER_ITEMS)
    return validation.compute_load_funnel(
        feed, order_rollup.stage(order_items.clean(feed))
    )


def confirm_rejection_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the confirmation rejection rate for each seller and carrier."""
    lake = Lake(spark, lake_dir)
    return validation.compute_rejection_rates(
        lake.read(ORDER_ITEMS), lake.read(LOGISTICS_ITEMS)
    )


def order_level_dedupe(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the order table after removing stale versions and duplicate rows."""
    _, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    return upkeep.remove_stale_orders(warehouse)


def unmapped_reference_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find order and shipment values that are missing from the lookup sheets."""
    lake = Lake(spark, lake_dir)
    layouts = (
        sheets.SELLERS,
        sheets.BUYERS,
        sheets.PINCODES,
        sheets.CANCELLATION_CODES,
    )
    lookups = sheets.get_latest_valid_tables(lake.read(SHEET_ROWS), *layouts)
    return coverage.find_unmapped_values(
        lake.read(ORDER_LEVEL), lake.read(LOGISTICS_MASTER), *lookups
    )
