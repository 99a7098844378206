"""Queries that report on the order table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.days import DayRange
from orderloom.jobs import access_history, reach_sketches, seller_extracts
from orderloom.operators import sheets, stores
from orderloom.plans.period import RECENT_DAYS, TABLES_AS_OF
from orderloom.plans.trial import create_trial_environment
from orderloom.reports import access, estimates, geography, sellers, volumes
from orderloom.sources.lake import Lake
from orderloom.tables import ORDER_LEVEL, SHEET_ROWS


def _orders(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake(spark, lake_dir).read(ORDER_LEVEL)


def _lookups(
    spark: SparkSession, lake_dir: str, *layouts: sheets.SheetLayout
) -> list[DataFrame]:
    return sheets.get_latest_valid_tables(
        Lake(spark, lake_dir).read(SHEET_ROWS), *layouts
    )


def order_daily_trend(
    spark: SparkSession, lake_dir: str, days: DayRange = RECENT_DAYS
) -> DataFrame:
    """Return a gap-filled daily time series of orders per category."""
    return volumes.daily_trend(_orders(spark, lake_dir), days)


def order_backlog_history(
    spark: SparkSession, lake_dir: str, days: DayRange = RECENT_DAYS
) -> DataFrame:
    """Return each seller's end-of-day open and overdue order counts, with daily inflow and outflow."""
    return volumes.compute_backlog_history(_orders(spark, lake_dir), days)


def top_providers_per_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the ten largest stores in each category."""
    return volumes.rank_top_providers(_orders(spark, lake_dir))


def cancellation_attribution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Break down each seller's cancellations by reason and responsible party."""
    (cancellation_codes,) = _lookups(spark, lake_dir, sheets.CANCELLATION_CODES)
    return sellers.attribute_cancellations(_orders(spark, lake_dir), cancellation_codes)


def masked_seller_benchmark(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank sellers by on-time performance within each category, with seller names masked."""
    (seller_lookup,) = _lookups(spark, lake_dir, sheets.SELLERS)
    return sellers.build_masked_benchmark(_orders(spark, lake_dir), seller_lookup)


def open_order_ageing(
    spark: SparkSession, lake_dir: str, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Break down each seller's open orders by fulfilment progress and time overdue."""
    return sellers.compute_open_order_ageing(_orders(spark, lake_dir), as_of)


def delivery_geography(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarise order volume and on-time performance per destination state and city tier."""
    (pincodes,) = _lookups(spark, lake_dir, sheets.PINCODES)
    return geography.delivery_geography(_orders(spark, lake_dir), pincodes)


def zone_lane_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute exact delivery time percentiles between zones."""
    (pincodes,) = _lookups(spark, lake_dir, sheets.PINCODES)
    return geography.compute_zone_lane_times(_orders(spark, lake_dir), pincodes)


def access_scoped_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute totals over the orders that each dashboard user can access."""
    buyer_access, seller_access = _lookups(
        spark, lake_dir, sheets.BUYER_ACCESS, sheets.SELLER_ACCESS
    )
    return access.build_user_scorecard(
        _orders(spark, lake_dir), buyer_access, seller_access
    )


def access_grant_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the access grants per user and participant, with validity periods and counts of exposed order rows."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return access_history.rebuild(
        warehouse, lake.read(SHEET_ROWS), lake.read(ORDER_LEVEL)
    )


def seller_access_extract(
    spark: SparkSession, lake_dir: str, since: date = RECENT_DAYS.first
) -> DataFrame:
    """Write and return the extracts for all seller-side users."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    seller_access, buyers = _lookups(
        spark, lake_dir, sheets.SELLER_ACCESS, sheets.BUYERS
    )
    return seller_extracts.write_extracts(
        warehouse, lake.read(ORDER_LEVEL), seller_access, buyers, since
    )


def store_identity_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster provider keys that refer to the same store."""
    return stores.cluster_provider_keys(_orders(spark, lake_dir))


def approx_distinct_reach(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate distinct orders, stores, buyers and pincodes per category and week from stored daily sketches."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return estimates.estimate_weekly_reach(
        reach_sketches.refresh_sketches(warehouse, lake.read(ORDER_LEVEL))
    )


def approx_delivery_percentiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per seller and category."""
    return estimates.estimate_delivery_percentiles(_orders(spark, lake_dir))


def approx_busy_lanes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find the pincode-to-pincode lanes that account for at least 0.1% of rows."""
    return estimates.find_frequent_lanes(_orders(spark, lake_dir))
