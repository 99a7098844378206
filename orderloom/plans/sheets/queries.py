"""Queries that refresh lookup tables from their spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import sheet_refresh
from orderloom.operators import sheets
from orderloom.plans.trial import create_trial_environment
from orderloom.tables import SHEET_ROWS


def _refresh_and_read(
    spark: SparkSession, lake_dir: str, layout: sheets.SheetLayout
) -> DataFrame:
    lake, warehouse = create_trial_environment(spark, lake_dir)
    sheet_refresh.refresh_sheets(warehouse, lake.read(SHEET_ROWS), [layout.sheet])
    return warehouse.read(layout.table)


def pincode_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the district, state, tier and zone of each pincode."""
    return _refresh_and_read(spark, lake_dir, sheets.PINCODES)


def buyer_access_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the user access grants for each buyer's orders."""
    return _refresh_and_read(spark, lake_dir, sheets.BUYER_ACCESS)


def seller_access_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the user access grants for each seller's orders."""
    return _refresh_and_read(spark, lake_dir, sheets.SELLER_ACCESS)


def cancellation_code_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cancellation codes with their reasons and responsible parties."""
    return _refresh_and_read(spark, lake_dir, sheets.CANCELLATION_CODES)


def seller_np_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the seller platform lookup table."""
    return _refresh_and_read(spark, lake_dir, sheets.SELLERS)


def buyer_np_sheet_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the buyer app lookup table."""
    return _refresh_and_read(spark, lake_dir, sheets.BUYERS)


def reference_refresh_all(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Replay every fetch of the six sheets in order and return the outcome of each."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return sheet_refresh.record(
        warehouse,
        sheet_refresh.refresh_sheets(warehouse, lake.read(SHEET_ROWS), replay=True),
    )
