"""Isolated environments for trial runs."""

import uuid

from pyspark.sql import SparkSession

from orderloom.jobs.upkeep import import_tables
from orderloom.sources.lake import Lake
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse


def create_trial_environment(
    spark: SparkSession, lake_dir: str, *seed_tables: TableSpec
) -> tuple[Lake, Warehouse]:
    """Return the lake and a new scratch warehouse containing only `seed_tables`, copied from the lake."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    import_tables(lake, warehouse, seed_tables)
    return lake, warehouse


def generate_trial_database_name() -> str:
    """Generate a unique catalog database name so that a trial run does not overwrite views in use."""
    return f"trial_{uuid.uuid4().hex}"
