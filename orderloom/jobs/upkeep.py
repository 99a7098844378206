"""Warehouse setup and order table maintenance."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.jobs import seller_extracts, views
from orderloom.jobs.bulk_write import TableExistsError
from orderloom.jobs.parallel import run_in_parallel
from orderloom.operators import order_changes
from orderloom.operators.sheets import LAYOUTS
from orderloom.schemas import schema
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.lake import Lake
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

BASE_TABLES = (
    tables.ORDER_LEVEL,
    tables.ORDER_HANDOVER,
    *(layout.table for layout in LAYOUTS.values()),
)


def bootstrap(warehouse: Warehouse) -> None:
    """Create the order, handover and lookup tables if they do not exist. Existing tables are left unchanged."""
    for spec in BASE_TABLES:
        warehouse.table(spec).create_if_absent()


def publish(
    warehouse: Warehouse, since: str | date, database: str = views.DATABASE
) -> list[str]:
    """Register the base tables, the shipment master and both views in a catalog database, and return their names."""
    specs = (*BASE_TABLES, tables.LOGISTICS_MASTER)
    bootstrap(warehouse)
    views.publish_tables(warehouse, specs, database)
    views.publish_views(warehouse, since, database=database)
    return [*(spec.name for spec in specs), views.RECENT_VIEW, views.FACT_VIEW]


def import_tables(lake: Lake, warehouse: Warehouse, specs: Iterable[TableSpec]) -> None:
    """Initialize warehouse tables by copying them from the lake. Raises `TableExistsError` if one already has rows."""

    def copy_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if table.current().folders:
            raise TableExistsError(f"table {spec.name} has been written already")
        source_df = lake.read(spec)
        table.append(source_df, gather=table.needs_gathering(source_df))

    run_in_parallel(warehouse.spark, copy_table, specs)


def describe_tables(
    warehouse: Warehouse, specs: tuple[TableSpec, ...] = BASE_TABLES
) -> DataFrame:
    """Return one row per column of each table as stored in the warehouse, along with the table's row count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = warehouse.read_existing(spec)
        columns_sql = ", ".join(f"('{name}', '{dtype}')" for name, dtype in df.dtypes)
        columns_df = df.agg(F.count("*").alias("table_rows")).selectExpr(
            "table_rows", f"posexplode(array({columns_sql}))"
        )
        return columns_df.selectExpr(
            f"'{spec.name}' AS table_name",
            "pos + 1 AS column_no",
            "col.col1 AS column_name",
            "col.col2 AS data_type",
            "table_rows",
        )

    return reduce(DataFrame.union, map(describe_table, specs))


def remove_stale_orders(warehouse: Warehouse) -> DataFrame:
    """Rewrite the order table without stale row versions or duplicates, and return the stored result."""
    table = warehouse.table(tables.ORDER_LEVEL)
    base_version = table.current()
    deduplicated_df = order_changes.drop_stale_rows(table.read(base_version))
    return table.read(
        table.replace_partitions(deduplicated_df, base_version.partitions, base_version)
    )


def superseded_folders(warehouse: Warehouse, keep_versions: int = 2) -> list[str]:
    """List the data folders, across all tables, that the latest `keep_versions` versions do not reference.

    This retention does not apply to the extracts of users who no longer have access.
    """
    table_names = FileSystem(warehouse.spark, warehouse.root).names_in(warehouse.root)
    all_tables = (warehouse.table(TableSpec(name, schema())) for name in table_names)
    superseded = (
        folder
        for table in all_tables
        for folder in table.superseded_folders(keep_versions)
    )
    return sorted({*superseded, *seller_extracts.find_stale_folders(warehouse)})
