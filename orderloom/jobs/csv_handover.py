"""Export and import order rows as CSV files for database bulk loads."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import tables
from orderloom.jobs.bulk_write import WriteMode, bulk_write
from orderloom.operators.merge import deduplicate_stage
from orderloom.schemas import DATE, schema
from orderloom.sources import bulk_csv
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.warehouse import Warehouse


def export_stage(warehouse: Warehouse, folder: str) -> None:
    """Write the staged orders to the handover table and export it to a new folder.

    Rows are deduplicated by key, since a database rejects an upsert that would update the same row twice.
    """
    deduped_df = deduplicate_stage(warehouse.read_existing(tables.ORDER_STAGE)).select(
        *tables.ORDER_HANDOVER.schema.names
    )
    bulk_csv.write_csv(warehouse.store(tables.ORDER_HANDOVER, deduped_df), folder)


def export_days(warehouse: Warehouse, folder: str) -> None:
    """Export all rows of each staged day to a `load_day=yyyy-mm-dd` subfolder, skipping those that already exist.

    Each subfolder is published atomically, so a database can load it as soon as it appears.
    """
    stage_table = warehouse.table(tables.ORDER_STAGE)
    fs = FileSystem(warehouse.spark, folder)
    version = stage_table.current()
    exported = set(fs.names_in(folder))
    pending = [day for day in version.partitions if f"load_day={day}" not in exported]
    with fs.temporary_folder(f"{folder}/_drafts") as tmp_dir:
        if pending:
            bulk_csv.write_csv(
                stage_table.read(version.only(pending)).drop("last_record_id"),
                f"{tmp_dir}/days",
                by=["load_day"],
            )
        for day in pending:
            fs.put_in_place(
                f"{tmp_dir}/days/load_day={day}", f"{folder}/load_day={day}"
            )


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written by `export_days`, including the `load_day` partition column."""
    return bulk_csv.read_csv(
        spark, folder, schema(tables.ORDER_HANDOVER.schema, load_day=DATE)
    )


def import_orders(
    warehouse: Warehouse, folder: str, mode: WriteMode | str = WriteMode.FAIL
) -> DataFrame:
    """Load CSV files with the order table's schema and return the table. Any malformed record fails the whole load."""
    table = warehouse.table(tables.ORDER_LEVEL)
    bulk_write(
        table, bulk_csv.read_csv(warehouse.spark, folder, table.spec.schema), mode
    )
    return table.read()
