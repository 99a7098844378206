"""Load raw logistics items into the staging table and merge them into the shipment master."""

from datetime import date

from pyspark.sql import DataFrame

from orderloom import tables
from orderloom.days import DayRange, parse_day
from orderloom.functions.keys import SHIPMENT_KEY
from orderloom.jobs.incremental import find_affected_part
from orderloom.operators import logistics, merge
from orderloom.operators.rows import filter_by_update_day
from orderloom.sources.warehouse import Warehouse


def stage_shipments(
    warehouse: Warehouse, feed: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Overwrite the staging table with the shipments for `days`, or for the whole feed, and return the stored rows."""
    items = logistics.clean(filter_by_update_day(feed, days) if days else feed)
    return warehouse.store(tables.LOGISTICS_STAGE, logistics.stage(items))


def merge_stage(warehouse: Warehouse, stage: DataFrame) -> DataFrame:
    """Merge the staged shipments into the master with an atomic delete and insert, and return the updated master."""
    affected = find_affected_part(
        warehouse.table(tables.LOGISTICS_MASTER), stage, SHIPMENT_KEY
    )
    return affected.table.read(
        affected.replace_candidates(
            merge.replace_shipments(affected.candidates(), stage)
        )
    )


def load_days(
    warehouse: Warehouse,
    feed: DataFrame,
    start: str | date | None = None,
    end: str | date | None = None,
) -> DataFrame:
    """Load a date range in one pass and return the master. The result is the same as loading each day in order.

    `start` defaults to yesterday and `end` to `start`. The load is atomic: if the run fails, no days are applied.
    """
    return merge_stage(
        warehouse, stage_shipments(warehouse, feed, DayRange.parse(start, end))
    )


def load_day(
    warehouse: Warehouse, feed: DataFrame, day: str | date | None = None
) -> DataFrame:
    """Load one day, today by default."""
    return load_days(warehouse, feed, parse_day(day))
