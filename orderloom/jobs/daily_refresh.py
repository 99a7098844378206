"""A whole day's work on the warehouse: the lookup tables, the orders and the shipments."""

import logging
from collections.abc import Callable
from datetime import date

from orderloom import tables
from orderloom.days import DayRange, parse_day
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules
from orderloom.jobs import logistics_load, order_load, sheet_refresh
from orderloom.jobs.parallel import run_in_parallel, reason
from orderloom.operators.sheets import LAYOUTS
from orderloom.sources.lake import Lake
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_day(
    lake: Lake,
    warehouse: Warehouse,
    day: str | date | None = None,
    run_date: str | date | None = None,
    rules: CategoryRules = DEFAULT_RULES,
) -> dict[str, str]:
    """Run the three loads side by side, and return what went wrong in each that had a fault.

    A load that fails leaves its table as it was, and does not stop the others. Both dates default to today.
    """
    loaded_day = parse_day(day)
    inserted_on = parse_day(run_date)

    def sheets() -> None:
        refreshes = sheet_refresh.refresh_sheets(
            warehouse, lake.read(tables.SHEET_ROWS)
        )
        sheet_refresh.record(warehouse, refreshes)
        if stale := sheet_refresh.find_stale_sheets(refreshes, list(LAYOUTS)):
            raise ValueError(
                f"the newest fetch is missing or was refused for {', '.join(stale)}"
            )

    def orders() -> None:
        feed = lake.read(tables.ORDER_ITEMS)
        stage = order_load.stage_orders(
            warehouse, feed, DayRange(loaded_day, loaded_day), rules
        )
        warehouse.store(
            tables.ORDER_HANDOVER, stage.select(*tables.ORDER_HANDOVER.schema.names)
        )
        order_load.merge_stage(warehouse, stage, inserted_on)

    def logistics() -> None:
        logistics_load.load_day(
            warehouse, lake.read(tables.LOGISTICS_ITEMS), loaded_day
        )

    faults = {}

    def attempt(load: Callable[[], None]) -> None:
        try:
            load()
        except Exception as error:
            log.exception("the load of the %s failed", load.__name__)
            faults[load.__name__] = reason(error)

    run_in_parallel(warehouse.spark, attempt, [sheets, orders, logistics])
    return faults
