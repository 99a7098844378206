"""Full refreshes of the six lookup tables from their spreadsheets.

An empty or malformed fetch is rejected and leaves the table unchanged. Each table stores its current fetch date as a
high-water mark, so later runs process only that fetch and newer ones and never revert to older data.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.jobs.parallel import run_in_parallel
from orderloom.operators.sheets import (
    LAYOUTS,
    LOADED,
    SheetFetch,
    SheetLayout,
    conform_to_layout,
    list_fetches,
)
from orderloom.schemas import DATE, LONG, STRING, schema
from orderloom.sources.records import from_records
from orderloom.sources.table import Table, TableSpec
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_LOG = TableSpec(
    "sheet_refresh_log",
    schema(
        sheet=STRING,
        fetched_on=DATE,
        data_rows=LONG,
        outcome=STRING,
        table_rows=LONG,
        current_fetch=DATE,
    ),
)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of one fetch and the resulting state of its table."""

    sheet: str
    fetched_on: date
    data_rows: int
    outcome: str
    table_rows: int
    current_fetch: date | None


def refresh_sheets(
    warehouse: Warehouse,
    sheet_rows: DataFrame,
    sheets: Sequence[str] = (),
    replay: bool = False,
) -> list[RefreshResult]:
    """Refresh the tables for `sheets` (all sheets by default) from their latest valid fetch.

    Fetches superseded by a newer valid one are skipped, unless `replay` is set to load each in order. Sheets are
    refreshed in parallel, and an error in one does not stop the others.
    """
    if unknown := set(sheets) - set(LAYOUTS):
        raise ValueError(
            f"unknown sheets {sorted(unknown)}; choose from {sorted(LAYOUTS)}"
        )
    selected_sheets = list(dict.fromkeys(sheets or LAYOUTS))
    all_fetches = list_fetches(sheet_rows, selected_sheets)

    def refresh_sheet(sheet: str) -> list[RefreshResult]:
        fetches = [fetch for fetch in all_fetches if fetch.sheet == sheet]
        latest_valid_idx = max(
            (idx for idx, fetch in enumerate(fetches) if fetch.outcome == LOADED),
            default=0,
        )
        return _refresh_table(
            warehouse,
            sheet_rows,
            LAYOUTS[sheet],
            fetches if replay else fetches[latest_valid_idx:],
        )

    return [
        result
        for results in run_in_parallel(warehouse.spark, refresh_sheet, selected_sheets)
        for result in results
    ]


def find_stale_sheets(
    results: Sequence[RefreshResult], sheets: Sequence[str]
) -> list[str]:
    """Return the sheets in `sheets` that have no fetch or whose latest fetch was rejected."""
    last_outcomes = {result.sheet: result.outcome for result in results}
    return [sheet for sheet in sheets if last_outcomes.get(sheet) != LOADED]


def record(warehouse: Warehouse, results: Sequence[RefreshResult]) -> DataFrame:
    """Append a run's results to the refresh log table and return the appended rows."""
    table = warehouse.table(REFRESH_LOG)
    version = table.append(
        from_records(warehouse.spark, map(asdict, results), REFRESH_LOG.schema)
    )
    return table.read(version.only_added())


def _refresh_table(
    warehouse: Warehouse,
    sheet_rows: DataFrame,
    layout: SheetLayout,
    fetches: list[SheetFetch],
) -> list[RefreshResult]:
    table = warehouse.table(layout.table)
    table.create_if_absent()
    version = table.current()
    watermark = (
        date.fromisoformat(version.notes["fetched_on"])
        if "fetched_on" in version.notes
        else None
    )
    table_rows = table.read(version).count() if version.folders else 0
    results = []
    for fetch in fetches:
        if watermark and fetch.fetched_on < watermark:
            continue
        if fetch.outcome == LOADED:
            watermark = fetch.fetched_on
            table_rows = _load(table, sheet_rows, layout, fetch)
        else:
            log.error(
                "sheet %s of %s is %s; its table is kept",
                fetch.sheet,
                fetch.fetched_on,
                fetch.outcome,
            )
        results.append(
            RefreshResult(
                fetch.sheet,
                fetch.fetched_on,
                fetch.data_rows,
                fetch.outcome,
                table_rows,
                watermark,
            )
        )
    return results


def _load(
    table: Table, sheet_rows: DataFrame, layout: SheetLayout, fetch: SheetFetch
) -> int:
    if missing := [
        name for name in layout.columns if name not in layout.positions(fetch.header)
    ]:
        log.warning(
            "sheet %s of %s lacks the columns %s",
            fetch.sheet,
            fetch.fetched_on,
            ", ".join(missing),
        )
    observation = Observation()
    df = conform_to_layout(sheet_rows, layout, fetch).observe(
        observation, F.count("*").alias("rows")
    )
    table.overwrite(df, {"fetched_on": str(fetch.fetched_on)})
    return observation.get["rows"]
