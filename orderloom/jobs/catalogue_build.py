"""Build the measure catalogue in two steps: consolidate the measures, then tag their source tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.functions.formulas import SOURCE_TABLES
from orderloom.operators import catalogue
from orderloom.schemas import LONG, STRING, schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CATALOGUE = TableSpec(
    "measure_catalogue",
    schema(
        workbook_id=LONG,
        start_row=LONG,
        measure_no=LONG,
        table_name=STRING,
        measure_name=STRING,
        formula=STRING,
    ),
)
TAGGED_CATALOGUE = TableSpec(
    "measure_catalogue_with_sources",
    schema(
        workbook_id=LONG,
        start_row=LONG,
        table_name=STRING,
        measure_name=STRING,
        sources=STRING,
        formula=STRING,
    ),
)

# Maps column names to their headers in the analysts' workbook.
_EXPORT_HEADERS = {
    "table_name": "Table_name",
    "measure_name": "Measures Name",
    "sources": "Sources",
    "formula": "Measures",
}


def write_consolidated_catalogue(
    warehouse: Warehouse, lines: DataFrame, preview: int = 5
) -> DataFrame:
    """Write one row per measure, log the row count and a preview, and return the stored catalogue."""
    measures = warehouse.store(CATALOGUE, catalogue.consolidate(lines))
    log.info("the catalogue holds %d measures", measures.count())
    _log_preview(measures, preview)
    return measures


def write_tagged_catalogue(
    warehouse: Warehouse,
    source_tables: Sequence[str] = SOURCE_TABLES,
    preview: int = 10,
) -> DataFrame:
    """Tag each consolidated measure with its source tables, log a preview, and return the stored result."""
    tagged_df = warehouse.store(
        TAGGED_CATALOGUE,
        catalogue.tag_sources(warehouse.read_existing(CATALOGUE), source_tables),
    )
    _log_preview(tagged_df, preview)
    return tagged_df


def export_csv(tagged_df: DataFrame, folder: str) -> None:
    """Export the tagged catalogue to a new folder as CSV with readable headers, preserving source file order."""
    sorted_df = (
        tagged_df.orderBy(*catalogue.FILE_ORDER)
        .select(*_EXPORT_HEADERS)
        .withColumnsRenamed(_EXPORT_HEADERS)
    )
    sorted_df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _log_preview(measures: DataFrame, limit: int) -> None:
    for measure in catalogue.first_measures(measures, limit).collect():
        log.info("%s", measure.asDict())
