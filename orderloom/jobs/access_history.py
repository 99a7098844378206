"""History of order access grants, which the access lists lose each time a refresh overwrites them."""

from pyspark.sql import DataFrame

from orderloom.reports import access
from orderloom.schemas import DATE, LONG, schema, string_schema
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

GRANT_HISTORY = TableSpec(
    "access_grant_history",
    schema(
        string_schema("side", "participant", "email"),
        granted_on=DATE,
        revoked_on=DATE,
        exposed_rows=LONG,
    ),
)


def rebuild(
    warehouse: Warehouse, sheet_rows: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rebuild the grant history from all fetches of both access lists and return the stored table."""
    return warehouse.store(
        GRANT_HISTORY,
        access.with_exposed_row_counts(
            access.compute_grant_periods(sheet_rows), orders
        ),
    )
