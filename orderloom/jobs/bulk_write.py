"""Bulk writes with a write mode that controls how an existing table is handled."""

from enum import StrEnum

from pyspark.sql import DataFrame

from orderloom.sources.table import Table


class WriteMode(StrEnum):
    FAIL = "fail"
    APPEND = "append"
    TRUNCATE_APPEND = "truncate_append"
    REPLACE = "replace"


class TableExistsError(RuntimeError):
    """Raised when a write in 'fail' mode targets an existing table."""


def bulk_write(
    table: Table, df: DataFrame, mode: WriteMode | str = WriteMode.APPEND
) -> None:
    """Write `df`, creating the table if it does not exist. A rejected or failed write leaves the table unchanged.

    If the table exists, 'fail' raises an error, 'append' adds rows, 'truncate_append' overwrites the data but keeps
    the schema, and 'replace' overwrites both.
    """
    match WriteMode(mode):
        case WriteMode.FAIL if table.exists():
            raise TableExistsError(f"table {table.spec.name} exists")
        case WriteMode.FAIL | WriteMode.APPEND:
            table.append(df)
        case WriteMode.TRUNCATE_APPEND:
            table.overwrite(df)
        case WriteMode.REPLACE:
            table.overwrite(df, new_columns=True)
