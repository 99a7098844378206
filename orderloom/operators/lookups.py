"""Lookups against manually maintained tables, which may contain duplicate keys or empty values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import join_summary

UNMAPPED = "Unmapped"
UNLISTED = "Unlisted"


def look_up(
    rows: DataFrame,
    on: str,
    table: DataFrame,
    key: str,
    default: str | None = None,
    **wanted: str
) -> DataFrame:
    """Add lookup columns from `table` to `rows`, joining on an exact match between `on` and `key`.

    `wanted` maps output column names to columns of `table`. Each gets the minimum non-empty value for the key, or
    `default`. The table is first aggregated to one row per key, so duplicate keys never cause join fan-out.
    """
    min_exprs = (
        F.min(null_if_empty(column)).alias(name) for name, column in wanted.items()
    )
    joined = join_summary(
        rows, table.groupBy(F.col(key).alias(on)).agg(*min_exprs), [on], "left"
    )
    return joined if default is None else joined.fillna(default, list(wanted))
