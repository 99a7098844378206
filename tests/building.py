"""Helpers for building small test inputs. All orders and participants are synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.sources.records import from_records

DEFAULT_ORDER_IDS = {
    "network_order_id": "O-1",
    "network_transaction_id": "T-1",
    "buyer_np": "app.example",
    "seller_np": "shop.example",
    "provider_id": "P-1",
}


def make_order_feed(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build one feed row per mapping, overriding valid defaults. Record IDs start at 1."""
    defaults = DEFAULT_ORDER_IDS | {
        "item_category": "Shirts",
        "item_consolidated_category": "Fashion",
        "order_status": "Accepted",
        "o_created_at": "2025-09-30T10:00:00",
        "row_updated_at": "2025-10-01T12:00:00",
    }
    rows = (
        {"record_id": record_id, **defaults, **overrides}
        for record_id, overrides in enumerate(row_overrides, start=1)
    )
    return from_records(spark, rows, schemas.ORDER_FEED)


def make_stored_orders(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build one order row per mapping, overriding the defaults for an open order."""
    defaults = DEFAULT_ORDER_IDS | {
        "order_date": "2025-09-30",
        "modified_date": "2025-09-30",
        "order_status": "In Process",
        "category": "Fashion",
        "no_key": 1,
    }
    return from_records(
        spark, (defaults | overrides for overrides in row_overrides), schemas.ORDERS
    )


def sheet(
    spark: SparkSession, name: str, fetched_on: str, *rows: list[str]
) -> DataFrame:
    records = (
        {"sheet": name, "fetched_on": fetched_on, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, start=1)
    )
    return from_records(spark, records, schemas.SHEET_ROWS)


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task reading a row from it."""
    return df.filter(
        F.isnull(F.assert_true(F.rand() > 1, "a failure staged by the test"))
    )


def values(df: DataFrame, column: str, order_by: str = "record_id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
