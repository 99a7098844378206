"""Tests for the order rollup, upsert and related jobs."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import schemas, tables
from orderloom.days import DayRange
from orderloom.functions.keys import ORDER_KEY
from orderloom.jobs import status_history, upkeep
from orderloom.operators import merge, order_items, order_rollup
from orderloom.operators.rows import repeat_rows
from tests.building import make_order_feed, values
from tests.comparison import assert_same_rows

RUN_DATE = date(2025, 10, 16)
FIRST_DAY = DayRange.parse("2025-10-01")


def staged(feed):
    return order_rollup.stage(order_items.clean(feed))


def reference_daily_upsert(
    target_rows: list[dict], staged_rows: list[dict]
) -> list[list]:
    """Compute the expected upsert result by applying staged rows sequentially, one load day at a time."""

    def get_merge_key(row: dict) -> tuple | None:
        parts = [row[name] for name in ORDER_KEY.columns]
        return None if None in parts else tuple(part.lower() for part in parts)

    rows_by_key = defaultdict(list)
    for row in target_rows:
        rows_by_key[get_merge_key(row)].append(row)
    for day in sorted({row["load_day"] for row in staged_rows}):
        rows = [row for row in staged_rows if row["load_day"] == day]
        rows.sort(key=lambda row: (row["row_updated_at"], row["last_record_id"]))
        latest_by_key = {get_merge_key(row): row for row in rows if get_merge_key(row)}
        rows_by_key[None] += [
            row | {"modified_date": RUN_DATE} for row in rows if not get_merge_key(row)
        ]
        for key, latest_row in latest_by_key.items():
            preserved_fields = [
                {name: existing[name] for name in ("network_order_id", "modified_date")}
                for existing in rows_by_key[key]
            ]
            rows_by_key[key] = [
                latest_row | fields
                for fields in preserved_fields or [{"modified_date": RUN_DATE}]
            ]
    return [
        [row[name] for name in schemas.ORDERS.names]
        for rows in rows_by_key.values()
        for row in rows
    ]


def test_superseded_items_contribute_to_order_level_aggregates(spark):
    superseded_item = {
        "domain_code": "B",
        "order_status": "Cancelled",
        "provider_id": "gone",
    }
    latest_item = {"domain_code": "A", "order_status": "Completed"}
    order = staged(make_order_feed(spark, superseded_item, latest_item)).select(
        "domain_code", "order_status", "provider_id"
    )
    assert_same_rows(order, [("A,B", "In Process", "P-1")])


def test_order_is_counted_once_per_seller(spark):
    food_item = {"item_category": "F&B", "provider_id": "P-2", "o_created_at": None}
    null_seller_item = {"seller_np": None}
    assert values(
        staged(make_order_feed(spark, {}, food_item, null_seller_item)),
        "no_key",
        "last_record_id",
    ) == [1, 0, 1]


def test_staging_is_independent_of_row_order_and_duplicates(awkward_lake):
    feed = awkward_lake.read(tables.ORDER_ITEMS)
    assert_same_rows(
        staged(feed.union(feed).repartition(7).sortWithinPartitions(F.rand(3))),
        staged(feed),
    )


def test_reverted_status_creates_new_history_version(spark, warehouse):
    status_by_day = {1: "Accepted", 3: "Accepted", 4: "Cancelled", 9: "Accepted"}
    rows = (
        {"row_updated_at": f"2025-10-0{day}T08:00:00", "order_status": status}
        for day, status in status_by_day.items()
    )
    history = status_history.extend(warehouse, staged(make_order_feed(spark, *rows)))
    versions = history.selectExpr(
        "version_no", "order_status", "day(valid_from)", "day(valid_to)", "days_seen"
    )
    assert_same_rows(
        versions,
        [
            (1, "In Process", 1, 4, 2),
            (2, "Cancelled", 4, 9, 1),
            (3, "In Process", 9, None, 1),
        ],
    )


def test_reloading_day_overwrites_its_history(spark, warehouse):
    status_history.extend(
        warehouse, staged(make_order_feed(spark, {}, {"network_order_id": "withdrawn"}))
    )
    history = status_history.extend(
        warehouse, staged(make_order_feed(spark, {"order_status": "Completed"}))
    )
    assert_same_rows(
        history.select("network_order_id", "version_no", "order_status"),
        [("o-1", 1, "Delivered")],
    )
    assert status_history.extend(
        warehouse, staged(make_order_feed(spark)), FIRST_DAY
    ).isEmpty()


def test_deduplication_is_idempotent(awkward_lake, warehouse):
    upkeep.import_tables(awkward_lake, warehouse, [tables.ORDER_LEVEL])
    assert_same_rows(
        upkeep.remove_stale_orders(warehouse), upkeep.remove_stale_orders(warehouse)
    )


def test_repeats_rows_across_chunk_boundaries(spark):
    repeated_rows = repeat_rows(
        spark.range(1, 9).selectExpr("id", "id AS times"), "times", piece=3
    )
    assert_same_rows(
        repeated_rows.groupBy("id").count(), [(count, count) for count in range(1, 9)]
    )
