"""Tests for row-level transformation rules. The malformed strings are synthetic test data."""

from datetime import date, datetime

import pytest

from orderloom import schemas
from orderloom.days import DayRange
from orderloom.functions.categories import CategoryRules
from orderloom.functions.times import (
    fractional_duration,
    hour_start,
    parse_date_prefix,
    parse_timestamp,
    truncated_duration,
)
from orderloom.operators import logistics, order_items
from orderloom.operators.rows import filter_by_update_day
from orderloom.sources.records import from_records
from tests.awkward_lake import MALFORMED_TIMESTAMPS
from tests.building import make_order_feed, values

NOON = "2025-10-01T12:00:00"


def assert_clean_item_cases(
    spark, input_cols: list[str], output_col: str, cases: list[tuple]
) -> None:
    """Check cleaned items against cases that list the `input_cols` values followed by the expected `output_col` value."""
    items = order_items.clean(
        make_order_feed(spark, *(dict(zip(input_cols, case)) for case in cases))
    )
    assert [
        (*case[:-1], actual) for case, actual in zip(cases, values(items, output_col))
    ] == cases


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    raw_timestamps = [
        "2024-02-29T23:59:59",
        *MALFORMED_TIMESTAMPS,
        "2025-02-29T00:00:00",
        "0000-01-01T00:00:00",
        None,
    ]
    feed = make_order_feed(spark, *({"o_created_at": text} for text in raw_timestamps))
    valid_result, *invalid_results = values(
        feed.withColumn("parsed", parse_timestamp("o_created_at")), "parsed"
    )
    assert valid_result == datetime(2024, 2, 29, 23, 59, 59)
    assert invalid_results == [None] * len(invalid_results)


def test_parse_date_prefix_ignores_trailing_text(spark):
    raw_timestamps = [
        "2025-10-02",
        "2025-10-02 25:61",
        "2025-10-0",
        "2025-09-31T08:00:00",
        "02/10/2025",
    ]
    feed = make_order_feed(
        spark, *({"row_updated_at": text} for text in raw_timestamps)
    )
    days = values(feed.withColumn("day", parse_date_prefix("row_updated_at")), "day")
    assert days == [date(2025, 10, 2), date(2025, 10, 2), None, None, None]


def test_durations_count_elapsed_units_and_ignore_dst(spark):
    timestamps = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-10-04 23:00:00' AS a, TIMESTAMP_NTZ '2025-10-05 02:30:30' AS b"
    )
    durations = [
        truncated_duration("a", "b", "day"),
        truncated_duration("b", "a", "minute"),
        fractional_duration("a", "b", "minute"),
    ]
    assert tuple(timestamps.select(*durations, hour_start("b")).first()) == (
        0,
        -210,
        210.5,
        datetime(2025, 10, 5, 2),
    )


@pytest.mark.parametrize("last", [9, 10, 31])
def test_update_day_filter_includes_full_boundary_days(spark, last):
    raw_timestamps = [
        "2025-09-30T23:59:59",
        "2025-10-01T00:00:00",
        f"2025-10-{last:02d}T23:59:59",
        "2025-11-01T00:00:00",
    ]
    feed = make_order_feed(
        spark, *({"row_updated_at": text} for text in raw_timestamps)
    )
    days = DayRange(date(2025, 10, 1), date(2025, 10, last))
    assert values(filter_by_update_day(feed, days), "record_id") == [2, 3]


def test_rejected_rows_are_dropped(spark):
    responses = [
        ("nAcK", None),
        ("ACK", ""),
        (None, "40002"),
        (None, None),
        (" NACK", None),
    ]
    feed = make_order_feed(
        spark,
        *(
            {"on_confirm_sync_response": response, "on_confirm_error_code": code}
            for response, code in responses
        ),
    )
    assert values(order_items.land(feed), "record_id") == [4, 5]


def test_category(spark):
    cases = [
        ("krishvolo.example", "", "Seeds", "NET:AGR10", "F&B"),
        ("api.ovenquill.example", None, "Seeds", "NET:AGR10", "F&B"),
        ("api.ovenquill.example", "Fashion", "Caps", None, "Fashion"),
        ("hub.zunkabite.example/partner/2", None, "Caps", None, "Others"),
        ("sabzorra.example", None, "Seeds", "NET:AGR10", "Agriculture"),
        ("sabzorra.example", None, "F&B", None, "Grocery"),
        ("krishvolo.example", "Fashion", "Caps", None, "Agriculture"),
        (None, "Agri Inputs", None, None, "Agriculture"),
        (None, "Fashion", "Grocery", None, "Grocery"),
        (None, "Fashion", None, None, "Undefined"),
    ]
    assert_clean_item_cases(
        spark,
        ["seller_np", "item_consolidated_category", "item_category", "domain_code"],
        "category",
        cases,
    )


def test_applies_custom_seller_rules(spark):
    rules = CategoryRules.from_settings(
        {"after_agriculture": [{"seller": "shop", "category": "Toys", "always": True}]}
    )
    assert values(order_items.clean(make_order_feed(spark, {}), rules), "category") == [
        "Toys"
    ]


def test_status(spark):
    cases = [
        ("Accepted", "garbled", None, None, "Delivered"),
        ("", None, NOON, None, "Cancelled"),
        ("Accepted", NOON, NOON, None, "In Process"),
        (None, NOON, None, "RTO-Initiated", "In Process"),
        ("", None, None, "RTO-Initiated", "In Process"),
        ("Accepted", None, None, "RTO-Initiated", "Cancelled"),
        ("Completed", None, NOON, "RTO-Initiated", "Delivered"),
        ("Part Returned", NOON, None, None, "In Process"),
        ("Liquidated", None, None, None, "Delivered"),
        ("cancelled", None, None, None, "In Process"),
    ]
    assert_clean_item_cases(
        spark,
        ["order_status", "f_delivered_at", "o_cancelled_at", "fulfillment_status"],
        "item_status",
        cases,
    )


def test_cancellation_code(spark):
    cases = [
        ("Accepted", "pre-RTO", "NET-004", None, "013"),
        ("Accepted", "RTO-Done", "NET-004", "005", "004"),
        (" Cancelled\n", None, None, None, "050"),
        ("Cancelled", None, None, "x022", "022"),
        ("Cancelled", None, "", "005", "052"),
        ("Accepted", "Cancelled", "050", None, "052"),
        ("Completed", "Packed", "004", None, None),
    ]
    input_cols = [
        "order_status",
        "fulfillment_status",
        "cancellation_code",
        "f_cancellation_code",
    ]
    assert_clean_item_cases(spark, input_cols, "cancellation_code", cases)


def test_food_grace_period_applies_only_to_explicit_promised_times(spark):
    cases = [
        ("F&B", "garbled", NOON, datetime(2025, 10, 1, 12, 5)),
        ("Caps", NOON, "2025-10-01T11:00:00", datetime(2025, 10, 1, 12)),
        ("F&B", None, None, datetime(2025, 9, 30, 10)),
    ]
    assert_clean_item_cases(
        spark,
        ["item_category", "promised_on_confirm", "promised_on_select"],
        "promised_at",
        cases,
    )


def test_completed_at_is_set_for_only_a_subset_of_delivered_statuses(spark):
    cases = [
        ("Completed", "RTO-Done", NOON, NOON, datetime(2025, 10, 1, 12)),
        ("Returned", None, NOON, NOON, datetime(2025, 10, 1, 12)),
        ("Returned", " RTO-Done", NOON, NOON, None),
        ("Liquidated", None, NOON, NOON, None),
    ]
    assert_clean_item_cases(
        spark,
        ["order_status", "fulfillment_status", "o_completed_at", "o_cancelled_at"],
        "completed_at",
        cases,
    )


def test_lowercase_mask_is_detected_only_in_delivery_pincodes(spark):
    common_cases = [
        (text, "Undefined") for text in (None, "", "null", "5600*", "56XXX1")
    ] + [("NULL", "NULL")]
    assert_clean_item_cases(
        spark,
        ["seller_pincode"],
        "seller_pincode",
        [*common_cases, ("56xxx1", "56xxx1")],
    )
    assert_clean_item_cases(
        spark,
        ["delivery_pincode"],
        "delivery_pincode",
        [*common_cases, ("56xxx1", "Undefined")],
    )


def test_shipment_cancellation_code(spark):
    cases = {
        "NET-013": "013",
        "a9b": "9",
        "1x2": "1",
        "07": "052",
        "9abc": "052",
        None: "052",
    }
    rows = (
        {
            "record_id": record_id,
            "latest_order_status": "Cancelled",
            "cancellation_code": code,
        }
        for record_id, code in enumerate(cases)
    )
    items = logistics.clean(from_records(spark, rows, schemas.LOGISTICS_FEED))
    assert values(items, "cancellation_code") == list(cases.values())
