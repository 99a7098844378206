"""Tests for reports on small datasets that can be verified by hand. The addresses are synthetic test data."""

from datetime import datetime

import pytest

from orderloom import tables
from orderloom.days import DayRange
from orderloom.jobs import quarantine
from orderloom.operators import sheets, stores
from orderloom.operators.percentiles import exact_percentiles
from orderloom.reports import access, sellers, volumes
from orderloom.sources.records import from_records
from tests.building import make_order_feed, make_stored_orders
from tests.comparison import assert_meets_specification, assert_same_rows


def make_lookup_df(spark, layout, *rows):
    return from_records(
        spark, (dict(zip(layout.columns, row)) for row in rows), layout.table.schema
    )


def test_order_with_buyer_and_seller_grants_is_counted_once(spark):
    orders = make_stored_orders(
        spark,
        {},
        {},
        {"seller_np": None},
        {"buyer_np": "x.example", "seller_np": "y.example"},
    )
    buyer_grants = make_lookup_df(
        spark,
        sheets.BUYER_ACCESS,
        ("app.example", "Ann@one.example"),
        ("idle", "bo@two.example"),
    )
    seller_grants = make_lookup_df(
        spark, sheets.SELLER_ACCESS, *[("shop.example", " ann@one.example")] * 2
    )
    scorecard = access.build_user_scorecard(orders, buyer_grants, seller_grants).select(
        "email", "visible_rows"
    )
    assert_same_rows(scorecard, [("ann@one.example", 3), ("bo@two.example", 0)])


def test_duplicate_lookup_codes_do_not_fan_out_orders(spark):
    cancelled_orders = (
        {"order_status": "Cancelled", "cancellation_code": code}
        for code in ("001", "001", "001", "007")
    )
    codes = make_lookup_df(
        spark,
        sheets.CANCELLATION_CODES,
        ("001", "Price"),
        ("001", ""),
        ("001", "Late"),
        ("7", "Lost"),
    )
    report = sellers.attribute_cancellations(
        make_stored_orders(spark, *cancelled_orders), codes
    )
    assert_same_rows(
        report.select("reason", "cancelled", "seller_share"),
        [("Late", 3, 0.75), ("Unmapped", 1, 0.25)],
    )


def test_trend_includes_lookback_window_and_resets_month_to_date(spark):
    dates = ["2025-09-17", "2025-09-24", "2025-09-30", "2025-09-30"]
    orders = make_stored_orders(spark, *({"order_date": day} for day in dates))
    trend = volumes.daily_trend(
        orders, DayRange.parse("2025-09-30", "2025-10-01")
    ).drop("order_date", "category")
    assert_same_rows(trend, [(2, 3, 4, 2.0), (0, 2, 0, 1.0)])


@pytest.mark.parametrize("buckets", [1, 3])
def test_top_providers_are_independent_of_bucket_count(sample_lake, buckets):
    top_providers = volumes.rank_top_providers(
        sample_lake.read(tables.ORDER_LEVEL), buckets=buckets
    )
    assert_meets_specification(
        top_providers, "top_providers_per_category", sample_lake.root
    )


def test_overdue_bands_include_their_upper_bounds(spark):
    promised_times = [
        "2025-10-01T00:00:00",
        "2025-09-30T00:00:00",
        "2025-09-29T23:59:59.999999",
    ]
    orders = make_stored_orders(
        spark, *({"promised_at": promised_at} for promised_at in promised_times)
    )
    bands = sellers.compute_open_order_ageing(orders, datetime(2025, 10, 1)).select(
        "overdue_band", "orders"
    )
    assert_same_rows(bands, [("not due", 1), ("up to 1 day", 1), ("up to 7 days", 1)])


def test_exact_percentiles_use_nearest_rank(spark):
    df = spark.sql(
        "SELECT size, explode(sequence(1, size)) AS value FROM VALUES 1, 10, 11 AS sizes(size)"
    )
    actual = exact_percentiles(
        df, ["size"], "value", count_as="rows", median=50, p90=90
    )
    assert_same_rows(actual, [(1, 1, 1, 1), (10, 10, 5, 9), (11, 11, 6, 10)])


def test_clusters_listings_of_renamed_store(spark):
    listings = [
        ("a", "old", "110001"),
        ("b", "old", "110001"),
        ("b", "new", "110001"),
        ("c", "new", "110001"),
    ]
    listings += [("d", "new", "Undefined"), ("e", "new", "Undefined")]
    columns = ("provider_id", "seller_name", "seller_pincode")
    orders = make_stored_orders(
        spark,
        *({"seller_np": "S", **dict(zip(columns, listing))} for listing in listings),
    )
    clustered = [(f"s_{key}", "s_a", 3) for key in "abc"]
    singletons = [(f"s_{key}", f"s_{key}", 1) for key in "de"]
    assert_same_rows(stores.cluster_provider_keys(orders), clustered + singletons)


def test_quarantine_deduplicates_invalid_records_and_preserves_values(spark, warehouse):
    invalid_record = {
        "record_id": 9,
        "provider_id": "",
        "o_cancelled_at": "2025-09-30T09:59:59",
    }
    violations = quarantine.quarantine_orders(
        warehouse, make_order_feed(spark, {}, invalid_record, invalid_record)
    )
    assert_same_rows(
        violations.select("problem", "copies"),
        [("missing_seller_key", 2), ("ends_before_start", 2)],
    )
    assert_same_rows(
        warehouse.read(quarantine.ORDER_QUARANTINE).drop("problems", "copies"),
        make_order_feed(spark, invalid_record),
    )
