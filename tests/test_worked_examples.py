"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

from datetime import date, datetime

import pytest

from orderloom import schemas
from orderloom.plans.index import discover_queries
from orderloom.sources.records import from_records
from tests.building import make_order_feed, sheet, make_stored_orders
from tests.comparison import assert_same_rows

DEFAULT_BOOKING = {
    "bpp_id": "van",
    "order_id": "S",
    "transaction_id": "T",
    "order_created_at": "2025-09-28T10:00:00",
}
DELIVERED = {"order_status": "Delivered"}


def at(time: str) -> str:
    return f"2025-09-28T{time}:00"


def shipments(spark, *overrides):
    return from_records(
        spark,
        (DEFAULT_BOOKING | {"drop_row": 0} | fields for fields in overrides),
        schemas.SHIPMENTS,
    )


def make_logistics_feed(spark, *overrides):
    defaults = DEFAULT_BOOKING | {"row_updated_at": "2025-10-01T12:00:00"}
    rows = (
        {"record_id": record_id, **defaults, **fields}
        for record_id, fields in enumerate(overrides, start=1)
    )
    return from_records(spark, rows, schemas.LOGISTICS_FEED)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **datasets):
        for dataset_name, df in datasets.items():
            df.write.parquet(f"{tmp_path}/{dataset_name}.parquet")
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def make_weighted_deliveries(column: str, values: list, **overrides) -> list[dict]:
    """Build deliveries with order counts of 1, 2, 4, ... so each sum uniquely identifies the rows it includes."""
    return [
        DELIVERED | overrides | {column: value, "no_key": 1 << index}
        for index, value in enumerate(values)
    ]


def test_delay_bucket_boundaries(spark, run):
    seconds = make_weighted_deliveries(
        "tat_dif", [0, 1, 300, 301, 900, 901, 1800, 1801, 3600, 3601, None]
    )
    days = make_weighted_deliveries(
        "tat_diff_days",
        [0, 1, 2, 3, 4, 5, -1],
        promised_at=at("10:00"),
        updated_at=at("10:01"),
    )
    exactly_on_time = DELIVERED | {
        "tat_diff_days": 0,
        "promised_at": at("10:00"),
        "updated_at": at("10:00"),
    }
    orders = make_stored_orders(
        spark, *seconds, *days, exactly_on_time, {"tat_dif": 1, "tat_diff_days": 1}
    )
    expected = (
        "shop.example",
        "app.example",
        2 + 4,
        8 + 16,
        32 + 64,
        128 + 256,
        512,
        2,
        4,
        8,
        16,
        32,
        1 + 64,
    )
    assert_same_rows(run("measures_delay_buckets", order_level=orders), [expected])


def test_food_speed_bucket_boundaries(spark, run):
    food_orders = make_weighted_deliveries(
        "min_diff", [-1, 15, 16, 30, 31, 45, 46, 60, 61, 120, 121, None], category="F&B"
    )
    food_orders[0] |= {"created_at": at("10:00"), "updated_at": "2025-09-28T10:01:30"}
    orders = make_stored_orders(spark, *food_orders, DELIVERED | {"min_diff": 5})
    expected = ("shop.example_p-1", 1.5, 1 + 2, 4 + 8, 16 + 32, 64 + 128, 2, 1)
    assert_same_rows(run("measures_food_speed", order_level=orders), [expected])


def test_delivery_ageing(spark, run):
    rows = make_weighted_deliveries("day_diff", [-1, 0, 1, 1, 2, 3, 4, 9, None])
    rows[0] |= {
        "tat_time": 10,
        "min_diff": 0,
        "created_at": at("10:00"),
        "updated_at": "2025-09-30T09:59:59",
    }
    rows[1] |= {
        "tat_time": 20,
        "min_diff": 7,
        "created_at": at("10:00"),
        "updated_at": "2025-09-30T10:00:00",
    }
    result_df = run(
        "measures_delivery_ageing", order_level=make_stored_orders(spark, *rows)
    )
    assert_same_rows(
        result_df, [(date(2025, 9, 30), "Fashion", 2, 2, 1, 3, 15.0, 7.0, 1.5)]
    )


def test_cube_counts_distinct_values_at_every_level(spark, run):
    fast = DELIVERED | {"min_diff": 10}
    slow = DELIVERED | {"min_diff": 40, "buyer_np": None, "provider_id": "p-1"}
    cancelled = {"order_status": "Cancelled", "provider_id": "P-2"}
    orders = make_stored_orders(
        spark, fast, fast, slow, cancelled, {"order_date": "2025-07-31"}
    )
    cube = (
        run("measures_cube", order_level=orders).drop("seller_np", "category").collect()
    )
    assert len(cube) == 8 + 2 * 8
    expected = [
        (15, None, None, 4, 3, 1, 1, 2, 20.0),
        (5, date(2025, 9, 29), "app.example", 3, 2, 1, 1, 2, 10.0),
        (5, date(2025, 9, 29), None, 1, 1, 0, 0, 1, 40.0),
    ]
    assert_same_rows([row for row in cube if row.rolled_up in (5, 15)], expected)


def test_logistics_rollup(spark, run):
    first = {
        "motorable_distance": "10.5",
        "o_completed_on_date": at("12:00"),
        "f_at_delivery_from_date": at("11:00"),
    }
    second = {
        "motorable_distance": "9.5",
        "f_order_delivered_at_date": at("10:30"),
        "on_confirm_sync_response": "nack",
    }
    cancelled = {
        "latest_order_status": "Cancelled",
        "cancellation_code": "NET-1x2",
        "motorable_distance": "",
    }
    feed = make_logistics_feed(
        spark, first, second, cancelled, {"row_updated_at": "soon"}
    )
    columns = (
        "cancellation_code",
        "motorable_distance",
        "delivered_date",
        "drop_row",
        "pick_up_pincode",
    )
    expected = [
        (None, "9.5", datetime(2025, 9, 28, 11), 1, "Undefined"),
        ("1", None, None, 0, "Undefined"),
    ]
    assert_same_rows(
        run("logistics_stage_load", logistics_items=feed).select(*columns), expected
    )


def test_shipment_outcomes_and_carrier_scorecard(spark, run):
    master_df = shipments(
        spark,
        {
            "order_id": "back",
            "fulfillment_status": "RTO-Initiated",
            "cod_order": "YES",
            "pickup_tat": at("11:00"),
        },
        {
            "order_id": "back",
            "latest_order_status": "Completed",
            "picked_date": at("11:00"),
        },
        {
            "order_id": "late",
            "delivered_date": at("12:01"),
            "promised_time_to_deliver": at("12:00"),
        },
        {"order_id": "late", "latest_order_status": "Cancelled", "cod_order": "yes"},
        {
            "order_id": "off",
            "latest_order_status": "Cancelled",
            "picked_date": at("11:01"),
            "pickup_tat": at("11:00"),
        },
        {"order_id": "open", "fulfillment_status": "rto"},
        *[
            {"order_id": "rejected"},
            {"order_id": "rejected", "drop_row": 1},
            {"order_id": None},
        ],
    )
    facts = run("shipment_fact", logistics_master=master_df)
    expected = [
        ("back", "Returned", True, None),
        ("late", "Delivered", None, False),
        ("off", "Cancelled", False, None),
        ("open", "Open", None, None),
    ]
    assert_same_rows(
        facts.select("order_id", "outcome", "pickup_on_time", "delivered_on_time"),
        expected,
    )
    assert_same_rows(
        run("carrier_scorecard"),
        [("van", date(2025, 9, 22), 4, 1, 1, 1, 1, 0.5, 0.0, 0.5)],
    )


def test_shipment_leg_times(spark, run):
    def make_shipment(km: str, assigned: str, picked: str, delivered: str) -> dict:
        times = {
            "f_agent_assigned_at_date": at(assigned),
            "picked_date": at(picked),
            "delivered_date": at(delivered),
        }
        return {"order_id": km, "motorable_distance": km, **times}

    short_haul = make_shipment("3", "10:02", "10:12", "10:42"), make_shipment(
        "0.5", "10:04", "10:03", "10:13"
    )
    others = make_shipment("3.01", "10:00", "10:05", "11:05"), make_shipment(
        "4 km", "09:00", "08:00", "07:00"
    )
    expected = [
        (None, "0-3", 2, 3.0, 10.0, 20.0, 1),
        (None, "3-10", 1, 0.0, 5.0, 60.0, 0),
        (None, "unknown", 1, None, None, None, 1),
    ]
    assert_same_rows(
        run(
            "shipment_leg_times",
            logistics_master=shipments(spark, *short_haul, *others, {}),
        ),
        expected,
    )


def test_order_shipment_reconciliation(spark, run):
    delivered = DELIVERED | {"updated_at": at("12:00")}
    order_cases = [
        ("A", delivered),
        ("a", {}),
        ("B", delivered),
        ("C", {}),
        ("D", {}),
        ("", delivered),
    ]
    orders = make_stored_orders(
        spark, *({"network_order_id": key} | values for key, values in order_cases)
    )
    delivery_times = [
        ("a", at("11:58")),
        ("A", at("11:00")),
        ("b", None),
        ("c", at("12:00")),
        ("e", None),
    ]
    shipment_rows = (
        {"order_id": key, "retail_order_id": key, "delivered_date": time}
        for key, time in delivery_times
    )
    expected = [
        ("a", 2, 2, "agree", 120),
        ("b", 1, 1, "delivered by order only", None),
        ("c", 1, 1, "delivered by carrier only", None),
        ("d", 1, 0, "no shipment", None),
        ("e", 0, 1, "no order", None),
    ]
    result_df = run(
        "order_shipment_reconciliation",
        order_level=orders,
        logistics_master=shipments(spark, *shipment_rows),
    )
    assert_same_rows(result_df, expected)


def test_change_feed(spark, run):
    timestamps = {
        "promised_at": "2025-09-30T10:00:00",
        "updated_at": "2025-09-30T10:00:00",
    }
    existing_df = make_stored_orders(
        spark,
        *(
            timestamps | {"network_order_id": key}
            for key in ("SAME", "off", "off", "idle")
        ),
    )
    cancelled = {
        "network_order_id": "off",
        "order_status": "Cancelled",
        "row_updated_at": "2025-10-02T08:00:00",
    }
    feed = make_order_feed(
        spark, cancelled, *({"network_order_id": key} for key in ("same", "off", "new"))
    )
    changes = run("order_change_feed", order_level=existing_df, order_items=feed)
    changed_columns = "cancellation_code,order_status,updated_at"
    update = (
        "off",
        date(2025, 10, 2),
        "update",
        changed_columns,
        "In Process",
        "Cancelled",
    )
    noop = ("same", date(2025, 10, 1), "same", "", "In Process", "In Process")
    insert = ("new", date(2025, 10, 1), "insert", None, None, "In Process")
    assert_same_rows(
        changes.drop("seller_np", "provider_id", "network_transaction_id"),
        [update, update, noop, insert],
    )


def test_key_conflicts_and_load_funnel(spark, run):
    conflicting = (
        {"row_updated_at": "2025-10-01T13:00:00"},
        {"network_order_id": "o-1", "buyer_np": "mall.example"},
        {},
    )
    dropped = (
        {"on_confirm_sync_response": "NACK"},
        {"network_transaction_id": None},
        {"row_updated_at": "soon"},
    )
    feed = make_order_feed(
        spark, *conflicting, {"network_order_id": "O-2", "provider_id": None}, *dropped
    )
    expected_conflict = (
        date(2025, 10, 1),
        "shop.example",
        "o-1",
        "p-1",
        "t-1",
        2,
        2,
        2,
        1,
    )
    assert_same_rows(run("stage_key_conflicts", order_items=feed), [expected_conflict])
    assert_same_rows(
        run("order_load_funnel"),
        [(date(2025, 10, 1), 6, 1, 0, 1, 4, 3, 2), (None, 1, 0, 1, 0, 0, 0, 0)],
    )


def test_masked_benchmark(spark, run):
    mask_rows = [["a", "M2"], ["a", "M1"], ["a", ""], ["b", "M3"], ["c", ""]]
    masks_df = sheet(spark, "seller_np", "2025-09-01", ["Id", "SNP Mask"], *mask_rows)
    deliveries = [("a", 1), ("b", 1), ("b", 1), ("c", 1), (None, 0)]
    orders = make_stored_orders(
        spark,
        {},
        *(
            DELIVERED | {"seller_np": seller, "on_time_del": on_time}
            for seller, on_time in deliveries
        ),
    )
    expected = [
        ("M1", 1, 1.0, 0.8, 1),
        ("M3", 2, 1.0, 0.8, 1),
        ("Unlisted", 2, 0.5, 0.8, 3),
    ]
    assert_same_rows(
        run("masked_seller_benchmark", order_level=orders, sheet_rows=masks_df).drop(
            "category"
        ),
        expected,
    )


def test_geography_and_unmapped_values(spark, run):
    pincode_rows = [
        ["110001", "Delhi", ""],
        ["110001", "NCT", "1"],
        ["110002", "Delhi", "1"],
    ]
    pincodes = sheet(
        spark, "pincode", "2025-09-01", ["Pincode", "State Name", "Tier"], *pincode_rows
    )
    orders = make_stored_orders(
        spark,
        DELIVERED | {"delivery_pincode": "110001", "on_time_del": 1},
        DELIVERED | {"delivery_pincode": "110002", "seller_pincode": "999999"},
        {
            "order_status": "Cancelled",
            "delivery_pincode": "999999",
            "seller_pincode": "999999",
        },
        {"delivery_pincode": "Undefined", "buyer_np": ""},
    )
    expected = [
        ("Delhi", "1", 2, 2, 0, 0.5, 2),
        ("Unmapped", "Unmapped", 2, 0, 1, None, 1),
    ]
    assert_same_rows(
        run("delivery_geography", order_level=orders, sheet_rows=pincodes), expected
    )

    master_df = shipments(
        spark, {"pick_up_pincode": "999999", "cancellation_code": "007"}
    )
    expected_unmapped = [
        ("seller", "shop.example", 4, 0),
        ("buyer", "app.example", 3, 0),
        ("pincode", "999999", 2, 1),
    ]
    result_df = run("unmapped_reference_values", logistics_master=master_df)
    assert_same_rows(
        result_df, [*expected_unmapped, ("cancellation_code", "007", 0, 1)]
    )


def test_rejection_rates(spark, run):
    error_rows = (
        {"record_id": i, "on_confirm_error_code": code}
        for i, code in [(1, "B"), (1, "B"), (2, "A")]
    )
    orders = make_order_feed(
        spark,
        *error_rows,
        {"on_confirm_error_code": ""},
        {"on_confirm_sync_response": " NACK"},
    )
    logistics_feed = make_logistics_feed(
        spark, {"on_confirm_sync_response": "Nack"}, {}
    )
    result_df = run(
        "confirm_rejection_rates", order_items=orders, logistics_items=logistics_feed
    )
    assert_same_rows(
        result_df,
        [
            ("order", "shop.example", 4, 3, 0.75, "A"),
            ("logistics", "van", 2, 1, 0.5, None),
        ],
    )


def test_logistics_feed_validation(spark, run):
    valid_rows = {"row_updated_at": "2025-10-01 noon"}, {
        "f_order_picked_up_date": at("10:00")
    }
    invalid_date_row = {"record_id": 9, "row_updated_at": "2025-02-30"}
    invalid_rows = (
        {"order_created_at": "early"},
        {"order_id": ""},
        {"f_order_picked_up_date": at("09:59")},
    )
    feed = make_logistics_feed(
        spark, *valid_rows, *invalid_rows, invalid_date_row, invalid_date_row
    )
    assert_same_rows(
        run("logistics_feed_validation", logistics_items=feed),
        [("van", 6, 1, 2, 1, 1, 4)],
    )


def test_order_backlog_history(spark, run):
    old = {"created_at": "2024-01-01T00:00:00", "promised_at": "2025-09-29T23:59:59"}
    late = DELIVERED | {
        "created_at": at("10:00"),
        "promised_at": at("11:00"),
        "updated_at": "2025-09-30T00:00:00",
    }
    backdated = {
        "order_status": "Cancelled",
        "created_at": at("10:00"),
        "updated_at": "2025-09-01T00:00:00",
    }
    out_of_range = {"seller_np": None, "created_at": "2025-10-01T00:00:00"}
    orders = make_stored_orders(
        spark, old, late | {"no_key": 2}, backdated | {"no_key": 4}, out_of_range, {}
    )
    history = run("order_backlog_history", order_level=orders).collect()
    last_days = [
        row[2:] for row in sorted(row for row in history if row.seller_np)[-4:]
    ]
    assert len(history) == 2 * 61 and last_days == [
        (0, 0, 1, 0),
        (6, 4, 3, 2),
        (0, 0, 3, 3),
        (0, 2, 1, 1),
    ]


def test_grant_history(spark, run):
    header = ["BPP ID", "Email Address"]
    grant = ["shop.example", " Bo@one.example"]
    fetches = sheet(spark, "seller_access", "2025-09-01", header, grant, grant)
    fetches = fetches.union(sheet(spark, "seller_access", "2025-09-02", header))
    fetches = fetches.union(
        sheet(spark, "seller_access", "2025-09-03", header[::-1], grant[::-1])
    )
    fetches = fetches.union(
        sheet(spark, "seller_access", "2025-09-04", header, ["shop.example"])
    )
    fetches = fetches.union(sheet(spark, "seller_access", "2025-09-05", header, grant))
    orders = make_stored_orders(
        spark, *({"modified_date": day} for day in ("2025-09-03", "2025-09-04", None))
    )
    history = run("access_grant_history", sheet_rows=fetches, order_level=orders)
    periods = [(date(2025, 9, 1), date(2025, 9, 4), 2), (date(2025, 9, 5), None, 3)]
    assert_same_rows(
        history,
        [("seller", "shop.example", "bo@one.example", *period) for period in periods],
    )
