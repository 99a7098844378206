"""Tests for the metric layer's SQL interface. All SQL injection payloads are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from orderloom import tables
from orderloom.functions import measures
from orderloom.jobs import daily_refresh, upkeep, views
from orderloom.operators import facts, merge
from orderloom.sources.warehouse import Warehouse
from tests.building import fail_on_read, make_stored_orders
from tests.comparison import assert_meets_specification, assert_same_rows


def test_defines_forty_measures():
    assert len(measures.get_definitions()) == 40


def test_fact_view_matches_fact_query(spark, awkward_lake, warehouse):
    upkeep.import_tables(awkward_lake, warehouse, [tables.ORDER_LEVEL])
    views.publish_views(warehouse, "2025-08-01", as_of=datetime(2025, 10, 1))
    assert_meets_specification(
        spark.table("orderloom.order_status_fact"),
        "order_status_fact",
        awkward_lake.root,
    )


def test_view_preserves_types_and_tracks_only_its_source_table(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "it's another"))
    for source_warehouse in (warehouse, other_warehouse):
        views.publish_views(source_warehouse, "2025-09-30")
    null_date_df = other_warehouse.store(
        tables.ORDER_LEVEL, make_stored_orders(spark, {"order_date": None})
    )
    warehouse.store(tables.ORDER_LEVEL, make_stored_orders(spark, {}, {}))
    assert spark.table("orderloom.order_level").dtypes == null_date_df.dtypes
    assert_same_rows(spark.table("orderloom.order_level"), null_date_df)


def test_failed_load_is_reported_and_view_remains_queryable(
    spark, awkward_lake, warehouse, monkeypatch
):
    warehouse.store(tables.ORDER_LEVEL, make_stored_orders(spark, {}))
    upkeep.publish(warehouse, "2025-09-30")
    original_upsert = merge.upsert_orders
    monkeypatch.setattr(
        merge, "upsert_orders", lambda *args: fail_on_read(original_upsert(*args))
    )
    errors = daily_refresh.refresh_day(awkward_lake, warehouse, "2025-10-01")
    assert "staged by the test" in errors["orders"] and "logistics" not in errors
    assert_same_rows(
        spark.table("orderloom.order_level"), make_stored_orders(spark, {})
    )
    assert not spark.table("orderloom.logistics_master").isEmpty()


def test_measures_support_arbitrary_groupings(spark):
    orders = make_stored_orders(
        spark, {}, {"category": "F&B", "buyer_np": "mall.example"}, {"no_key": None}
    )
    rollup = facts.order_status_fact(orders, date(2025, 9, 1)).rollup("category")
    expected = [("Fashion", 1, 1), ("F&B", 1, 1), (None, 2, 2)]
    assert_same_rows(rollup.agg(*facts.aggregates(["confirmed", "buyers"])), expected)
    with pytest.raises(ValueError, match="revenue"):
        facts.aggregates(["revenue"])


def test_parameter_binding_prevents_sql_injection(spark):
    sellers = [
        "x' OR '1'='1",
        "%",
        "\\",
        "\\' OR true --",
        ":seller",
        "{orders}",
        "${spark.app.name}",
        "a\nb",
        "",
    ]
    orders = make_stored_orders(spark, *({"seller_np": seller} for seller in sellers))
    query = "SELECT seller_np FROM {orders} WHERE seller_np = :seller"
    for seller in sellers:
        assert_same_rows(
            views.run_query(spark, query, {"seller": seller}, orders=orders),
            [(seller,)],
        )


def test_missing_parameter_raises_error(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        views.run_query(spark, "SELECT :given, :forgotten", {"given": 1})
