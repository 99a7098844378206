"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.days import DayRange
from orderloom.jobs import upkeep, views
from orderloom.operators import merge, order_items, order_rollup
from orderloom.operators.joins import join_summary
from orderloom.operators.rows import filter_by_update_day
from orderloom.plans.index import discover_queries
from orderloom.reports import access
from orderloom.sources.scratch import materialize
from orderloom.sources.table import Table
from orderloom.streaming import booking_waits
from tests.building import make_order_feed, settings, make_stored_orders

# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew handling.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


def test_daily_staging_pushes_down_filters_and_aggregates_before_shuffle(sample_lake):
    feed = filter_by_update_day(
        sample_lake.read(tables.ORDER_ITEMS), DayRange.parse("2025-10-01")
    )
    plan = get_executed_plan(order_rollup.stage(order_items.clean(feed)))
    *fragments_above_scans, _ = plan.split("FileScan")
    assert len(fragments_above_scans) == 2 and all(
        fragment.rindex("partial_") > fragment.rindex("Exchange ")
        for fragment in fragments_above_scans
    )
    assert (
        plan.count(
            "GreaterThanOrEqual(row_updated_at,2025-10-01), LessThan(row_updated_at,2025-10-02)"
        )
        == 2
    )


def test_order_with_many_categories_stages_within_twice_the_unskewed_runtime(spark):
    def time_staging(column: str, expected_count: int) -> float:
        items = make_order_feed(spark, {}).withColumn(
            "record_id", F.expr("explode(sequence(1L, 16000))")
        )
        staged_orders = order_rollup.stage(
            order_items.clean(materialize(items.withColumn(column, F.hex("record_id"))))
        )
        start_time = time.perf_counter()
        assert staged_orders.agg(
            F.count("*"), F.sum(F.size(F.split("consolidated_category", ",")))
        ).first() == (expected_count, 16000)
        staged_orders.write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    assert 2 * time_staging("network_order_id", expected_count=16000) >= time_staging(
        "item_consolidated_category", expected_count=1
    )


def test_order_with_many_sellers_uses_skew_join(spark):
    items = make_order_feed(spark, {}).withColumn(
        "record_id", F.expr("explode(sequence(1L, 6000))")
    )
    id_exprs = {
        "seller_np": F.hex("record_id"),
        "network_order_id": F.expr("if(record_id % 3 > 0, '', hex(record_id))"),
    }
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(
            order_rollup.stage(
                order_items.clean(materialize(items.withColumns(id_exprs)))
            )
        )


@pytest.mark.parametrize(
    "name",
    [
        "top_providers_per_category",
        "access_scoped_scorecard",
        "unmapped_reference_values",
        "order_daily_trend",
    ],
)
def test_report_scans_orders_once_without_cross_joins_or_python_udfs(
    spark, sample_lake, name
):
    plan = get_executed_plan(discover_queries()[name](spark, sample_lake.root))
    assert plan.count("order_level.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_fact_view_prunes_partitions_and_columns(spark, sample_lake, warehouse):
    upkeep.import_tables(sample_lake, warehouse, [tables.ORDER_LEVEL])
    views.publish_views(warehouse, "2025-09-03")
    plan = get_executed_plan(
        spark.sql("SELECT sum(delivered) FROM orderloom.order_status_fact")
    )
    assert re.search(r"PartitionFilters: \[.*order_week#\d+ >= 2025-09-01", plan)
    assert "ReadSchema: struct<order_date:date,no_key:int,order_status:string>" in plan


def test_join_summary_uses_skew_join_for_hot_key(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(
            join_summary(df, df.groupBy("k").count(), ["k"])
        )


def test_extracts_use_skew_join_for_hot_seller_key(spark):
    seller_expr = "if(id % 3 > 0, 'hot', hex(id))"
    base_orders = make_stored_orders(spark, {}).withColumn(
        "id", F.expr("explode(sequence(1, 9000))")
    )
    orders = base_orders.withColumns(
        {
            "seller_np": F.expr(seller_expr),
            "buyer_np": F.hex("id"),
            "provider_id": F.expr("uuid()"),
        }
    )
    grants = spark.range(300).selectExpr(
        f"{seller_expr} AS bppid", "'bo@one.example' AS email_address"
    )
    buyers = spark.range(300).selectExpr("hex(id) AS buyer_np_name", "'M' AS bnp_mask")
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_executed_plan(
            access.build_seller_extract(orders, grants, buyers, date(2025, 9, 1))
        )
    assert re.search(r"Join\(skew=true\) .*seller_np", plan)


def test_bookings_use_skew_join_for_hot_order_key(spark):
    order_ref_expr = "if(id % 3 > 0, 'hot', hex(id))"
    created_at = "TIMESTAMP_NTZ '2025-10-01 10:00:00'"
    id_exprs = (
        f"md5(string(id)) AS {name}"
        for name in ("bpp_id", "order_id", "transaction_id")
    )
    events = spark.range(9000).selectExpr(
        f"{order_ref_expr} AS order_ref",
        f"{created_at} created_at",
        "id > 99 is_booking",
        *id_exprs,
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(
            booking_waits._pairs(materialize(events))
        )
