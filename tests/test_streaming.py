"""Tests for streaming jobs with out-of-order input, a mid-run failure and a replayed micro-batch."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.jobs import incremental, upkeep
from orderloom.plans.period import FEED_AS_OF
from orderloom.sources.lake import Lake
from orderloom.sources.scratch import Scratch
from orderloom.streaming import (
    booking_waits,
    feed_health,
    loads,
    new_providers,
    overdue_orders,
    runner,
)
from tests.building import make_order_feed, make_stored_orders
from tests.comparison import assert_meets_specification, assert_same_rows

FEEDS = (tables.ORDER_ITEMS, tables.LOGISTICS_ITEMS)


@pytest.fixture
def live(spark, tmp_path):
    """Return a lake with an empty streaming source directory for each feed."""
    lake = Lake(spark, str(tmp_path / "live"))
    for spec in FEEDS:
        Path(lake.path(spec)).mkdir(parents=True)
    return lake


@pytest.fixture
def stream_in_pieces(awkward_lake, live, monkeypatch):
    original_start = runner.start

    def write_chunk(index: int) -> None:
        for spec in FEEDS:
            rows = pq.read_table(awkward_lake.path(spec))
            pq.write_table(
                rows.take(list(range(index, len(rows), 3))),
                f"{live.path(spec)}/{index}.parquet",
            )

    def start_and_fail_before_commit(warehouse, name, stream, handle, every):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("a stop staged by the test")

        return original_start(warehouse, name, stream, handle_and_fail, every)

    def run(start_job) -> None:
        write_chunk(0)
        start_job(*map(live.stream, FEEDS)).awaitTermination()
        write_chunk(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged by the test"
        ):
            patch.setattr(runner, "start", start_and_fail_before_commit)
            start_job(*map(live.stream, FEEDS)).awaitTermination()
        write_chunk(2)
        start_job(*map(live.stream, FEEDS)).awaitTermination()

    return run


def test_late_item_retracts_update_from_earlier_batch(spark, warehouse, live):
    warehouse.store(tables.ORDER_LEVEL, make_stored_orders(spark, {}))
    for item in (
        {"order_status": "Completed"},
        {"order_status": "Completed", "record_id": 2, "provider_id": "P-2"},
    ):
        make_order_feed(spark, item).write.mode("append").parquet(
            live.path(tables.ORDER_ITEMS)
        )
        loads.start_order_load(
            warehouse, live.stream(tables.ORDER_ITEMS)
        ).awaitTermination()
    orders = warehouse.read(tables.ORDER_LEVEL).select(
        "provider_id", "order_status", "modified_date"
    )
    assert_same_rows(
        orders,
        [("P-1", "In Process", date(2025, 9, 30)), ("P-2", "Delivered", date.today())],
    )


def test_small_batch_reads_only_matching_history_bucket(
    spark, warehouse, live, monkeypatch
):
    parts = {}

    def spy_part_holding(table, keys):
        parts[table.spec.name] = incremental.part_holding(table, keys)
        return parts[table.spec.name]

    monkeypatch.setattr(loads, "part_holding", spy_part_holding)
    for record_ids in (range(20), [20]):
        feed = make_order_feed(
            spark,
            *({"record_id": i, "network_order_id": str(i % 20)} for i in record_ids),
        )
        feed.write.mode("append").parquet(live.path(tables.ORDER_ITEMS))
        loads.start_order_load(
            warehouse, live.stream(tables.ORDER_ITEMS)
        ).awaitTermination()
    items = parts["order_level_items"]
    assert len(items.partitions) == 1 and len(items.base.partitions) > 10


def test_large_batch_is_written_once_without_shuffle(
    spark, warehouse, live, write_plans, monkeypatch
):
    scratch_row_counts = []
    shuffle_flags = []
    original_store = Scratch.store

    def spy_store(scratch, df):
        if "record_id" in df.columns:
            scratch_row_counts.append(df.count())
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", spy_store)
    large_feed = make_order_feed(spark, {}).withColumn(
        "record_id", F.expr("explode(sequence(1L, 6000))")
    )
    for feed in (
        large_feed,
        make_order_feed(spark, {"record_id": 6001, "provider_id": "P-2"}),
    ):
        feed.write.mode("append").parquet(live.path(tables.ORDER_ITEMS))
        loads.start_order_load(
            warehouse, live.stream(tables.ORDER_ITEMS), "2025-10-16"
        ).awaitTermination()
        shuffle_flags.append("Exchange" in write_plans["order_level_items"])
    assert (scratch_row_counts, shuffle_flags) == ([0, 6000], [False, True])
    assert_same_rows(
        warehouse.read(tables.ORDER_LEVEL).select("provider_id"), [("P-2",)]
    )


def test_compaction_skips_already_compacted_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "_TIER", 4)
    table = warehouse.table(tables.DIMENSIONS["category"])
    versions = [
        runner.append_idempotent(
            table, spark.sql(f"SELECT '{batch}' AS category"), batch
        )
        for batch in range(8)
    ]
    assert [len(version.folders) for version in versions] == [1, 2, 3, 4, 3, 4, 5, 4]
    assert set(versions[4].only_kept().folders) < set(versions[7].folders)
    assert_same_rows(table.read(), [(str(batch),) for batch in range(8)])


def test_logistics_load(awkward_lake, warehouse, stream_in_pieces):
    upkeep.import_tables(awkward_lake, warehouse, [tables.LOGISTICS_MASTER])
    stream_in_pieces(
        lambda _, bookings: loads.start_logistics_load(warehouse, bookings)
    )
    assert_meets_specification(
        warehouse.read(tables.LOGISTICS_MASTER), "logistics_backfill", awkward_lake.root
    )


def test_feed_health(awkward_lake, warehouse, stream_in_pieces):
    stream_in_pieces(lambda orders, _: feed_health.start(warehouse, orders))
    health_df = warehouse.read(feed_health.HOURLY_FEED_HEALTH)
    assert_meets_specification(
        health_df, "stream_hourly_feed_health", awkward_lake.root
    )


def test_new_providers(awkward_lake, warehouse, stream_in_pieces):
    dimension = tables.DIMENSIONS["provider_key"]
    upkeep.import_tables(awkward_lake, warehouse, [dimension])
    stream_in_pieces(lambda orders, _: new_providers.start(warehouse, orders))
    result_df = warehouse.read(new_providers.NEW_PROVIDERS)
    assert_meets_specification(result_df, "stream_new_providers", awkward_lake.root)
    assert_same_rows(
        warehouse.read(dimension),
        awkward_lake.read(dimension).union(result_df.select("provider_key")),
    )


def test_overdue_orders(awkward_lake, warehouse, stream_in_pieces):
    stream_in_pieces(lambda orders, _: overdue_orders.start(warehouse, orders))
    overdue_df = overdue_orders.overdue(warehouse, FEED_AS_OF)
    assert_meets_specification(overdue_df, "stream_overdue_orders", awkward_lake.root)
    assert any(Path(warehouse.path("checkpoints")).rglob("*.changelog"))
    assert (
        warehouse.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_booking_waits(awkward_lake, warehouse, stream_in_pieces):
    stream_in_pieces(
        lambda orders, bookings: booking_waits.start(warehouse, orders, bookings)
    )
    waits_df = warehouse.read(booking_waits.BOOKING_WAITS)
    assert_meets_specification(
        waits_df, "stream_order_shipment_match", awkward_lake.root
    )


def test_processing_time_trigger_picks_up_new_files(spark, warehouse, live):
    query = feed_health.start(
        warehouse, live.stream(tables.ORDER_ITEMS), every="1 second"
    )
    try:
        make_order_feed(spark, {}).write.mode("append").parquet(
            live.path(tables.ORDER_ITEMS)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(feed_health.HOURLY_FEED_HEALTH).first().records == 1
