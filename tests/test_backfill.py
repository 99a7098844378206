"""Tests for backfill interruption, resumption and rejected days. The malformed timestamps are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.days import ONE_DAY, DayRange
from orderloom.jobs import csv_handover
from orderloom.jobs.backfill import BACKFILL_LOG, Backfill
from orderloom.operators import merge
from orderloom.sources.table import Table
from tests.building import fail_on_read, make_order_feed, values
from tests.comparison import assert_same_rows

DAYS = DayRange.parse("2025-10-01", "2025-10-03")


def make_three_day_feed(spark, **second_day_overrides):
    """Build one row per day. A null provider_id never matches on upsert, so loading a day twice duplicates its row."""
    first, second, third = (
        {
            "network_order_id": str(day.day),
            "provider_id": None,
            "row_updated_at": f"{day}T08:00:00",
        }
        for day in DAYS
    )
    return make_order_feed(spark, first, second | second_day_overrides, third)


def read_loaded_days(warehouse) -> str:
    return "".join(
        values(
            warehouse.read(tables.ORDER_LEVEL), "network_order_id", "network_order_id"
        )
    )


def test_resume_is_idempotent_after_crash_between_table_and_log_writes(
    spark, warehouse, monkeypatch
):
    feed = make_three_day_feed(spark)
    original_append = Table.append

    def fail_on_log_append(table, *args):
        if table.spec == BACKFILL_LOG:
            raise InterruptedError
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_log_append)
        Backfill(warehouse, DAYS, days_per_stretch=2).run(feed)
    assert read_loaded_days(warehouse) == "12"

    backfill = Backfill(warehouse, DAYS)
    assert (backfill.run(feed), backfill.run(feed)) == (1, 0)
    assert read_loaded_days(warehouse) == "123"
    log_df = backfill.entries().selectExpr("day(load_day)", "run_no", "table_rows")
    assert_same_rows(log_df, [(1, 1, 1), (2, 1, 2), (3, 2, 3)])


def test_strict_run_skips_day_with_malformed_timestamp_and_logs_reason(
    spark, warehouse
):
    backfill = Backfill(warehouse, DAYS, strict=True)
    backfill.run(make_three_day_feed(spark, f_packed_at="soon"))
    assert read_loaded_days(warehouse) == "13"
    assert (
        "unreadable time text" in values(backfill.entries(), "failure", "load_day")[1]
    )
    assert_same_rows(
        backfill.summary(), [(DAYS.first, DAYS.last, 3, 2, 1, "2025-10-02", 2, 1)]
    )


def test_stopped_run_resumes_after_failed_day_is_fixed(spark, warehouse):
    backfill = Backfill(warehouse, DAYS, strict=True, stop_on_failure=True)
    backfill.run(make_three_day_feed(spark, f_packed_at="soon"))
    assert (read_loaded_days(warehouse), backfill.summary().first().days_processed) == (
        "1",
        2,
    )

    backfill.run(make_three_day_feed(spark, f_rto_requested_at="unused by the load"))
    assert read_loaded_days(warehouse) == "123"
    assert_same_rows(backfill.summary(), [(DAYS.first, DAYS.last, 3, 3, 0, "", 3, 0)])


def test_unexpected_error_fails_only_the_affected_day(
    spark, warehouse, tmp_path, monkeypatch
):
    original_upsert = merge.upsert_orders
    export_dir = tmp_path / "handover"
    fail_on_second_day = F.isnull(
        F.assert_true(F.col("network_order_id") != "2", "a failure staged by the test")
    )
    monkeypatch.setattr(
        merge,
        "upsert_orders",
        lambda *args: original_upsert(*args).filter(fail_on_second_day),
    )
    backfill = Backfill(warehouse, DAYS, handover=str(export_dir))
    backfill.run(make_three_day_feed(spark))
    assert read_loaded_days(warehouse) == "13"
    assert "staged by the test" in values(backfill.entries(), "failure", "load_day")[1]
    assert_same_rows(
        backfill.summary(), [(DAYS.first, DAYS.last, 3, 2, 1, "2025-10-02", 2, 1)]
    )
    assert {file.parent.name for file in export_dir.rglob("*.csv")} == {
        "load_day=2025-10-01",
        "load_day=2025-10-03",
    }
    assert values(
        csv_handover.read_days(spark, str(export_dir)), "network_order_id", "load_day"
    ) == ["1", "3"]


@pytest.mark.parametrize(("stop_on_failure", "expected"), [(False, "13"), (True, "1")])
def test_staging_failure_does_not_trigger_extra_merge(
    spark, warehouse, tmp_path, stop_on_failure, expected
):
    class BackfillWithStagingFailure(Backfill):
        def staged_rows(self, feed, days):
            staged_df = super().staged_rows(feed, days)
            return fail_on_read(staged_df) if date(2025, 10, 2) in days else staged_df

    backfill = BackfillWithStagingFailure(
        warehouse,
        DAYS,
        stop_on_failure=stop_on_failure,
        handover=str(tmp_path / "handover"),
    )
    assert backfill.run(make_three_day_feed(spark)) == len(expected) + 1
    assert (
        read_loaded_days(warehouse),
        warehouse.table(tables.ORDER_LEVEL).current().number,
    ) == (expected, 1)
    assert "staged by the test" in values(backfill.entries(), "failure", "load_day")[1]
    assert values(
        csv_handover.read_days(spark, backfill.handover), "network_order_id", "load_day"
    ) == list(expected)


def test_incomplete_days_stay_pending_and_noop_run_is_logged(spark, warehouse, caplog):
    backfill = Backfill(
        warehouse, DayRange(date.today() - ONE_DAY, date.today() + ONE_DAY)
    )
    assert (
        backfill.run(make_order_feed(spark)),
        backfill.run(make_order_feed(spark)),
    ) == (1, 0)
    assert values(backfill.entries(), "load_day", "load_day") == [
        date.today() - ONE_DAY
    ]
    assert (
        "not over yet" in caplog.text and "give the backfill a new name" in caplog.text
    )
