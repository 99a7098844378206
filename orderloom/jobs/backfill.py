"""Resumable order backfill with a per-day log and optional rejection of days with invalid data.

Days are merged in batches, one pass per batch. A batch's log entries are committed with the order table and copied to
the log afterwards, so an interruption between the two neither loses a day nor applies it twice. A failing step is
bisected until the failing days are isolated. Days staged in separate chunks are still merged together, because each
merge rewrites the weeks it touches. The staging table accumulates all loaded days of the range across runs.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.days import ONE_DAY, DayRange, parse_day
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules
from orderloom.functions.text import join_sorted
from orderloom.jobs import csv_handover, order_load
from orderloom.jobs.parallel import reason
from orderloom.operators import (
    merge,
    order_changes,
    order_items,
    order_rollup,
    validation,
)
from orderloom.operators.rows import filter_by_update_day
from orderloom.schemas import DATE, INT, LONG, STRING, schema
from orderloom.sources.records import from_records
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_LOG = TableSpec(
    "backfill_log",
    schema(
        backfill=STRING,
        load_day=DATE,
        run_no=INT,
        failure=STRING,
        staged_rows=LONG,
        updated_keys=LONG,
        inserted_rows=LONG,
        table_rows=LONG,
    ),
)

_ENTRIES_METADATA_KEY = "backfill_entries"
_VERSION_METADATA_KEY = "backfilled_version"
_STAGE_METADATA_KEY = "staged_by"
_ZERO_COUNTS = {"staged_rows": 0, "updated_keys": 0, "inserted_rows": 0}


@dataclass(frozen=True)
class Backfill:
    """A backfill of one date range. Runs with the same range and `name` share a log and resume from it.

    A day fails and loads nothing on any error or, if `strict` is set, on malformed timestamps. The run continues
    unless `stop_on_failure` is set. A failed day is retried only while no later day has been loaded, since it would
    overwrite newer values with older ones. To repair it after that, backfill a new range starting on that day.

    If a `handover` folder is given, each loaded day's staged rows are also exported there as bulk-load files. Keep
    each day's folder until the backfill is complete, or a later run will export it again.
    """

    warehouse: Warehouse
    days: DayRange
    strict: bool = False
    stop_on_failure: bool = False
    days_per_stretch: int = 31
    rules: CategoryRules = DEFAULT_RULES
    name: str = "orders"
    handover: str | None = None

    def __post_init__(self) -> None:
        if self.days_per_stretch < 1:
            raise ValueError("a stretch needs at least one day")

    def run(
        self,
        feed: DataFrame,
        run_date: str | date | None = None,
        stop_after: str | date | None = None,
    ) -> int:
        """Process the pending days, through `stop_after` if given, and return the number of days attempted.

        Today and future days can still receive rows, so they are deferred to a later run.
        """
        inserted_on = parse_day(run_date)
        yesterday = date.today() - ONE_DAY
        cutoff_day = min(parse_day(stop_after, default=self.days.last), yesterday)
        if self.days.last > yesterday:
            log.warning(
                "the days after %s are not over yet and are left out", yesterday
            )
        self._catch_up_log()
        previous_entries = self.entries().collect()
        run_no = max((entry.run_no for entry in previous_entries), default=0) + 1
        loaded_days = sorted(
            entry.load_day for entry in previous_entries if entry.failure is None
        )
        pending = [
            day
            for day in self.days
            if day <= cutoff_day and (not loaded_days or day > loaded_days[-1])
        ]
        if not pending:
            log.warning(
                "nothing is left to load of %s; to load it again, give the backfill a new name",
                self.days,
            )
        if loaded_days and (pending or self.handover):
            self._restore_stage(feed, loaded_days)
            self._hand_over()

        batches = (
            DayRange(pending[0], pending[-1]).stretches(self.days_per_stretch)
            if pending
            else []
        )
        attempted = 0
        while batches:
            batch = batches.pop(0)
            try:
                stage, failures = self._stage(feed, batch, loaded_days)
                if failures and self.stop_on_failure:
                    batch = DayRange(batch.first, min(failures))
                self._merge(stage, batch, failures, run_no, inserted_on)
            except Exception as error:
                if len(batch) > 1:
                    batches[:0] = batch.stretches((len(batch) + 1) // 2)
                    continue
                failures = {batch.first: reason(error)}
                self._give_up(batch, failures, loaded_days, run_no)
            loaded_days += [day for day in batch if day not in failures]
            attempted += len(batch)
            self._catch_up_log()
            self._hand_over()
            if failures and self.stop_on_failure:
                break
        return attempted

    def staged_rows(self, feed: DataFrame, days: list[date]) -> DataFrame:
        """Build the staged order rows for `days`, which must be sorted."""
        day_filter = F.substring("row_updated_at", 1, 10).isin(
            [str(day) for day in days]
        )
        day_range = DayRange(days[0], days[-1]) if days else self.days
        return order_rollup.stage(
            order_items.clean(
                filter_by_update_day(feed, day_range).filter(day_filter), self.rules
            )
        )

    def entries(self) -> DataFrame:
        """Return the log, with one row per attempted day and run. `failure` is null if the day was loaded."""
        return (
            self.warehouse.read(BACKFILL_LOG)
            .filter(F.col("backfill") == self._log_key)
            .drop("backfill")
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary of each day's latest attempt, with exit code 1 if any of them failed."""
        daily_results = (
            self.entries()
            .groupBy("load_day")
            .agg(
                F.every(F.isnotnull("failure")).alias("failed"),
                F.sum("staged_rows").alias("staged_rows"),
            )
        )
        failed = F.col("failed")
        return daily_results.select(
            F.lit(self.days.first).alias("start_day"),
            F.lit(self.days.last).alias("end_day"),
            F.count("*").cast("int").alias("days_processed"),
            F.count_if(~failed).cast("int").alias("days_succeeded"),
            F.count_if(failed).cast("int").alias("days_failed"),
            join_sorted(
                F.collect_set(F.when(failed, F.col("load_day").cast("string")))
            ).alias("failed_days"),
            F.coalesce(F.sum("staged_rows"), F.lit(0)).alias("staged_rows"),
            (F.count_if(failed) > 0).cast("int").alias("exit_code"),
        )

    @property
    def _log_key(self) -> str:
        return f"{self.name} {self.days}"

    def _failures(self, feed: DataFrame, batch: DayRange) -> dict[date, str]:
        if not self.strict:
            return {}
        return {
            row.load_day: f"{row.garbled_rows} rows hold unreadable time text, first record {row.first_record_id}"
            for row in validation.find_malformed_timestamp_days(
                filter_by_update_day(feed, batch)
            ).collect()
        }

    def _stage(
        self, feed: DataFrame, batch: DayRange, loaded_days: list[date]
    ) -> tuple[DataFrame, dict[date, str]]:
        """Stage a batch's valid days alongside `loaded_days`. Return the new rows and the failure reasons by day."""
        failures = self._failures(feed, batch)
        end = min(failures) if failures and self.stop_on_failure else batch.last
        chunks = [[day for day in batch if day <= end and day not in failures]]
        retained_days = [*loaded_days]
        staged_dfs = []
        while chunks:
            days = chunks.pop(0)
            try:
                repartition = len(days) > order_load.UNGATHERED_DAYS
                staged_dfs.append(
                    self._extend_stage(
                        self.staged_rows(feed, days), retained_days, repartition
                    )
                )
                retained_days += days
            except Exception as error:
                if not days:
                    raise
                if len(days) > 1:
                    midpoint = (len(days) + 1) // 2
                    chunks[:0] = days[:midpoint], days[midpoint:]
                    continue
                failures[days[0]] = reason(error)
                staged_dfs.append(self._trim_stage(retained_days))
                if self.stop_on_failure:
                    break
        return reduce(DataFrame.union, staged_dfs), failures

    def _merge(
        self,
        stage: DataFrame,
        batch: DayRange,
        failures: dict,
        run_no: int,
        run_date: date,
    ) -> None:
        affected = order_load.orders_matching(self.warehouse, stage)
        existing_df = affected.candidates()
        stats = {
            row.load_day: row.asDict()
            for row in order_changes.daily_merge_stats(existing_df, stage).collect()
        }
        entries = self._entries_of(
            batch, stats, failures, run_no, affected.table.read(affected.base).count()
        )
        metadata = {
            _ENTRIES_METADATA_KEY: entries,
            _VERSION_METADATA_KEY: affected.base.number + 1,
        }
        affected.replace_candidates(
            merge.upsert_orders(existing_df, stage, run_date), metadata
        )

    def _give_up(
        self, day: DayRange, failures: dict, loaded_days: list[date], run_no: int
    ) -> None:
        """Log a failed day and remove any rows its attempts left in the staging table."""
        self._trim_stage(loaded_days)
        entries = self._entries_of(
            day, {}, failures, run_no, self.warehouse.read(tables.ORDER_LEVEL).count()
        )
        self.warehouse.table(BACKFILL_LOG).append(
            from_records(self.warehouse.spark, entries, BACKFILL_LOG.schema)
        )

    def _entries_of(
        self, batch: DayRange, stats: dict, failures: dict, run_no: int, table_rows: int
    ) -> list[dict]:
        entries = []
        for day in batch:
            day_stats = stats.get(day, _ZERO_COUNTS)
            table_rows += day_stats["inserted_rows"]
            run_info = {
                "backfill": self._log_key,
                "load_day": str(day),
                "run_no": run_no,
                "failure": failures.get(day),
            }
            entries.append({**day_stats, **run_info, "table_rows": table_rows})
            if day in failures:
                log.error("%s is not loaded: %s", day, failures[day])
        return entries

    def _extend_stage(
        self, df: DataFrame, retained_days: list[date], repartition: bool = True
    ) -> DataFrame:
        """Stage `df`, dropping existing partitions outside `retained_days`, and return the newly stored rows."""
        table = self.warehouse.table(tables.ORDER_STAGE)
        base = table.current()
        stale_partitions = set(base.partitions) - set(map(str, retained_days))
        metadata = {_STAGE_METADATA_KEY: [self._log_key, base.number + 1]}
        return table.read(
            table.replace_partitions(
                df, stale_partitions, base, metadata, gather=repartition
            ).only_added()
        )

    def _trim_stage(self, retained_days: list[date]) -> DataFrame:
        """Drop staged partitions outside `retained_days` without adding any rows."""
        return self._extend_stage(
            from_records(self.warehouse.spark, [], tables.ORDER_STAGE.schema),
            retained_days,
        )

    def _restore_stage(self, feed: DataFrame, loaded_days: list[date]) -> None:
        """Reset the staging table to `loaded_days`, restaging them if another job has written to it since."""
        stage_version = self.warehouse.table(tables.ORDER_STAGE).current()
        if stage_version.notes.get(_STAGE_METADATA_KEY) != [
            self._log_key,
            stage_version.number,
        ]:
            self._extend_stage(self.staged_rows(feed, loaded_days), [])
        elif stage_version.only(loaded_days).folders != stage_version.folders:
            self._trim_stage(loaded_days)

    def _hand_over(self) -> None:
        if self.handover:
            csv_handover.export_days(self.warehouse, self.handover)

    def _catch_up_log(self) -> None:
        order_metadata = self.warehouse.table(tables.ORDER_LEVEL).current().notes
        log_table = self.warehouse.table(BACKFILL_LOG)
        if order_metadata.get(_VERSION_METADATA_KEY, 0) > log_table.current().notes.get(
            _VERSION_METADATA_KEY, 0
        ):
            entries = from_records(
                self.warehouse.spark,
                order_metadata[_ENTRIES_METADATA_KEY],
                BACKFILL_LOG.schema,
            )
            log_table.append(
                entries, {_VERSION_METADATA_KEY: order_metadata[_VERSION_METADATA_KEY]}
            )
