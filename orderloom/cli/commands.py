"""Subcommand implementations."""

import argparse
import inspect
import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom import tables
from orderloom.days import DayRange, parse_day
from orderloom.jobs import (
    access_history,
    catalogue_build,
    csv_handover,
    daily_refresh,
    daily_summary,
    database_publish,
    logistics_load,
    order_load,
    quarantine,
    reach_sketches,
    seller_extracts,
    sheet_refresh,
    status_history,
    upkeep,
    views,
)
from orderloom.jobs.backfill import BACKFILL_LOG, Backfill
from orderloom.jobs.dashboards import Dashboards
from orderloom.models.registry import MODELS, load_model, save_model
from orderloom.operators import sheets
from orderloom.plans.index import discover_queries
from orderloom.sources import spreadsheet_files
from orderloom.sources.database import Database
from orderloom.sources.lake import Lake
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import (
    booking_waits,
    feed_health,
    loads,
    new_providers,
    overdue_orders,
)

# Maps each streaming job to its start function and input feeds.
STREAMS = {
    "orders": (loads.start_order_load, [tables.ORDER_ITEMS]),
    "logistics": (loads.start_logistics_load, [tables.LOGISTICS_ITEMS]),
    "feed-health": (feed_health.start, [tables.ORDER_ITEMS]),
    "new-providers": (new_providers.start, [tables.ORDER_ITEMS]),
    "overdue-orders": (overdue_orders.start, [tables.ORDER_ITEMS]),
    "booking-waits": (
        booking_waits.start,
        [tables.ORDER_ITEMS, tables.LOGISTICS_ITEMS],
    ),
}

TABLES = {
    spec.name: spec
    for spec in (
        *upkeep.BASE_TABLES,
        *tables.DIMENSIONS.values(),
        tables.ORDER_STAGE,
        tables.LOGISTICS_MASTER,
        tables.LOGISTICS_STAGE,
        order_load.LANDED_ITEMS,
        BACKFILL_LOG,
        sheet_refresh.REFRESH_LOG,
        daily_summary.DAILY_SUMMARY,
        status_history.STATUS_HISTORY,
        access_history.GRANT_HISTORY,
        catalogue_build.TAGGED_CATALOGUE,
        quarantine.ORDER_QUARANTINE,
        quarantine.LOGISTICS_QUARANTINE,
        feed_health.HOURLY_FEED_HEALTH,
        new_providers.NEW_PROVIDERS,
        overdue_orders.OPEN_ORDERS,
        booking_waits.BOOKING_WAITS,
    )
}


class Run:
    """Runs one CLI invocation. Each public method is a subcommand and returns True if any input was rejected."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.options.lake)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def _database(self) -> Database:
        return Database(self.spark, self.options.database)

    def bootstrap(self) -> None:
        """Create the base tables if they do not exist."""
        upkeep.bootstrap(self._warehouse)

    def import_tables(self) -> None:
        """Seed the order table, shipment master and dimension tables from the lake."""
        specs = [
            tables.ORDER_LEVEL,
            tables.LOGISTICS_MASTER,
            *tables.DIMENSIONS.values(),
        ]
        upkeep.import_tables(self._lake, self._warehouse, specs)

    def publish_names(self) -> None:
        """Register the tables and views in the Spark catalog so other SQL users can query them, including later loads."""
        upkeep.publish(self._warehouse, self.options.since, self.options.schema)

    def refresh_day(self) -> bool:
        """Refresh the lookup tables and load one day of both feeds, today by default."""
        options = self.options
        errors = daily_refresh.refresh_day(
            self._lake, self._warehouse, options.day, options.run_date, options.rules
        )
        print(json.dumps({"faults": errors}))
        return bool(errors)

    def land_orders(self) -> None:
        """Write accepted order feed rows for a date range to the landing table, with parsed timestamps."""
        order_load.land_feed(
            self._warehouse, self._lake.read(tables.ORDER_ITEMS), self.options.days
        )

    def load_orders(self) -> None:
        """Load one day of the order feed, today by default."""
        day = parse_day(self.options.day)
        run_date = parse_day(self.options.run_date)
        feed_df = self._lake.read(tables.ORDER_ITEMS)
        staged_df = order_load.stage_orders(
            self._warehouse, feed_df, DayRange(day, day), self.options.rules
        )
        merge_fn = (
            daily_summary.merge_and_refresh
            if self.options.with_summary
            else order_load.merge_stage
        )
        merge_fn(self._warehouse, staged_df, run_date)
        if self.options.with_dimensions:
            order_load.extend_dimensions(self._warehouse, staged_df)
        if self.options.with_history:
            status_history.extend(self._warehouse, staged_df, [day])

    def backfill_orders(self) -> bool:
        """Backfill orders for a date range, resuming any earlier run over the same range."""
        options = self.options
        kwargs = {
            name: getattr(options, name)
            for name in ("strict", "stop_on_failure", "rules", "name", "handover")
        }
        backfill = Backfill(self._warehouse, options.days, **kwargs)
        attempted_days = backfill.run(
            self._lake.read(tables.ORDER_ITEMS), options.run_date, options.stop_after
        )
        summary = backfill.summary().first()
        print(
            json.dumps(
                {"days_in_this_run": attempted_days, **summary.asDict()}, default=str
            )
        )
        return bool(summary.exit_code)

    def load_logistics(self) -> None:
        """Load one day of the logistics feed, today by default."""
        logistics_load.load_day(
            self._warehouse, self._lake.read(tables.LOGISTICS_ITEMS), self.options.day
        )

    def backfill_logistics(self) -> None:
        """Backfill the logistics feed for a date range."""
        days = self.options.days
        logistics_load.load_days(
            self._warehouse,
            self._lake.read(tables.LOGISTICS_ITEMS),
            days.first,
            days.last,
        )

    def refresh_sheets(self) -> bool:
        """Refresh one lookup table, or all six, from the spreadsheets."""
        sheet_names = (
            [self.options.sheet] if self.options.sheet else list(sheets.LAYOUTS)
        )
        results = sheet_refresh.refresh_sheets(
            self._warehouse,
            self._sheet_rows(sheet_names),
            sheet_names,
            self.options.replay,
        )
        sheet_refresh.record(self._warehouse, results).show(len(results))
        return bool(sheet_refresh.find_stale_sheets(results, sheet_names))

    def build_access_history(self) -> None:
        """Rebuild the history of order access grants from all access list snapshots."""
        access_df = self._sheet_rows(
            [sheets.BUYER_ACCESS.sheet, sheets.SELLER_ACCESS.sheet]
        )
        access_history.rebuild(
            self._warehouse,
            access_df,
            self._warehouse.read_existing(tables.ORDER_LEVEL),
        )

    def build_catalogue(self) -> None:
        """Consolidate the measure workbooks and tag each measure with its source tables."""
        if self.options.files:
            lines_df = spreadsheet_files.read_measure_lines(
                self.spark, self.options.files, self.options.worksheet
            )
        else:
            lines_df = self._lake.read(tables.MEASURE_LINES)
        catalogue_build.write_consolidated_catalogue(self._warehouse, lines_df)
        tagged_df = catalogue_build.write_tagged_catalogue(self._warehouse)
        if self.options.output:
            catalogue_build.export_csv(tagged_df, self.options.output)

    def validate_feeds(self) -> None:
        """Quarantine invalid records from both feeds."""
        order_errors_df = quarantine.quarantine_orders(
            self._warehouse, self._lake.read(tables.ORDER_ITEMS)
        )
        order_errors_df.groupBy("problem").count().show()
        carrier_summary_df = quarantine.quarantine_logistics(
            self._warehouse, self._lake.read(tables.LOGISTICS_ITEMS)
        )
        carrier_summary_df.orderBy("faulty", ascending=False).show(truncate=False)

    def dedupe_orders(self) -> None:
        """Remove stale versions and duplicate rows from the order table."""
        upkeep.remove_stale_orders(self._warehouse)

    def publish_orders(self) -> None:
        """Upsert staged orders into the dashboard database, or run a full load if the target table is empty."""
        if not self._copied_whole(tables.ORDER_LEVEL):
            staged_df = self._warehouse.read_existing(tables.ORDER_STAGE)
            database_publish.publish_orders(
                self._database, staged_df, self.options.run_date
            )

    def publish_shipments(self) -> None:
        """Merge staged shipments into the dashboard database, or run a full load if the target table is empty."""
        if not self._copied_whole(tables.LOGISTICS_MASTER):
            database_publish.publish_shipments(
                self._database, self._warehouse.read_existing(tables.LOGISTICS_STAGE)
            )

    def publish_lookups(self) -> None:
        """Overwrite the six lookup tables and four dimension tables in the dashboard database."""
        for spec in (
            *(layout.table for layout in sheets.LAYOUTS.values()),
            *tables.DIMENSIONS.values(),
        ):
            database_publish.publish_whole(
                self._database, spec, self._warehouse.read_existing(spec)
            )

    def export_stage(self) -> None:
        """Export the order staging table as CSV files for a database bulk loader."""
        csv_handover.export_stage(self._warehouse, self.options.folder)

    def import_orders(self) -> None:
        """Import bulk-load CSV files into the order table."""
        csv_handover.import_orders(
            self._warehouse, self.options.folder, self.options.mode
        )

    def write_extracts(self) -> None:
        """Export the recent orders each seller-side user can access, and print the directories of former users."""
        input_specs = (
            tables.ORDER_LEVEL,
            sheets.SELLER_ACCESS.table,
            sheets.BUYERS.table,
        )
        seller_extracts.write_extracts(
            self._warehouse,
            *map(self._warehouse.read_existing, input_specs),
            self.options.since
        )
        for folder in seller_extracts.find_stale_folders(self._warehouse):
            print(folder)

    def stream(self) -> None:
        """Run a streaming job."""
        start_fn, feeds = STREAMS[self.options.name]
        supported_params = {"every", "rules", "overrule"} & inspect.signature(
            start_fn
        ).parameters.keys()
        kwargs = {name: getattr(self.options, name) for name in supported_params}
        start_fn(
            self._warehouse, *map(self._lake.stream, feeds), **kwargs
        ).awaitTermination()

    def show(self) -> None:
        """Show a warehouse table, or export its current rows as plain Parquet."""
        self._emit(self._warehouse.read_existing(TABLES[self.options.name]))

    def sql(self) -> None:
        """Run SQL over the views recent_orders_view and order_status_fact."""
        views.create_temp_views(self._warehouse, self.options.since, self.options.as_of)
        self._emit(
            views.run_query(self.spark, self.options.question, dict(self.options.bind))
        )

    def report(self) -> None:
        """Run a report over the warehouse."""
        dashboards = Dashboards(self._warehouse, self.options.since, self.options.as_of)
        self._emit(getattr(dashboards, self.options.name)())

    def refresh_sketches(self) -> None:
        """Rebuild the distinct-count sketches of orders, stores, buyers and pincodes for a range of order dates."""
        orders_df = self._warehouse.read_existing(tables.ORDER_LEVEL)
        reach_sketches.refresh_sketches(self._warehouse, orders_df, self.options.days)

    def train(self) -> None:
        """Train a model on the full history and save it as the active model."""
        model = MODELS[self.options.name]
        save_model(
            self._warehouse,
            self.options.name,
            model.train(model.subjects(self._lake, self._warehouse)),
        )

    def score(self) -> None:
        """Use the active model to score orders, shipments or items whose outcome is still unknown."""
        model = MODELS[self.options.name]
        pending_df = model.subjects(self._lake, self._warehouse).filter(
            model.is_pending
        )
        self._emit(
            model.score(
                load_model(self._warehouse, self.options.name, model.saved_as),
                pending_df,
            )
        )

    def query(self) -> None:
        """Run a predefined query over the lake."""
        self._emit(discover_queries()[self.options.name](self.spark, self.options.lake))

    def list_superseded(self) -> None:
        """List data directories not referenced by their table's two latest versions, including failed writes."""
        for folder in upkeep.superseded_folders(self._warehouse):
            print(folder)

    def _sheet_rows(self, sheet_names: list[str]) -> DataFrame:
        if not self.options.files:
            return self._lake.read(tables.SHEET_ROWS)
        ranges = {name: dict(self.options.range).get(name) for name in sheet_names}
        return spreadsheet_files.read_sheet_rows(self.spark, self.options.files, ranges)

    def _copied_whole(self, spec: TableSpec) -> bool:
        return database_publish.copy_if_empty(
            self._database, spec, self._warehouse.read_existing(spec)
        )

    def _emit(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=False)
