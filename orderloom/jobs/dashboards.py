"""Dashboard reports built on the warehouse tables that the jobs maintain."""

import inspect
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderloom import tables
from orderloom.days import DayRange
from orderloom.jobs.reach_sketches import REACH_SKETCHES
from orderloom.operators import facts, sheets, stores, validation
from orderloom.reports import (
    access,
    coverage,
    estimates,
    geography,
    sellers,
    shipments,
    volumes,
)
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboards:
    """Each public method returns one report. Reports on recent orders start at `since`; `as_of` defaults to now."""

    warehouse: Warehouse
    since: date
    as_of: datetime | None = None

    @classmethod
    def names(cls) -> list[str]:
        return [
            name
            for name, _ in inspect.getmembers(cls, inspect.isfunction)
            if not name.startswith("_")
        ]

    def measures_cube(self) -> DataFrame:
        return volumes.measures_cube(self._facts())

    def seller_scorecard(self) -> DataFrame:
        return sellers.build_scorecard(self._facts(), *self._lookups(sheets.SELLERS))

    def daily_trend(self) -> DataFrame:
        return volumes.daily_trend(self._orders(), self._days())

    def backlog_history(self) -> DataFrame:
        return volumes.compute_backlog_history(self._orders(), self._days())

    def count_audit(self) -> DataFrame:
        return validation.find_miscounted_orders(self._orders())

    def top_providers(self) -> DataFrame:
        return volumes.rank_top_providers(self._orders())

    def cancellation_attribution(self) -> DataFrame:
        return sellers.attribute_cancellations(
            self._orders(), *self._lookups(sheets.CANCELLATION_CODES)
        )

    def masked_benchmark(self) -> DataFrame:
        return sellers.build_masked_benchmark(
            self._orders(), *self._lookups(sheets.SELLERS)
        )

    def open_order_ageing(self) -> DataFrame:
        return sellers.compute_open_order_ageing(self._orders(), self.as_of)

    def delivery_geography(self) -> DataFrame:
        return geography.delivery_geography(
            self._orders(), *self._lookups(sheets.PINCODES)
        )

    def zone_lane_times(self) -> DataFrame:
        return geography.compute_zone_lane_times(
            self._orders(), *self._lookups(sheets.PINCODES)
        )

    def scoped_scorecard(self) -> DataFrame:
        return access.build_user_scorecard(
            self._orders(), *self._lookups(sheets.BUYER_ACCESS, sheets.SELLER_ACCESS)
        )

    def store_clusters(self) -> DataFrame:
        return stores.cluster_provider_keys(self._orders())

    def weekly_reach(self) -> DataFrame:
        return estimates.estimate_weekly_reach(
            self.warehouse.read_existing(REACH_SKETCHES)
        )

    def delivery_percentiles(self) -> DataFrame:
        return estimates.estimate_delivery_percentiles(self._orders())

    def busy_lanes(self) -> DataFrame:
        return estimates.find_frequent_lanes(self._orders())

    def carrier_scorecard(self) -> DataFrame:
        return shipments.carrier_scorecard(shipments.shipment_fact(self._master()))

    def leg_times(self) -> DataFrame:
        return shipments.compute_leg_times(shipments.shipment_fact(self._master()))

    def reconciliation(self) -> DataFrame:
        return shipments.reconcile_deliveries(
            self._orders(), shipments.shipment_fact(self._master())
        )

    def unmapped_values(self) -> DataFrame:
        lookups = self._lookups(
            sheets.SELLERS, sheets.BUYERS, sheets.PINCODES, sheets.CANCELLATION_CODES
        )
        return coverage.find_unmapped_values(self._orders(), self._master(), *lookups)

    def _days(self) -> DayRange:
        return DayRange(self.since, (self.as_of or datetime.now()).date())

    def _orders(self) -> DataFrame:
        return self.warehouse.read_existing(tables.ORDER_LEVEL)

    def _master(self) -> DataFrame:
        return self.warehouse.read_existing(tables.LOGISTICS_MASTER)

    def _facts(self) -> DataFrame:
        return facts.order_status_fact(self._orders(), self.since, self.as_of)

    def _lookups(self, *layouts: sheets.SheetLayout) -> list[DataFrame]:
        return [self.warehouse.read_existing(layout.table) for layout in layouts]
