"""Queries for the order pipeline."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.days import ONE_DAY, DayRange
from orderloom.functions import cancellation, statuses
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules, item_category
from orderloom.jobs import status_history
from orderloom.jobs.backfill import Backfill
from orderloom.operators import order_changes, order_items
from orderloom.operators import order_rollup as rollup
from orderloom.plans.period import FEED_DAYS
from orderloom.plans.trial import create_trial_environment
from orderloom.sources.lake import Lake
from orderloom.tables import DIMENSIONS, ORDER_ITEMS, ORDER_LEVEL


def order_item_category(
    spark: SparkSession, lake_dir: str, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Return the reporting category of each feed row."""
    return (
        Lake(spark, lake_dir)
        .read(ORDER_ITEMS)
        .select("record_id", item_category(rules).alias("category"))
    )


def order_item_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each feed row's repaired status and the canonical status derived from it."""
    feed = (
        Lake(spark, lake_dir)
        .read(ORDER_ITEMS)
        .withColumn("repaired_status", statuses.repaired_status())
    )
    canonical_status = statuses.item_status(F.col("repaired_status"))
    return feed.select(
        "record_id", "repaired_status", canonical_status.alias("item_status")
    )


def order_item_cancel_code(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The normalised cancellation code of every feed row, and whether the row's status lets it stand."""
    return (
        Lake(spark, lake_dir)
        .read(ORDER_ITEMS)
        .select(
            "record_id",
            cancellation.normalised_code().alias("normalised_code"),
            cancellation.item_code(statuses.repaired_status()).alias("final_code"),
        )
    )


def order_item_milestones(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the resolved promised, completion and cancellation timestamps of each accepted feed row."""
    return order_items_clean(spark, lake_dir).select(
        "record_id", "promised_at", "completed_at", "cancelled_at"
    )


def order_items_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the standardised order items."""
    return order_items.clean(Lake(spark, lake_dir).read(ORDER_ITEMS))


def order_merged_lists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate item domains, statuses and categories per order and load day."""
    return rollup.aggregate_order_lists(order_items_clean(spark, lake_dir))


def order_item_survivors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the latest item for each load day, order, seller and category."""
    return rollup.get_latest_items(order_items_clean(spark, lake_dir))


def order_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll up items to one row per load day, order, buyer, seller and store."""
    return rollup.roll_up_orders(order_items_clean(spark, lake_dir))


def order_backfill_resume(
    spark: SparkSession,
    lake_dir: str,
    days: DayRange = FEED_DAYS,
    days_before_stop: int = 7,
) -> DataFrame:
    """Stop a backfill partway through, resume it, and return its log."""
    lake, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    feed = lake.read(ORDER_ITEMS)
    run_date = days.last + ONE_DAY
    Backfill(warehouse, days).run(
        feed, run_date, stop_after=days.first + (days_before_stop - 1) * ONE_DAY
    )
    resumed_backfill = Backfill(warehouse, days)
    resumed_backfill.run(feed, run_date)
    return resumed_backfill.entries().drop("failure")


def order_backfill_strict_summary(
    spark: SparkSession, lake_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Return the summary of a strict backfill, which rejects days with malformed timestamps and loads the rest."""
    lake, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    backfill = Backfill(warehouse, days, strict=True)
    backfill.run(lake.read(ORDER_ITEMS), run_date=days.last + ONE_DAY)
    return backfill.summary()


def order_change_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the inserts and updates that loading the whole feed would apply to the order table."""
    staged_df = rollup.stage(order_items_clean(spark, lake_dir))
    return order_changes.change_feed(Lake(spark, lake_dir).read(ORDER_LEVEL), staged_df)


def order_status_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write and return the status history of each order row in the feed."""
    _, warehouse = create_trial_environment(spark, lake_dir)
    return status_history.extend(
        warehouse, rollup.stage(order_items_clean(spark, lake_dir))
    )


def stage_key_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find keys shared by multiple staged rows on the same load day."""
    return order_changes.find_key_conflicts(
        rollup.stage(order_items_clean(spark, lake_dir))
    )
