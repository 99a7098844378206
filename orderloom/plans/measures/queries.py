"""Queries for the metric layer."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from orderloom.days import ONE_DAY, DayRange
from orderloom.functions.measures import IS_FOOD_DELIVERY, names_in
from orderloom.jobs import daily_summary, sheet_refresh, views
from orderloom.operators import facts
from orderloom.operators.sheets import SELLERS
from orderloom.plans.period import FEED_DAYS, RECENT_DAYS, TABLES_AS_OF
from orderloom.plans.trial import create_trial_environment, generate_trial_database_name
from orderloom.reports import sellers, volumes
from orderloom.sources.lake import Lake
from orderloom.tables import ORDER_ITEMS, ORDER_LEVEL, SHEET_ROWS


def recent_orders_view(
    spark: SparkSession, lake_dir: str, since: date = RECENT_DAYS.first
) -> DataFrame:
    """Publish the views and return the recent orders view."""
    _, warehouse = create_trial_environment(spark, lake_dir, ORDER_LEVEL)
    database = generate_trial_database_name()
    views.publish_views(warehouse, since, database=database)
    return spark.table(f"{database}.{views.RECENT_VIEW}")


def order_status_fact(
    spark: SparkSession,
    lake_dir: str,
    since: date = RECENT_DAYS.first,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Return every recent order row with its dimensions and all forty measures."""
    return facts.order_status_fact(
        Lake(spark, lake_dir).read(ORDER_LEVEL), since, as_of
    )


def measures_order_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count orders by status, and distinct buyers, per day and seller."""
    measure_names = [*names_in("volume"), "buyers"]
    return facts.summarise(
        order_status_fact(spark, lake_dir), ["order_date", "seller_np"], measure_names
    )


def measures_tat_compliance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarise on-time and late deliveries per seller and category."""
    return facts.summarise(
        order_status_fact(spark, lake_dir),
        ["seller_np", "category"],
        names_in("punctuality"),
    )


def measures_breach_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the average SLA breach time of closed and open orders, per buyer and status."""
    measure_names = ["measured_rows", *names_in("breach")]
    return facts.summarise(
        order_status_fact(spark, lake_dir), ["buyer_np", "order_status"], measure_names
    )


def measures_delivery_ageing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bucket deliveries by duration in days, with mean promised and actual times, per day and category."""
    return facts.summarise(
        order_status_fact(spark, lake_dir),
        ["order_date", "category"],
        names_in("ageing"),
    )


def measures_food_speed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bucket food deliveries by duration in minutes, per store. Stores without food deliveries are omitted."""
    deliveries = order_status_fact(spark, lake_dir).filter(IS_FOOD_DELIVERY)
    return facts.summarise(deliveries, ["provider_key"], names_in("food_speed"))


def measures_delay_buckets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bucket late deliveries by delay in minutes and in days, per seller and buyer."""
    return facts.summarise(
        order_status_fact(spark, lake_dir),
        ["seller_np", "buyer_np"],
        names_in("delays"),
    )


def measures_by_domain(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate all measures per domain and category."""
    return facts.summarise(
        order_status_fact(spark, lake_dir), ["domain_code", "category"]
    )


def measures_cube(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a cube of the main measures over week, seller, buyer and category."""
    return volumes.measures_cube(order_status_fact(spark, lake_dir))
