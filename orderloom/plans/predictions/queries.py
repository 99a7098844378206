"""Queries that train and save a model, then score unseen rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.models import deliveries, item_categories, returns
from orderloom.models.registry import save_model
from orderloom.plans.period import HOLD_OUT_ITEMS_FROM, HOLD_OUT_ORDERS_FROM
from orderloom.plans.trial import create_trial_environment
from orderloom.reports.shipments import SHIPMENT_ID_COLUMNS, shipment_fact
from orderloom.sources.scratch import materialize
from orderloom.tables import LOGISTICS_MASTER, ORDER_ITEMS, ORDER_LEVEL

_ORDER_KEYS = (
    "seller_np",
    "network_order_id",
    "provider_id",
    "network_transaction_id",
    "order_date",
)


def late_delivery_model(
    spark: SparkSession, lake_dir: str, hold_out_from: date = HOLD_OUT_ORDERS_FROM
) -> DataFrame:
    """Return holdout deliveries with their `late` label and predicted probability of being late."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    orders = lake.read(ORDER_LEVEL)
    is_holdout = F.col("order_date") >= hold_out_from
    model = deliveries.train_lateness(orders.filter(~is_holdout))
    save_model(warehouse, "late_delivery", model)
    predictions = deliveries.score_lateness(
        model, deliveries.label_late_deliveries(orders.filter(is_holdout))
    )
    return predictions.select(*_ORDER_KEYS, "late", "late_probability")


def delivery_time_model(
    spark: SparkSession, lake_dir: str, hold_out_from: date = HOLD_OUT_ORDERS_FROM
) -> DataFrame:
    """Return holdout deliveries with their promised, actual and predicted durations in minutes."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    orders = lake.read(ORDER_LEVEL)
    is_holdout = F.col("order_date") >= hold_out_from
    model = deliveries.train_duration(orders.filter(~is_holdout))
    save_model(warehouse, "delivery_time", model)
    predictions = deliveries.score_duration(
        model, deliveries.filter_valid_durations(orders.filter(is_holdout))
    )
    return predictions.select(*_ORDER_KEYS, "tat_time", "min_diff", "predicted_mins")


def shipment_return_model(
    spark: SparkSession, lake_dir: str, hold_out_from: date = HOLD_OUT_ORDERS_FROM
) -> DataFrame:
    """Return holdout shipments with their `returned` label and predicted return probability."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    shipments = materialize(shipment_fact(lake.read(LOGISTICS_MASTER)))
    is_holdout = F.to_date("order_created_at") >= hold_out_from
    model = returns.train(shipments.filter(~is_holdout))
    save_model(warehouse, "shipment_return", model)
    predictions = returns.score(
        model, returns.label_returned_shipments(shipments.filter(is_holdout))
    )
    return predictions.select(*SHIPMENT_ID_COLUMNS, "returned", "return_probability")


def item_category_model(
    spark: SparkSession, lake_dir: str, hold_out_from: date = HOLD_OUT_ITEMS_FROM
) -> DataFrame:
    """Predict the category of all unlabelled records and of the labelled holdout records."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    records = materialize(item_categories.item_records(lake.read(ORDER_ITEMS)))
    is_training_row = F.isnotnull("known_category") & (
        F.col("row_updated_at") < str(hold_out_from)
    ).eqNullSafe(True)
    model = item_categories.train(records.filter(is_training_row))
    save_model(warehouse, "item_category", model)
    predictions = item_categories.score(model, records.filter(~is_training_row))
    return predictions.select("record_id", "known_category", "predicted_category")
