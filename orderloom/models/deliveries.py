"""Predict late delivery and delivery duration from features available at order time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import PROVIDER_KEY_SQL
from orderloom.functions.measures import IS_DELIVERED
from orderloom.models.features import (
    LINEAR_SETTINGS,
    HashedFeatures,
    positive_class_probability,
    with_prior,
)

ORDER_TIME_FEATURES = HashedFeatures(
    categories={
        "seller": "lower(seller_np)",
        "store": PROVIDER_KEY_SQL,
        "category": "category",
        "domain": "domain_code",
        "hour": "hour(created_at)",
        "destination_area": "left(delivery_pincode, 4)",
        "same_region": "left(seller_pincode, 2) = left(delivery_pincode, 2)",
        "promise_band": "floor(2 * log2(tat_time))",
    }
)


def label_late_deliveries(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with an order date and a known delay, and add the `late` label."""
    eligible_orders = orders.filter(
        f"{IS_DELIVERED} AND tat_dif IS NOT NULL AND order_date IS NOT NULL"
    )
    return eligible_orders.withColumn("late", F.col("tat_dif") > 0)


def train_lateness(orders: DataFrame) -> PipelineModel:
    examples = label_late_deliveries(orders).withColumn(
        "label", F.col("late").cast("double")
    )
    return ORDER_TIME_FEATURES.fit(
        LogisticRegression(regParam=2e-4, **LINEAR_SETTINGS),
        with_prior(examples, 0.0, 1.0),
    )


def score_lateness(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `late_probability` to each order."""
    return model.transform(orders).select(
        *orders.columns, positive_class_probability().alias("late_probability")
    )


def filter_valid_durations(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with an order date and positive promised and actual durations."""
    return orders.filter(
        f"{IS_DELIVERED} AND order_date IS NOT NULL AND min_diff > 0 AND tat_time > 0"
    )


def train_duration(orders: DataFrame) -> PipelineModel:
    """Fit the log ratio of actual to promised duration, which puts meal and parcel deliveries on the same scale."""
    examples = filter_valid_durations(orders).withColumn(
        "label", F.log(F.col("min_diff") / F.col("tat_time"))
    )
    estimator = LinearRegression(regParam=6e-4, solver="l-bfgs", **LINEAR_SETTINGS)
    return ORDER_TIME_FEATURES.fit(estimator, with_prior(examples, 0.0))


def score_duration(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `predicted_mins`: promised duration times the predicted ratio, or null without a positive promised duration."""
    minutes = F.when(F.col("tat_time") > 0, F.col("tat_time") * F.exp("prediction"))
    return model.transform(orders).select(
        *orders.columns, minutes.alias("predicted_mins")
    )
