"""Predict whether a shipment will be returned to origin, from features available at booking time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.statuses import DELIVERED
from orderloom.models.features import (
    LINEAR_SETTINGS,
    HashedFeatures,
    positive_class_probability,
    with_prior,
)
from orderloom.reports.shipments import DISTANCE_KM_SQL, RETURNED

BOOKING_TIME_FEATURES = HashedFeatures(
    categories={
        "carrier": "bpp_id",
        "category": "retail_category",
        "shipment_type": "shipment_type",
        "cash_on_delivery": "lower(cod_order)",
        "distance_band": f"floor(log10(1 + {DISTANCE_KM_SQL}))",
    },
    bits=14,
)


def label_returned_shipments(shipments: DataFrame) -> DataFrame:
    """Filter to delivered or returned shipment facts and add the `returned` label."""
    outcome = F.col("outcome")
    return shipments.filter(outcome.isin(DELIVERED, RETURNED)).withColumn(
        "returned", outcome == RETURNED
    )


def train(shipments: DataFrame) -> PipelineModel:
    examples = label_returned_shipments(shipments).withColumn(
        "label", F.col("returned").cast("double")
    )
    estimator = LogisticRegression(regParam=3e-4, **LINEAR_SETTINGS)
    return BOOKING_TIME_FEATURES.fit(estimator, with_prior(examples, 0.0, 1.0))


def score(model: PipelineModel, shipments: DataFrame) -> DataFrame:
    """Add `return_probability` to each shipment."""
    return model.transform(shipments).select(
        *shipments.columns, positive_class_probability().alias("return_probability")
    )
