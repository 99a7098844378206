"""Tests for holdout accuracy, target leakage and model persistence."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderloom import tables
from orderloom.models import deliveries, features, item_categories
from orderloom.models.registry import load_model, save_model
from orderloom.plans.predictions import queries
from tests.building import make_order_feed, make_stored_orders, values
from tests.comparison import assert_meets_specification, assert_same_rows


def area_under_roc(predictions, label_col: str, probability_col: str) -> float:
    assert predictions.filter(
        f"{probability_col} IS NULL OR {probability_col} NOT BETWEEN 0 AND 1"
    ).isEmpty()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, numBins=0
    )
    return evaluator.evaluate(
        predictions.withColumn("label", F.col(label_col).cast("double"))
    )


def assert_scored_rows_meet_specification(predictions, lake, query_name: str) -> None:
    assert_meets_specification(
        predictions.drop(predictions.columns[-1]), query_name, lake.root
    )


@pytest.fixture
def trained_to_the_end(monkeypatch):
    """Assert that the test's linear model converged before reaching the iteration limit."""
    losses = []
    original_without_summary = features._without_summary

    def record_losses(model, spark):
        losses.extend(model.summary.objectiveHistory)
        return original_without_summary(model, spark)

    monkeypatch.setattr(features, "_without_summary", record_losses)
    yield
    assert 21 < len(losses) < min(500, features.LINEAR_SETTINGS["maxIter"])
    assert losses[-2] - losses[-1] < features.LINEAR_SETTINGS["tol"] * losses[-1]


def test_lateness_model_meets_auc_threshold(spark, large_lake, trained_to_the_end):
    predictions = queries.late_delivery_model(spark, large_lake.root)
    assert area_under_roc(predictions, "late", "late_probability") >= 0.65
    assert_scored_rows_meet_specification(predictions, large_lake, "held_out_lateness")


def test_delivery_time_model_outperforms_promised_time_baseline(
    spark, large_lake, trained_to_the_end
):
    predictions = queries.delivery_time_model(spark, large_lake.root)
    error_exprs = [
        f"avg(abs(ln({column} / min_diff)))"
        for column in ("predicted_mins", "tat_time")
    ]
    model_error, baseline_error = predictions.selectExpr(*error_exprs).first()
    assert model_error <= 0.8 * baseline_error
    assert all(0 < row.predicted_mins < math.inf for row in predictions.collect())
    assert_scored_rows_meet_specification(predictions, large_lake, "held_out_durations")


def test_return_model_meets_auc_threshold(spark, large_lake, trained_to_the_end):
    predictions = queries.shipment_return_model(spark, large_lake.root)
    assert area_under_roc(predictions, "returned", "return_probability") >= 0.7
    assert_scored_rows_meet_specification(predictions, large_lake, "held_out_returns")


def test_category_model_meets_accuracy_threshold(spark, large_lake):
    predictions = queries.item_category_model(spark, large_lake.root)
    assert (
        predictions.selectExpr("avg(int(predicted_category = known_category))").first()[
            0
        ]
        >= 0.9
    )
    assert predictions.filter("predicted_category IS NULL").isEmpty()
    assert_scored_rows_meet_specification(predictions, large_lake, "held_out_items")


def test_saved_model_scores_orders_without_outcome_columns(awkward_lake, warehouse):
    orders = awkward_lake.read(tables.ORDER_LEVEL)
    model = deliveries.train_lateness(orders)
    save_model(warehouse, "lateness", model)
    unlabelled_orders = orders.drop(
        "order_status",
        "tat_dif",
        "tat_diff_days",
        "day_diff",
        "min_diff",
        "on_time_del",
    )
    unlabelled_orders = unlabelled_orders.drop(
        "updated_at",
        "shipped_at",
        "ready_to_ship_at",
        "cancellation_code",
        "modified_date",
    )
    predictions = deliveries.score_lateness(
        load_model(warehouse, "lateness"), unlabelled_orders
    )
    assert_same_rows(
        predictions,
        deliveries.score_lateness(model, orders).select(*predictions.columns),
    )


def test_models_fall_back_to_priors_without_training_data(spark):
    empty_orders = make_stored_orders(spark)
    order = make_stored_orders(spark, {"tat_time": 45.0})
    lateness = deliveries.score_lateness(deliveries.train_lateness(empty_orders), order)
    duration = deliveries.score_duration(deliveries.train_duration(empty_orders), order)
    assert (
        lateness.first().late_probability,
        duration.first().predicted_mins,
    ) == pytest.approx((0.5, 45))


@pytest.mark.parametrize("label", [None, "Home, Kitchen"])
def test_category_model_with_zero_or_one_label(spark, label):
    train_records = item_categories.item_records(
        make_order_feed(spark, {"item_consolidated_category": label})
    )
    test_records = item_categories.item_records(
        make_order_feed(spark, {"item_category": None, "seller_np": None})
    )
    assert values(
        item_categories.score(item_categories.train(train_records), test_records),
        "predicted_category",
    ) == [label]


def test_category_model_with_unique_label_per_record(spark):
    unique_value_exprs = (
        f"string(id) AS {name}"
        for name in ("item_category", "domain_code", "provider_id", "known_category")
    )
    records = spark.range(30_000).selectExpr(
        "'shop.example' AS seller_np", *unique_value_exprs
    )
    predictions = item_categories.score(item_categories.train(records), records)
    assert predictions.filter("predicted_category = known_category").count() == 30_000
