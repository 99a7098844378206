"""Model registry and persistence. Each training run gets its own folder; a pointer table tracks the active version."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from orderloom import tables
from orderloom.functions.statuses import IN_PROCESS
from orderloom.models import deliveries, item_categories, returns
from orderloom.reports.shipments import OPEN, shipment_fact
from orderloom.schemas import string_schema
from orderloom.sources.lake import Lake
from orderloom.sources.records import from_records
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

Model = PipelineModel | item_categories.CategoryModel


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. `subjects` reads its input; the SQL predicate `is_pending` selects rows with no outcome yet."""

    subjects: Callable[[Lake, Warehouse], DataFrame]
    is_pending: str
    train: Callable[[DataFrame], Model]
    score: Callable[[Model, DataFrame], DataFrame]
    saved_as: type[Model] = PipelineModel


def _orders(_lake: Lake, warehouse: Warehouse) -> DataFrame:
    return warehouse.read_existing(tables.ORDER_LEVEL)


def _read_shipments(_lake: Lake, warehouse: Warehouse) -> DataFrame:
    return shipment_fact(warehouse.read_existing(tables.LOGISTICS_MASTER))


def _read_items(lake: Lake, _warehouse: Warehouse) -> DataFrame:
    return item_categories.item_records(lake.read(tables.ORDER_ITEMS))


_IS_OPEN_ORDER = f"order_status = '{IN_PROCESS}'"

MODELS = {
    "late_delivery": ModelSpec(
        _orders, _IS_OPEN_ORDER, deliveries.train_lateness, deliveries.score_lateness
    ),
    "delivery_time": ModelSpec(
        _orders, _IS_OPEN_ORDER, deliveries.train_duration, deliveries.score_duration
    ),
    "shipment_return": ModelSpec(
        _read_shipments, f"outcome = '{OPEN}'", returns.train, returns.score
    ),
    "item_category": ModelSpec(
        _read_items,
        "known_category IS NULL",
        item_categories.train,
        item_categories.score,
        item_categories.CategoryModel,
    ),
}


def _pointer_table_spec(name: str) -> TableSpec:
    return TableSpec(f"{name}_model", string_schema("folder"))


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save the model and make it the active version. The previous version stays active until the save completes."""
    folder = f"models/{name}/{uuid.uuid4().hex}"
    model.save(warehouse.path(folder))
    pointer_spec = _pointer_table_spec(name)
    warehouse.table(pointer_spec).overwrite(
        from_records(warehouse.spark, [{"folder": folder}], pointer_spec.schema)
    )


def load_model(
    warehouse: Warehouse, name: str, model_class: type[Model] = PipelineModel
) -> Model:
    return model_class.load(
        warehouse.path(
            warehouse.read_existing(_pointer_table_spec(name)).first().folder
        )
    )
