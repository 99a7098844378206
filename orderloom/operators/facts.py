"""The metric layer: recent orders, their row-level measures, and rollups over arbitrary dimensions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions import measures
from orderloom.functions.keys import PROVIDER_KEY_SQL

_ORDER_IDS = ["buyer_np", "seller_np", "network_order_id"]
_EXCLUDED_COLUMNS = ["network_transaction_id", "modified_date"]
_ORDER_DETAILS = [
    name for name in schemas.ORDERS.names if name not in _ORDER_IDS + _EXCLUDED_COLUMNS
]

RECENT_COLUMNS = (*_ORDER_IDS, f"{PROVIDER_KEY_SQL} AS provider_key", *_ORDER_DETAILS)
DIMENSIONS = (
    *_ORDER_IDS,
    "provider_key",
    *(name for name in _ORDER_DETAILS if name != "no_key"),
)


def fact_columns(as_of: datetime | None = None) -> list[str]:
    """Return the select expressions that project recent orders into fact rows."""
    return [
        *DIMENSIONS,
        *(
            f"{measure.row_value} AS {measure.name}"
            for measure in measures.get_definitions(as_of).values()
        ),
    ]


def recent_orders(orders: DataFrame, since: date) -> DataFrame:
    """Return the order rows dated on or after `since`, with their provider key."""
    return orders.filter(F.col("order_date") >= since).selectExpr(*RECENT_COLUMNS)


def order_status_fact(
    orders: DataFrame, since: date, as_of: datetime | None = None
) -> DataFrame:
    """Return recent order rows with all dimensions and measures. Column pruning skips any that a query does not use."""
    return recent_orders(orders, since).selectExpr(*fact_columns(as_of))


def aggregates(measure_names: Sequence[str] = ()) -> list[Column]:
    """Return aggregate expressions for the named measures (default: all), for use with `groupBy`, `rollup` or `cube`.

    In addition to the row-level measures, this supports 'buyers', the exact distinct count of buyer apps, and
    'measured_rows', the number of rows included in the mean breach.
    """
    agg_exprs = {
        name: measure.aggregate for name, measure in measures.get_definitions().items()
    }
    agg_exprs |= {
        "buyers": "count(DISTINCT buyer_np)",
        "measured_rows": "count(breach_mins)",
    }
    if unknown_names := [name for name in measure_names if name not in agg_exprs]:
        raise ValueError(
            f"unknown measures {unknown_names}; choose from {list(agg_exprs)}"
        )
    return [
        F.expr(f"{agg_exprs[name]} AS {name}") for name in measure_names or agg_exprs
    ]


def summarise(
    facts: DataFrame, dimensions: Sequence[str], measure_names: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the named measures (default: all), grouped by `dimensions`."""
    return facts.groupBy(*dimensions).agg(*aggregates(measure_names))
