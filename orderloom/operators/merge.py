"""Merge staged rows into stored tables. A multi-day batch is merged in one pass, as if applied day by day.

Stored rows may contain any number of duplicates per key, so they are either aggregated first or used on the left side
of a join, where adaptive query execution can split a hot key across tasks.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.keys import ORDER_KEY, SHIPMENT_KEY
from orderloom.operators.joins import join_summary
from orderloom.operators.rows import repeat_rows, with_unbounded_frame

KEY = "key_"
_KEY_NAMES = ORDER_KEY.names(KEY)
_COPIES_IN_PLACE = 10_000

# A matched order row keeps the order ID casing and the date from its original insert.
KEPT_ON_UPDATE = ("network_order_id", "modified_date")

# Among staged order rows with the same key, the one that sorts last by these columns is the latest.
RECENCY = ("row_updated_at", "last_record_id")


def with_order_key(orders: DataFrame) -> DataFrame:
    """Add the lower-cased parts of the order key as `key_*` columns."""
    return orders.select("*", *ORDER_KEY.parts(KEY))


def get_latest_orders(stage: DataFrame) -> DataFrame:
    """Return the latest staged row per complete key, with the order ID casing of the latest row on its first load day.

    The staged data is already rolled up, so each window partition has one row per day, buyer and case variant.
    """
    recency_window = Window.partitionBy(*_KEY_NAMES).orderBy(*map(F.desc, RECENCY))
    first_day_ordering = F.struct(-F.unix_date("load_day"), *RECENCY)
    original_order_id = F.max_by("network_order_id", first_day_ordering).over(
        with_unbounded_frame(recency_window)
    )
    # Add the key columns after repartitioning to avoid shuffling every ID twice.
    return (
        with_order_key(
            stage.filter(ORDER_KEY.is_complete()).repartition(*ORDER_KEY.parts())
        )
        .withColumns(
            {
                "network_order_id": original_order_id,
                "place": F.row_number().over(recency_window),
            }
        )
        .filter("place = 1")
        .drop("place")
    )


def deduplicate_stage(stage: DataFrame) -> DataFrame:
    """Return the latest staged row per complete key, plus all rows with an incomplete key."""
    return (
        get_latest_orders(stage)
        .drop(*_KEY_NAMES)
        .unionByName(stage.filter(~ORDER_KEY.is_complete()))
    )


def upsert_orders(
    stored: DataFrame, stage: DataFrame, run_date: date | Column
) -> DataFrame:
    """Upsert staged rows into the order table and return the result.

    Every stored row whose key is staged is updated from the latest staged row. Unmatched latest rows are inserted with
    `run_date` as their `modified_date`. Staged rows with an incomplete key never match and are all inserted.

    An update preserves only two stored columns, so stored rows are counted by key and those columns, joined to the
    latest rows, then exploded back to their original count. This keeps the stored side small however many duplicates
    a key has. The first 10,000 copies of a row are generated in the join task, and any overflow is repartitioned. At
    most one group per 10,000 stored rows can overflow, so those groups are broadcast.
    """
    columns = schemas.ORDERS.names
    keyed_stored = with_order_key(stored)
    dated_stage = stage.withColumn("modified_date", F.lit(run_date))
    unchanged = keyed_stored.join(
        stage.select(*ORDER_KEY.parts(KEY)), _KEY_NAMES, "left_anti"
    )

    stored_counts = (
        keyed_stored.dropna(subset=_KEY_NAMES)
        .groupBy(*_KEY_NAMES, *KEPT_ON_UPDATE)
        .agg(F.count("*").alias("copies"))
    )
    stored_summary = stored_counts.select(
        *_KEY_NAMES, F.struct(*KEPT_ON_UPDATE).alias("old"), "copies"
    )
    copy_no = F.expr(f"explode(sequence(1, least(copies, {_COPIES_IN_PLACE})))")
    upserted = _join_latest_to_stored(stored_summary, dated_stage, "left").withColumn(
        "copy_no", copy_no
    )

    overflow_counts = F.broadcast(
        stored_summary.withColumn("copies", F.col("copies") - _COPIES_IN_PLACE).filter(
            "copies > 0"
        )
    )
    hot_key_rows = (
        with_order_key(dated_stage)
        .join(overflow_counts, _KEY_NAMES, "left_semi")
        .drop(*_KEY_NAMES)
    )
    overflow_rows = repeat_rows(
        _join_latest_to_stored(overflow_counts, hot_key_rows, "inner"), "copies"
    )

    incomplete_key_rows = dated_stage.filter(~ORDER_KEY.is_complete())
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(*columns)
            for df in (unchanged, upserted, overflow_rows, incomplete_key_rows)
        ),
    )


def _join_latest_to_stored(
    stored_summary: DataFrame, stage: DataFrame, how: str
) -> DataFrame:
    """Join the latest staged rows to `stored_summary` to get their preserved columns and number of `copies`."""
    select_exprs = (
        (
            f"if(old IS NULL, {name}, old.{name}) AS {name}"
            if name in KEPT_ON_UPDATE
            else name
        )
        for name in schemas.ORDERS.names
    )
    return (
        get_latest_orders(stage)
        .join(stored_summary, _KEY_NAMES, how)
        .selectExpr(*select_exprs, "coalesce(copies, 1) AS copies")
    )


def replace_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `incoming` rows plus stored rows with no matching key. Keys containing a null never match."""
    unmatched = join_summary(
        stored, incoming.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched.unionByName(incoming)


def replace_shipments(stored: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the shipment master with each staged shipment's rows replaced by those from its latest staged day.

    Rows with an incomplete key replace nothing and are never replaced.
    """
    keys = SHIPMENT_KEY.columns
    latest_days = (
        stage.filter(SHIPMENT_KEY.is_complete())
        .groupBy(*keys)
        .agg(F.max("row_updated").alias("last_day"))
    )
    combined = stored.unionByName(
        stage.withColumn("staged_on", F.col("row_updated")), allowMissingColumns=True
    )
    current = join_summary(combined, latest_days, keys, "left").filter(
        "last_day IS NULL OR last_day = staged_on"
    )
    return current.drop("staged_on", "last_day")


def find_new_members(values: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the distinct non-null `values` missing from `dimension`. Both must have the same single column."""
    return (
        values.dropna()
        .distinct()
        .join(dimension.distinct(), dimension.columns, "left_anti")
    )
