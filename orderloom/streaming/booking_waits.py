"""Incrementally join the order and logistics feeds, matching each order to carrier bookings made within a day of it.

Either side can arrive arbitrarily late, so a stream-stream join could never evict state and would put all rows for a
hot order id in one task. Instead, both streams are stored in a table partitioned by day, and each micro-batch joins
only the days and order ids that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.days import ONE_DAY, parse_day, with_adjacent_days
from orderloom.functions.text import all_of, has_text
from orderloom.functions.times import parse_timestamp, truncated_duration
from orderloom.operators.joins import join_summary
from orderloom.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from orderloom.sources.table import Partitioning, TableSpec
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import runner

_BOOKING_KEY_FIELDS = dict.fromkeys(("bpp_id", "order_id", "transaction_id"), STRING)
_EVENTS = TableSpec(
    "booking_wait_events",
    schema(
        order_ref=STRING,
        created_at=TIMESTAMP_NTZ,
        is_booking=BOOLEAN,
        **_BOOKING_KEY_FIELDS,
    ),
    Partitioning("day", "date(created_at)"),
)
BOOKING_WAITS = TableSpec(
    "booking_waits",
    schema(
        order_ref=STRING,
        ordered_at=TIMESTAMP_NTZ,
        **_BOOKING_KEY_FIELDS,
        booked_at=TIMESTAMP_NTZ,
        wait_seconds=LONG,
    ),
    Partitioning("day", "date(ordered_at)"),
)


def start(
    warehouse: Warehouse,
    order_feed: DataFrame,
    logistics_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each order-booking pair to `BOOKING_WAITS` exactly once, when both have arrived."""
    events_table = warehouse.table(_EVENTS)
    waits_table = warehouse.table(BOOKING_WAITS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = runner.append_idempotent(events_table, batch_df.distinct(), batch_id)
        added = version.only_added()
        days = {
            nearby_day
            for day in added.partitions
            for nearby_day in with_adjacent_days(parse_day(day))
        }
        order_refs = events_table.read(added).select("order_ref").distinct()
        candidates = join_summary(
            events_table.read(version.only(days)),
            order_refs,
            ["order_ref"],
            "left_semi",
        )
        existing_df = waits_table.read(waits_table.current().only(days))
        runner.append_idempotent(
            waits_table,
            _pairs(candidates).join(existing_df, existing_df.columns, "left_anti"),
            batch_id,
        )

    return runner.start(
        warehouse,
        "booking_waits",
        _build_events(order_feed, logistics_feed),
        process_batch,
        every,
    )


def _build_events(order_feed: DataFrame, logistics_feed: DataFrame) -> DataFrame:
    orders = order_feed.select(
        F.lower("network_order_id").alias("order_ref"),
        parse_timestamp("o_created_at").alias("created_at"),
        F.lit(False).alias("is_booking"),
    )
    bookings = logistics_feed.filter(all_of(map(has_text, _BOOKING_KEY_FIELDS))).select(
        F.lower("network_retail_order_id").alias("order_ref"),
        parse_timestamp("order_created_at").alias("created_at"),
        F.lit(True).alias("is_booking"),
        *_BOOKING_KEY_FIELDS,
    )
    events = orders.unionByName(bookings, allowMissingColumns=True)
    return events.filter(has_text("order_ref") & F.isnotnull("created_at"))


def _pairs(events: DataFrame) -> DataFrame:
    """Join orders to bookings made within a day. Matching only the same or next day limits fan-out for reused ids."""
    orders = (
        events.filter("NOT is_booking")
        .selectExpr("order_ref", "created_at AS ordered_at")
        .distinct()
        .withColumn(
            "day", F.expr("explode(array(date(ordered_at), date(ordered_at) + 1))")
        )
    )
    bookings = (
        events.filter("is_booking")
        .selectExpr("order_ref", *_BOOKING_KEY_FIELDS, "created_at AS booked_at")
        .distinct()
        .withColumn("day", F.to_date("booked_at"))
    )
    return (
        orders.join(bookings, ["order_ref", "day"])
        .withColumn(
            "wait_seconds", truncated_duration("ordered_at", "booked_at", "second")
        )
        .filter(F.col("wait_seconds").between(0, int(ONE_DAY.total_seconds())))
        .drop("day")
    )
