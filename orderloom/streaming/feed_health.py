"""Count records, redeliveries and rejections in the order feed, per seller and hour.

Duplicates can arrive arbitrarily late, so detecting them requires every record id seen so far. The ids are stored in a
table partitioned by day rather than in the state store, and each micro-batch scans only the days that its rows fall on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions import tallies
from orderloom.functions.feed_rules import is_rejected
from orderloom.functions.times import hour_start, parse_timestamp
from orderloom.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from orderloom.sources.table import Partitioning, TableSpec
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import runner

_DAILY_PARTITIONING = Partitioning("day", "date(hour_start)")
_SEEN_RECORDS = TableSpec(
    "feed_health_records",
    schema(
        record_id=LONG,
        hour_start=TIMESTAMP_NTZ,
        seller_np=STRING,
        is_rejected=BOOLEAN,
        copies=LONG,
    ),
    _DAILY_PARTITIONING,
)
HOURLY_FEED_HEALTH = TableSpec(
    "hourly_feed_health",
    schema(
        hour_start=TIMESTAMP_NTZ,
        seller_np=STRING,
        records=LONG,
        redelivered=LONG,
        rejected=LONG,
    ),
    _DAILY_PARTITIONING,
)


def start(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `HOURLY_FEED_HEALTH` by update hour, skipping rows with unparseable update times."""
    seen_table = warehouse.table(_SEEN_RECORDS)
    health_table = warehouse.table(HOURLY_FEED_HEALTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = runner.append_idempotent(
            seen_table,
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies")),
            batch_id,
        )
        added = version.only_added()
        base = health_table.current()
        if runner.is_batch_applied(base, batch_id):
            return
        days = added.partitions
        increments = _compute_hourly_increments(
            seen_table.read(added),
            earlier=seen_table.read(version.only_kept().only(days)),
        )
        grouped = (
            health_table.read(base.only(days))
            .unionByName(increments)
            .groupBy("hour_start", "seller_np")
        )
        totals = grouped.agg(*tallies.sum_counts("records", "redelivered", "rejected"))
        health_table.replace_partitions(
            totals, days, base, runner.build_batch_marker(batch_id)
        )

    records = (
        feed.withColumn("written_at", parse_timestamp("row_updated_at"))
        .filter("written_at IS NOT NULL")
        .withColumns(
            {"hour_start": hour_start("written_at"), "is_rejected": is_rejected()}
        )
        .select("record_id", "hour_start", "seller_np", "is_rejected")
    )
    return runner.start(warehouse, "feed_health", records, process_batch, every)


def _compute_hourly_increments(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute each record's hourly count increments. Records seen in an earlier batch count only as redeliveries."""
    duplicate_ids = (
        earlier.select("record_id").join(records, "record_id", "left_semi").distinct()
    )
    return records.join(
        duplicate_ids.withColumn("is_repeat", F.lit(True)), "record_id", "left"
    ).selectExpr(
        "hour_start",
        "seller_np",
        "int(is_repeat IS NULL) AS records",
        "copies - int(is_repeat IS NULL) AS redelivered",
        "int(is_repeat IS NULL AND is_rejected) AS rejected",
    )
