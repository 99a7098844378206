"""Status history for each order row, since the upsert overwrites the status in the order table.

The status of each key on each load day is stored alongside the history, so days can be reloaded or loaded out of
order: the day's statuses are replaced, and the intervals are recomputed for every order in its old or new data.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import ORDER_HASH_SQL
from orderloom.jobs.incremental import compute_fingerprints, part_holding
from orderloom.operators import order_changes
from orderloom.schemas import DATE, INT, LONG, STRING, schema, string_schema
from orderloom.sources.scratch import temporary_scratch
from orderloom.sources.table import Partitioning, TableSpec
from orderloom.sources.warehouse import Warehouse

_KEY_SCHEMA = string_schema(
    "seller_np", "network_order_id", "provider_id", "network_transaction_id"
)

DAILY_STATUSES = TableSpec(
    "order_daily_statuses",
    schema(_KEY_SCHEMA, load_day=DATE, order_status=STRING),
    Partitioning("load_day"),
    ORDER_HASH_SQL,
)
STATUS_HISTORY = TableSpec(
    "order_status_history",
    schema(
        _KEY_SCHEMA,
        version_no=INT,
        order_status=STRING,
        valid_from=DATE,
        valid_to=DATE,
        days_seen=LONG,
    ),
    Partitioning("week", "trunc(valid_from, 'week')"),
    ORDER_HASH_SQL,
)


def extend(
    warehouse: Warehouse, staged_df: DataFrame, days: Iterable[date] = ()
) -> DataFrame:
    """Merge the staged load days into the history, replacing their existing data, and return the stored history.

    Any of `days` missing from `staged_df` is treated as empty. A partially completed run is safe to retry.
    """
    status_table = warehouse.table(DAILY_STATUSES)
    history_table = warehouse.table(STATUS_HISTORY)
    with temporary_scratch(warehouse.spark) as scratch:
        new_df = scratch.store(order_changes.daily_statuses(staged_df))
        load_days = {
            *days,
            *(day for (day,) in new_df.select("load_day").distinct().collect()),
        }
        base_version = status_table.current()
        affected_df = scratch.store(
            compute_fingerprints(
                new_df.union(status_table.read(base_version.only(load_days))),
                status_table,
            )
        )
        is_replaced = F.col("load_day").cast("string").isin(*map(str, load_days))
        retained_df = (
            part_holding(status_table, affected_df).candidates().filter(~is_replaced)
        )
        version = part_holding(history_table, affected_df).replace_candidates(
            order_changes.status_intervals(retained_df.union(new_df))
        )
        status_table.replace_partitions(new_df, load_days, base_version)
    return history_table.read(version)
