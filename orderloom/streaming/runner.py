"""Shared utilities for the streaming jobs.

No job sets a watermark, because feed rows must be processed however late they arrive. Spark replays the last
micro-batch after a restart, so every batch handler is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.scratch import temporary_scratch
from orderloom.sources.table import Table, Version
from orderloom.sources.warehouse import Warehouse

_TIER = 16

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `handle` on each micro-batch of new or updated rows, resuming from the checkpoint for `name`.

    With a trigger interval such as '5 minutes', the query runs until stopped. Without one, it processes all available
    data and terminates.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(handle)
        .start()
    )


def start_stateful(
    warehouse: Warehouse,
    name: str,
    states: DataFrame,
    handle: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation. Batches are materialized first, or every action would repeat the state update."""

    def materialize_and_handle(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(warehouse.spark) as scratch:
            handle(scratch.store(batch_df))

    with _temporary_defaults(warehouse.spark, _STATE_DEFAULTS):
        return start(warehouse, name, states, materialize_and_handle, every)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query copies the session config at startup and keeps them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_batch_marker(batch_id: int) -> dict:
    """Build the commit metadata used to avoid applying a batch twice."""
    return {"batch_id": batch_id}


def is_batch_applied(version: Version, batch_id: int) -> bool:
    return version.notes.get("batch_id") == batch_id


def append_idempotent(
    table: Table, rows: DataFrame, batch_id: int, gather: bool = True
) -> Version:
    """Append a batch's rows unless an earlier attempt committed them, and return the version that added them."""
    current = table.current()
    if is_batch_applied(current, batch_id):
        return current
    _compact_in_tiers(table, current.number)
    return table.append(rows, build_batch_marker(batch_id), gather)


def _compact_in_tiers(table: Table, version: int) -> None:
    """Run tiered compaction: every 16th version compacts the last 16, every 256th the last 256, and so on.

    This keeps write amplification low even for long-running streams.
    """
    span = 1
    while version and version % (span * _TIER) == 0:
        span *= _TIER
    if span > 1:
        table.compact(max_folders=1, after=version - span + 1)
