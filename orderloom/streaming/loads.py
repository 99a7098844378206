"""Streaming order and logistics loads that produce the same result as a backfill over all data received so far.

Merging each micro-batch directly into the target would not give that result: a late-arriving item changes the rollup
for its day, and can even remove a key that an earlier batch wrote. Two side tables therefore store the received items
and the original target rows for each order or shipment, from before the stream first modified it. Each micro-batch
reruns the batch merge for only the orders or shipments that have a new item. Both side tables are bucketed by
fingerprint, so a batch can determine which buckets to read from its own keys.

Other jobs may also modify the target. Stored rows carry no recency information, so the stream cannot tell whether its
items are newer than such a change. It fails rather than overwrite one, unless `overrule` is set.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import tables
from orderloom.days import parse_day
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules
from orderloom.functions.keys import ORDER_HASH_SQL
from orderloom.jobs.incremental import FINGERPRINT_PARTITIONING, part_holding
from orderloom.operators import logistics, merge, order_items, order_rollup
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import temporary_scratch
from orderloom.sources.table import FINGERPRINT_COLUMN, Table, TableSpec, Version
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import runner

_VERSION_NOTE = "streamed_version"
_SHARED_NOTE = "changed_beside_the_stream"


class ExternalModificationError(RuntimeError):
    """Raised when new items affect rows that another job has modified since the stream wrote them."""


def start_order_load(
    warehouse: Warehouse,
    feed: DataFrame,
    run_date: str | date | None = None,
    rules: CategoryRules = DEFAULT_RULES,
    every: str | None = None,
    overrule: bool = False,
) -> StreamingQuery:
    """Stream upserts into the order table. New rows are dated `run_date`, or else the day their order first arrived."""
    parsed_run_date = parse_day(run_date) if run_date else None

    def stage_orders(items_df: DataFrame) -> DataFrame:
        if parsed_run_date:
            return order_rollup.stage(items_df).withColumn(
                "arrived_on", F.lit(parsed_run_date)
            )
        order_hash = F.expr(ORDER_HASH_SQL).alias(FINGERPRINT_COLUMN)
        arrivals_df = items_df.groupBy(order_hash).agg(
            F.min("arrived_on").alias("arrived_on")
        )
        return join_summary(
            order_rollup.stage(items_df).select("*", order_hash),
            arrivals_df,
            [FINGERPRINT_COLUMN],
        )

    def upsert(originals_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        return merge.upsert_orders(
            originals_df, staged_df, run_date=F.col("arrived_on")
        )

    items_df = order_items.clean(feed, rules).dropna(
        subset=["network_order_id", "network_transaction_id"]
    )
    return _StreamingLoad(
        warehouse, tables.ORDER_LEVEL, stage_orders, upsert, overrule
    ).start(items_df, every)


def start_logistics_load(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    overrule: bool = False,
) -> StreamingQuery:
    """Stream logistics updates into the shipment master table."""
    items_df = logistics.clean(feed).dropna(subset="row_updated")
    load = _StreamingLoad(
        warehouse,
        tables.LOGISTICS_MASTER,
        logistics.stage,
        merge.replace_shipments,
        overrule,
    )
    return load.start(items_df, every)


@dataclass(frozen=True)
class _StreamingLoad:
    """A streaming load into the `target` table. `stage` aggregates items and `merge` applies them to the original rows.

    Each order or shipment is keyed by the target's fingerprint. Collisions are harmless: two that share a fingerprint
    are just recomputed together.
    """

    warehouse: Warehouse
    target: TableSpec
    stage: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    overrule: bool

    def start(self, items_df: DataFrame, every: str | None) -> StreamingQuery:
        return runner.start(
            self.warehouse, self.target.name, items_df, self._apply, every
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        target_table = self.warehouse.table(self.target)
        if runner.is_batch_applied(target_table.current(), batch_id):
            return
        tagged_df = batch_df.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("long"),
                "arrived_on": F.lit(date.today()),
            }
        )
        items_table = self._side_table("items", schema=tagged_df.schema.toNullable())
        originals_table = self._side_table("originals")
        is_retry = runner.is_batch_applied(originals_table.current(), batch_id)
        items_version = runner.append_idempotent(
            items_table, tagged_df, batch_id, items_table.needs_gathering(tagged_df)
        )

        with temporary_scratch(self.warehouse.spark) as scratch:
            history_df = items_table.read(items_version.only_added()).union(
                scratch.store(self._earlier_items(items_table, items_version))
            )
            keys_df = scratch.store(self._subjects(history_df, batch_id))
            # Few keys receive only duplicates. Materialize them so Spark can tell they are small enough to broadcast.
            unchanged_keys_df = scratch.store(
                keys_df.filter("NOT has_new").select(FINGERPRINT_COLUMN)
            )
            changed_keys_df = keys_df.filter("has_new").select(FINGERPRINT_COLUMN)
            items_df = self._outside(history_df, unchanged_keys_df)
            target_part = part_holding(target_table, changed_keys_df)
            runner.append_idempotent(
                originals_table,
                self._among(target_part.candidates(), keys_df.filter("is_new")),
                batch_id,
            )
            originals_df = part_holding(originals_table, changed_keys_df).candidates()

            version_number, metadata = target_part.base.number, target_part.base.notes
            has_external_writes = (
                metadata.get(_SHARED_NOTE, False)
                or metadata.get(_VERSION_NOTE, version_number) != version_number
            )
            if (has_external_writes or is_retry) and not self.overrule:
                previous_staged_df = scratch.store(
                    self.stage(items_df.filter(F.col("batch_id") < batch_id))
                )
                self._expect_same(
                    target_part.candidates(),
                    self.merge(originals_df, previous_staged_df),
                )
            metadata = {
                **runner.build_batch_marker(batch_id),
                _VERSION_NOTE: version_number + 1,
                _SHARED_NOTE: has_external_writes,
            }
            target_part.replace_candidates(
                self.merge(originals_df, scratch.store(self.stage(items_df))), metadata
            )

    def _earlier_items(self, items_table: Table, version: Version) -> DataFrame:
        """Return items from earlier batches for the keys in the batch that `version` appended."""
        batch_keys_df = (
            items_table.scan(version.only_added()).select(FINGERPRINT_COLUMN).distinct()
        )
        return replace(
            part_holding(items_table, batch_keys_df), base=version.only_kept()
        ).candidates()

    def _subjects(self, history_df: DataFrame, batch_id: int) -> DataFrame:
        """Flag whether each key has new, non-duplicate items (`has_new`) and is new to the stream (`is_new`)."""
        fingerprint = F.expr(self.target.fingerprint).alias(FINGERPRINT_COLUMN)
        records_df = history_df.groupBy(fingerprint, "record_id").agg(
            (F.min("batch_id") == batch_id).alias("is_new")
        )
        flag_exprs = F.some("is_new").alias("has_new"), F.every("is_new").alias(
            "is_new"
        )
        return records_df.groupBy(FINGERPRINT_COLUMN).agg(*flag_exprs)

    def _among(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.join(
            keys_df,
            F.expr(self.target.fingerprint) == F.col(FINGERPRINT_COLUMN),
            "left_semi",
        )

    def _outside(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.join(
            keys_df,
            F.expr(self.target.fingerprint) == F.col(FINGERPRINT_COLUMN),
            "left_anti",
        )

    def _expect_same(self, actual_df: DataFrame, expected_df: DataFrame) -> None:
        signed_df = actual_df.withColumn("sign", F.lit(1)).unionByName(
            expected_df.withColumn("sign", F.lit(-1))
        )
        if (
            mismatch := signed_df.groupBy(*actual_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
            .first()
        ):
            raise ExternalModificationError(
                f"another job has changed rows of {self.target.name} that new items would overwrite, such as "
                f"{mismatch.asDict()}; start the stream with 'overrule' to let its items win"
            )

    def _side_table(self, suffix: str, **overrides) -> Table:
        name = f"{self.target.name}_{suffix}"
        return self.warehouse.table(
            replace(
                self.target,
                name=name,
                partitioning=FINGERPRINT_PARTITIONING,
                **overrides,
            )
        )
