"""Distributed prefix sums over groups of any size, without shuffling a whole group to a single task."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import Scratch


@dataclass(frozen=True)
class SortedRanges:
    """Rows range-partitioned by `groups` and then `order` into partitions of similar size, numbered by `range_no`.

    A row's prefix sum is the sum of the preceding rows in its partition, plus a carry from its group's earlier
    partitions. `order` must uniquely identify each row within a group.
    """

    rows: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
        scratch: Scratch,
    ) -> "SortedRanges":
        # Spark picks range boundaries by sampling, so materialize the result to keep them stable across reads.
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
        return cls(scratch.store(partitioned_df), group_cols, order_cols)

    def with_sums_before(self, **values: Column) -> "SortedRanges":
        """Add each value's exclusive prefix sum within its group, as a column named after the keyword."""
        return self._with_totals(F.sum, operator.add, values)

    def with_xors_before(self, **values: Column) -> "SortedRanges":
        """Like `with_sums_before`, but using bitwise XOR."""
        return self._with_totals(
            F.bit_xor, lambda left, right: left.bitwiseXOR(right), values
        )

    def _with_totals(
        self, agg_fn: Callable, combine_fn: Callable, values: dict[str, Column]
    ) -> "SortedRanges":
        keys = ["range_no", *self.groups]
        preceding_ranges = (
            Window.partitionBy(*self.groups)
            .orderBy("range_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_rows = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_totals = self.rows.groupBy(*keys).agg(
            *(agg_fn(value).alias(name) for name, value in values.items())
        )
        carries = range_totals.select(
            F.struct(
                *keys,
                *(agg_fn(name).over(preceding_ranges).alias(name) for name in values)
            ).alias("carry"),
            F.count("*").over(preceding_ranges).alias("ranges_before"),
        )
        # Safe to broadcast: only a partition's first group can have a carry, so there are fewer rows than partitions.
        carries = F.broadcast(carries.filter("ranges_before > 0").select("carry"))
        joined_df = self.rows.join(
            carries,
            [F.col(key).eqNullSafe(F.col("carry")[key]) for key in keys],
            "left",
        )
        zero = F.lit(0)
        totals = {
            name: combine_fn(
                F.coalesce(agg_fn(value).over(preceding_rows), zero),
                F.coalesce(F.col("carry")[name], zero),
            )
            for name, value in values.items()
        }
        return replace(self, rows=joined_df.withColumns(totals).drop("carry"))
