"""Partition documents into shards, minimizing the maximum shard size and keeping identical texts together.

Documents are grouped by text and sorted by digest. A binary search finds the smallest capacity at which a greedy pass
fits every group. That pass inspects only a few group boundaries, so it runs on a fixed-size summary, which Spark
refines around the split points until each one is confirmed to be a group boundary.

This module uses only built-in Spark functions, with no UDFs.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import text_or_empty
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.sources.scratch import materialize, temporary_scratch


@dataclass(frozen=True)
class ShardPlan:
    """A shard layout. `firsts` holds the `position`, `start` and `index` of the first row of each non-empty shard."""

    documents: DataFrame
    placed: DataFrame
    oversized: Sequence[str]
    firsts: Sequence[dict]
    capacity: int

    def manifest(self) -> DataFrame:
        """Return each input row's `size`, checksum and `shard`, with its `slot` and `byte_offset` in that shard."""
        df = self.placed.withColumn("shard", self._shard())
        slot, offset = (
            F.col(name) - F.get(self._of_firsts(name, "long"), "shard")
            for name in ("index", "start")
        )
        return df.select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            slot.alias("slot"),
            offset.alias("byte_offset"),
        )

    def write(self, path: str) -> None:
        """Write each shard to a new `shard=N` partition directory. Its files, sorted by name, are in slot order."""
        df = self.documents.select(
            F.struct("*").alias("document"), "doc_id", _digest().alias("digest")
        )
        df = df.withColumn("position", _sort_key(self.oversized)).withColumn(
            "shard", self._shard()
        )
        sort_cols = "shard", "position", "doc_id"
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        doc_cols = (
            F.col("document")[name].alias(name)
            for name in self.documents.columns
            if name.lower() != "shard"
        )
        sorted_df.select(*doc_cols, "shard").write.partitionBy("shard").parquet(path)

    def _shard(self) -> Column:
        return _floor_index(
            self._of_firsts("position", "string"), len(self.firsts), F.col("position")
        )

    def _of_firsts(self, name: str, element_type: str) -> Column:
        return _array_literal([row[name] for row in self.firsts], element_type)


def plan_shards(
    documents: DataFrame, shards: int, row_overhead: int = 8, summary_rows: int = 8192
) -> ShardPlan:
    """Plan `shards` shards. A row's size is the UTF-8 byte length of its text plus `row_overhead`.

    The maximum shard size is optimal for the sort order. Within that capacity, each split point is as close as
    possible to an even split of the remaining bytes. Groups larger than the average shard sort first, so the other
    shards stay balanced. `summary_rows` sets how many summary rows each pass collects; it does not affect the capacity.

    Null and empty texts form one group. Every row, including duplicates, gets its own slot; within a group, slots are
    ordered by `doc_id`, nulls first. With fewer groups than shards, the trailing shards are empty. Empty input leaves
    all shards empty.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead have to be positive")
    metadata_df = documents.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        _digest().alias("digest"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    with temporary_scratch(documents.sparkSession) as scratch:
        df, stats = scratch.store_with(metadata_df, total=F.sum("size"))
        total = stats["total"] or 0
        # Safe to collect: fewer than `shards` groups can exceed the average shard size.
        oversized_df = (
            df.groupBy("digest")
            .agg(F.sum("size").alias("size"))
            .filter(F.col("size") > total // shards)
        )
        oversized_digests = sorted(group.digest for group in oversized_df.collect())
        keyed_df = df.withColumn("position", _sort_key(oversized_digests)).drop(
            "digest"
        )
        ranges = SortedRanges.of(
            keyed_df, [], ["position", "doc_id", "row_no"], scratch
        )
        offsets_df = materialize(
            ranges.with_sums_before(start=F.col("size"), index=F.lit(1)).rows
        )
        first_row_aggs = (F.min(name).alias(name) for name in ("start", "index"))
        groups = scratch.store(offsets_df.groupBy("position").agg(*first_row_aggs))

        boundaries = _Boundaries(groups, total, summary_rows)
        while True:
            capacity = _smallest_capacity(boundaries, shards)
            split_points = _balanced_shard_offsets(boundaries, shards, capacity)
            if not boundaries.refine_around(split_points):
                break
        first_rows = sorted(groups.filter(F.col("start").isin(split_points)).collect())
    return ShardPlan(
        documents,
        offsets_df,
        oversized_digests,
        [row.asDict() for row in first_rows],
        capacity,
    )


class _Boundaries:
    """An incrementally refined summary of the byte offsets at which groups start.

    Every offset in an unread span is treated as a boundary. The resulting capacity is a lower bound, so it is the true
    optimum once no split point depends on an unread span.
    """

    def __init__(self, groups: DataFrame, total: int, summary_rows: int):
        self.total = total
        self._groups = groups
        self._summary_rows = summary_rows
        self._known = sorted({0, total})
        self._unread = {0: total} if total else {}

    def floor(self, offset: int) -> int:
        boundary = self._known_before(offset)
        return offset if boundary in self._unread else boundary

    def ceiling(self, offset: int) -> int:
        offset = min(max(offset, 0), self.total)
        return (
            offset
            if self.floor(offset) == offset
            else self._known[bisect_left(self._known, offset)]
        )

    def refine_around(self, split_points: Sequence[int]) -> bool:
        """Subdivide the unread spans that contain a split point. Return False if there are none."""
        lows = sorted(
            {
                low
                for offset in split_points
                if (low := self._known_before(offset)) != offset
            }
        )
        if not lows:
            return False
        highs = [self._unread.pop(low) for low in lows]
        buckets_per_span = max(self._summary_rows // len(lows), 2)
        start = F.col("start")
        starts_df = self._groups.select(
            start,
            _floor_index(_array_literal(lows, "long"), len(lows), start).alias("span"),
        )
        span_bounds = {
            "low": F.get(_array_literal(lows, "long"), "span"),
            "high": F.get(_array_literal(highs, "long"), "span"),
        }
        summary = (
            starts_df.withColumns(span_bounds)
            .filter("low < start AND start < high")
            .groupBy(
                "span",
                F.expr(f"(start - low) div ((high - low) div {buckets_per_span} + 1)"),
            )
            .agg(
                F.min(start).alias("first"),
                F.max(start).alias("last"),
                F.count("*").alias("starts"),
            )
            .collect()
        )
        self._known = sorted(
            {
                *self._known,
                *(
                    offset
                    for bucket in summary
                    for offset in (bucket.first, bucket.last)
                ),
            }
        )
        self._unread.update(
            {bucket.first: bucket.last for bucket in summary if bucket.starts > 2}
        )
        return True

    def _known_before(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]


def _smallest_capacity(boundaries: _Boundaries, shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(shards):
            offset = boundaries.floor(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total), True, key=is_feasible)


def _balanced_shard_offsets(
    boundaries: _Boundaries, shards: int, capacity: int
) -> list[int]:
    """Return the starting byte offset of each shard."""
    # min_starts[n] is the smallest offset from which the remaining bytes fit in the last n shards.
    min_starts = [boundaries.total]
    for _ in range(shards - 1):
        min_starts.append(boundaries.ceiling(min_starts[-1] - capacity))
    split_points = [0]
    for remaining_shards in range(shards, 1, -1):
        start = split_points[-1]
        target = start + (boundaries.total - start) // remaining_shards
        below = boundaries.floor(target)
        above = boundaries.ceiling(target)
        nearest = below if target - below <= above - target else above
        candidate = max(
            nearest, min_starts[remaining_shards - 1], boundaries.ceiling(start + 1)
        )
        split_points.append(min(candidate, boundaries.floor(start + capacity)))
    return split_points


def _digest() -> Column:
    return F.substring(F.sha2(text_or_empty(), 256), 1, 32)


def _sort_key(oversized_digests: Sequence[str]) -> Column:
    """Return the group sort key: oversized groups first, then by digest."""
    return F.concat(
        F.when(F.col("digest").isin(list(oversized_digests)), "0").otherwise("1"),
        "digest",
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _floor_index(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search for the index of the last element that is at most `value`, or 0 if there is none."""
    steps = _array_literal(
        [1 << bit for bit in reversed(range(length.bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
