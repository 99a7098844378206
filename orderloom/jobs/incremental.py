"""Find the partitions affected by a keyed update and rewrite them efficiently."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import CompositeKey
from orderloom.operators.joins import join_summary
from orderloom.schemas import INT
from orderloom.sources.table import FINGERPRINT_COLUMN, Partitioning, Table, Version

# A hash table of this many fingerprints takes about 100 MB.
MAX_BROADCAST_FINGERPRINTS = 2_000_000
_MAX_PARTITION_DIRS = 64

# Hash partitioning for tables accessed only by key: affected partitions can be computed without scanning the table.
FINGERPRINT_PARTITIONING = Partitioning(
    "bucket", f"int(pmod({FINGERPRINT_COLUMN}, 32))", INT
)


@dataclass(frozen=True)
class AffectedPart:
    """The partitions of a table version that may contain rows matching the `wanted` fingerprints.

    Matching rows are the update's candidates, and only they need to be compared by key. A fingerprint collision at
    worst adds an unnecessary candidate. `count` is an upper bound on the number of fingerprints in `wanted`.
    """

    table: Table
    base: Version
    partitions: list
    wanted: DataFrame
    count: int

    def candidates(self) -> DataFrame:
        return self._filter("left_semi").select(*self.base.schema.names)

    def replace_candidates(
        self, df: DataFrame, metadata: Mapping | None = None
    ) -> Version:
        """Commit a version that replaces the candidates with `df`, whose rows may belong to any partition.

        If the fingerprints can be broadcast, the remaining rows of the affected partitions are copied without a
        shuffle. Otherwise they are shuffled by fingerprint and then repartitioned by the partition column.
        """
        unmatched_df = self._filter("left_anti").select(*self.base.schema.names)
        if self.count <= MAX_BROADCAST_FINGERPRINTS:
            return self.table.replace_partitions(
                df, self.partitions, self.base, metadata, carried=unmatched_df
            )
        return self.table.replace_partitions(
            unmatched_df.unionByName(df), self.partitions, self.base, metadata
        )

    def narrowed(self) -> "AffectedPart":
        """Prune partitions that contain no candidates. The scan reads eight bytes per row.

        Partitions fragmented by many appends are still included, so that this update compacts their files.
        If there are too many fingerprints to broadcast, those absent from the table are dropped, provided that the
        rest fit within the broadcast limit.
        """
        matched_df = self._filter("left_semi")
        counts = dict(
            matched_df.groupBy(self.table.spec.partitioning.column)
            .agg(F.count_distinct(FINGERPRINT_COLUMN))
            .collect()
        )
        pruned = replace(
            self, partitions=[*counts, *self.base.crowded(_MAX_PARTITION_DIRS)]
        )
        if (
            (match_count := sum(counts.values()))
            <= MAX_BROADCAST_FINGERPRINTS
            < self.count
        ):
            return replace(
                pruned,
                wanted=matched_df.select(FINGERPRINT_COLUMN).distinct(),
                count=match_count,
            )
        return pruned

    def _filter(self, how: str) -> DataFrame:
        df = self.table.scan(self.base.only(self.partitions))
        if self.count <= MAX_BROADCAST_FINGERPRINTS:
            return df.join(F.broadcast(self.wanted), FINGERPRINT_COLUMN, how)
        return join_summary(df, self.wanted, [FINGERPRINT_COLUMN], how)


def part_holding(table: Table, fingerprints: DataFrame) -> AffectedPart:
    """Find the partitions that may contain rows matching `fingerprints`, which must be distinct."""
    base = table.current()
    if table.spec.partitioning == FINGERPRINT_PARTITIONING:
        counts = dict(
            fingerprints.groupBy(F.expr(FINGERPRINT_PARTITIONING.rule))
            .count()
            .collect()
        )
        return AffectedPart(
            table, base, list(counts), fingerprints, sum(counts.values())
        )
    return AffectedPart(
        table, base, base.partitions, fingerprints, fingerprints.count()
    ).narrowed()


def compute_fingerprints(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct fingerprints of `df`, computed with the fingerprint expression of `table`."""
    return df.selectExpr(f"{table.spec.fingerprint} AS {FINGERPRINT_COLUMN}").distinct()


def find_affected_part(
    table: Table, incoming_df: DataFrame, key: CompositeKey
) -> AffectedPart:
    """Find the partitions that may contain rows with the same complete `key` as an incoming row."""
    return part_holding(
        table, compute_fingerprints(incoming_df.filter(key.is_complete()), table)
    )
