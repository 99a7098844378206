"""Incremental exact deduplication for a corpus that is loaded in batches.

Each batch is indexed as an immutable snapshot. Duplicates within a batch are grouped by SHA-256 digest. To deduplicate
against an earlier snapshot, the batch's digests are first checked against that snapshot's binary fuse filters (about
ten bits per text). Only the candidates that pass are joined to its exact buckets, and only the matches have their
texts fetched and compared byte for byte.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import (
    broadcast_if_small,
    select_kept_documents,
    text_key,
    lookup_texts,
    text_or_empty,
)
from orderloom.llm.fuse_filter import FuseFilter
from orderloom.operators.joins import join_summary
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.scratch import materialize, temporary_scratch

_FILTER_COLUMNS = "bucket long, seed long, segment_length long, table binary"
_PROBES_PER_TASK = 250_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents and their index at `path`.

    `members` has one row per document. `buckets` has one row per distinct text, with its representative row and its
    number of `copies`. `filters` has one row per bucket.
    """

    documents: DataFrame
    path: str

    @classmethod
    def seal(
        cls, documents_df: DataFrame, path: str, bucket_rows: int = 1 << 16
    ) -> "Snapshot":
        """Index `documents_df` at a new `path`, in buckets of up to roughly `bucket_rows` texts."""
        snapshot = cls(documents_df, path)
        row_no = F.monotonically_increasing_id().alias("row_no")
        documents_df.select(
            "doc_id", row_no, text_key(), digest().alias("digest")
        ).write.parquet(f"{path}/members")
        row_count = snapshot.members.count()
        num_buckets = math.ceil(row_count / bucket_rows) or 1
        representative = F.max(F.struct("doc_id", "row_no", "text_key")).alias("holder")
        grouped_df = snapshot.members.groupBy("digest").agg(
            representative, F.count("*").alias("copies")
        )
        grouped_df.select(
            _bucket(num_buckets), "digest", "holder.*", "copies"
        ).write.parquet(f"{path}/buckets")
        keys_df = snapshot.buckets.select("bucket", _filter_key())
        keys_df.groupBy("bucket").applyInArrow(
            _build_filter, _FILTER_COLUMNS
        ).write.parquet(f"{path}/filters")
        extent_json = json.dumps({"rows": row_count, "buckets": num_buckets})
        FileSystem(documents_df.sparkSession, path).create_text(
            f"{path}/extent.json", extent_json
        )
        return snapshot

    @cached_property
    def members(self) -> DataFrame:
        return self._read("members")

    @cached_property
    def buckets(self) -> DataFrame:
        return self._read("buckets")

    @cached_property
    def filters(self) -> DataFrame:
        return self._read("filters")

    @cached_property
    def extent(self) -> dict[str, int]:
        """The `rows` and `buckets` counts. They are written last, so they only exist for a complete index."""
        return json.loads(
            FileSystem(self.documents.sparkSession, self.path).read_text(
                f"{self.path}/extent.json"
            )
        )

    def _read(self, subdir: str) -> DataFrame:
        return self.documents.sparkSession.read.parquet(f"{self.path}/{subdir}")


def digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def exact_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return a keep/drop decision for every row of `snapshots` (oldest first), keeping the largest `doc_id` per text.

    The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_key`. Texts are compared in full
    without normalization, and null text equals an empty string. Exactly one row per group is `kept`, even among
    identical rows; null IDs rank lowest. Other columns are ignored, and empty snapshots produce no rows.
    """

    def get_representatives(source_index: int, target_index: int) -> DataFrame:
        representative = F.struct(
            "doc_id", F.lit(source_index).alias("snapshot"), "row_no"
        ).alias("keeper")
        return snapshots[source_index].buckets.select(
            "digest", F.lit(target_index).alias("snapshot"), representative, "copies"
        )

    indices = range(len(snapshots))
    representative_dfs = [get_representatives(index, index) for index in indices]
    for older, newer in combinations(indices, 2):
        shared_df = find_duplicate_digests(snapshots[newer], snapshots[older])
        representative_dfs.append(
            get_representatives(older, newer)
            .union(get_representatives(newer, older))
            .join(shared_df, "digest", "semi")
        )
    aggregates = F.max("keeper").alias("keeper"), F.sum("copies").alias("group_size")
    groups_df = (
        reduce(DataFrame.union, representative_dfs)
        .groupBy("digest", "snapshot")
        .agg(*aggregates)
    )
    member_dfs = (
        snapshots[index].members.withColumn("snapshot", F.lit(index))
        for index in indices
    )
    return join_summary(
        reduce(DataFrame.union, member_dfs), groups_df, ["digest", "snapshot"]
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "snapshot = keeper.snapshot AND row_no = keeper.row_no AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_key",
    )


def find_new_documents(batch: Snapshot, earlier: Sequence[Snapshot]) -> DataFrame:
    """Deduplicate `batch` against an existing corpus, returning one document per text not in any `earlier` snapshot."""
    new_df = batch.buckets
    for snapshot in earlier:
        new_df = new_df.join(find_duplicate_digests(batch, snapshot), "digest", "anti")
    decisions_df = batch.members.join(
        new_df.select("row_no", F.lit(True).alias("kept")), "row_no", "left"
    )
    return select_kept_documents(batch.documents, decisions_df.fillna({"kept": False}))


def find_duplicate_digests(batch: Snapshot, earlier: Snapshot) -> DataFrame:
    """Return the `digest` of each text present in both snapshots, verified byte for byte."""
    index_df = earlier.buckets.select(
        "bucket", "digest", F.struct("doc_id", "text_key").alias("theirs")
    )
    with temporary_scratch(batch.documents.sparkSession) as scratch:
        # The filters usually leave few enough candidates to broadcast, which avoids shuffling the snapshot's buckets.
        candidates_df, metrics = scratch.store_with(
            find_duplicate_candidates(batch, earlier), rows=F.count("*")
        )
        joined_df = index_df.join(
            broadcast_if_small(candidates_df, metrics["rows"]), ["bucket", "digest"]
        )
        matches_df, metrics = scratch.store_with(joined_df, rows=F.count("*"))
        batch_keys_df = broadcast_if_small(
            matches_df.select("digest", "doc_id", "text_key"), metrics["rows"]
        )
        earlier_keys_df = broadcast_if_small(
            matches_df.select("digest", "theirs.*"), metrics["rows"]
        )
        earlier_texts_df = lookup_texts(earlier.documents, earlier_keys_df, "digest")
        verified_df = lookup_texts(batch.documents, batch_keys_df, "digest").join(
            earlier_texts_df, ["digest", "text"], "semi"
        )
        return materialize(verified_df.select("digest"))


def find_duplicate_candidates(batch: Snapshot, earlier: Snapshot) -> DataFrame:
    """Return one row per distinct text in `batch` that passes the filters of `earlier`, with the `bucket` to search."""
    num_buckets = earlier.extent["buckets"]
    # The batch may be much larger than the snapshot, so salt the probes and replicate each filter for every salt.
    num_salts = math.ceil(batch.extent["rows"] / num_buckets / _PROBES_PER_TASK) or 1
    salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("lane")
    probes_df = batch.buckets.select(
        _bucket(num_buckets), salt, _filter_key(), "digest", "doc_id", "text_key"
    )
    filters_df = earlier.filters.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = probes_df.groupBy("bucket", "lane").cogroup(
        filters_df.groupBy("bucket", "lane")
    )
    return cogrouped.applyInArrow(_probe_filter, probes_df.schema).drop("lane", "key")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("bucket"), "digest"), F.lit(buckets)).alias("bucket")


def _filter_key() -> Column:
    return F.xxhash64("digest").alias("key")


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(bucket["key"].to_numpy())
    serialized = {
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
        "table": fuse_filter.table.tobytes(),
    }
    return pa.Table.from_pylist([{"bucket": bucket["bucket"][0].as_py(), **serialized}])


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return probes.slice(0, 0)
    (serialized,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        serialized["seed"],
        serialized["segment_length"],
        np.frombuffer(serialized["table"], np.uint8),
    )
    return probes.filter(fuse_filter.may_contain(probes["key"].to_numpy()))
