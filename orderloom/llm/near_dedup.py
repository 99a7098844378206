"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated into one node. Nodes whose signatures match on a full band share a bucket. A
candidate pair from a bucket becomes an edge if enough signature values match and its exact Jaccard similarity meets the
threshold. Connected components are then computed by alternating large-star and small-star steps.

Buckets are neither capped nor expanded into all pairs. Members are compared with a few pivots at a time, and a pair is
skipped only if it is already connected or provably below the threshold:

1. Every member is compared with its bucket's first node. This resolves a cluster of close duplicates of any size in
   one pass.
2. Buckets that still span multiple components come from boilerplate and looser duplicates. Their nodes are rebucketed
   by their rarest shingles, which is far more selective and is exact: this is the prefix filter of Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection" (2008). The overlap of two sets is bounded by the number of
   shingles remaining in either one from their first common shingle onward.
3. The smaller of two matching sets would pass that bound against a set of its own size. Such nodes are called *anchors*
   and are used as pivots, more of them in each pass, until a bucket has a single component or no anchors left.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import shingles
from orderloom.llm.documents import (
    broadcast_if_small,
    uniform_hash,
    text_key,
    lookup_texts,
)
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import Scratch, materialize, temporary_scratch

_PIVOT_GROWTH = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Sets of `width`-word shingles match if their Jaccard similarity is at least `percent`%.

    With the default bands, the false negative probability is 2 in a million for a pair at exactly 75% similarity, and
    5 in a billion at 80%. Retune the bands when changing `percent`: see `miss_chance`.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.width, self.percent, self.bands, self.band_hashes) < 1
            or self.percent > 100
        ):
            raise ValueError(
                "width, bands and band_hashes have to be positive, and percent from 1 to 100"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold shares no bucket."""
        return (1 - (self.percent / 100) ** self.band_hashes) ** self.bands

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )


def near_duplicates(documents: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true if that is the row's
    own id. Texts are not truncated. Null texts and texts without words match nothing, not even each other. A null id is
    the smallest only if its component has no other id. Each row is classified by its own text, so duplicate rows each
    appear once with the same result. Other columns are ignored, and empty input returns no rows.
    """
    with temporary_scratch(documents.sparkSession) as scratch:
        sketch = shingles.sketch(method.width, method.hashes, method.seed).alias(
            "sketch"
        )
        sketches = scratch.store(
            documents.select("doc_id", text_key(), sketch).select(
                "doc_id", "text_key", "sketch.*"
            )
        )
        representative = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "text_key", "signature")
        ).alias("first")
        deduped = (
            sketches.filter("size > 0").groupBy("digest", "size").agg(representative)
        )
        node = F.monotonically_increasing_id().alias("node")
        nodes = scratch.store(
            deduped.select(
                node,
                "digest",
                "size",
                "first.doc_id",
                "first.text_key",
                "first.signature",
            )
        )

        roots = _CandidateLinker(documents, nodes, method, scratch).roots()
        labelled = _with_labels(nodes.select("node", "digest", "doc_id"), roots)
        min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
        components = join_summary(labelled, min_doc_ids, ["label"]).select(
            "digest", "smallest"
        )
        result = sketches.join(components, "digest", "left").withColumn(
            "component_id", F.coalesce("smallest", "doc_id")
        )
        columns = (
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
            "text_key",
        )
        return materialize(result.selectExpr(*columns))


class _CandidateLinker:
    """Verifies candidate pairs and links them into components. Texts are reread only for nodes that share a bucket."""

    def __init__(
        self, documents: DataFrame, nodes: DataFrame, method: MinHash, scratch: Scratch
    ):
        self._nodes = nodes
        self._method = method
        self._scratch = scratch
        self._members = scratch.store(self._shared_buckets())
        candidates = nodes.select("node", "doc_id", "text_key").join(
            self._members.select("node").distinct(), "node"
        )
        candidates, metrics = scratch.store_with(candidates, rows=F.count("*"))
        self._texts = scratch.store(
            lookup_texts(
                documents, broadcast_if_small(candidates, metrics["rows"]), "node"
            )
        )

    def roots(self) -> DataFrame:
        """Return each connected `node` with the `root` of its component, excluding the roots themselves."""
        pending = self._members.filter("node != first_node")
        roots = connected_components(
            self._links(pending.selectExpr("first_node AS a", "node AS b")),
            self._scratch,
        )
        pending = self._by_rarest_shingles(_with_labels(pending, roots))
        n_pivots = _PIVOT_GROWTH
        while True:
            pending, metrics = self._scratch.store_with(
                self._choose_pivots(pending, n_pivots), rows=F.count("*")
            )
            if not metrics["rows"]:
                return roots
            edges = self._links(self._pairs(pending))
            if not edges.isEmpty():
                roots = connected_components(edges.union(roots), self._scratch)
            pending = _with_labels(
                pending.filter("NOT is_pivot").drop("label", "is_pivot", "is_main"),
                roots,
            )
            n_pivots *= _PIVOT_GROWTH

    def _shared_buckets(self) -> DataFrame:
        """Return `(bucket, node, first_node)` for LSH buckets with more than one member."""
        band_bytes = 2 * self._method.band_hashes
        starts = range(1, 2 * self._method.hashes, band_bytes)
        band_keys = ", ".join(
            f"xxhash64({start}, substring(signature, {start}, {band_bytes}))"
            for start in starts
        )
        banded = self._nodes.selectExpr(
            "node", f"explode(array({band_keys})) AS bucket"
        )
        bucket_stats = banded.groupBy("bucket").agg(
            F.min("node").alias("first_node"), F.count("*").alias("members")
        )
        return join_summary(
            banded, bucket_stats.filter("members > 1").drop("members"), ["bucket"]
        )

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket the nodes of multi-component buckets by their rarest shingles."""
        mixed_buckets = (
            members.groupBy("bucket")
            .agg(_has_multiple_labels())
            .filter("is_mixed")
            .select("bucket")
        )
        pending = (
            join_summary(members, mixed_buckets, ["bucket"])
            .select("node", "label")
            .distinct()
        )
        node_sizes = self._nodes.select("node", "size").join(pending, "node")
        node_sizes, metrics = self._scratch.store_with(
            node_sizes, rows=F.count("*"), size=F.sum("size")
        )
        texts = self._texts.join(
            broadcast_if_small(node_sizes, metrics["rows"]), "node"
        )
        prefixes = shingles.rarest_shingles(
            texts, self._method.width, self._method.percent, metrics["size"] or 0
        )
        return self._scratch.store(prefixes.withColumnRenamed("shingle", "bucket"))

    def _choose_pivots(self, members: DataFrame, n_pivots: int) -> DataFrame:
        """Return the members that could still gain an edge, flagging about `n_pivots` anchors per bucket as pivots.

        The anchor with the fewest rarer shingles is always a pivot, as it is the most likely to match other members.
        """
        size, remaining = F.col("size"), F.col("rest")
        is_anchor = self._suffices(remaining, size, size)
        component_stats = members.groupBy("bucket", "label").agg(
            F.count("*").alias("members"),
            F.count_if(is_anchor).alias("anchors"),
            F.min(F.when(is_anchor, size)).alias("least_size"),
            F.min(F.when(is_anchor, F.struct(size - remaining, "node"))).alias(
                "likeliest"
            ),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            _has_multiple_labels(),
            F.max_by("label", F.struct("members", "label")).alias("main_label"),
            F.sum("anchors").alias("anchors"),
            *(F.min(name).alias(name) for name in ("least_size", "likeliest")),
        )
        unresolved = join_summary(
            members, bucket_stats.filter("is_mixed AND anchors > 0"), ["bucket"]
        )
        # A node has the same sampling hash in all its buckets, so their pairs overlap and are verified only once.
        is_sampled = is_anchor & (
            uniform_hash("node") * F.col("anchors") < float(n_pivots)
        )
        is_pivot = is_sampled | (F.col("node") == F.col("likeliest.node"))
        candidates = unresolved.filter(
            self._suffices(remaining, size, F.col("least_size"))
        )
        return candidates.select(
            *members.columns,
            is_pivot.alias("is_pivot"),
            F.expr("label = main_label AS is_main"),
        )

    def _pairs(self, members: DataFrame) -> DataFrame:
        """Pair each pivot with the members of other components that pass the overlap bound.

        The join key avoids joining a bucket's largest component with itself, which would dominate the cost.
        """
        pivots = members.filter("is_pivot").selectExpr(
            "bucket",
            "struct(node, label, size, rest) AS pivot",
            "explode(if(is_main, array(false), array(false, true))) AS is_main",
        )
        return (
            members.join(pivots, ["bucket", "is_main"])
            .filter("label != pivot.label AND (NOT is_pivot OR pivot.node < node)")
            .filter(
                self._suffices(
                    F.least("rest", "pivot.rest"), F.col("size"), F.col("pivot.size")
                )
            )
            .selectExpr("pivot.node AS a", "node AS b")
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate `pairs` `(a, b)` by signature agreement, then by exact Jaccard similarity."""
        starts = f"sequence(1, {2 * self._method.hashes}, 2)"
        agreement = F.expr(
            f"size(filter({starts}, at -> substring(of_a, at, 2) = substring(of_b, at, 2)))"
        )
        signature_pairs = _join_pair_values(
            pairs.distinct(), self._nodes.select("node", "signature")
        )
        signature_matches = signature_pairs.filter(
            agreement >= self._method.least_agreement
        ).select("a", "b")
        candidates, metrics = self._scratch.store_with(
            signature_matches, rows=F.count("*")
        )
        if not metrics["rows"]:
            return candidates
        endpoints = broadcast_if_small(
            candidates.selectExpr("explode(array(a, b)) AS node"), 2 * metrics["rows"]
        )
        sets = self._texts.join(endpoints, "node", "semi").select(
            "node", shingles.shingle_set(self._method.width)
        )
        sizes = (
            F.size(column).cast("long")
            for column in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
        )
        return self._scratch.store(
            _join_pair_values(candidates, sets)
            .filter(self._suffices(*sizes))
            .select("a", "b")
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with `overlap` shingles in common meet the Jaccard similarity threshold."""
        return (100 + self._method.percent) * overlap >= self._method.percent * (
            size + other_size
        )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` `(node, value)` to both nodes of each pair.

    The pivot side is joined last, when its rows are wide enough for skewed partitions to be split.
    """
    return pairs.join(values.toDF("b", "of_b"), "b").join(values.toDF("a", "of_a"), "a")


def _with_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") != F.max("label")).alias("is_mixed")
