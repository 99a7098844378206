"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, sorted by that key and stored in segments. Any
contiguous range of a pivot's vectors forms an annulus around it. By the triangle inequality, no vector in an annulus is
closer to a query than the annulus itself. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this bounds its scores from above.

Each query first probes the segment that covers its own key. The k-th score there sets a search radius, and only
segments within that radius are scanned afterwards. Within a segment, annuli are scanned nearest first and skipped when
their bound is below the k-th score. Queries with adjacent keys need the same segments, so they are batched into blocks
and scored with one matrix product. Pruning depends on the data: clustered vectors skip most segments, while uniformly
distributed high-dimensional vectors skip none. Adjacent segments are therefore grouped into shelves, and a block is
shuffled once per shelf it needs, regardless of how many of that shelf's segments it scans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.documents import sample_by_hash
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.llm.words import starts_run
from orderloom.sources.scratch import (
    get_run_scoped_scratch,
    materialize,
    temporary_scratch,
)

# Ending the key with the id spreads identical vectors across segments, which avoids skew.
_SORT_KEY = ["pivot", "distance", "vec_id"]
_ANNULUS_ROWS = 256
_SAMPLE_PER_PIVOT = 16
_BLOCKS_PER_READ = 8
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# Relative tolerance added to the bounds so that floating-point error never excludes a vector.
_EPSILON = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index over integer vectors.

    `segments` has one row per contiguous range of the sorted vectors, along with its `shelf`. `top_norms` holds the
    maximum squared norm of the vectors assigned to each pivot.
    """

    pivots: np.ndarray
    top_norms: np.ndarray
    segments: DataFrame

    def search(self, queries: DataFrame, k: int, block_rows: int = 1024) -> DataFrame:
        """Return the top `k` matches for each of `queries` `(vec_id, vector)` as `(query_id, rank, vec_id, score)`.

        Ties go to the smaller `vec_id`, and a query never matches its own id. If there are fewer than `k` candidates,
        all are returned. Queries are cleaned like the indexed vectors. Scores are clamped to the range of a long.
        """
        if k < 1 or block_rows < 1:
            raise ValueError("k and block_rows have to be positive")
        with temporary_scratch(queries.sparkSession) as scratch:
            keyed_df = scratch.store(
                _assign_pivots(_clean_vectors(queries), self.pivots)
            )
            sorted_df = (
                SortedRanges.of(keyed_df, [], _SORT_KEY, scratch)
                .with_sums_before(place=F.lit(1))
                .rows
            )
            batched_df = sorted_df.withColumn(
                "block", F.expr(f"place div {block_rows}")
            )
            keyed_df = scratch.store(batched_df.withColumnRenamed("vec_id", "query_id"))

            probes = (
                self._with_homes(keyed_df)
                .groupBy("block", "segment")
                .agg(_collect_query_block(F.lit(_LOWEST)))
            )
            probe_hits = self._scan(probes.join(self.segments, "segment"), k)
            thresholds = probe_hits.groupBy("query_id").agg(
                F.min("score").alias("kth"), F.count("*").alias("found")
            )
            bounded_df = keyed_df.join(
                thresholds.filter(F.col("found") == k), "query_id", "left"
            )
            blocks = bounded_df.groupBy("block").agg(
                _collect_query_block(F.coalesce("kth", F.lit(_LOWEST)))
            )
            blocks = scratch.store(blocks, _BLOCKS_PER_READ)

            routed_df = (
                self._trips(blocks).join(blocks, "block").join(self.segments, "shelf")
            )
            hits = self._scan(routed_df.filter("array_contains(wanted, segment)"), k)
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            )
            return materialize(
                hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                    F.col("rank") <= k
                )
            )

    def _with_homes(self, keyed_df: DataFrame) -> DataFrame:
        """Join each query to the `segment` that covers its sort key, dropping queries whose pivot has no segments."""
        window = Window.partitionBy("pivot").orderBy("inner_radius", "segment")
        lower_bound = (
            F.when(F.row_number().over(window) > 1, F.col("inner_radius"))
            .otherwise(0)
            .alias("begins")
        )
        upper_bound = F.lead("inner_radius", 1, math.inf).over(window).alias("ends")
        segment_ranges = self.segments.select(
            "pivot", "segment", lower_bound, upper_bound
        )
        return keyed_df.join(segment_ranges, "pivot").filter(
            "begins <= distance AND distance < ends"
        )

    def _trips(self, blocks: DataFrame) -> DataFrame:
        """Group the candidate segments by `block` and `shelf`, collecting their ids in `wanted`."""
        return (
            self._visits(blocks)
            .groupBy("block", "shelf")
            .agg(F.collect_list("segment").alias("wanted"))
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Return `(block, shelf, segment)` for each segment within the search radius of any query in the block."""
        pivots, max_sq_norms = self.pivots, self.top_norms

        def compute_search_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                queries = block["queries"].values
                vectors = _to_padded_matrix(queries.field("vector"))
                distances = _distances(vectors, pivots)
                radii = _search_radii(
                    _squared_norms(vectors)[:, None],
                    max_sq_norms,
                    queries.field("floor").to_numpy()[:, None],
                )
                lows, highs = _annulus_bounds(
                    distances, radii, np.sqrt(_squared_norms(pivots))
                )
                bounds = {
                    "pivot": np.arange(len(pivots)),
                    "low": lows.min(axis=0),
                    "high": highs.max(axis=0),
                }
                yield pa.record_batch(
                    {"block": pa.repeat(block["block"], len(pivots)), **bounds}
                )

        bounds_df = blocks.mapInArrow(
            compute_search_bounds, "block long, pivot long, low double, high double"
        )
        overlapping_df = self.segments.join(bounds_df, "pivot").filter(
            "inner_radius <= high AND low <= outer_radius"
        )
        return overlapping_df.select("block", "shelf", "segment")

    def _scan(self, candidates: DataFrame, k: int) -> DataFrame:
        """For each `(queries, pivot, members)` row, return each query's top `k` hits scoring at least its `floor`."""
        pivots = self.pivots

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for candidate in (
                row for batch in batches for row in batch.to_struct_array()
            ):
                pivot = pivots[candidate["pivot"].as_py()]
                yield _top_k_in_segment(
                    candidate["queries"].values, candidate["members"].values, pivot, k
                )

        return candidates.select("queries", "pivot", "members").mapInArrow(
            scan, "query_id long, vec_id long, score long"
        )


def build_index(
    vectors: DataFrame,
    segment_rows: int = 2048,
    max_pivots: int = 1024,
    shelf_bytes: int = 32 << 20,
) -> PivotIndex:
    """Build an index over `vectors` `(vec_id, vector)`, whose components are integers.

    There is one pivot per `segment_rows` vectors, up to `max_pivots`. Pivots are k-means centroids fitted on a sample
    of sixteen vectors per pivot, and affect only performance. A task loads one shelf at a time: as many segments as
    fit in `shelf_bytes` of vector data, and at least one.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded, other columns are ignored, and an empty index returns no matches.
    """
    if segment_rows < 1 or max_pivots < 1:
        raise ValueError("segment_rows and max_pivots have to be positive")

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            distance = batch["distance"].to_numpy()
            row_idx = np.arange(len(batch))
            starts = np.flatnonzero(
                (row_idx - np.maximum.accumulate(row_idx * starts_run(pivot)))
                % segment_rows
                == 0
            )
            members = batch.select(["vec_id", "vector", "distance"]).to_struct_array()
            columns = {
                "segment": batch["vec_id"].take(starts),
                "pivot": pivot[starts],
                "inner_radius": distance[starts],
                "outer_radius": np.maximum.reduceat(distance, starts),
                "top_norm": np.maximum.reduceat(
                    _squared_norms(_to_padded_matrix(batch["vector"])), starts
                ),
                "members": pa.ListArray.from_arrays(
                    np.append(starts, len(batch)), members
                ),
            }
            yield pa.record_batch(columns)

    with temporary_scratch(vectors.sparkSession) as scratch:
        clean_df, stats = scratch.store_with(
            _clean_vectors(vectors), rows=F.count("*"), width=F.max(F.size("vector"))
        )
        pivots = _choose_pivots(
            clean_df,
            stats["rows"],
            min(math.ceil(stats["rows"] / segment_rows), max_pivots),
        )
        sorted_df = (
            scratch.store(_assign_pivots(clean_df, pivots))
            .repartitionByRange(*_SORT_KEY)
            .sortWithinPartitions(*_SORT_KEY)
        )
        header_schema = "segment long, pivot long, inner_radius double, outer_radius double, top_norm double"
        members_schema = (
            "members array<struct<vec_id long, vector array<long>, distance double>>"
        )
        segments_per_shelf = max(
            shelf_bytes // (8 * segment_rows * (stats["width"] or 1)), 1
        )
        shelf = F.expr(f"monotonically_increasing_id() div {segments_per_shelf}")
        segmented_df = sorted_df.mapInArrow(
            build_segments, f"{header_schema}, {members_schema}"
        ).withColumn("shelf", shelf)
        segments = get_run_scoped_scratch(vectors.sparkSession).store(
            segmented_df, segments_per_shelf
        )
    max_sq_norms = np.zeros(len(pivots))
    for pivot, max_sq_norm in segments.groupBy("pivot").max("top_norm").collect():
        max_sq_norms[pivot] = max_sq_norm
    return PivotIndex(pivots, max_sq_norms, segments)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _choose_pivots(df: DataFrame, num_rows: int, num_pivots: int) -> np.ndarray:
    if not num_rows:
        return np.zeros((1, 0))
    sample_df = sample_by_hash(df, "vec_id", num_rows, num_pivots * _SAMPLE_PER_PIVOT)
    sample = _to_padded_matrix(sample_df.toArrow()["vector"].combine_chunks()).astype(
        float
    )
    centroids = sample[:num_pivots]
    prev_cost = math.inf
    while True:
        nearest, distances = _nearest_pivots(sample, centroids)
        if distances.sum() >= 0.99 * prev_cost:
            return centroids
        centroids = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
        prev_cost = distances.sum()


def _assign_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_pivot_keys(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _nearest_pivots(_to_padded_matrix(vectors), pivots), ["pivot", "distance"]
        )

    keyed_df = df.withColumn(
        "key", F.arrow_udf(compute_pivot_keys, "pivot long, distance double")("vector")
    )
    return keyed_df.select("vec_id", "vector", "key.*")


def _collect_query_block(threshold: Column) -> Column:
    """Aggregate queries into a block, each with a `floor`: the minimum score that can enter its top k."""
    return F.collect_list(
        F.struct("query_id", "vector", threshold.alias("floor"))
    ).alias("queries")


def _top_k_in_segment(
    queries: pa.Array, members: pa.Array, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    query_ids = queries.field("query_id").to_numpy()
    thresholds = queries.field("floor").to_numpy().copy()
    member_ids = members.field("vec_id").to_numpy()
    radii = members.field("distance").to_numpy()
    query_vecs = _to_padded_matrix(queries.field("vector"))
    member_vecs = _to_padded_matrix(members.field("vector"))
    query_sq_norms = _squared_norms(query_vecs)
    member_sq_norms = _squared_norms(member_vecs)
    pivot_dists = _distances(query_vecs, pivot[None])[:, 0]
    query_idx, hit_ids, hit_scores = np.empty((3, 0), np.int64)
    starts = np.arange(0, len(member_ids), _ANNULUS_ROWS)
    for start in starts[np.argsort(abs(radii[starts] - np.median(pivot_dists)))]:
        annulus = slice(start, start + _ANNULUS_ROWS)
        search_radii = _search_radii(
            query_sq_norms, member_sq_norms[annulus].max(), thresholds
        )
        lows, highs = _annulus_bounds(pivot_dists, search_radii, np.linalg.norm(pivot))
        active = np.flatnonzero((radii[start] <= highs) & (lows <= radii[annulus][-1]))
        if not len(active):
            continue
        scores = _inner_products(query_vecs[active], member_vecs[annulus])
        # Keep k + 1 candidates, since one of them may be the query itself.
        cutoff_idx = max(scores.shape[1] - k - 1, 0)
        min_scores = np.maximum(
            np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx], thresholds[active]
        )
        row, column = np.nonzero(
            (scores >= min_scores[:, None])
            & (query_ids[active, None] != member_ids[annulus])
        )
        query_idx, hit_ids = np.append(query_idx, active[row]), np.append(
            hit_ids, member_ids[annulus][column]
        )
        hit_scores = np.append(hit_scores, scores[row, column])
        order = np.lexsort((hit_ids, ~hit_scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        thresholds[query_idx[order[rank == k - 1]]] = hit_scores[order[rank == k - 1]]
        query_idx, hit_ids, hit_scores = (
            values[order[rank < k]] for values in (query_idx, hit_ids, hit_scores)
        )
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "vec_id": hit_ids, "score": hit_scores}
    )


def _search_radii(
    query_sq_norms: np.ndarray, max_sq_norms: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the maximum distance at which a vector can meet a query's score threshold, given squared norm bounds."""
    min_scores = np.where(thresholds == _LOWEST, -np.inf, thresholds)
    return np.sqrt(
        np.maximum((query_sq_norms + max_sq_norms) * (1 + _EPSILON) - 2 * min_scores, 0)
    )


def _annulus_bounds(
    distances: np.ndarray, radii: np.ndarray, pivot_norms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bound the pivot distance of points within `radii` of queries at `distances`, using the triangle inequality."""
    padded_radii = radii + _EPSILON * (radii + distances + pivot_norms)
    return distances - padded_radii, distances + padded_radii


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _matmul_as_dtype(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    num_dims = min(left.shape[1], right.shape[1])
    return left[:, :num_dims].astype(dtype) @ right[:, :num_dims].astype(dtype).T


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in the fastest dtype that cannot overflow, clamping the results to int64."""
    upper_bound = math.sqrt(_squared_norms(left).max() * _squared_norms(right).max())
    if upper_bound < 2**62:
        return _matmul_as_dtype(
            left, right, float if upper_bound < 2**52 else np.int64
        ).astype(np.int64)
    return (
        _matmul_as_dtype(left, right, object).clip(_LOWEST, _HIGHEST).astype(np.int64)
    )


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            + _squared_norms(pivots)
            - 2 * _matmul_as_dtype(vectors, pivots, float),
            0,
        )
    )


def _nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    distance_blocks = (
        _distances(block, pivots)
        for block in np.array_split(vectors, len(vectors) // 1024 + 1)
    )
    nearest, distances = zip(
        *((block.argmin(axis=1), block.min(axis=1)) for block in distance_blocks)
    )
    return np.concatenate(nearest), np.concatenate(distances)
