import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm.pivot_search import PivotIndex, build_index
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def score(query_id: int, candidate_id: int) -> int:
        return max(
            min(
                sum(x * y for x, y in zip(vectors[query_id], vectors[candidate_id])),
                2**63 - 1,
            ),
            -(2**63),
        )

    top_k = {
        query_id: sorted((-score(query_id, n), n) for n in vectors if n != query_id)[:k]
        for query_id in query_ids
    }
    return [
        (query_id, rank, n, -neg_score)
        for query_id, hits in top_k.items()
        for rank, (neg_score, n) in enumerate(hits, start=1)
    ]


def assert_matches_brute_force(
    spark, matrix: np.ndarray, block_rows: int, **index_options
) -> PivotIndex:
    vectors = dict(enumerate(matrix.astype(int).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, **index_options)
    actual = index.search(
        vectors_df.filter("vec_id % 50 = 0"), k=5, block_rows=block_rows
    )
    assert_same_rows(actual, brute_force_top_k(vectors, range(0, len(vectors), 50), 5))
    return index


def test_search_prunes_most_segments_for_clustered_vectors(spark, monkeypatch):
    visits_per_block = []
    original_visits = PivotIndex._visits

    def spy_visits(index, blocks):
        visits_per_block.append(original_visits(index, blocks).count() / blocks.count())
        return original_visits(index, blocks)

    monkeypatch.setattr(PivotIndex, "_visits", spy_visits)
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(30, 8))[rng.integers(0, 30, 2400)] + rng.normal(
        0, 0.03, (2400, 8)
    )
    index = assert_matches_brute_force(
        spark,
        1000 * clustered / np.linalg.norm(clustered, axis=1)[:, None],
        block_rows=4,
        segment_rows=40,
    )
    assert visits_per_block[0] < index.segments.count() / 4


def test_search_batches_segment_reads_by_row_group_for_uniform_vectors(
    spark, as_if_large, monkeypatch
):
    read_requests = []
    original_trips = PivotIndex._trips

    def spy_trips(index, blocks):
        read_requests.extend(original_trips(index, blocks).collect())
        return original_trips(index, blocks)

    monkeypatch.setattr(PivotIndex, "_trips", spy_trips)
    matrix = np.random.default_rng(2).integers(-99, 100, (2000, 32))
    index = assert_matches_brute_force(
        spark, matrix, block_rows=16, segment_rows=20, shelf_bytes=10 * 20 * 32 * 8
    )
    assert sum(len(request.wanted) for request in read_requests) > 6 * len(
        read_requests
    )
    file_metadata = [pq.read_metadata(path) for path in index.segments.inputFiles()]
    assert (
        max(
            meta.row_group(n).num_rows
            for meta in file_metadata
            for n in range(meta.num_row_groups)
        )
        == 10
    )


@pytest.mark.parametrize("segment_rows", [64, 1500])
def test_handles_varying_norms_ties_and_duplicate_vectors(
    spark, as_if_large, segment_rows
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (3000, 4)) * rng.integers(0, 4, (3000, 1))
    matrix[::3] = [9, 9, 0, -9]
    index = assert_matches_brute_force(
        spark, matrix, block_rows=16, segment_rows=segment_rows
    )
    assert index.segments.selectExpr("max(size(members))").first()[0] <= segment_rows


def test_edge_case_rows(spark):
    valid_vectors = {
        0: [1, 2],
        1: [],
        2: [3],
        3: [0, -1, 5],
        4: [2**30 + 1, 2**30 + 3],
        5: [2**40, 1],
        6: [-(2**40), 0],
    }
    ignored_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (0, [1, 2]), (2, [2, 9])]
    vectors_df = make_df(spark, [*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    assert_same_rows(
        build_index(vectors_df, segment_rows=2).search(vectors_df, k=10),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )


def test_empty_index_or_no_queries(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert build_index(empty_df).search(single_row_df, k=5).isEmpty()
    assert build_index(single_row_df).search(empty_df, k=5).isEmpty()
