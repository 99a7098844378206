from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.packing import Tokenizer, optimal_widths, pack
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text

BYTE_TOKENIZER = Tokenizer({bytes([byte]): byte for byte in range(256)})


def compute_total_padding(histogram: dict[int, int], widths) -> int:
    return sum(
        count * (min(w for w in widths if w >= length) - length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_widths_minimize_padding(histogram, buckets):
    widths = optimal_widths(histogram, buckets)
    candidates = combinations(histogram, min(buckets, len(histogram)) - 1)
    assert len(widths) <= buckets
    assert compute_total_padding(histogram, widths) == min(
        compute_total_padding(histogram, [*candidate, max(histogram)])
        for candidate in candidates
    )


@pytest.mark.parametrize("vocabulary", ["public", "wide"])
def test_packing_preserves_all_tokens(spark, vocabulary):
    tokenizer = (
        Tokenizer.from_file()
        if vocabulary == "public"
        else Tokenizer({**BYTE_TOKENIZER.ranks, b"w1": 70_000})
    )
    rows = [
        *((n, generate_text(n, n)) for n in range(90)),
        *EDGE_CASE_ROWS,
        (91, "<|endoftext|>"),
    ]
    batches = pack(
        make_df(spark, rows), tokenizer, max_length=128, buckets=4, batch_tokens=512
    ).collect()

    actual = []
    for batch in batches:
        matrix = np.frombuffer(b"".join(batch.input_ids), tokenizer.id_type).reshape(
            len(batch.lengths), batch.width
        )
        assert (
            batch.n_tokens == sum(batch.lengths)
            and batch.n_tokens + batch.n_padding == matrix.size <= 512
        )
        for doc_id, chunk_index, length, ids in zip(
            batch.doc_ids, batch.pieces, batch.lengths, matrix
        ):
            assert (ids[length:] == tokenizer.end_id).all()
            actual.append((doc_id, chunk_index, ids[:length].tolist()))
    encoding = tokenizer.encoding()
    encoded = [
        (row[0], [*encoding.encode_ordinary(row[1] or ""), tokenizer.end_id])
        for row in rows
    ]
    expected = [
        (doc_id, start // 128, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    ]
    assert_same_rows(actual, expected)
    histogram = Counter(len(ids) for *_, ids in actual)
    assert sum(batch.n_padding for batch in batches) == compute_total_padding(
        histogram, optimal_widths(histogram, 4)
    )


def test_handles_millions_of_consecutive_spaces(spark):
    assert (
        pack(make_df(spark, [(1, f"a{' ' * 2_000_000}b")]), BYTE_TOKENIZER)
        .selectExpr("sum(n_tokens)")
        .first()[0]
        == 2_000_003
    )


def test_duplicate_rows_are_distributed_across_lanes(spark, as_if_large):
    batches = pack(
        make_df(spark, [(1, "abc")] * 2000),
        BYTE_TOKENIZER,
        max_length=8,
        batch_tokens=40,
        lane_batches=20,
    ).collect()
    batches_per_lane = Counter(batch.batch % 10 for batch in batches)
    assert (
        len({batch.batch for batch in batches}) == len(batches)
        and sum(b.n_tokens for b in batches) == 8000
    )
    assert (
        len(batches_per_lane) == 10
        and max(batches_per_lane.values()) < 35
        and sum(batch.n_tokens < 40 for batch in batches) <= 10
    )


def test_batches_do_not_depend_on_partitioning(spark):
    documents = make_df(spark, [(n, generate_text(n, n % 7)) for n in range(200)])
    assert_same_rows(
        *(
            pack(documents.repartition(n), BYTE_TOKENIZER, 16, 3, 64, lane_batches=4)
            for n in (1, 6)
        )
    )


def test_empty_table(spark):
    assert pack(make_df(spark, []), BYTE_TOKENIZER).isEmpty()
