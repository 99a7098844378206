"""Tests for word splitting, prefix sums, sampling, and selecting documents by their filter results."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.documents import (
    SampleLimit,
    select_kept_documents,
    sample_texts,
    text_key,
)
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.sources.scratch import get_run_scoped_scratch
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, split_words


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab \t\n\x0b\x1c\x00é\xa0🍲", max_size=40), min_size=1)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    actual, text_indices = words.split(pa.array(texts, pa.string())[1:])
    expected = [
        (word, text_index)
        for text_index, text in enumerate(texts[1:])
        for word in split_words(text)
    ]
    assert list(zip(actual.to_pylist(), text_indices)) == expected
    hashes = words.hash_words(actual).tolist()
    assert (
        len(set(hashes))
        == len(set(actual.to_pylist()))
        == len(set(zip(hashes, actual.to_pylist())))
    )


def test_word_hash_depends_on_byte_order_and_length():
    assert (
        len(
            set(
                words.hash_words(
                    pa.array(["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a", "a\x00"])
                )
            )
        )
        == 4
    )


def test_slices_cover_each_text_exactly_once():
    slices = words.iter_slices(
        pa.array(["x" * 5, None, "x" * 100, "", "x" * 30]), size=20
    )
    assert np.concatenate(
        [np.arange(5)[text_slice] for text_slice in slices]
    ).tolist() == [0, 1, 2, 3, 4]


def test_map_texts_uses_small_arrow_batches_unless_configured(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def get_max_batch_rows(session) -> int:
        texts = session.range(30, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 1 << 20) AS text"
        )
        return (
            words.map_texts(texts, count_batch_rows, "rows long", size=1 << 30)
            .agg(F.max("rows"))
            .first()[0]
        )

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_rows(spark.newSession()) <= 7
        and get_max_batch_rows(configured_session) == 30
    )


def test_prefix_sums_split_large_group_across_ranges(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN NULL ELSE id % 2 END AS part"
    )
    sums_df = (
        SortedRanges.of(df, ["part"], ["id"], get_run_scoped_scratch(spark))
        .with_sums_before(total=F.col("id"))
        .rows
    )
    actual = sums_df.collect()
    assert all(
        row.total == sum(r.id for r in actual if r.part == row.part and r.id < row.id)
        for row in actual
    )
    assert (
        len(actual) == 900
        and len({row.range_no for row in actual if row.part is None}) >= 3
    )


def test_sample_respects_row_and_byte_limits_and_is_deterministic(spark):
    documents = make_df(
        spark,
        [
            *((doc_id, "x" * 10) for doc_id in range(500)),
            *[(7, "y" * 10)] * 200,
            (None, "z"),
        ],
    )

    def sample_doc_ids(limit: SampleLimit, num_partitions: int) -> list[int]:
        candidate_ids = spark.range(-50, 600).toDF("doc_id")
        sample = sample_texts(
            documents.repartition(num_partitions),
            candidate_ids,
            limit,
            get_run_scoped_scratch(spark),
        )
        return sorted(row.doc_id for row in sample.collect())

    by_rows = sample_doc_ids(SampleLimit(rows=40), 2)
    by_bytes = sample_doc_ids(SampleLimit(rows=40, text_bytes=255), 5)
    assert (len(set(by_rows)), len(by_rows), len(by_bytes)) == (40, 40, 25) and set(
        by_bytes
    ) < set(by_rows)


def test_select_kept_documents_preserves_columns_and_deduplicates(spark, as_if_large):
    documents = make_df(spark, EDGE_CASE_ROWS)
    filter_results = documents.select(
        "doc_id", text_key(), F.expr("NOT source <=> 'a' AS kept")
    )
    assert_same_rows(
        select_kept_documents(documents, filter_results),
        documents.filter("NOT source <=> 'a'").distinct(),
    )
