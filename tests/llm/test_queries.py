"""End-to-end tests for the predefined queries and the corpus pipeline against complete data lakes."""

import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import __main__ as command_line
from orderloom.llm import queries, specifications
from orderloom.sources.scratch import materialize
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, split_words

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def assert_matches_sql(result, sql: str, lake_dir: str) -> None:
    with connect_duckdb(lake_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def write_lake(spark, lake_dir, documents: list[tuple], labels: list[tuple]) -> str:
    documents_df = make_df(spark, documents).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(f"{lake_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{lake_dir}/labels.parquet")
    return str(lake_dir)


@pytest.fixture
def first_attempts_fail(spark, monkeypatch):
    """Fail the first attempt of every task that writes rows, to simulate executor loss."""

    def fail_on_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure staged by the test")
        return True

    failure_udf = F.udf(fail_on_first_attempt, "boolean").asNondeterministic()
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(df.filter(failure_udf()))),
    )


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "nearest_vectors"]
)
def test_query_matches_reference_sql_despite_task_failures(
    spark, sample_lake, first_attempts_fail, name
):
    result = getattr(queries, name)(spark, sample_lake.root)
    assert_matches_sql(result, getattr(specifications, name.upper()), sample_lake.root)


def test_non_finite_vectors_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [float("nan"), 1],
        [1, float("-inf")],
        None,
        [None, 1],
        [0.25, 1],
        [-1, 0],
    ]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    make_df(spark, zip(range(0, 350, 50), vectors), schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.nearest_vectors(spark, str(tmp_path))
    assert_same_rows(
        actual.filter("query_id = 0"),
        [(0, 1, 250, 128 * 64 - 256), (0, 2, 300, -128 * 256)],
    )
    assert_matches_sql(actual, specifications.NEAREST_VECTORS, str(tmp_path))


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_lake):
    scores = queries.language_model_scores(spark, sample_lake.root).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.3 * sum(
        row.n_tokens for row in held_out
    )


def test_detects_toxic_documents_in_held_out_set(spark, large_lake):
    scores = queries.toxicity_scores(spark, large_lake.root).filter("held_out")
    labeled_scores = scores.join(
        queries.read(spark, large_lake.root, "labels"), "doc_id"
    )
    confusion = Counter((row.toxic, row.predicted) for row in labeled_scores.collect())
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )


def test_detects_low_quality_documents_in_held_out_set(spark, large_lake):
    documents, labels = (
        queries.read(spark, large_lake.root, table) for table in ("documents", "labels")
    )
    graded = queries.quality_model(documents, labels.filter("doc_id % 2 = 0")).grade(
        documents
    )
    held_out = graded.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    assert held_out.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
    assert (
        len(
            re.findall(
                "ArrowEvalPython",
                graded._jdf.queryExecution().executedPlan().toString(),
            )
        )
        == 1
    )


def test_cli_writes_query_result(spark, sample_lake, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["balanced-shards", sample_lake.root, str(tmp_path / "shards")])
    sizes = dict(
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.2 * min(
        sizes.values()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 5 + n), "abc"[n % 3]) for n in range(60)]
    spam_rows = [(n, "BUY!! " * (n - 55), "a") for n in range(60, 90)]
    duplicate_rows = [
        (100, clean_rows[58][1], "a"),
        (101, f"{clean_rows[59][1]} more", "a"),
    ]
    labels = [(n, int(n < 60), 0) for n in range(0, 90, 2)] + [
        (row[0], 1, None) for row in EDGE_CASE_ROWS
    ]
    lake_dir = write_lake(
        spark,
        tmp_path,
        [*clean_rows, *spam_rows, *duplicate_rows, *EDGE_CASE_ROWS],
        labels,
    )

    results = [queries.read(spark, lake_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], lake_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    *filtered, mixed, packed = (result.collect() for result in results)
    id_counts = [Counter(row.doc_id for row in rows) for rows in filtered]
    assert id_counts[0] - id_counts[1] == Counter([*range(60, 90), 900, 901, 902, None])
    assert id_counts[1] - id_counts[2] == Counter([58, 907, 907])
    assert id_counts[2] - id_counts[3] == Counter([101, 904])

    def count_words(rows: list, *sources: str) -> int:
        return sum(
            len(split_words(row.text))
            for row in rows
            if not sources or row.source in sources
        )

    assert count_words(mixed) == count_words(filtered[-1]) and count_words(
        mixed, "c"
    ) == 3 * count_words(filtered[-1], "c")
    assert all(row.n_chars == len(row.text) for row in mixed)
    first_chunk_doc_ids = (
        doc_id
        for batch in packed
        for doc_id, chunk_index in zip(batch.doc_ids, batch.pieces)
        if chunk_index == 0
    )
    assert Counter(first_chunk_doc_ids) == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_empty_lake(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_lake(spark, tmp_path, [], [])).isEmpty()
