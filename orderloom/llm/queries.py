"""Predefined queries that run each operator over a full table in a data lake directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `conversations`
(conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    chat,
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    pivot_search,
    sharding,
)
from orderloom.llm.language_model import train_language_model
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.llm.quality import QualityModel, train_quality_model
from orderloom.llm.toxicity import train_toxicity_model
from orderloom.sources.scratch import get_run_scoped_scratch


def read(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{lake_dir}/{table}.parquet")


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with at most three epochs per source."""
    documents = read(spark, lake_dir, "documents")
    return mixing.plan_mix(
        documents, cycling_weights(documents), max_epochs=3
    ).allocation()


def near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 75% of their five-word shingles, directly or transitively."""
    return near_dedup.near_duplicates(read(spark, lake_dir, "documents")).drop(
        "text_key"
    )


def maximal_chats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one, in ChatML, with their training spans."""
    return chat.format_chats(read(spark, lake_dir, "conversations"))


def language_model_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of them. The rest are `held_out`."""
    documents = read(spark, lake_dir, "documents")
    held_out = _in_fold(1, of=5)
    scores = train_language_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the documents are `held_out` from training."""
    documents = read(spark, lake_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        documents, read(spark, lake_dir, "labels").filter(~held_out)
    )
    return model.score(documents, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_grades(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of exceeding the lowest grade, and resulting `kept` flag."""
    documents = read(spark, lake_dir, "documents")
    graded_df = quality_model(documents, read(spark, lake_dir, "labels")).grade(
        documents
    )
    return graded_df.select("doc_id", "expected_grade", "tail_chance", "kept")


def exact_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep from each group."""
    return exact_dedup.exact_duplicates(
        split_at_median_id(read(spark, lake_dir, "documents"))
    ).drop("text_key")


def balanced_shards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the manifest for 24 shards of nearly equal byte size.

    This scheme does not support adding a shard incrementally, so `grown_shard` is null.
    """
    manifest = sharding.plan_shards(
        read(spark, lake_dir, "documents"), shards=24
    ).manifest()
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product of every fiftieth embedding, quantized to steps of 1/256."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = (
        read(spark, lake_dir, "embeddings")
        .filter(is_finite)
        .select("vec_id", quantized.alias("vector"))
    )
    return pivot_search.build_index(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def padded_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into batches of at most 16,384 tokens, using sixteen length buckets."""
    return packing.pack(
        read(spark, lake_dir, "documents"), packing.Tokenizer.from_file()
    )


def cycling_weights(documents: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    scratch = get_run_scoped_scratch(documents.sparkSession)
    sorted_sources = SortedRanges.of(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")], scratch
    )
    return sorted_sources.with_sums_before(rank=F.lit(1)).rows.selectExpr(
        "source", "rank % 3 + 1 AS weight"
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a three-grade model from the two labels: 0 is low quality, 1 is good but toxic, and 2 is good."""
    grade = F.expr(
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN if(toxic = 1, 1, 2) END"
    )
    return train_quality_model(
        documents, labels.select("doc_id", grade.alias("grade")), grades=3
    )


def split_at_median_id(documents: DataFrame) -> list[exact_dedup.Snapshot]:
    """Split a table into two snapshots: an initial load up to the median id, and an incremental batch of the rest."""
    median = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_older = F.coalesce(F.col("doc_id") <= median, F.lit(False))
    scratch = get_run_scoped_scratch(documents.sparkSession)
    return [
        exact_dedup.Snapshot.seal(documents.filter(cond), scratch.new_path())
        for cond in (is_older, ~is_older)
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
