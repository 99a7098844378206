"""Build training batches from raw documents: quality filtering, exact and near deduplication, source mixing, packing.

Each stage consumes the previous stage's output, and all but the last preserve the columns of `documents`, including
extra columns of any name. Texts are read in full regardless of length. All columns are nullable: a null text is treated
as empty, a null id ranks last in tie-breaks, and a null source forms its own group. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup, mixing, near_dedup, packing, queries
from orderloom.llm.documents import select_kept_documents
from orderloom.sources.scratch import materialize


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on the lake's `labels`, also dropping texts that are null or have no words."""
    return queries.quality_model(docs, queries.read(spark, sf_dir, "labels")).select(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including fully duplicated rows, keeping one row with the largest id."""
    return select_kept_documents(
        docs, exact_dedup.exact_duplicates(queries.split_at_median_id(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id. Texts without words all stay."""
    return select_kept_documents(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight, truncating its last document to fit."""
    mixed_df = mixing.plan_mix(docs, queries.cycling_weights(docs)).rows(
        epoch_column=None
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into padded batches. Empty input produces no batches."""
    return packing.pack(docs, packing.Tokenizer.from_file())


STAGES = [
    ("quality", keep_sound),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the lake's `documents`, materializing each result in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
