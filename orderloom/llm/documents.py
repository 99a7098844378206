"""Helpers for joining per-document decisions back to their source rows while shuffling as little text as possible.

IDs may be null or duplicated, so the join key is `doc_id` together with `text_key`, a hash of the text.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import Scratch, get_run_scoped_scratch

# A hash table of this many rows, each with a few numeric columns, takes less than 100 MB.
BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to fixed-width rows if their measured `count` is small enough. Larger inputs are shuffled."""
    return F.broadcast(df) if count <= BROADCAST_ROWS else df


def join_documents(
    documents_df: DataFrame, keys_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each document into a `document` struct and join to `keys_df` on `doc_id` (null-safe) and `text_key`."""
    packed_df = documents_df.select(
        F.struct("*").alias("document"), text_key().alias("document_key")
    )
    join_condition = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("document_key") == F.col("text_key")
    )
    return packed_df.join(keys_df, join_condition, how)


def lookup_texts(documents_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Look up the `text` of the referenced document for each `key` in `keys_df`."""
    matched_df = join_documents(
        documents_df.select("doc_id", text_or_empty().alias("text")), keys_df
    )
    return matched_df.select(key, "document.text").distinct()


def select_kept_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the documents marked as `kept` in `decisions_df`, with all their columns.

    Rows with the same ID and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    grouped_df = decisions_df.groupBy("doc_id", "text_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    flagged_df, metrics = get_run_scoped_scratch(documents_df.sparkSession).store_with(
        grouped_df.filter("NOT kept OR repeats > 1"),
        rows=F.count("*"),
        repeated=F.count_if("kept"),
    )
    kept_df = join_documents(
        documents_df, broadcast_if_small(flagged_df, metrics["rows"]), "anti"
    ).select("document")
    if metrics["repeated"]:
        duplicates_df = join_documents(
            documents_df,
            broadcast_if_small(flagged_df.filter("kept"), metrics["repeated"]),
            "semi",
        )
        first_document = F.min_by("document", F.to_json("document")).alias("document")
        kept_df = kept_df.union(
            duplicates_df.groupBy("document.doc_id", "document_key")
            .agg(first_document)
            .select("document")
        )
    return kept_df.select("document.*")


def uniform_hash(column: str) -> Column:
    """Hash the column's value to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)


def sample_by_hash(rows: DataFrame, key: str, total: int, size: int) -> DataFrame:
    """Return a uniform sample of `size` out of `total` rows. `key` must be unique."""
    # Pre-filter to reduce the load on the single task that merges the lowest hashes from every partition.
    return (
        rows.filter(uniform_hash(key) * total <= 2 * size + 100)
        .orderBy(uniform_hash(key))
        .limit(size)
    )


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the document count and total bytes of untruncated text in a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 96 << 20


def sample_texts(
    documents_df: DataFrame, wanted: DataFrame, bound: SampleLimit, scratch: Scratch
) -> DataFrame:
    """Return a deterministic uniform sample of `wanted` (one numeric row per `doc_id`) joined with its `text`.

    Null IDs and IDs with no matching document are excluded. If an ID has several texts, the one that sorts last is used.
    """
    eligible_df = wanted.join(
        documents_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    eligible_df, metrics = scratch.store_with(eligible_df, rows=F.count("*"))
    selected_df = F.broadcast(
        sample_by_hash(eligible_df, "doc_id", metrics["rows"], bound.rows)
    )
    texts_df = documents_df.select("doc_id", text_or_empty().alias("text")).join(
        selected_df, "doc_id"
    )
    sample_df, metrics = scratch.store_with(
        texts_df.groupBy(*wanted.columns).agg(F.max("text").alias("text")),
        size=F.sum(F.octet_length("text")),
    )
    if (metrics["size"] or 0) <= bound.text_bytes:
        return sample_df
    hashes, sizes = zip(
        *sorted(
            sample_df.select(uniform_hash("doc_id"), F.octet_length("text")).collect()
        )
    )
    cutoff = next(
        doc_hash
        for doc_hash, total_bytes in zip(hashes, accumulate(sizes))
        if total_bytes > bound.text_bytes
    )
    return sample_df.filter(uniform_hash("doc_id") < cutoff)
