"""Pack tokenized documents into padded batches, using length buckets that minimize padding."""

import base64
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.documents import text_or_empty
from orderloom.sources.scratch import materialize

# Pre-tokenization pattern used by the GPT-2 family of byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary. It is serialized with the tasks, so executors do not need the vocabulary file."""

    ranks: Mapping[bytes, int]
    pattern: str = _SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` rank file. Defaults to the multilingual vocabulary in `TOKENIZER_DIR`."""
        lines = (
            Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_id(self) -> int:
        """The first id after the vocabulary, used as both the end-of-document token and the padding token."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 16_384,
    lane_batches: int = 128,
) -> DataFrame:
    """Pack `documents` into one row per batch of at most `batch_tokens` tokens, including padding.

    Each text and its end token is split into chunks of `max_length` tokens plus a remainder, so no tokens are dropped.
    Every chunk is padded to the `width` of its `bucket`, with widths chosen to minimize total padding. Each bucket is
    hash-partitioned into shards (`lane`) of about `lane_batches` batches. Shards are filled in parallel, and only the
    last batch of a shard may be partial.

    Rows are keyed by `bucket` and `batch`. `doc_ids`, `pieces` and `lengths` describe the chunks, `n_tokens` and
    `n_padding` are batch totals, and `input_ids` holds the padded chunks as the bytes of `tokenizer.id_type` arrays.

    A null or empty text produces only an end token. Duplicate rows are each packed, and distributed like any other
    rows. Ids may be null, other columns are ignored, and empty input returns no batches.
    """
    if min(max_length, buckets, lane_batches) < 1 or batch_tokens < max_length:
        raise ValueError(
            "the sizes have to be positive, and batch_tokens at least max_length"
        )
    chunks = materialize(_tokenize_documents(documents, tokenizer, max_length))
    histogram = dict(chunks.groupBy("length").count().collect())
    widths = optimal_widths(histogram, buckets) or [max_length]
    capacities = [batch_tokens // width for width in widths]
    sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *widths])
    ]
    shard_counts = [
        math.ceil(size / capacity / lane_batches) or 1
        for size, capacity in zip(sizes, capacities)
    ]

    bucket = F.size(F.filter(F.lit(widths), lambda width: width < F.col("length")))
    bucketed = chunks.withColumns(
        {"bucket": bucket, "draw": F.xxhash64("key", "repeat", "piece")}
    )
    bucketed = bucketed.withColumn(
        "lane", F.pmod("draw", _lookup_by_bucket(shard_counts))
    )
    position = (
        F.row_number().over(Window.partitionBy("bucket", "lane").orderBy("draw")) - 1
    )
    batch = F.floor(position / _lookup_by_bucket(capacities)) * _lookup_by_bucket(
        shard_counts
    ) + F.col("lane")
    # Including `lane` in the grouping key reuses the window's partitioning, so tokens are shuffled only once.
    items = F.sort_array(
        F.collect_list(F.struct("draw", "doc_id", "piece", "length", "tokens"))
    ).alias("held")
    batches = (
        bucketed.withColumn("batch", batch)
        .groupBy("bucket", "lane", "batch")
        .agg(items, F.sum("length").alias("n"))
    )
    width = _lookup_by_bucket(widths)
    pad = np.array(tokenizer.end_id, tokenizer.id_type).tobytes()
    return batches.select(
        "bucket",
        "batch",
        width.alias("width"),
        F.col("n").alias("n_tokens"),
        (width * F.size("held") - F.col("n")).alias("n_padding"),
        F.col("held.doc_id").alias("doc_ids"),
        F.col("held.piece").alias("pieces"),
        F.col("held.length").alias("lengths"),
        F.transform(
            "held.tokens", lambda tokens: F.rpad(tokens, width * len(pad), F.lit(pad))
        ).alias("input_ids"),
    )


def optimal_widths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` widths that minimize padding for `histogram`, which counts chunks by length.

    Uses dynamic programming, adding one bucket at a time. The optimal start of the last bucket is non-decreasing in its
    end, which allows divide-and-conquer optimization: solving the midpoint first halves the search for the others.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[end] is the minimum number of tokens, including padding, for the chunks of the first `end` lengths.
    cost = prefix_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(prefix_counts), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost = cost
        cost = np.zeros_like(cost)
        best_start = np.zeros(len(prefix_counts), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                starts = slice(min_start, min(max_start + 1, end))
                candidate_costs = (
                    prev_cost[starts]
                    + (prefix_counts[end] - prefix_counts[starts]) * lengths[end - 1]
                )
                cost[end], best_start[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (min_end, end - 1, min_start, best_start[end]),
                    (end + 1, max_end, best_start[end], max_start),
                ]
        backpointers.append(best_start)
    widths, end = [], len(lengths)
    while end:
        widths.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return widths[::-1]


def _tokenize_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Return one row per token chunk. `repeat` distinguishes duplicate rows by their occurrence index within a task."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer.encoding()
        end_token = np.array([tokenizer.end_id], tokenizer.id_type)
        key_counts = Counter()
        for batch in batches:
            encoded = [_encode(encoding, text) for text in batch["text"].to_pylist()]
            token_ids = np.concatenate(
                [part for ids in encoded for part in (ids, end_token)],
                dtype=end_token.dtype,
            )
            doc_lengths = np.array([len(ids) + 1 for ids in encoded])
            chunk_counts = -(-doc_lengths // max_length)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
            )
            chunk_lengths = np.minimum(
                doc_lengths[row_indices] - chunk_indices * max_length, max_length
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "key": batch["key"].take(row_indices),
                "repeat": np.fromiter(
                    _occurrence_indices(batch["key"].to_pylist(), key_counts), np.int64
                )[row_indices],
                "piece": chunk_indices.astype(np.int32),
                "length": chunk_lengths.astype(np.int32),
                "tokens": words.as_binary(
                    token_ids, np.append(0, np.cumsum(chunk_lengths))
                ),
            }
            yield pa.record_batch(columns)

    key = F.xxhash64("doc_id", text_or_empty()).alias("key")
    keyed = documents.select(
        F.col("doc_id").cast("long"), key, text_or_empty().alias("text")
    )
    return words.map_texts(
        keyed,
        tokenize,
        "doc_id long, key long, repeat long, piece int, length int, tokens binary",
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode `text`, splitting very long whitespace runs to avoid a stack overflow in the pre-tokenization regex."""
    splits = (
        end
        for end in range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN)
        if text[end - _MAX_WHITESPACE_RUN : end].isspace()
    )
    parts = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
    return np.concatenate(
        [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
    )


def _occurrence_indices(keys: Sequence[int], key_counts: Counter) -> Iterator[int]:
    for key in keys:
        yield key_counts[key]
        key_counts[key] += 1


def _lookup_by_bucket(values: list[int]) -> Column:
    return F.get(F.lit(values), "bucket")
