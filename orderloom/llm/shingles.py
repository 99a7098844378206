"""Word shingle sets and their MinHash signatures. Each shingle is represented by a 64-bit hash of its words."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words

_SHINGLE_STATS_COLUMNS = ["shingles", "counts", "lowest", "highest"]
_RANKED_COLUMNS = ["node", "label", "size", "rest", "shingle"]
_SHINGLES_PER_GROUP = 400_000
# MinHash scans each slice once per hash function, so a slice should fit in the CPU cache.
_SIGNATURE_SLICE_BYTES = 512 << 10


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, and each text's offsets into it.

    ASCII letters are lowercased first. A text with fewer than `width` words yields one shingle, and a text with no
    words yields none.
    """
    tokens, text_idx = words.split(pc.ascii_lower(texts))
    hashes = np.concatenate([words.hash_words(tokens), np.zeros(width, np.uint64)])
    words_left = words.group_offsets(text_idx, len(texts))[text_idx + 1] - np.arange(
        len(text_idx)
    )
    ngram_hashes = np.zeros(len(text_idx), np.uint64)
    for i in range(width):
        ngram_hashes = ngram_hashes * words.GOLDEN_RATIO_64 + hashes[
            i : i + len(text_idx)
        ] * (words_left > i)
    is_shingle_start = (words_left >= width) | words.starts_run(text_idx)
    shingles = words.mix64(ngram_hashes[is_shingle_start])
    text_idx = text_idx[is_shingle_start]
    for start, stop in pairwise(words.group_offsets(text_idx, len(texts)).tolist()):
        shingles[start:stop].sort()
    is_new = words.starts_run(shingles) | words.starts_run(text_idx)
    return shingles[is_new], words.group_offsets(text_idx[is_new], len(texts))


def shingle_set(width: int) -> Column:
    """Return the distinct shingles of `text` as an array column."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    return words.apply_text_udf(compute_shingles, "array<long>")


def sketch(width: int, num_hashes: int, seed: int) -> Column:
    """Return the `size`, 128-bit `digest` and MinHash `signature` of the shingle set of `text`.

    The signature stores two bytes of each minimum hash. The hash functions come from the strongly universal
    multiply-add-shift family, mapping 32 bits to 32 bits.
    """
    hash_params = np.random.default_rng(seed).integers(
        0, 1 << 64, (num_hashes, 2), dtype=np.uint64
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        min_hashes = np.empty((num_hashes, len(starts)), np.uint64)
        for min_hash_row, (multiplier, addend) in zip(min_hashes, hash_params):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, starts, out=min_hash_row)
        signatures = np.zeros((len(texts), num_hashes), np.uint16)
        digests = np.zeros((len(texts), 2), np.uint64)
        signatures[sizes > 0] = (min_hashes.T >> 32).astype(np.uint16)
        digests[sizes > 0] = np.stack(
            [
                np.add.reduceat(half, starts)
                for half in (shingles, words.mix64(shingles))
            ],
            1,
        )
        rows = np.arange(len(texts) + 1)
        packed = [
            words.as_binary(matrix.ravel(), rows * matrix.shape[1])
            for matrix in (digests, signatures)
        ]
        return pa.StructArray.from_arrays(
            [sizes, *packed], ["size", "digest", "signature"]
        )

    return words.apply_text_udf(
        compute_sketches,
        "size long, digest binary, signature binary",
        size=_SIGNATURE_SLICE_BYTES,
    )


def rarest_shingles(
    labelled_df: DataFrame, width: int, overlap_pct: int, total_size: int
) -> DataFrame:
    """Apply prefix filtering to texts `(node, label, text)` to get join keys for similar texts with different labels.

    All shingle sets use one global order: shingles exclusive to a label first, then the rest by ascending frequency.
    If two sets overlap by `overlap_pct` percent, at least that percentage of each remains at their first shared
    shingle. The result has one row per text and candidate `shingle`, with the set's `size` and `rest`, the number of
    shingles from that one onwards.

    To count frequencies, texts are hash-partitioned into blocks. Each block pre-aggregates its shingles, shuffles them
    as arrays to the partitions that own them, and receives the global counts. This limits skew: a shingle that appears
    in every text adds only one entry per block to its partition.
    """
    num_partitions = math.ceil(total_size / _SHINGLES_PER_GROUP) or 1

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(block["text"].combine_chunks(), width)
        labels = np.repeat(block["label"].to_numpy(), np.diff(offsets))
        stats = _aggregate_shingles(
            shingles.view(np.int64), np.ones_like(labels), labels, labels
        )
        partition_ids = (stats[0] >> 32) * num_partitions >> 32
        starts = np.flatnonzero(words.starts_run(partition_ids))
        packed = (
            pa.ListArray.from_arrays(np.append(starts, len(partition_ids)), values)
            for values in stats
        )
        block_ids = pa.repeat(block["block"][0], len(starts))
        return pa.table(
            [partition_ids[starts], block_ids, *packed],
            ["part", "block", *_SHINGLE_STATS_COLUMNS],
        )

    def merge_counts(partition: pa.Table) -> pa.Table:
        partial_stats = [
            pc.list_flatten(partition[name]).to_numpy()
            for name in _SHINGLE_STATS_COLUMNS
        ]
        shingles, counts, min_labels, max_labels = _aggregate_shingles(*partial_stats)
        totals = (counts * (min_labels != max_labels))[
            np.searchsorted(shingles, partial_stats[0])
        ]
        row_idx = pc.list_parent_indices(
            partition["shingles"].combine_chunks()
        ).to_numpy()
        offsets = words.group_offsets(row_idx[totals > 0], partition.num_rows)
        shared = (
            pa.ListArray.from_arrays(offsets, values[totals > 0])
            for values in (partial_stats[0], totals)
        )
        return pa.table([partition["block"], *shared], ["block", "shingles", "counts"])

    def select_prefixes(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(block["text"].combine_chunks(), width)
        shingles = shingles.view(np.int64)
        sizes = np.diff(offsets)
        shared, totals = (
            pc.list_flatten(global_counts[name]).combine_chunks()
            for name in ("shingles", "counts")
        )
        counts = (
            totals.take(pc.index_in(pa.array(shingles), shared)).fill_null(0).to_numpy()
        )
        text_idx = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((shingles, counts, text_idx))
        remaining = offsets[text_idx + 1] - np.arange(len(text_idx))
        is_candidate = (counts[order] > 0) & (
            100 * remaining >= overlap_pct * sizes[text_idx]
        )
        texts = (
            block.select(["node", "label"])
            .append_column("size", pa.array(sizes))
            .take(text_idx[is_candidate])
        )
        return pa.table(
            [*texts.columns, remaining[is_candidate], shingles[order[is_candidate]]],
            _RANKED_COLUMNS,
        )

    def build_schema(long_cols: Sequence[str], array_cols: Sequence[str] = ()) -> str:
        return ", ".join(
            [
                *(f"{name} long" for name in long_cols),
                *(f"{name} array<long>" for name in array_cols),
            ]
        )

    blocks = labelled_df.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
    ).groupBy("block")
    partitions = blocks.applyInArrow(
        compute_partial_counts, build_schema(["part", "block"], _SHINGLE_STATS_COLUMNS)
    ).groupBy("part")
    counts_df = partitions.applyInArrow(
        merge_counts, build_schema(["block"], ["shingles", "counts"])
    )
    return blocks.cogroup(counts_df.groupBy("block")).applyInArrow(
        select_prefixes, build_schema(_RANKED_COLUMNS)
    )


def _aggregate_shingles(
    shingles: np.ndarray,
    counts: np.ndarray,
    min_labels: np.ndarray,
    max_labels: np.ndarray,
) -> list[np.ndarray]:
    """Return the sorted distinct shingles with the total count, minimum label and maximum label of each."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(words.starts_run(shingles[order]))
    aggregations = (np.add, counts), (np.minimum, min_labels), (np.maximum, max_labels)
    return [
        shingles[order[starts]],
        *(ufunc.reduceat(values[order], starts) for ufunc, values in aggregations),
    ]
