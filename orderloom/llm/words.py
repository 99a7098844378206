"""Vectorized tokenization and word hashing within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more slices of about `size` bytes to limit task memory use. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to a text column as an Arrow UDF, one slice at a time, passing nulls as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice].fill_null(""))
                for row_slice in iter_slices(texts, size)
            ]
        )

    _use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(column)


def map_texts(
    df: DataFrame, function: Callable, output_schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Run `mapInArrow`, splitting each batch into slices with about `size` bytes of `text`."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], size)
        )

    _use_small_batches(df.sparkSession)
    return df.mapInArrow(apply_to_slices, output_schema)


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the 64 MB Arrow batch limit unless the user has set it, as tasks hold several off-heap copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the text index of each."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), pc.list_parent_indices(word_lists).to_numpy()[is_word]


def group_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the start offset of each group, followed by the final end offset. `group_ids` must be sorted."""
    return np.searchsorted(group_ids, np.arange(num_groups + 1))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is several times faster than the hash table used by `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[starts_run(sorted_values)]


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `items` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading them in 8-byte chunks."""
    data, offsets = raw_bytes(words)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_at_offset = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    word_indices = np.repeat(np.arange(len(words)), chunk_counts)
    chunk_offsets = (np.arange(len(word_indices)) - first_chunk[word_indices]) * 8
    chunks = (
        uint64_at_offset[offsets[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    chunk_hashes = mix64(chunks + (chunk_offsets + 1).view(np.uint64) * GOLDEN_RATIO_64)
    return mix64(np.add.reduceat(chunk_hashes, first_chunk) + lengths.view(np.uint64))
