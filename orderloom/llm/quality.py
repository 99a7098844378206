"""Document quality grading using ordinal regression on hashed text features.

All grades share one weight vector, so each text gets a single score, and ordered thresholds separate the grades.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.documents import SampleLimit, sample_texts
from orderloom.llm.linear import CumulativeLink, SparseRows, fit_cumulative_link
from orderloom.sources.scratch import temporary_scratch

_NUM_FEATURES = 1 << 16
_ENTRY_DTYPE = np.dtype([("column", np.uint16), ("value", np.float32)])


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte to character class: uppercase, lowercase or digit.

    Non-ASCII bytes count as lowercase. Punctuation and all other bytes map to themselves.
    """
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"AZ", b"az", b"09"):
        classes[first : last + 1] = first
    classes[128:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class QualityModel:
    link: CumulativeLink

    def grade(
        self, documents: DataFrame, least_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the columns `expected_grade`, `tail_chance` (the probability of `least_grade` or higher) and `kept`.

        `kept` is true when that probability is at least `min_probability`. Grades depend only on the full text, so
        duplicate rows get the same grade. Null texts and texts with no words get grade 0 with probability 1. Empty
        input returns no rows.
        """
        tail_probs = self._tail_chances()
        probability = self._chance_of(tail_probs, least_grade)
        expected_grade = F.aggregate(tail_probs, F.lit(0.0), lambda acc, x: acc + x)
        columns = {
            "expected_grade": expected_grade,
            "tail_chance": probability,
            "kept": probability >= min_probability,
        }
        return documents.withColumns(columns)

    def select(
        self, documents: DataFrame, least_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the documents that `grade` marks as `kept`, without adding columns."""
        return documents.filter(
            self._chance_of(self._tail_chances(), least_grade) >= min_probability
        )

    def _chance_of(self, tail_probs: Column, least_grade: int) -> Column:
        if not 1 <= least_grade <= len(self.link.thresholds):
            raise ValueError(
                f"least_grade has to be from 1 to {len(self.link.thresholds)}"
            )
        return tail_probs[least_grade - 1]

    def _tail_chances(self) -> Column:
        link = self.link

        def predict_tail_probs(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            has_words = np.bincount(features.rows, minlength=len(texts)) > 0
            probs = link.tail_chances(features) * has_words[:, None]
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * probs.shape[1], probs.ravel()
            )

        return words.apply_text_udf(predict_tail_probs, "array<double>")


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    bound: SampleLimit = SampleLimit(rows=10_000, text_bytes=48 << 20),
    penalty: float = 0.3,
) -> QualityModel:
    """Train on `ratings` `(doc_id, grade)`, with grades from 0 to `grades` - 1, using a sample limited by `bound`.

    A document with multiple ratings is one example, with its weight split among them. Ratings that are null, out of
    range or have no matching document are ignored. With no ratings, the model predicts a probability of 0.5 for
    grade 1 or higher.
    """
    if grades < 2 or penalty <= 0:
        raise ValueError("there have to be at least two grades, and a positive penalty")
    soft_labels = F.array(
        *(F.avg((F.col("grade") == grade).cast("int")) for grade in range(grades))
    ).alias("shares")
    labels = (
        ratings.filter(F.col("grade").isin(*range(grades)))
        .groupBy("doc_id")
        .agg(soft_labels)
    )
    with temporary_scratch(documents.sparkSession) as scratch:
        sample_df = sample_texts(documents, labels, bound, scratch).filter(
            F.col("text").rlike(r"\S")
        )
        features_df = sample_df.select(
            "doc_id",
            "shares",
            words.apply_text_udf(_pack_features, "binary").alias("features"),
        )
        batches = features_df.toArrow().sort_by("doc_id").to_batches(max_chunksize=256)
    return QualityModel(
        fit_cumulative_link(
            [_unpack_examples(batch) for batch in batches],
            _NUM_FEATURES,
            grades,
            penalty,
        )
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract three hashed features per word: the word itself, its shape and its repetition flags.

    Each value is the square root of the feature's relative frequency, so long and short texts have equal weight. One
    additional feature encodes the log2 bucket of the word count.
    """
    tokens, text_idx = words.split(texts)
    lengths = np.bincount(text_idx, minlength=len(texts))
    hashes = words.hash_words(pc.ascii_lower(tokens))
    feature_groups = (
        hashes,
        _word_shapes(tokens),
        _repetition_flags(hashes + words.mix64(text_idx.astype(np.uint64))),
    )
    columns = np.concatenate(
        [
            _feature_index(group_id, values)
            for group_id, values in enumerate(feature_groups)
        ]
    )
    flat_idx, counts = np.unique(
        np.tile(text_idx, len(feature_groups)) * _NUM_FEATURES + columns,
        return_counts=True,
    )
    rows = flat_idx // _NUM_FEATURES
    nonempty_rows = np.flatnonzero(lengths)
    length_cols = _feature_index(
        len(feature_groups), np.log2(lengths[nonempty_rows]).astype(np.uint64)
    )
    insert_idx = np.searchsorted(rows, nonempty_rows)
    values = np.insert(np.sqrt(counts / lengths[rows]), insert_idx, 1)
    return SparseRows(
        np.insert(rows, insert_idx, nonempty_rows),
        np.insert(flat_idx % _NUM_FEATURES, insert_idx, length_cols),
        values,
        len(texts),
    )


def _feature_index(group_id: int, values: np.ndarray) -> np.ndarray:
    return (words.mix64(values + np.uint64(group_id << 56)) % _NUM_FEATURES).view(
        np.int64
    )


def _word_shapes(tokens: pa.Array) -> np.ndarray:
    """Encode each word's log2 length bucket and the character classes of its first, middle and last bytes."""
    data, offsets = words.raw_bytes(tokens)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.log2(np.diff(offsets)).astype(np.uint64)
    for position in (first, (first + last) // 2, last):
        shapes = shapes << 8 | _BYTE_CLASSES[data[position]]
    return shapes


def _repetition_flags(keys: np.ndarray) -> np.ndarray:
    """Return flags for each (word, text) key: 1 if it repeats the previous word, plus 2 if it ends a repeated trigram."""
    padded_keys = np.append(np.zeros(2, np.uint64), keys)
    trigrams = (
        padded_keys[:-2] * words.GOLDEN_RATIO_64 + padded_keys[1:-1]
    ) * words.GOLDEN_RATIO_64 + keys
    order = np.argsort(trigrams, kind="stable")
    seen_before = np.empty(len(keys), np.uint64)
    seen_before[order] = ~words.starts_run(trigrams[order])
    return 2 * seen_before + ~words.starts_run(keys)


def _pack_features(texts: pa.Array) -> pa.Array:
    features = text_features(texts)
    entries = np.empty(len(features.rows), _ENTRY_DTYPE)
    entries["column"], entries["value"] = features.columns, features.values
    return words.as_binary(entries, words.group_offsets(features.rows, len(texts)))


def _unpack_examples(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    data, offsets = words.raw_bytes(batch["features"])
    entries = data.view(_ENTRY_DTYPE)
    counts = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    rows = np.repeat(np.arange(len(batch), dtype=np.uint16), counts)
    return SparseRows(rows, entries["column"], entries["value"], len(batch)), np.array(
        batch["shares"].to_pylist()
    )
