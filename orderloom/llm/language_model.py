"""Score texts with an open-vocabulary hidden Markov language model.

A text is tokenized into its words, with A-Z lower-cased, followed by one end token. Hidden states emit symbols, and
each symbol generates a token with probability proportional to the token's count plus 0.5 (additive smoothing). The
most frequent tokens have dedicated symbols. All others are hashed by suffix into shared symbols, each of which reserves
probability mass for one unseen token.

Token counts are exact. Each task holds the counts of a fixed number of the most frequent tokens, which would otherwise
be skewed join keys. The remaining counts are looked up by joining a table that grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from orderloom.sources.scratch import (
    get_run_scoped_scratch,
    materialize,
    temporary_scratch,
)

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
PSEUDO_COUNT = 0.5

_SUFFIX_BUCKETS = 1024
_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_LENGTH = 32
# Larger slices pre-aggregate more counts and vectorize the forward algorithm over more texts.
_LARGE_SLICE_BYTES = 4 * words.SLICE_BYTES


@dataclass(frozen=True)
class Vocabulary:
    """The `frequent` tokens and their `counts`, by descending count. The first `own_symbols` have dedicated symbols."""

    frequent: pa.Array
    counts: np.ndarray
    own_symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank and symbol. Tokens not in `frequent` get rank `len(frequent)`."""
        ranks = (
            pc.index_in(tokens, self.frequent).fill_null(len(self.frequent)).to_numpy()
        )
        symbols = ranks + _SUFFIX_BUCKETS
        is_hashed = ranks >= self.own_symbols
        suffixes = pc.binary_slice(
            tokens.filter(is_hashed).cast(pa.binary()), -_SUFFIX_BYTES, 1 << 30
        )
        symbols[is_hashed] = words.hash_words(suffixes) % _SUFFIX_BUCKETS
        return ranks, symbols.astype(SYMBOL_DTYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(texts)
        return words.as_binary(self.look_up(tokens)[1], offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` has one row for each of the `types` distinct training tokens. `masses` sums the smoothed counts by symbol.
    """

    counts: DataFrame
    tokens: int
    types: int
    alphabet: Vocabulary
    masses: np.ndarray
    markov: HiddenMarkovModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each input row.

        `score` is the log10 probability of the full text, without truncation. `base_score` is its log10 probability
        under a smoothed unigram model, and `n_known` counts the tokens seen in training. A null or empty text is scored
        as a single end token. Rows are scored independently, so ids may be null or duplicated. Empty input returns no
        rows.
        """
        stats = documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            self._read().alias("read"),
        )
        doc_stats = materialize(stats.select("doc_id", "row_no", "read.*"))
        rare_counts = doc_stats.select(
            "row_no", F.explode("rare_tokens").alias("token")
        ).join(self.counts, "token")
        correction = F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1))
        rare_stats = rare_counts.groupBy("row_no").agg(
            F.count("*").alias("rare_known"), correction.alias("rare_gain")
        )
        scored = (
            doc_stats.drop("rare_tokens")
            .join(rare_stats, "row_no", "left")
            .fillna(0, ["rare_known", "rare_gain"])
        )
        log_counts = F.col("log_counts") + F.col("rare_gain")
        log_total = math.log10(self.tokens + PSEUDO_COUNT * (self.types + 1))
        return scored.select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.col("rare_known")).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_per_count")).alias("score"),
        )

    def _read(self) -> Column:
        """Compute the per-text statistics that need no join.

        `log_counts` treats rare tokens as unseen; `score` corrects for them after joining their counts.
        """
        vocabulary = self.alphabet
        hmm = self.markov
        log_masses = np.log10(self.masses)
        log_counts = np.log10(np.append(vocabulary.counts, 0) + PSEUDO_COUNT)

        def compute_text_stats(texts: pa.Array) -> pa.Array:
            tokens, offsets = tokenize(texts)
            ranks, symbols = vocabulary.look_up(tokens)
            is_rare = ranks == len(vocabulary.frequent)
            rare_offsets = np.append(0, np.cumsum(is_rare))[offsets]
            log_likelihoods = hmm.log_likelihoods(symbols, offsets) / math.log(10)
            columns = {
                "n_tokens": np.diff(offsets),
                "n_frequent": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                "log_per_count": log_likelihoods
                - np.add.reduceat(log_masses[symbols], offsets[:-1]),
                "rare_tokens": pa.ListArray.from_arrays(
                    rare_offsets, tokens.filter(is_rare)
                ),
            }
            return pa.StructArray.from_arrays(columns.values(), columns.keys())

        schema = "n_tokens long, n_frequent long, log_counts double, log_per_count double, rare_tokens array<string>"
        return words.apply_text_udf(compute_text_stats, schema, size=_LARGE_SLICE_BYTES)


def train_language_model(
    documents: DataFrame,
    states: int = 16,
    own_symbols: int = 15_000,
    least_count: int = 20,
    frequent_tokens: int = 1 << 17,
    tolerance: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in `documents` and fit an HMM with `states` hidden states to within `tolerance` nats per token.

    Up to `own_symbols` tokens that occur at least `least_count` times get their own emission probabilities.
    `frequent_tokens` is the number of counts each task holds in memory; raising it above `own_symbols` does not affect
    results. Duplicate rows are counted each time. A model trained on empty input has no known tokens, but still gives
    every text a finite score.
    """
    if (
        states < 1
        or tolerance <= 0
        or not 0
        <= own_symbols
        <= min(frequent_tokens, np.iinfo(SYMBOL_DTYPE).max - _SUFFIX_BUCKETS)
    ):
        raise ValueError(
            "states and tolerance have to be positive, and own_symbols within frequent_tokens and 64,511"
        )
    batch_counts = words.map_texts(
        documents.select("text"),
        _count_tokens,
        "token string, count long",
        _LARGE_SLICE_BYTES,
    )
    counts, metrics = get_run_scoped_scratch(documents.sparkSession).store_with(
        batch_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        types=F.count("*"),
    )
    total_tokens = metrics["tokens"] or 0
    vocabulary = _build_vocabulary(
        counts, total_tokens, frequent_tokens, own_symbols, least_count
    )

    symbol = words.apply_text_udf(
        lambda tokens: pa.array(vocabulary.look_up(tokens)[1], pa.int32()),
        "int",
        "token",
    )
    masses = np.where(
        np.arange(_SUFFIX_BUCKETS + vocabulary.own_symbols) < _SUFFIX_BUCKETS,
        PSEUDO_COUNT,
        0,
    )
    by_symbol = counts.select(symbol.alias("symbol"), "count").groupBy("symbol")
    for symbol_id, mass in by_symbol.agg(
        F.sum(F.col("count") + PSEUDO_COUNT)
    ).collect():
        masses[symbol_id] += mass

    with temporary_scratch(documents.sparkSession) as scratch:
        sequences = scratch.store(
            documents.select(
                words.apply_text_udf(vocabulary.encode, "binary").alias("symbols")
            )
        )
        hmm = baum_welch(sequences, masses, states, tolerance, seed)
    return LanguageModel(
        counts, total_tokens, metrics["types"], vocabulary, masses, hmm
    )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts as a flat array, and the offsets that delimit each text."""
    tokens, text_indices = words.split(pc.ascii_lower(texts))
    offsets = words.group_offsets(text_indices, len(texts))
    order = np.insert(np.arange(len(tokens)), offsets[1:], len(tokens))
    return pa.concat_arrays([tokens, pa.array([END_TOKEN], tokens.type)]).take(
        order
    ), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(tokenize(batch["text"])[0]).flatten(), ["token", "count"]
        )


def _build_vocabulary(
    counts: DataFrame, tokens: int, max_size: int, own_symbols: int, least_count: int
) -> Vocabulary:
    # At most 1e7 tokens can have a relative frequency of 1e-7 or more, which bounds the input to the final sort.
    eligible = counts.filter(
        (F.octet_length("token") <= _MAX_FREQUENT_WORD_LENGTH)
        & (F.col("count") >= tokens / 1e7)
    )
    top = eligible.orderBy(F.desc("count"), "token").limit(max_size).toArrow()
    top_counts = top["count"].to_numpy()
    return Vocabulary(
        top["token"].combine_chunks(),
        top_counts,
        min(own_symbols, int((top_counts >= least_count).sum())),
    )
