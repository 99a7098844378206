"""A hidden Markov model over integer symbols, trained with Baum-Welch across the partitions of a DataFrame."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm import words

SYMBOL_DTYPE = np.uint16

# Training covers each sequence in full using windows of this length, so memory does not depend on the longest one.
_WINDOW_SIZE = 512
_WINDOWS_PER_BATCH = 1024
_COUNTS_PER_ROW = 1 << 14
# Weight of the unigram distribution in each state's emissions, which prevents zero probabilities.
_BACKOFF = 0.002


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transition[state, next state]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log-likelihood (natural log) of each full sequence, marginalized over all state paths."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(
            symbols, bounds[order], np.diff(bounds)[order]
        ):
            totals[: len(scale)] += np.log(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood and the expected start, transition and emission counts as one flat array.

        Sequences must be sorted longest first.
        """
        steps = list(self._forward(symbols, starts, lengths))
        num_states = len(self.start)
        dtype = self.emission.dtype
        transitions = np.zeros((num_states, num_states))
        weighted_backward = np.zeros((0, num_states), dtype)
        posteriors = []
        for observed, forward, scale in reversed(steps):
            backward = np.ones_like(forward)
            np.matmul(
                weighted_backward,
                self.transition.T,
                out=backward[: len(weighted_backward)],
            )
            transitions += forward[: len(weighted_backward)].T @ weighted_backward
            posteriors.append((forward * backward).T)
            weighted_backward = (
                self.emission.take(observed, axis=0) * backward / scale[:, None]
            )
        observed = np.concatenate([step[0] for step in reversed(steps)], dtype=np.intp)
        state_posteriors = np.concatenate(
            posteriors, axis=1, out=np.empty((num_states, len(observed)), dtype)
        )
        emissions = np.stack(
            [
                np.bincount(observed, probs, len(self.emission))
                for probs in state_posteriors
            ],
            axis=1,
        )
        log_likelihood = np.log(np.concatenate([step[2] for step in steps])).sum(
            dtype=float
        )
        parts = (
            [log_likelihood],
            posteriors[-1].sum(axis=1),
            transitions * self.transition,
            emissions,
        )
        return np.concatenate(parts, axis=None)

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Run the scaled forward algorithm, vectorized over sequences sorted longest first.

        Each step yields the symbols of the active sequences, their state probabilities given the symbols so far, and
        the scaling factors that normalize those probabilities. The product of the factors is the likelihood.
        """
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.start[None]
        ones = np.ones_like(self.start)
        for step, num_active in enumerate(active_counts):
            observed = symbols[starts[:num_active] + step]
            forward = predicted[:num_active] * self.emission.take(observed, axis=0)
            scale = forward @ ones
            forward /= scale[:, None]
            yield observed, forward, scale
            predicted = forward @ self.transition


def baum_welch(
    sequences_df: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    tolerance: float,
    seed: int,
) -> HiddenMarkovModel:
    """Fit a model to the binary `symbols` column, given the approximate count of each symbol in `frequencies`.

    Each iteration scans all sequences. Training stops when the log-likelihood gain is at most `tolerance` nats per
    symbol and no larger than the previous gain: early gains are small only because the states have not yet diverged.
    """
    unigram_probs = frequencies / frequencies.sum()
    # High initial self-transition probabilities make states quickly specialize in types of text, such as languages.
    transition = 0.98 * np.eye(num_states) + 0.02 / num_states
    emission = unigram_probs[:, None] * np.random.default_rng(seed).lognormal(
        0, 1, (len(unigram_probs), num_states)
    )
    model = HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )
    mean_log_likelihoods = []
    while True:
        counts = _aggregate_expected_counts(sequences_df, model)
        model = _reestimate_model(counts[1:], unigram_probs, num_states)
        mean_log_likelihoods.append(counts[0] / frequencies.sum())
        gains = np.diff(mean_log_likelihoods[1:])
        if len(gains) > 1 and gains[-1] <= min(tolerance, gains[-2]):
            return model


def _aggregate_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Sum the expected counts within each partition, then merge the partial sums in parallel, chunk by chunk."""
    float32_model = HiddenMarkovModel(
        *(
            probs.astype(np.float32)
            for probs in (model.start, model.transition, model.emission)
        )
    )
    size = 1 + model.start.size + model.transition.size + model.emission.size
    chunk_bounds = np.append(np.arange(0, size, _COUNTS_PER_ROW), size)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            data, bounds = words.raw_bytes(batch["symbols"])
            starts, lengths = _split_into_windows(bounds // SYMBOL_DTYPE().itemsize)
            for first_window in range(0, len(starts), _WINDOWS_PER_BATCH):
                window_slice = slice(first_window, first_window + _WINDOWS_PER_BATCH)
                counts += float32_model.expected_counts(
                    data.view(SYMBOL_DTYPE), starts[window_slice], lengths[window_slice]
                )
        yield pa.record_batch(
            {
                "offset": chunk_bounds[:-1],
                "counts": words.as_binary(counts.astype(np.float32), chunk_bounds),
            }
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            words.raw_bytes(batch["counts"])[0].view(np.float32).reshape(len(batch), -1)
            for batch in batches
        )
        counts = sum(matrix.sum(axis=0, dtype=float) for matrix in matrices)
        yield pa.record_batch(
            {"offset": [key[0].as_py()], "counts": [counts.tobytes()]}
        )

    output_schema = "offset long, counts binary"
    total = np.zeros(size)
    partial_counts_df = sequences_df.select("symbols").mapInArrow(
        compute_partial_counts, output_schema
    )
    for offset, counts in (
        partial_counts_df.groupBy("offset")
        .applyInArrow(merge_counts, output_schema)
        .collect()
    ):
        total[offset : offset + _COUNTS_PER_ROW] = np.frombuffer(counts)
    return total


def _split_into_windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the windows that cover the sequences, sorted longest first."""
    counts = -(-np.diff(bounds) // _WINDOW_SIZE)
    seq_ids = np.repeat(np.arange(len(counts)), counts)
    starts = (
        bounds[seq_ids]
        + (np.arange(len(seq_ids)) - (np.cumsum(counts) - counts)[seq_ids])
        * _WINDOW_SIZE
    )
    lengths = np.minimum(bounds[seq_ids + 1] - starts, _WINDOW_SIZE)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order]


def _reestimate_model(
    counts: np.ndarray, unigram_probs: np.ndarray, num_states: int
) -> HiddenMarkovModel:
    starts, transitions, emissions = np.split(
        counts, [num_states, num_states + num_states * num_states]
    )
    starts = starts + 0.1
    transitions = transitions.reshape(num_states, num_states) + 0.1
    emissions = emissions.reshape(-1, num_states) + unigram_probs[:, None]
    emission = (1 - _BACKOFF) * emissions / emissions.sum(
        axis=0
    ) + _BACKOFF * unigram_probs[:, None]
    return HiddenMarkovModel(
        starts / starts.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emission,
    )
