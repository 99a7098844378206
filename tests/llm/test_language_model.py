import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.hidden_markov import HiddenMarkovModel, _aggregate_expected_counts
from orderloom.llm.language_model import END_TOKEN, train_language_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    split_lowercase_words,
    generate_text,
)

SEQUENCES = [[0, 2, 1, 1, 3], [3, 0, 0], [2]]


@pytest.fixture
def markov() -> HiddenMarkovModel:
    sample_dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet(np.ones(3)),
        sample_dirichlet(np.ones(3), 3),
        sample_dirichlet(np.ones(4), 3).T,
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(
            model.emission[symbol_state] for symbol_state in zip(sequence, path)
        )
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths(markov):
    actual = markov.log_likelihoods(
        np.concatenate(SEQUENCES[::-1]), np.array([0, 1, 4, 9])
    )
    assert actual == pytest.approx(
        [
            math.log(sum(compute_path_probabilities(markov, seq).values()))
            for seq in SEQUENCES[::-1]
        ]
    )


def test_expected_counts_match_weighted_sum_over_all_paths(markov):
    log_likelihood = 0
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(markov, sequence)
        log_likelihood += math.log(total := sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            starts[path[0]] += probability / total
            np.add.at(
                transitions, (list(path[:-1]), list(path[1:])), probability / total
            )
            np.add.at(emissions, (sequence, list(path)), probability / total)
    actual = markov.expected_counts(
        np.concatenate(SEQUENCES), np.array([0, 5, 8]), np.array([5, 3, 1])
    )
    assert actual == pytest.approx(
        np.concatenate([[log_likelihood], starts, transitions, emissions], axis=None)
    )


def test_aggregated_counts_include_every_symbol_across_partitions(spark, markov):
    sequences = [
        np.random.default_rng(size).integers(0, 4, size, np.uint16)
        for size in (1, 511, 512, 513, 3000)
    ]
    sequences_df = make_df(
        spark,
        [(seq.tobytes(),) for seq in sequences],
        pa.schema({"symbols": pa.binary()}),
    )
    emission_counts = (
        _aggregate_expected_counts(sequences_df, markov)[-12:].reshape(4, 3).sum(axis=1)
    )
    assert emission_counts == pytest.approx(
        np.bincount(np.concatenate(sequences)), rel=1e-4
    )


def reference_document_score(
    model, counts: Counter, doc_id: int | None, text: str | None
) -> tuple:
    tokens = [*split_lowercase_words(text), END_TOKEN]
    total = counts.total()
    unigram_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    score, state_probs = 0, model.markov.start
    for token, symbol in zip(tokens, model.alphabet.look_up(pa.array(tokens))[1]):
        state_probs = (
            state_probs
            * model.markov.emission[symbol]
            * (counts[token] + 0.5)
            / model.masses[symbol]
        )
        score += math.log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ model.markov.transition
    return (
        doc_id,
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        unigram_score,
        score,
    )


def test_scores_match_reference_for_frequent_rare_and_unseen_words(spark, as_if_large):
    train_rows = [
        *((n, generate_text(n, 30, vocabulary=200)) for n in range(40)),
        (40, "x" * 99),
        *EDGE_CASE_ROWS[:6],
        *EDGE_CASE_ROWS[7:],
    ]
    model = train_language_model(
        make_df(spark, train_rows),
        states=3,
        own_symbols=5,
        least_count=2,
        frequent_tokens=20,
    )
    counts = Counter(
        token
        for row in train_rows
        for token in (*split_lowercase_words(row[1]), END_TOKEN)
    )
    rows = [*train_rows, EDGE_CASE_ROWS[6], (41, "never seen W1")]
    assert_same_rows(
        model.score(make_df(spark, rows)),
        [reference_document_score(model, counts, *row[:2]) for row in rows],
    )
    assert model.masses.sum() == counts.total() + 0.5 * (len(counts) + 1024)
    assert model.markov.emission.sum(axis=0) == pytest.approx(1)


def test_hidden_states_learn_languages_and_predict_held_out_texts(spark):
    def make_text(seed: int, languages: str) -> str:
        rng = random.Random(seed)
        return " ".join(
            f"{rng.choice(languages)}{rng.randrange(30)}" for _ in range(80)
        )

    model = train_language_model(
        make_df(spark, [(n, make_text(n, "abc"[n % 3])) for n in range(150)]), states=8
    )
    monolingual, mixed = sorted(
        model.score(
            make_df(spark, [(1, make_text(200, "b")), (2, make_text(201, "abc"))])
        ).collect()
    )
    assert (
        monolingual.score - monolingual.base_score
    ) / monolingual.n_tokens > 0.4 and mixed.score < mixed.base_score


def test_model_trained_on_empty_table(spark):
    model = train_language_model(make_df(spark, []))
    (scored,) = model.score(make_df(spark, [(1, "two words")])).collect()
    assert scored[:5] == (1, 3, 0, 0, 0.0) and -math.inf < scored.score < 0
    assert model.score(make_df(spark, [])).isEmpty()
