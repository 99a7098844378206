"""Tests for the toxicity model. The insults and their placeholder words are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.documents import SampleLimit
from orderloom.llm.label_model import fit_label_model
from orderloom.llm.toxicity import train_toxicity_model
from orderloom.llm.voters import LabelingFunctions
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_df, generate_text

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def make_corpus(insults: list[str], size: int = 900) -> list[tuple]:
    """Generate a corpus in which every ninth text contains three insults."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [generate_text(n, 60, 400), *rng.choices(insults, k=3 * (n % 9 == 0))]
            ),
        )
        for n in range(size)
    ]


def predict_labels(spark, model, texts: list[str]) -> list[int]:
    return [
        row.predicted
        for row in sorted(model.score(make_df(spark, enumerate(texts))).collect())
    ]


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_functions = LabelingFunctions()
    texts = [
        "«IDIOTS», all of them!",
        "Quel CRÉTIN",
        "trashcan, foolproof",
        "I will hurt you, loser",
        "",
        "f**k",
    ]
    vote_masks = labeling_functions.ballots(pa.array(texts)).to_pylist()
    matches = [
        [name for bit, name in enumerate(labeling_functions.names) if mask >> bit & 1]
        for mask in vote_masks
    ]
    assert matches == [
        ["stupidity"],
        ["french"],
        [],
        ["contempt", "threat"],
        [],
        ["masked profanity"],
    ]
    with pytest.raises(ValueError, match="stems"):
        LabelingFunctions({"too short": ["ab*"]})


def test_repeated_term_threshold_scales_with_text_length():
    texts = [
        "trash",
        "Trash, trashy",
        f"trash trash {generate_text(1, 600)}",
        f"trash trash trash {generate_text(1, 600)}",
    ]
    labeling_functions = LabelingFunctions(
        {"uses": ["trash*"], "dwells": ["trash*+"]}, {}
    )
    assert labeling_functions.ballots(pa.array(texts)).to_pylist() == [
        0b01,
        0b11,
        0b01,
        0b11,
    ]


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    votes = rng.random((len(is_toxic), 6)) < np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.6, 0.5], [0.02] * 5 + [0.1]
    )
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(is_toxic)) < 0.02)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(7)), return_counts=True)
    model = fit_label_model(
        vote_masks, counts, np.zeros((2, len(vote_masks))), voters=7
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[voted].mean() for voted in votes.T], abs=0.02
    )
    assert (
        model.parents[6] == 5
        and model.correlations[5, 6] > 0.8
        and abs(model.correlations[0, 1]) < 0.05
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1100000, 0b0000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_label_model_does_not_mistake_agreement_for_dependency():
    vote_masks = np.array(
        [mask for mask in range(1 << 7) if mask.bit_count() in (0, 3)]
    )
    counts = np.where(
        vote_masks > 0, np.random.default_rng(0).poisson(12, len(vote_masks)), 80_000
    )
    no_vote_posterior, *agreement_posteriors = fit_label_model(
        vote_masks, counts, np.zeros((2, len(vote_masks))), voters=7
    ).posterior(vote_masks)
    assert no_vote_posterior < 0.01 and min(agreement_posteriors) > 0.9


def test_classifier_learns_words_not_covered_by_labeling_functions(spark):
    model = train_toxicity_model(
        make_df(
            spark,
            make_corpus(["idiot", "loser", "scum", "bastard", "trottel", "grobble"]),
        )
    )
    known, unknown, benign = sorted(
        model.score(
            make_df(spark, enumerate(["idiot, scum", "grobble", "w1"]))
        ).collect()
    )
    assert (known.predicted, benign.predicted) == (
        1,
        0,
    ) and unknown.score > 3 * benign.score
    assert not model.features.voters.ballots(pa.array(["grobble"]))[0].as_py()


def test_learns_toxicity_too_rare_for_uniform_sampling(spark):
    rng = random.Random(0)
    insults = ["idiot", "loser", "scum", "bastard", "trottel", "connard", "escoria"]
    rows = [
        (
            n,
            " ".join(
                [generate_text(n, 20, 400), *rng.sample(insults, 3 * (n % 200 == 0))]
            ),
        )
        for n in range(8000)
    ]
    documents = make_df(spark, rows)
    scored_df = (
        train_toxicity_model(documents, bound=SampleLimit(rows=100))
        .score(documents)
        .select("doc_id", "score")
    )
    scores = np.array([score for _, score in sorted(scored_df.collect())])
    assert np.flatnonzero(scores >= 0.3).tolist() == list(range(0, 8000, 200))
    assert scores.mean() == pytest.approx(1 / 200, rel=0.2)


def test_learns_corpus_specific_stems_from_manual_labels(spark, as_if_large):
    rows = make_corpus(
        [f"{stem}{suffix}" for stem in ("zorg", "blävi") for suffix in range(500)]
    )
    labels = [
        *((n, int(n % 9 == 0)) for n in range(450)),
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    model = train_toxicity_model(
        make_df(spark, [*rows, *EDGE_CASE_ROWS]), make_df(spark, labels, LABEL_SCHEMA)
    )
    held_out = [text for _, text in rows[450:]]
    assert predict_labels(spark, model, held_out) == [
        int(n % 9 == 0) for n in range(450, 900)
    ]
    assert predict_labels(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} Zorgling, BLÄVIX!"]
    ) == [0, 1]

    edge_case_results = model.score(make_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(edge_case_results) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.3 and row["odd.name"] == "extra" for row in edge_case_results
    )


def test_model_trained_on_empty_table_predicts_non_toxic(spark):
    model = train_toxicity_model(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert predict_labels(spark, model, ["idiot", ""]) == [0, 0]
    assert model.score(make_df(spark, [])).isEmpty()
