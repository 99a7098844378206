"""Tests for the quality model. All low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.documents import SampleLimit
from orderloom.llm.linear import SparseRows, fit_cumulative_link
from orderloom.llm.quality import text_features, train_quality_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    split_words,
)

RATING_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})


def make_graded_text(doc_id: int) -> str:
    """Generate a text of grade doc_id % 4, with every word corrupted at grade 0 and none at grade 3."""
    words = generate_text(doc_id, 90, vocabulary=300).split()
    return " ".join(
        word if position % 3 < doc_id % 4 else f"{word.upper()}!!"
        for position, word in enumerate(words)
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    dense = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense.ravel(), len(dense))
    model = fit_cumulative_link(
        [(features, np.eye(4)[grades])], width=3, grades=4, penalty=0.1
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_grade_without_examples_has_near_zero_probability():
    features = SparseRows(np.arange(100), np.arange(100) % 2, np.ones(100), 100)
    tail_probs = fit_cumulative_link(
        [(features, np.eye(3)[np.arange(100) % 2 * 2])], 2, 3, 0.1
    ).tail_chances(features)
    assert tail_probs[:2] == pytest.approx(np.array([[0, 0], [1, 1]]), abs=0.02)


def test_text_features_do_not_depend_on_other_texts_in_batch():
    texts = ["a", "a a a b", "", "a b c a b c", "a b c a b c", "c"]
    weights = np.random.default_rng(0).random(1 << 16)
    unbatched_scores = [
        text_features(pa.array([text])).times(weights)[0] for text in texts
    ]
    assert text_features(pa.array(texts)).times(weights) == pytest.approx(
        unbatched_scores
    )


def test_grades_held_out_and_edge_case_rows(spark, as_if_large):
    train_df = make_df(
        spark, [*((n, make_graded_text(n)) for n in range(800)), *EDGE_CASE_ROWS]
    )
    ratings = [
        *((n, n % 4) for n in range(800)),
        (0, 1),
        (1, None),
        (2, 9),
        (None, 3),
        (900, 3),
        (5000, 0),
    ]
    model = train_quality_model(
        train_df,
        make_df(spark, ratings, RATING_SCHEMA),
        grades=4,
        bound=SampleLimit(rows=600),
    )

    held_out = make_df(spark, [(n, make_graded_text(n)) for n in range(1000, 1100)])
    graded = model.grade(held_out, least_grade=2).collect()
    assert all(
        round(row.expected_grade) == row.doc_id % 4
        and row.kept == (row.doc_id % 4 >= 2)
        for row in graded
    )
    assert_same_rows(
        model.select(held_out, least_grade=3), held_out.filter("doc_id % 4 = 3")
    )

    corrupted_suffix_row = (999, f"{LONG_TEXT} {'SPOILT!! ' * 240_000}")
    edge_case_results = model.grade(
        make_df(spark, [*EDGE_CASE_ROWS, corrupted_suffix_row])
    ).collect()
    grades = {row.doc_id: row.expected_grade for row in edge_case_results}
    assert (
        len(edge_case_results) == len(EDGE_CASE_ROWS) + 1
        and grades[999] < grades[906] - 0.3
    )
    assert {
        (row.expected_grade, row.kept)
        for row in edge_case_results
        if not split_words(row.text)
    } == {(0.0, False)}


def test_model_without_ratings_drops_only_blank_texts(spark):
    model = train_quality_model(
        make_df(spark, []), make_df(spark, [], RATING_SCHEMA), grades=3
    )
    assert_same_rows(
        model.select(make_df(spark, [(1, "any"), (2, None)])).select("doc_id"), [(1,)]
    )
    assert model.grade(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="least_grade"):
        model.grade(make_df(spark, []), least_grade=3)
