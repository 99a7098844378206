import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import near_dedup, shingles
from orderloom.llm.near_dedup import MinHash, _CandidateLinker, near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    split_lowercase_words,
    generate_text,
)


def shingle_set(text: str | None) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingle_set(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(doc_shingles), min_id, row[0] == min_id)
        for row, doc_shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def assert_matches_brute_force(spark, rows: list[tuple]) -> list[tuple]:
    expected = brute_force_near_dedup(rows)
    assert_same_rows(near_duplicates(make_df(spark, rows)).drop("text_key"), expected)
    return expected


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs compared in each pass."""
    counts = []
    original_links = _CandidateLinker._links

    def spy_links(linker, pairs):
        counts.append(pairs.distinct().count())
        return original_links(linker, pairs)

    monkeypatch.setattr(_CandidateLinker, "_links", spy_links)
    return counts


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    chain_words = generate_text(3, 200).split()
    at_threshold = [(1, " ".join(words_a)), (2, " ".join(words_a[:79]).upper())]
    below_threshold = [(3, " ".join(words_b)), (4, " ".join(words_b[:78]))]
    chain = [
        (20 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(9)
    ]
    extra_edge_cases = [
        (5, f"{LONG_TEXT} and more"),
        (6, LONG_TEXT[: len(LONG_TEXT) // 2]),
        (None, "one"),
    ]
    expected = assert_matches_brute_force(
        spark,
        [*at_threshold, *below_threshold, *chain, *extra_edge_cases, *EDGE_CASE_ROWS],
    )
    assert [component for _, _, component, _ in expected[:16]] == [
        1,
        1,
        3,
        4,
        *[12] * 9,
        5,
        6,
        903,
    ]


def test_large_lsh_buckets_miss_no_matches(
    spark, as_if_large, compared_pairs, monkeypatch
):
    """All texts share a long prefix and differ in a few random parts, so only some pairs reach the threshold."""
    monkeypatch.setattr(near_dedup, "_PIVOT_GROWTH", 3)
    parts = [generate_text(seed, 9) for seed in range(40)]
    rng = random.Random(5)
    rows = [
        (n, " ".join([generate_text("shared", 90), *sorted(rng.sample(parts, 3))]))
        for n in range(260)
    ]
    expected = assert_matches_brute_force(spark, rows)
    assert (
        1 < sum(is_kept for *_, is_kept in expected) < 200 and len(compared_pairs) > 2
    )


def test_duplicates_and_boilerplate_avoid_all_pairs_comparison(spark, compared_pairs):
    near_duplicate_rows = [
        (n, apply_random_edits(generate_text("hot", 200), 1 + n % 2, n))
        for n in range(300)
    ]
    boilerplate_rows = [
        (n, f"{generate_text('footer', 80)} {generate_text(n, 20)}")
        for n in range(300, 600)
    ]
    exact_duplicate_rows = [(n, generate_text("copy", 30)) for n in range(600, 900)]
    expected = assert_matches_brute_force(
        spark, [*near_duplicate_rows, *boilerplate_rows, *exact_duplicate_rows]
    )
    assert sum(is_kept for *_, is_kept in expected) == 302
    assert sum(compared_pairs) < 10 * 600


def test_empty_table(spark):
    assert near_duplicates(make_df(spark, [])).isEmpty()


def test_signature_agreement_estimates_jaccard_similarity(spark):
    texts = [
        text
        for n in range(100)
        for text in (
            generate_text(n, 104),
            " ".join(generate_text(n, 104).split()[:79]),
        )
    ]
    minhash = MinHash()
    signatures_df = make_df(spark, enumerate(texts)).select(
        "doc_id", shingles.sketch(5, minhash.hashes, 0).signature
    )
    signatures = np.stack(
        [
            np.frombuffer(signature, np.uint16)
            for _, signature in sorted(signatures_df.collect())
        ]
    )
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (
        agreement.mean() == pytest.approx(0.75 * minhash.hashes, abs=3)
        and agreement.std() < 8.5
    )
    assert agreement.min() >= minhash.least_agreement and minhash.miss_chance < 3e-6
