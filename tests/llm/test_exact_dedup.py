import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup
from orderloom.llm.exact_dedup import (
    Snapshot,
    exact_duplicates,
    find_duplicate_candidates,
    find_new_documents,
)
from orderloom.llm.fuse_filter import FuseFilter
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_df


@pytest.fixture
def seal(spark, tmp_path):
    def create_snapshots(*batches: list[tuple], **options) -> list[Snapshot]:
        return [
            Snapshot.seal(make_df(spark, rows), f"{tmp_path}/{n}", **options)
            for n, rows in enumerate(batches)
        ]

    return create_snapshots


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, results = defaultdict(list), []
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 11_501, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert size < 100_000 or fuse_filter.table.nbytes < 1.2 * size


def test_finds_duplicates_within_and_across_batches(seal, as_if_large):
    first = [*((n, f"text {n % 40}") for n in range(0, 300, 2)), *EDGE_CASE_ROWS]
    second = [
        *((n, f"text {n % 70}") for n in range(1, 300, 2)),
        (950, LONG_TEXT + "."),
        EDGE_CASE_ROWS[7],
        (951, "One"),
    ]
    third = [
        *((n, "text 2") for n in range(-200, 0)),
        (952, LONG_TEXT),
        (None, "one"),
        (None, "a text without an id"),
    ]
    actual = exact_duplicates(seal(first, second, third, bucket_rows=4))
    assert_same_rows(
        actual.drop("text_key"), reference_exact_dedup([*first, *second, *third])
    )


def test_deduplicates_larger_batch_against_reopened_snapshot(seal, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_PROBES_PER_TASK", 500)
    snapshot, batch = seal(
        [(n, str(n)) for n in range(200)], [(n, str(n // 2)) for n in range(300, 6000)]
    )
    reopened = Snapshot(snapshot.documents, snapshot.path)
    assert 50 <= find_duplicate_candidates(batch, reopened).count() < 80
    assert_same_rows(
        find_new_documents(batch, [reopened]),
        batch.documents.filter("doc_id >= 400 AND doc_id % 2 = 1"),
    )


def test_hash_collisions_are_not_treated_as_duplicates(seal, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest", lambda: F.length("text").cast("string").cast("binary")
    )
    actual = exact_duplicates(
        seal([(1, "cat"), (2, "bird")], [(3, "dog"), (4, "bird")])
    )
    assert_same_rows(
        actual.select("doc_id", "keep_id"), [(1, 1), (2, 4), (3, 3), (4, 4)]
    )


def test_empty_batches(seal):
    empty, non_empty = seal([], [(1, "alone")])
    assert exact_duplicates([empty]).isEmpty()
    for snapshots in ([empty, non_empty], [non_empty, empty]):
        assert_same_rows(
            exact_duplicates(snapshots).drop("text_key"),
            reference_exact_dedup([(1, "alone")]),
        )
