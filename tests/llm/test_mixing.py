from collections import Counter
from fractions import Fraction

import pytest

from orderloom.llm import mixing, queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, split_words

SKEWED_ROWS = [
    (n, generate_text(n, 1 + n % 23), "hot" if n % 3 else [None, "Z", "a", "é"][n % 4])
    for n in range(240)
]
SKEWED_ROWS += [(240, "three words only", "tiny"), (241, None, "blank")]


def reference_capped_targets(sizes: dict, max_epochs: int = 3) -> dict:
    """Compute per-source targets by repeatedly capping sources at max_epochs and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = Fraction(sum(sizes.values()) - sum(targets.values()))
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return targets | shares
        for source in sources_over_cap:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def test_allocation_matches_target_for_each_source(spark, as_if_large):
    documents = make_df(spark, SKEWED_ROWS)
    mix = mixing.plan_mix(documents, queries.cycling_weights(documents))
    plan = mix.allocation().collect()
    targets = reference_capped_targets(
        sum_by_key((source, len(split_words(text))) for _, text, source in SKEWED_ROWS)
    )
    assert targets["tiny"] == 9
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == {
        source: int(target + 0.5) for source, target in targets.items()
    }
    assert all(
        row.epochs * row.size <= row.taken <= min(row.epochs + 1, 3) * row.size
        for row in plan
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )

    rows = mix.rows().collect()
    texts = {doc_id: text for doc_id, text, _ in SKEWED_ROWS}
    assert sum_by_key(
        (row.doc_id, len(split_words(row.text))) for row in rows
    ) == sum_by_key((r.doc_id, r.taken) for r in plan)
    assert all(
        texts[row.doc_id].startswith(row.text)
        and row["odd.name"] == row.size == "extra"
        for row in rows
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    documents = make_df(spark, SKEWED_ROWS)
    weights = spark.sql(
        "VALUES ('hot', 1), ('Z', 0), ('absent', 5) AS weights(source, weight)"
    )

    def collect_allocation(num_partitions: int, seed: int) -> dict:
        plan = mixing.plan_mix(
            documents.repartition(num_partitions), weights, budget=500, seed=seed
        ).allocation()
        return {
            (row.source, row.doc_id): row.taken
            for row in plan.filter("taken > 0").collect()
        }

    baseline = collect_allocation(1, seed=0)
    assert baseline == collect_allocation(7, seed=0) != collect_allocation(1, seed=1)
    assert sum_by_key(
        (source, word_count) for (source, _), word_count in baseline.items()
    ) == {"hot": 500}


def test_edge_case_rows_are_allocated_up_to_max_epochs(spark):
    documents = make_df(spark, EDGE_CASE_ROWS)
    plan = mixing.plan_mix(
        documents, queries.cycling_weights(documents), budget=10**9, max_epochs=2
    ).allocation()
    expected = [
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(plan.select("doc_id", "size", "taken"), expected)


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    documents = make_df(spark, [(1, " a\tb  c d ", "s")] * 3)
    mix = mixing.plan_mix(documents, queries.cycling_weights(documents), budget=7)
    assert_same_rows(mix.rows().select("text", "epoch"), [(" a\tb", 0)] * 3)


def test_empty_table_produces_empty_mix(spark):
    documents = make_df(spark, [])
    mix = mixing.plan_mix(documents, queries.cycling_weights(documents))
    assert mix.allocation().isEmpty() and mix.rows().isEmpty()
