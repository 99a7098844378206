"""Tests for measure consolidation across blocks and for graph algorithms against reference implementations."""

import random
from functools import cache, reduce
from operator import or_

import pytest

from orderloom import tables
from orderloom.operators import catalogue, graphs, lineage
from orderloom.schemas import INT, LONG, STRING, schema
from orderloom.sources.records import from_records
from orderloom.sources.scratch import materialize, temporary_scratch
from tests.comparison import assert_meets_specification, assert_same_rows

NODES = range(70)


def random_edges(seed: int, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.choice(NODES), rng.choice(NODES)) for _ in range(count)]


def chain(length: int) -> list[tuple[int, int]]:
    nodes = random.Random(length).sample(NODES, length + 1)
    return list(zip(nodes, nodes[1:]))


GRAPH_CASES = {
    "none": [],
    "chain": chain(32),
    "ring": [*chain(20), (chain(20)[-1][1], chain(20)[0][0])],
    "loop beside a chain": [
        (0, 0),
        (1, 0),
        *((node, node + 1) for node in range(2, 19)),
    ],
    "acyclic": [
        tuple(sorted(edge)) for edge in random_edges(1, 200) if edge[0] != edge[1]
    ],
    "wide layers": [
        (src, dst) for src in NODES for dst in NODES if dst // 7 == src // 7 + 1
    ],
    "dense": random_edges(3, 220),
    "sparse": random_edges(2, 75),
}


def compute_shortest_distances(
    start: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def make_edges_df(spark, edges):
    rows = ({"graph": 1, "src": src, "dst": dst} for src, dst in edges)
    return from_records(spark, rows, schema(graph=LONG, src=LONG, dst=LONG))


@pytest.mark.parametrize("block_rows", [1, 2, 7])
def test_consolidates_measures_across_block_boundaries(awkward_lake, block_rows):
    measures = catalogue.consolidate(
        awkward_lake.read(tables.MEASURE_LINES), block_rows
    )
    assert_meets_specification(
        measures, "measure_catalogue_consolidate", awkward_lake.root
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_shortest_paths(spark, shape):
    expected = [
        (1, src, *dst_and_hops)
        for src in NODES
        for dst_and_hops in compute_shortest_distances(src, GRAPH_CASES[shape]).items()
    ]
    assert_same_rows(
        graphs.shortest_paths(make_edges_df(spark, GRAPH_CASES[shape])), expected
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_levels_and_flags(spark, shape):
    edges = GRAPH_CASES[shape]
    reachable = {node: compute_shortest_distances(node, edges) for node in NODES}
    flags = {node: 1 << node % 31 for node in NODES}

    @cache
    def compute_level(node: int) -> int | None:
        if any(descendant in reachable[descendant] for descendant in reachable[node]):
            return None
        return max(
            (1 + compute_level(dst) for src, dst in edges if src == node), default=0
        )

    rows = ({"graph": 1, "src": node, "flags": flags[node]} for node in NODES)
    nodes = from_records(spark, rows, schema(graph=LONG, src=LONG, flags=INT))
    expected = [
        (
            1,
            node,
            compute_level(node),
            reduce(or_, map(flags.get, reachable[node]), flags[node]),
        )
        for node in NODES
    ]
    assert_same_rows(
        graphs.compute_levels_and_flags(nodes, make_edges_df(spark, edges)), expected
    )


@pytest.mark.parametrize("shape", ["none", "chain", "sparse"])
def test_connected_components(spark, shape):
    undirected_edges = GRAPH_CASES[shape] + [edge[::-1] for edge in GRAPH_CASES[shape]]
    roots = {
        node: min([node, *compute_shortest_distances(node, undirected_edges)])
        for node in NODES
    }
    edges = make_edges_df(spark, GRAPH_CASES[shape]).selectExpr("src AS a", "dst AS b")
    with temporary_scratch(spark) as scratch:
        actual = graphs.connected_components(edges, scratch)
        assert_same_rows(actual, [pair for pair in roots.items() if pair[0] != pair[1]])


def test_build_order_tracks_lineage_with_100_sources(spark):
    source_names = [f"Table{index}" for index in range(100)]
    formulas = {
        "A": "Table99[x] + [B]",
        "B": "Table63[x] + [C]",
        "C": "Table0[x] + Table62[x]",
    }
    rows = (
        {
            "workbook_id": 1,
            "start_row": start_row,
            "measure_name": name,
            "formula": formula,
        }
        for start_row, (name, formula) in enumerate(formulas.items(), start=2)
    )
    measure_schema = schema(
        workbook_id=LONG,
        start_row=LONG,
        table_name=STRING,
        measure_name=STRING,
        formula=STRING,
    )
    tagged_measures = catalogue.tag_sources(
        from_records(spark, rows, measure_schema), source_names
    )
    expected = [
        (1, 2, "A", 2, "Table0, Table62, Table63, Table99"),
        (1, 3, "B", 1, "Table0, Table62, Table63"),
        (1, 4, "C", 0, "Table0, Table62"),
    ]
    assert_same_rows(
        lineage.build_order(materialize(tagged_measures), source_names), expected
    )
