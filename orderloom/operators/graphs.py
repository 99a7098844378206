"""Graph algorithms implemented with joins and aggregations.

None has a depth limit, and on long chains the number of iterations is logarithmic in the chain length. Each iteration
is checkpointed to shared storage, which keeps query plans short and limits recomputation after an executor failure
to part of one iteration.

The directed algorithms take edges `(graph, src, dst)`, where node IDs are scoped to each `graph`.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import (
    Scratch,
    get_run_scoped_scratch,
    materialize,
    temporary_scratch,
)

# With up to this many paths per node, doubling the path length causes little redundant work.
_NARROW_WIDTH_THRESHOLD = 4


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` of the undirected edges `(a, b)` to its `root`, the smallest node in its component.

    Root nodes are omitted from the result. Implements the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows and adjacency lists are never collected.
    Intermediate and final results are stored in `scratch`.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
    )
    while True:
        deduplicated = edges.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = scratch.store_with(deduplicated, moved=F.count_if("moved"))
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    return join_summary(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable `(graph, src, dst)` with its minimum `hops`. A node in a cycle reaches itself.

    Uses path doubling: once all shortest paths up to length n are known, any longer one up to 2n is a path of length n
    followed by a known path. Wide graphs use a smaller step, because doubling would generate many duplicate paths.
    Each iteration stores only the newly discovered paths.
    """
    scratch = get_run_scoped_scratch(edges.sparkSession)
    keys = ["graph", "src", "dst"]
    frontier, metrics = scratch.store_with(
        edges.distinct().withColumn("hops", F.lit(1)),
        width=_approx_paths_per_node(F.lit(True)),
    )
    paths, max_hops = frontier, 1
    while metrics["width"]:
        step = math.ceil(max_hops * min(1, _NARROW_WIDTH_THRESHOLD / metrics["width"]))
        candidates = _extend_paths(
            frontier.filter(F.col("hops") == max_hops),
            paths.filter(F.col("hops") <= step),
        )
        new_paths = (
            candidates.groupBy(*keys)
            .agg(F.min("hops").alias("hops"))
            .join(paths, keys, "anti")
        )
        max_hops += step
        frontier, metrics = scratch.store_with(
            new_paths, width=_approx_paths_per_node(F.col("hops") == max_hops)
        )
        paths = paths.unionByName(frontier)
    return paths


def compute_levels_and_flags(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's `level` and the bitwise OR of each flag column over the node and its descendants.

    `nodes` has columns `(graph, src, *flags)`. The level is the length of the longest path from the node, or null if
    it reaches a cycle. Each iteration searches one stride deeper by merging the state at the ends of walks of that
    length, so the transitive closure is never built. Doubling the stride costs as many iterations as there are walks
    per node, so it is deferred until that cost is amortised.
    """
    with temporary_scratch(nodes.sparkSession) as scratch:
        return materialize(_compute_levels_and_flags(nodes, edges, scratch))


def _compute_levels_and_flags(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    flag_cols = [name for name in nodes.columns if name not in ("graph", "src")]
    # Rows with a null `dst` hold each node's accumulated state. All other rows are walks.
    node_state = nodes.selectExpr(
        "graph", "src", "bigint(NULL) AS dst", "0L AS hops", *flag_cols
    )
    walks = edges.distinct().selectExpr(
        "graph", "src", "dst", "1L AS hops", *(f"0 AS {name}" for name in flag_cols)
    )
    is_walk = F.isnotnull("dst")
    state, metrics = scratch.store_with(
        node_state.union(walks),
        width=_approx_paths_per_node(is_walk),
        unfinished=F.count_if(~is_walk),
    )
    max_hops, stride, iterations_at_stride = 0, 1, 0
    while True:
        max_hops = max_hops + stride
        iterations_at_stride = iterations_at_stride + 1
        if metrics["width"] <= _NARROW_WIDTH_THRESHOLD * iterations_at_stride:
            retained = state.filter(~is_walk)
            suffixes = state
            stride = 2 * stride
            iterations_at_stride = 0
        else:
            retained, suffixes = state, state.filter(~is_walk)
        prev_flags = {f"had_{name}": F.col(name) for name in flag_cols}
        merged = (
            retained.withColumns(prev_flags)
            .unionByName(
                _extend_paths(state.filter(is_walk), suffixes), allowMissingColumns=True
            )
            .groupBy("graph", "src", "dst")
            .agg(
                F.max("hops").alias("hops"),
                *(F.bit_or(name).alias(name) for name in (*flag_cols, *prev_flags)),
            )
        )
        is_unfinished = ~is_walk & (F.col("hops") == max_hops)
        prev_unfinished = metrics["unfinished"]
        merged, metrics = scratch.store_with(
            merged,
            width=_approx_paths_per_node(is_walk),
            unfinished=F.count_if(is_unfinished),
            gained=F.count_if(
                reduce(
                    or_,
                    (
                        current != F.col(prev_name)
                        for prev_name, current in prev_flags.items()
                    ),
                    F.lit(False),
                )
            ),
        )
        state = merged.drop(*prev_flags)
        # Finite levels are contiguous, so if no node finished in this iteration, the remaining nodes never will.
        if not metrics["unfinished"] or (
            metrics["unfinished"] == prev_unfinished and not metrics["gained"]
        ):
            level = F.when(~is_unfinished, F.col("hops"))
            return state.filter(~is_walk).select(
                "graph", "src", level.alias("level"), *flag_cols
            )


def _approx_paths_per_node(condition: Column) -> Column:
    """Estimate the mean number of paths per source node among paths matching `condition`, or 0 if none match."""
    source_count = F.approx_count_distinct(
        F.when(condition, F.xxhash64("graph", "src"))
    )
    return F.count_if(condition) / F.greatest(source_count, F.lit(1))


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate paths where `prefixes.dst` equals `suffixes.src`, summing `hops` and keeping other suffix columns."""
    incoming = prefixes.selectExpr("graph", "src", "dst AS via", "hops AS hops_to_via")
    joined = incoming.join(suffixes.withColumnRenamed("src", "via"), ["graph", "via"])
    return joined.withColumn("hops", F.col("hops_to_via") + F.col("hops")).drop(
        "via", "hops_to_via"
    )
