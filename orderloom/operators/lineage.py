"""Dependency lineage of catalogue measures, used to plan their migration to the fact view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.formulas import (
    SOURCE_SEPARATOR,
    SOURCE_TABLES,
    extract_measure_references,
    parse_source_list,
)
from orderloom.functions.text import matching_names
from orderloom.operators import graphs
from orderloom.operators.joins import join_summary

_BITS_PER_MASK = 63


def direct_dependencies(measures: DataFrame) -> DataFrame:
    """Return an edge from each measure to every measure in the same workbook that its formula references.

    Matching is case-insensitive. Duplicate names resolve to the first definition, and unknown names are ignored.
    """
    graph = F.col("workbook_id").alias("graph")
    references = measures.select(
        graph,
        F.col("start_row").alias("src"),
        F.explode(extract_measure_references("formula")),
    )
    definitions = measures.groupBy(graph, F.lower("measure_name").alias("name")).agg(
        F.min("start_row").alias("dst")
    )
    resolved = join_summary(
        references.withColumn("name", F.lower("col")), definitions, ["graph", "name"]
    )
    return resolved.select("graph", "src", "dst")


def dependency_closure(measures: DataFrame) -> DataFrame:
    """Return each measure's direct and transitive dependencies, with the minimum `hops` to each."""
    paths = graphs.shortest_paths(direct_dependencies(measures))
    names = measures.selectExpr(
        "workbook_id AS graph", "start_row AS dst", "measure_name AS needs_name"
    )
    return paths.join(names, ["graph", "dst"]).selectExpr(
        "graph AS workbook_id",
        "src AS start_row",
        "dst AS needs_row",
        "needs_name",
        "hops",
    )


def build_order(
    tagged_measures: DataFrame, source_names: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Return the build level and all upstream sources of measures tagged with `source_names`.

    Level 0 measures depend on no other measure. The level is null for measures in or downstream of a cycle.
    """
    # Encode each source as one bit, using as many bitmask columns as needed.
    bit_positions = {
        name: (f"flags_{index // _BITS_PER_MASK}", index % _BITS_PER_MASK)
        for index, name in enumerate(source_names)
    }
    direct_sources = parse_source_list("sources")
    masks = {}
    for name, (column, bit) in bit_positions.items():
        masks[column] = masks.get(column, 0) + F.when(
            F.array_contains(direct_sources, name), 1 << bit
        ).otherwise(0)
    nodes = tagged_measures.withColumnsRenamed(
        {"workbook_id": "graph", "start_row": "src"}
    )
    flagged = nodes.select(
        "graph", "src", *(mask.alias(column) for column, mask in masks.items())
    )
    propagated = graphs.compute_levels_and_flags(
        flagged, direct_dependencies(tagged_measures)
    )
    all_sources = matching_names(
        {
            name: F.expr(f"getbit({column}, {bit}) = 1")
            for name, (column, bit) in bit_positions.items()
        }
    )
    return nodes.join(propagated, ["graph", "src"]).select(
        F.col("graph").alias("workbook_id"),
        F.col("src").alias("start_row"),
        "measure_name",
        F.col("level").cast("int").alias("build_level"),
        F.array_join(all_sources, SOURCE_SEPARATOR).alias("all_sources"),
    )
