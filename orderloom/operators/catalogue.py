"""Build the dashboard measure catalogue from workbook exports in which a formula can span multiple rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.formulas import (
    SOURCE_SEPARATOR,
    SOURCE_TABLES,
    parse_source_list,
    extract_sources,
)
from orderloom.functions.text import has_text

FILE_ORDER = ("workbook_id", "start_row")


def consolidate(lines: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Return one row per measure with its full formula. A row with a table and measure name starts a new measure.

    Partitioning the window by workbook alone would send a large workbook to a single task. Instead, each block of
    `block_rows` rows is scanned independently and combined with the aggregated state of the preceding blocks.
    """
    rows = lines.filter("row_no != 1").withColumns(
        {
            "block": F.floor(F.col("row_no") / block_rows),
            "starts_at": F.when(
                has_text("table_name") & has_text("measure_name"), F.col("row_no")
            ),
        }
    )
    running_window = Window.partitionBy("workbook_id", "block").orderBy("row_no")
    measure_rows = rows.join(
        _state_before_blocks(rows), ["workbook_id", "block"]
    ).withColumns(
        {
            "start_row": F.coalesce(
                F.max("starts_at").over(running_window), "open_measure"
            ),
            "measure_no": F.count("starts_at").over(running_window)
            + F.col("measures_before"),
        }
    )
    formula_line = F.when(has_text("formula"), F.struct("row_no", "formula"))
    return (
        measure_rows.filter("start_row IS NOT NULL")
        .groupBy(*FILE_ORDER, "measure_no")
        .agg(
            F.min_by("table_name", "row_no").alias("table_name"),
            F.min_by("measure_name", "row_no").alias("measure_name"),
            F.array_join(
                F.sort_array(F.collect_list(formula_line))["formula"], "\n"
            ).alias("formula"),
        )
    )


def _state_before_blocks(rows: DataFrame) -> DataFrame:
    blocks = rows.groupBy("workbook_id", "block").agg(
        F.max("starts_at").alias("last_start"), F.count("starts_at").alias("starts")
    )
    preceding_window = (
        Window.partitionBy("workbook_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.select(
        "workbook_id",
        "block",
        F.max("last_start").over(preceding_window).alias("open_measure"),
        F.coalesce(F.sum("starts").over(preceding_window), F.lit(0)).alias(
            "measures_before"
        ),
    )


def tag_sources(
    measures: DataFrame, source_names: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Tag each measure with `sources`, a delimited list of the source tables its formula references."""
    sources = F.array_join(extract_sources("formula", source_names), SOURCE_SEPARATOR)
    return measures.select(
        *FILE_ORDER, "table_name", "measure_name", sources.alias("sources"), "formula"
    )


def source_usage(tagged_measures: DataFrame) -> DataFrame:
    """Count the measures that use each source table. The unpartitioned window only processes one row per source."""
    references = tagged_measures.select(
        F.explode(parse_source_list("sources")).alias("source_name")
    )
    usage = references.groupBy("source_name").agg(F.count("*").alias("measure_count"))
    return usage.withColumn(
        "sort_no", F.row_number().over(Window.orderBy("source_name"))
    )


def first_measures(measures: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` measures in file order."""
    return measures.orderBy(*FILE_ORDER).limit(limit)


def multi_source_examples(tagged_measures: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` measures that reference more than one source table."""
    examples = first_measures(
        tagged_measures.filter(F.size(parse_source_list("sources")) > 1), limit
    )
    example_no = F.row_number().over(Window.orderBy(*FILE_ORDER))
    return examples.select(
        example_no.alias("example_no"), *FILE_ORDER, "measure_name", "sources"
    )
