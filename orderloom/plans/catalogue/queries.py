"""Queries for the measure catalogue."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import catalogue_build
from orderloom.operators import catalogue, lineage
from orderloom.plans.trial import create_trial_environment
from orderloom.sources.lake import Lake
from orderloom.sources.scratch import materialize
from orderloom.tables import MEASURE_LINES


def _load_measures(spark: SparkSession, lake_dir: str) -> DataFrame:
    return catalogue.consolidate(Lake(spark, lake_dir).read(MEASURE_LINES))


def measure_catalogue_consolidate(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write and return the consolidated catalogue, with one row per measure."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    return catalogue_build.write_consolidated_catalogue(
        warehouse, lake.read(MEASURE_LINES)
    )


def measure_catalogue_sources(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write and return the catalogue with each measure tagged with its source tables."""
    lake, warehouse = create_trial_environment(spark, lake_dir)
    catalogue_build.write_consolidated_catalogue(warehouse, lake.read(MEASURE_LINES))
    return catalogue_build.write_tagged_catalogue(warehouse)


def measure_source_usage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the measures that use each source table."""
    return catalogue.source_usage(
        catalogue.tag_sources(_load_measures(spark, lake_dir))
    )


def measure_multi_source_examples(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the first five measures with more than one source table."""
    return catalogue.multi_source_examples(
        catalogue.tag_sources(_load_measures(spark, lake_dir))
    )


def measure_dependency_closure(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each measure."""
    return lineage.dependency_closure(materialize(_load_measures(spark, lake_dir)))


def measure_build_order(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the build order of the measures, with all source tables for each."""
    return lineage.build_order(
        materialize(catalogue.tag_sources(_load_measures(spark, lake_dir)))
    )
