"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Scratch:
    spark: SparkSession
    folder: str

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, row_group_limit: int | None = None) -> DataFrame:
        """Write `rows` and read them back, truncating their lineage and giving the optimizer accurate size statistics.

        Spark decodes thousands of rows per batch, but a batch never spans row groups. For very wide rows, set
        `row_group_limit` to cap the number of rows per Parquet row group.
        """
        path = self.new_path()
        options = (
            {"parquet.block.row.count.limit": row_group_limit}
            if row_group_limit
            else {}
        )
        rows.write.options(**options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_with(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also collect aggregate `metrics` in the same pass."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for results that are needed only within the `with` block."""
    parent = get_shared_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        yield Scratch(spark, folder)


def get_run_scoped_scratch(spark: SparkSession) -> Scratch:
    """Return scratch storage for data that lazily evaluated results depend on. It is cleaned up when the run ends."""
    parent = get_shared_folder(spark)
    return Scratch(spark, FileSystem(spark, parent).folder_of_this_run(parent))


def materialize(rows: DataFrame) -> DataFrame:
    """Store `rows` for the rest of the run."""
    return get_run_scoped_scratch(rows.sparkSession).store(rows)
