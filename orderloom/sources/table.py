"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are committed. Each change is therefore written
to a new folder and then committed by publishing a small numbered manifest that lists the folders to read::

    order_level/write=1-3f2a/order_week=2025-09-22/*.parquet
    order_level/write=2-9c1d/order_week=2025-09-29/*.parquet
    order_level/_versions/0000000002.json

A failed run commits nothing, readers never see a partial load, and untouched partitions are not copied. This module
deletes nothing; `Table.superseded_folders` lists what a retention policy may remove. Because the table folder also
contains superseded rows, external readers should query the table through the catalog: see `Table.publish_in`.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orderloom.schemas import DATE, LONG, STRING, schema
from orderloom.sources import catalog
from orderloom.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

FINGERPRINT_COLUMN = "fingerprint"

_WRITE_COLUMN = "write"
_FAILED = "_FAILED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_FILE_ROWS = 5_000


class ConcurrentWriteError(RuntimeError):
    """Raised when another run committed to the table first. The conflicting write is not published."""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column: either an existing column or one derived by the SQL expression `rule`.

    Values must be valid folder names without escaping, such as dates, numbers and hex digests. Rows are shuffled by
    this column before writing, unless `arrive_grouped` indicates that they are already clustered by it.
    """

    column: str
    rule: str | None = None
    data_type: DataType = DATE
    arrive_grouped: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `fingerprint` is SQL for a hash stored with each row, so lookups scan one narrow column."""

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    fingerprint: str | None = None


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 represents a table that does not exist yet.

    `added` lists the folders written by this version. `notes` is metadata that is committed atomically with the rows
    and inherited by later versions, so a job can use it to track its exact progress.
    """

    number: int
    columns: dict
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def partitions(self) -> list[str]:
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def crowded(self, max_folders: int) -> list[str]:
        """Return the partitions that are fragmented across more than `max_folders` folders."""
        return [
            name
            for name, count in Counter(
                map(_parse_partition_value, self.folders)
            ).items()
            if count > max_folders
        ]

    def only(self, partitions: Iterable) -> "Version":
        """Restrict this version to the given partitions, for reading."""
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return Version(
            self.number,
            self.columns,
            [
                path
                for path in self.folders
                if _parse_partition_value(path) in partition_values
            ],
        )

    def only_added(self) -> "Version":
        """Restrict this version to the rows it added, for reading."""
        return Version(self.number, self.columns, self.added)

    def only_kept(self) -> "Version":
        """Restrict this version to the rows inherited from the previous version, for reading."""
        return Version(
            self.number, self.columns, sorted(set(self.folders) - set(self.added))
        )


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


class Table:
    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._is_published(1)

    def current(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so exponential search finds it in a few probes."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._is_published(number),
        )
        return (
            self._load(latest) if latest else Version(0, self.spec.schema.jsonValue())
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read `version`, or the current version by default. Return an empty DataFrame if the table does not exist."""
        version = version or self.current()
        return self.scan(version).selectExpr(
            *(f"`{name}`" for name in version.schema.names)
        )

    def scan(self, version: Version) -> DataFrame:
        """Like `read`, but include the fingerprint and derived partition columns, if any."""
        storage_schema = self._with_partition_column(version)
        if self.spec.fingerprint:
            storage_schema = schema(storage_schema, **{FINGERPRINT_COLUMN: LONG})
        if not version.folders:
            return self.spark.createDataFrame([], storage_schema).limit(0)
        reader = self.spark.read.schema(
            schema(storage_schema, **{_WRITE_COLUMN: STRING})
        ).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in version.folders)
        ).drop(_WRITE_COLUMN)

    def publish_in(self, database: str) -> None:
        """Register the table as a view in a catalog database. Every later commit repoints the view to the new version.

        A derived partition column is exposed for partition pruning in a second view, `<table>_by_<column>`.
        """
        for name, query in self._views(self.current()).items():
            catalog.create_view(self.spark, database, name, query, self.path)
        if not self._files.exists(marker := f"{self.path}/_databases/in-{database}"):
            self._files.create_text(marker, "")

    def create_if_absent(self) -> None:
        if not self.exists():
            self._publish(Version(1, self.spec.schema.jsonValue()))

    def needs_gathering(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle would produce small files on average.

        This scans the columns that determine the partition, so it is intended for DataFrames read directly from files.
        """
        if not self.spec.partitioning:
            return False
        rows_per_file = (
            self._with_derived(df)
            .groupBy(F.spark_partition_id(), self.spec.partitioning.column)
            .count()
        )
        return (rows_per_file.agg(F.avg("count")).first()[0] or 0) < _MIN_FILE_ROWS

    def append(
        self, df: DataFrame, notes: Mapping | None = None, gather: bool = True
    ) -> Version:
        return self.replace_partitions(df, [], self.current(), notes, gather=gather)

    def overwrite(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        new_columns: bool = False,
        gather: bool = True,
    ) -> Version:
        """Replace all rows. If `new_columns` is set, also replace the table schema with that of `df`."""
        base = self.current()
        columns = df.schema.toNullable().jsonValue() if new_columns else base.columns
        return self.replace_partitions(
            df,
            [],
            Version(base.number, columns, notes=base.notes),
            notes,
            gather=gather,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        base: Version,
        notes: Mapping | None = None,
        carried: DataFrame | None = None,
        gather: bool = True,
    ) -> Version:
        """Atomically drop `partitions` from `base` and add the rows of `df`, which may belong to any partition.

        `carried` rows are also added. They are read directly from the table's own files, so they need no shuffle.
        If `gather` is false, `df` is not shuffled either: each task writes a file to every partition it has rows for.
        Raises `ConcurrentWriteError` if the table has changed since `base`, the version that `df` was computed from.
        """
        number = base.number + 1
        dropped_folders = set(base.only(partitions).folders)
        output_df = self._laid_out(df, base.schema, carried, gather)
        folder = f"{_WRITE_COLUMN}={number}-{uuid.uuid4().hex}"
        try:
            added_folders = self._write(output_df, folder)
        except Exception:
            self._files.create_text(f"{self.path}/{folder}/{_FAILED}", "")
            raise
        folders = [
            path for path in base.folders if path not in dropped_folders
        ] + added_folders
        return self._publish(
            Version(
                number,
                base.columns,
                folders,
                added_folders,
                {**base.notes, **(notes or {})},
            )
        )

    def compact(self, max_folders: int = 16, after: int = 0) -> None:
        """Compact the folders added since version `after` in each partition with more than `max_folders` of them."""
        base = self.current()
        excluded_folders = set(self._load(after).folders if after else [])
        recent = replace(
            base,
            folders=[
                folder for folder in base.folders if folder not in excluded_folders
            ],
        )
        fragmented = recent.only(recent.crowded(max_folders))
        if fragmented.folders:
            retained_folders = sorted(set(base.folders) - set(fragmented.folders))
            self.replace_partitions(
                self.read(fragmented), [], replace(base, folders=retained_folders)
            )

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that the latest `keep_versions` versions do not reference and no in-progress write can commit.

        This includes folders left by failed writes, and by killed writes once their version number has been taken.
        """
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        versions = [
            self._load(number) for number in range(1, self.current().number + 1)
        ]
        in_use = {
            folder
            for version in versions[-keep_versions:]
            for folder in version.folders
        }
        published = {folder for version in versions for folder in version.added}
        write_folders = {
            name
            for name in self._files.names_in(self.path)
            if name.startswith(f"{_WRITE_COLUMN}=")
        }
        committed_prefixes = {
            f"{_WRITE_COLUMN}={version.number}" for version in versions
        }
        orphaned = {
            write_folder
            for write_folder in write_folders
            - {folder.partition("/")[0] for folder in published}
            if write_folder.partition("-")[0] in committed_prefixes
            or self._files.exists(f"{self.path}/{write_folder}/{_FAILED}")
        }
        return [
            f"{self.path}/{folder}" for folder in sorted(published - in_use | orphaned)
        ]

    def _laid_out(
        self,
        df: DataFrame,
        columns: StructType,
        carried: DataFrame | None,
        gather: bool,
    ) -> DataFrame:
        """Validate the schema, add derived columns and rebalance if needed to limit the files per partition."""
        expected = {(column.name, column.dataType.simpleString()) for column in columns}
        if mismatches := expected ^ set(df.dtypes):
            raise ValueError(
                f"the rows and table {self.spec.name} differ in these columns: {sorted(mismatches)}"
            )
        df = self._with_derived(df)
        partitioning = self.spec.partitioning
        if gather and partitioning and not partitioning.arrive_grouped:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", partitioning.column)
        return df if carried is None else df.unionByName(self._with_derived(carried))

    def _with_derived(self, df: DataFrame) -> DataFrame:
        if self.spec.fingerprint:
            df = df.withColumn(FINGERPRINT_COLUMN, F.expr(self.spec.fingerprint))
        if (partitioning := self.spec.partitioning) and partitioning.rule:
            df = df.withColumn(partitioning.column, F.expr(partitioning.rule))
        return df

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        target = f"{self.path}/{folder}"
        if not self.spec.partitioning:
            df.write.parquet(target)
            return [folder]
        df.write.partitionBy(self.spec.partitioning.column).parquet(target)
        return [f"{folder}/{name}" for name in self._files.names_in(target)]

    def _publish(self, version: Version) -> Version:
        try:
            self._files.create_text(
                self._version_file(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another run changed table {self.spec.name} first"
            ) from error
        try:
            for marker in self._files.names_in(f"{self.path}/_databases"):
                for name, query in self._views(version).items():
                    catalog.repoint_view(
                        self.spark, marker.removeprefix("in-"), name, query, self.path
                    )
        except Exception:
            # The commit already succeeded. Raising here would cause the caller to apply the change twice.
            log.exception(
                "the catalog still shows an earlier version of table %s", self.spec.name
            )
        return version

    def _views(self, version: Version) -> dict[str, str]:
        view_schemas = {self.spec.name: version.schema}
        if (
            partitioned_schema := self._with_partition_column(version)
        ) != version.schema:
            view_schemas[f"{self.spec.name}_by_{self.spec.partitioning.column}"] = (
                partitioned_schema
            )
        return {
            name: catalog.select_from_folders(
                self.path, version.folders, view_schemas[name]
            )
            for name in view_schemas
        }

    def _with_partition_column(self, version: Version) -> StructType:
        if (partitioning := self.spec.partitioning) and partitioning.rule:
            return schema(
                version.schema, **{partitioning.column: partitioning.data_type}
            )
        return version.schema

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _is_published(self, number: int) -> bool:
        return self._files.exists(self._version_file(number))

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._files.read_text(self._version_file(number))))
