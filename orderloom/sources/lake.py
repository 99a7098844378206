"""Read-only access to the data lake's Parquet datasets, with schema validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.filesystem import FileSystem
from orderloom.sources.table import TableSpec


class SchemaError(ValueError):
    """Raised when a declared column is missing from a dataset or has the wrong type."""


def check_schema(actual_schema: StructType, spec: TableSpec) -> None:
    """Validate a schema against `spec`. Spark reads missing columns as nulls, which would silently corrupt results."""
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in spec.schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{spec.name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Lake:
    """Reader for a data lake that stores each dataset as a `<name>.parquet` file or directory under `root`."""

    spark: SparkSession
    root: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read and validate a dataset, returning its declared columns in schema order."""
        df = self.spark.read.parquet(self.path(spec))
        check_schema(df.schema, spec)
        return df if df.columns == spec.schema.names else df.select(*spec.schema.names)

    def stream(self, spec: TableSpec, files_per_batch: int = 10_000) -> DataFrame:
        """Return a streaming DataFrame over the dataset's existing and newly arriving files."""
        path = self.path(spec)
        fs = FileSystem(self.spark, path)
        if fs.names_in(path):
            self.read(spec)
        if fs.is_file(path):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            path = f"{self.root}/{{{spec.name}}}.parquet"
        return (
            self.spark.readStream.schema(spec.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )
