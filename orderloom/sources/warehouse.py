"""Access the warehouse tables that the jobs maintain."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.table import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    """Tables, streaming checkpoints and saved models under a root folder accessible to all executors."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the warehouse needs a root folder")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.name), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table. Return an empty DataFrame if it does not exist yet."""
        return self.table(spec).read()

    def read_existing(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table. Raise `FileNotFoundError` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"there is no table {spec.name} in {self.root}")
        return table.read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table, creating it if needed, and return the stored rows."""
        table = self.table(spec)
        return table.read(table.overwrite(df))
