"""Headerless CSV I/O for database bulk loads. Quotes are escaped by doubling and nulls are empty fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Set explicitly, because line separator auto-detection also rewrites line breaks inside quoted fields on read.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 500_000, by: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory, partitioned by the `by` columns. Empty strings are written as nulls.

    Multiline CSV files are not splittable, so `rows_per_file` also bounds the work of a task that reads one.
    """
    # Readers strip a BOM at the start of a file. Making it the comment character quotes fields that start with one.
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", comment="\ufeff", maxRecordsPerFile=rows_per_file
    )
    writer.partitionBy(*by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV fields by position. A record with the wrong field count or an unparseable value fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
