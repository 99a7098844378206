"""Register Parquet directories as views in the Spark catalog so that any session can query them.

Each view lists its directories explicitly. Spark resolves it on every query, so readers never need to refresh.
Views persist across sessions, and across applications when a metastore is configured.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def select_from_folders(root: str, subdirs: Sequence[str], columns: StructType) -> str:
    """Build a SELECT statement over the Parquet files in the given subdirectories of `root`."""
    column_types = {
        quote_identifier(column.name): column.dataType.simpleString()
        for column in columns
    }
    select_list = ", ".join(
        f"CAST({name if subdirs else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    if not subdirs:
        return f"SELECT {select_list} WHERE false"
    # Pass one literal path: given only a glob, Spark checks it for streaming metadata and warns on every query.
    first_dir, *other_dirs = subdirs
    options = {"basePath": root} | (
        {"path": f"{root}/{{{','.join(other_dirs)}}}"} if other_dirs else {}
    )
    options_sql = ", ".join(
        f"'{name}' = {_quote_literal(value)}" for name, value in options.items()
    )
    return f"SELECT {select_list} FROM parquet.{quote_identifier(f'{root}/{first_dir}')} WITH ({options_sql})"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def create_view(
    spark: SparkSession, database: str, name: str, query: str, source: str
) -> None:
    """Create or replace a view, recording `source` in its comment."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(database, name)} COMMENT {_quote_literal(source)} AS {query}"
    )


def repoint_view(
    spark: SparkSession, database: str, name: str, query: str, source: str
) -> None:
    """Update a view's query if the view still exists and its comment matches `source`."""
    view = quote_identifier(database, name)
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == source
    ):
        spark.sql(f"ALTER VIEW {view} AS {query}")


def quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
