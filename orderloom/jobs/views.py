"""The tables and views that SQL users and dashboards query."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import tables
from orderloom.days import parse_day
from orderloom.functions.statuses import DELIVERED
from orderloom.operators import facts
from orderloom.sources import catalog
from orderloom.sources.table import TableSpec
from orderloom.sources.warehouse import Warehouse

DATABASE = "orderloom"
RECENT_VIEW = "recent_orders_view"
FACT_VIEW = "order_status_fact"


def publish_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec], database: str = DATABASE
) -> None:
    """Register tables in a Spark catalog `database`, so that every session can read their current rows."""
    catalog.create_database(
        warehouse.spark, database, warehouse.path("_catalog", database)
    )
    for spec in specs:
        warehouse.table(spec).publish_in(database)


def publish_views(
    warehouse: Warehouse,
    since: str | date,
    as_of: datetime | None = None,
    database: str = DATABASE,
) -> None:
    """Create or replace both views and their underlying order table in a Spark catalog `database`.

    The views persist across sessions and reflect later loads from any session that shares the catalog.
    """
    start_date_sql = f"DATE '{parse_day(since)}'"
    week_col = tables.ORDER_WEEK
    publish_tables(warehouse, [tables.ORDER_LEVEL], database)
    orders_table = catalog.quote_identifier(
        database, f"{tables.ORDER_LEVEL.name}_by_{week_col}"
    )
    is_recent = f"order_date >= {start_date_sql} AND {week_col} >= string(trunc({start_date_sql}, 'week'))"
    queries = {
        RECENT_VIEW: f"SELECT {', '.join(facts.RECENT_COLUMNS)} FROM {orders_table} WHERE {is_recent}",
        FACT_VIEW: f"SELECT {', '.join(facts.fact_columns(as_of))} FROM {catalog.quote_identifier(database, RECENT_VIEW)}",
    }
    for name, query in queries.items():
        catalog.create_view(warehouse.spark, database, name, query, warehouse.root)


def create_temp_views(
    warehouse: Warehouse, since: str | date, as_of: datetime | None = None
) -> None:
    """Create both views as temp views over the current snapshot of the orders. Published views are not affected."""
    orders_df = warehouse.read(tables.ORDER_LEVEL)
    start_date = parse_day(since)
    facts.recent_orders(orders_df, start_date).createOrReplaceTempView(RECENT_VIEW)
    facts.order_status_fact(orders_df, start_date, as_of).createOrReplaceTempView(
        FACT_VIEW
    )


def row_counts(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """Count the `rows` of each published table or view and, if it contains orders, how many are `delivered`."""

    def build_count_query(name: str) -> str:
        source = catalog.quote_identifier(database, name)
        columns = spark.table(source).columns
        delivered_expr = (
            "delivered"
            if "delivered" in columns
            else f"if(order_status = '{DELIVERED}', no_key, 0)"
        )
        delivered_agg = (
            f"coalesce(sum({delivered_expr}), 0)"
            if "order_status" in columns
            else "bigint(NULL)"
        )
        return f"SELECT '{name}' AS object_name, count(*) AS rows, {delivered_agg} AS delivered FROM {source}"

    return spark.sql(" UNION ALL ".join(map(build_count_query, names)))


def run_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping | None = None,
    **dataframes: DataFrame,
) -> DataFrame:
    """Run a SQL query, binding `parameters` to its `:name` markers as values, never as SQL. A missing one is an error.

    The query can reference the session's views, and each of `dataframes` as `{name}`.
    """
    return spark.sql(query, args=dict(parameters or {}), **dataframes)
