"""Row-level helpers shared across pipelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.days import DayRange
from orderloom.functions.times import timestamp_text_in_days


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to cover the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def filter_by_update_day(feed: DataFrame, days: DayRange) -> DataFrame:
    """Filter either raw feed to rows updated within `days`. Rows with malformed dates are dropped downstream."""
    return feed.filter(timestamp_text_in_days("row_updated_at", days))


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as stored tables do not distinguish the two."""
    return df.selectExpr(
        *(
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by `order_by` for each key.

    Uses an aggregation rather than a window to get partial aggregation before the shuffle: each task emits one row
    per key, however many versions the key has.
    """
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest = F.max_by(F.expr(f"struct({value_cols_sql})"), F.struct(*order_by)).alias(
        "latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def repeat_rows(df: DataFrame, count_col: str, piece: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be at least 1.

    Large counts are split into chunks of size `piece` and repartitioned before exploding, to spread work across tasks.
    """
    output_cols = [name for name in df.columns if name != count_col]
    chunks = df.withColumn(
        "made_before", F.expr(f"explode(sequence(0, {count_col} - 1, {piece}))")
    )
    copy_no = F.expr(f"explode(sequence(1, least({count_col} - made_before, {piece})))")
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy_no", copy_no)
        .selectExpr(*output_cols)
    )
