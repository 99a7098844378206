"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    count_as: str,
    **percentiles: int,
) -> DataFrame:
    """Compute the row count and nearest-rank `percentiles` (output column = percent) for each group.

    Rows are first aggregated into a histogram, so the window processes each distinct value once per group. This suits
    values such as whole minutes, whose cardinality does not grow with the row count.
    """
    histogram = df.groupBy(*group_keys, value_col).agg(F.count("*").alias("hits"))
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("hits").over(group_window.orderBy(value_col)),
            "in_all": F.sum("hits").over(group_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("hits").alias(count_as),
        *(
            F.expr(
                f"min(if(100 * so_far >= {percent} * in_all, {value_col}, NULL)) AS {name}"
            )
            for name, percent in percentiles.items()
        ),
    )
