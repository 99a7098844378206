"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to an aggregate with one row per key. The columns of `df` come first, in their original order.

    Spark broadcasts the summary if it is small enough. Otherwise, skew join optimisation can split a hot key of `df`
    across tasks, but only if both sides come directly from a shuffle, and an aggregate already partitioned by the join
    keys would not be reshuffled. Adding a hash of the keys to the join condition forces that shuffle, and lets the
    sort compare a number before any strings.
    """
    summary_keys = [f"summary_{name}" for name in keys]
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(summary_keys)})"]
    conditions += [
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in zip(keys, summary_keys)
    ]
    renamed = summary.withColumnsRenamed(dict(zip(keys, summary_keys)))
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*summary_keys)
