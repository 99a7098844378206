"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_rules import UNDEFINED, is_six_digits
from orderloom.functions.keys import PROVIDER_KEY_SQL
from orderloom.functions.statuses import DELIVERED
from orderloom.functions.times import week_start

REACH_EXPRESSIONS = {
    "orders": "lower(network_order_id)",
    "providers": PROVIDER_KEY_SQL,
    "buyers": "buyer_np",
    "pincodes": f"nullif(delivery_pincode, '{UNDEFINED}')",
}

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_PERCENTILES = {"p50_mins": 0.5, "p90_mins": 0.9, "p99_mins": 0.99}
_SKETCH_GROUPS = 256


def build_daily_reach_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of each reach metric per order date and category."""

    def build_sketch(expr: str) -> Column:
        # Hash the values first: HLL sketches ignore empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.expr(f"if({expr} IS NULL, NULL, xxhash64({expr}))"), _HLL_LG_CONFIG_K
        )

    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date", "category")
        .agg(
            F.count("*").alias("order_rows"),
            *(
                build_sketch(expr).alias(name)
                for name, expr in REACH_EXPRESSIONS.items()
            ),
        )
    )


def build_reach_aggregates() -> list[Column]:
    """Return aggregate expressions that sum row counts and merge daily sketches into approximate distinct counts."""
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in REACH_EXPRESSIONS
    ]
    return [F.sum("order_rows").alias("order_rows"), *distinct_counts]


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders, providers, buyers and pincodes per category and week.

    Rows with a null `week_start` hold the category's totals across all weeks.
    """
    with_week = sketches.withColumn("week_start", week_start("order_date"))
    return with_week.groupingSets(
        [["category", "week_start"], ["category"]], "category", "week_start"
    ).agg(*build_reach_aggregates())


def estimate_delivery_percentiles(
    orders: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery minutes per seller and category, without interpolation."""
    quantiles = F.percentile_approx(
        "min_diff", list(_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        orders.filter(f"order_status = '{DELIVERED}' AND min_diff > 0")
        .groupBy("seller_np", "category")
        .agg(
            F.count("*").alias("deliveries"),
            *(quantiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        )
    )


def find_frequent_lanes(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every pincode-to-pincode lane with at least `min_share` of the rows, and none below half that share.

    Frequent-items sketches are built in one pass and merged in two stages so that no task receives them all. At this
    sketch size, estimates never undercount and overcount by at most 0.35 * `min_share`, so a threshold of
    0.9 * `min_share` satisfies both guarantees.
    """
    max_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    lanes = orders.filter(
        is_six_digits("seller_pincode") & is_six_digits("delivery_pincode")
    ).selectExpr(
        "bigint(concat(seller_pincode, delivery_pincode)) AS lane",
        f"pmod(spark_partition_id(), {_SKETCH_GROUPS}) AS sketch_group",
    )
    partial_sketches = lanes.groupBy("sketch_group").agg(
        F.expr(f"approx_top_k_accumulate(lane, {max_tracked}) AS sketch"),
        F.count("*").alias("lane_rows"),
    )
    # Group by a constant: combining sketches fails on empty input, which a global aggregate hits in empty partitions.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("lane_rows").alias("total_rows"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(F.col("count") >= 0.9 * min_share * F.col("total_rows"))
        .selectExpr(
            "format_string('%06d', item div 1000000) AS seller_pincode",
            "format_string('%06d', item % 1000000) AS delivery_pincode",
            "count AS estimated_rows",
            "total_rows",
        )
    )
