"""Order volume reports: measures cube, daily trend, backlog history and top providers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.days import ONE_DAY, DayRange
from orderloom.functions import tallies
from orderloom.functions.keys import provider_key
from orderloom.functions.statuses import CANCELLED, DELIVERED, IN_PROCESS
from orderloom.functions.times import week_start
from orderloom.sources.scratch import materialize

_CUBE_DIMENSIONS = ("week_start", "seller_np", "buyer_np", "category")


def measures_cube(facts: DataFrame) -> DataFrame:
    """Aggregate the main measures over all 16 grouping sets of week, seller, buyer and category.

    `rolled_up` is the grouping ID bitmask (8, 4, 2 and 1 respectively), which distinguishes totals from real nulls.
    A cube expands its input 16 times, and again for each distinct count, so the facts are scanned once and
    pre-aggregated: to one row per cell and provider for the provider count, and one row per cell for other measures.
    """
    with_week = facts.withColumn("week_start", week_start("order_date"))
    provider_totals = materialize(
        with_week.groupBy(*_CUBE_DIMENSIONS, "provider_key").agg(
            *tallies.sum_counts("confirmed", "delivered", "cancelled"),
            F.sum("avg_delivery_mins").alias("minutes"),
            F.count("avg_delivery_mins").alias("timed"),
        )
    )
    additive_measures = ("confirmed", "delivered", "cancelled", "minutes", "timed")
    cell_totals = provider_totals.groupBy(*_CUBE_DIMENSIONS).agg(
        *tallies.sum_counts(*additive_measures), F.col("buyer_np").alias("buyer")
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    totals_cube = cell_totals.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id,
        *tallies.sum_counts(*additive_measures),
        F.count_distinct("buyer").alias("buyers"),
    )
    provider_cube = provider_totals.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id, F.count_distinct("provider_key").alias("providers")
    )
    return (
        totals_cube.unionByName(provider_cube, allowMissingColumns=True)
        .groupBy("rolled_up", *_CUBE_DIMENSIONS)
        .agg(
            *tallies.sum_counts(
                "confirmed", "delivered", "cancelled", "buyers", "providers"
            ),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_delivery_mins"),
        )
    )


def daily_trend(orders: DataFrame, days: DayRange) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date order counts and week-over-week growth per category.

    Dates in `days` without orders are zero-filled. The windows operate on one row per category and calendar day.
    """
    lookback_start = min(days.first - timedelta(days=13), days.first.replace(day=1))
    # Null out dates outside the period instead of filtering, so their categories still appear in the output.
    day = F.when(
        F.col("order_date").between(lookback_start, days.last), F.col("order_date")
    )
    daily_counts = orders.groupBy("category", day.alias("day")).agg(
        tallies.orders().alias("orders")
    )
    map_entry = F.when(F.isnotnull("day"), F.struct("day", "orders"))
    series = daily_counts.groupBy("category").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("orders_on")
    )
    date_spine = F.explode(F.sequence(F.lit(lookback_start), F.lit(days.last))).alias(
        "order_date"
    )
    zero_filled = series.select("*", date_spine).selectExpr(
        "order_date",
        "category",
        "coalesce(try_element_at(orders_on, order_date), 0) AS orders",
    )

    category_window = Window.partitionBy("category").orderBy("order_date")
    month_window = Window.partitionBy(
        "category", F.trunc("order_date", "month")
    ).orderBy("order_date")
    current_7d, previous_7d = (
        F.sum("orders").over(category_window.rowsBetween(end - 6, end))
        for end in (0, -7)
    )
    return zero_filled.withColumns(
        {
            "orders_7d": current_7d,
            "month_to_date": F.sum("orders").over(month_window),
            "week_growth": F.try_divide(current_7d, previous_7d) - 1,
        }
    ).filter(F.col("order_date") >= days.first)


def compute_backlog_history(orders: DataFrame, days: DayRange) -> DataFrame:
    """Count opened and closed orders, and end-of-day backlog and overdue orders, per seller and date in `days`.

    To avoid exploding an order into one row per open day, it emits events when it opens, falls due and closes. The
    backlog is a running sum over one row per seller and day. Earlier events are assigned to the day before the range
    as an opening balance.
    """
    status = F.col("order_status")
    opened_on = F.to_date("created_at")
    valid_orders = orders.filter(
        F.isnotnull("created_at") & status.isin(DELIVERED, CANCELLED, IN_PROCESS)
    )
    closed_on = F.when(
        status != IN_PROCESS, F.greatest(opened_on, F.to_date("updated_at"))
    )
    due_on = F.when(
        F.isnotnull("promised_at"), F.greatest(opened_on, F.to_date("promised_at"))
    )
    overdue_cleared_on = F.when(
        F.isnotnull(due_on) & F.isnotnull(closed_on), F.greatest(due_on, closed_on)
    )
    event_dates = {
        "opened": opened_on,
        "closed": closed_on,
        "due": due_on,
        "met": overdue_cleared_on,
    }
    events = F.array(
        *(
            F.struct(F.lit(name).alias("event"), event_date.alias("on"))
            for name, event_date in event_dates.items()
        )
    )

    baseline_date = days.first - ONE_DAY
    # Events that fall after the range or never occur get a null day, so their sellers still appear in the output.
    day = F.when(
        F.col("on") <= days.last, F.greatest("on", F.lit(baseline_date))
    ).alias("day")
    event_counts = (
        tallies.orders(f"event = '{name}'").alias(name) for name in event_dates
    )
    daily_counts = (
        valid_orders.select("seller_np", "no_key", F.inline(events))
        .groupBy("seller_np", day)
        .agg(*event_counts)
    )
    map_entry = F.when(F.isnotnull("day"), F.struct("day", F.struct(*event_dates)))
    series = daily_counts.groupBy("seller_np").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("events_on")
    )
    date_spine = F.explode(F.sequence(F.lit(baseline_date), F.lit(days.last))).alias(
        "report_day"
    )
    count_exprs = (
        f"coalesce(try_element_at(events_on, report_day).{name}, 0) AS {name}"
        for name in event_dates
    )
    zero_filled = series.select("*", date_spine).selectExpr(
        "report_day", "seller_np", *count_exprs
    )
    cumulative_window = Window.partitionBy("seller_np").orderBy("report_day")
    balances = {
        "backlog": F.sum(F.expr("opened - closed")),
        "overdue": F.sum(F.expr("due - met")),
    }
    running_totals = zero_filled.withColumns(
        {name: total.over(cumulative_window) for name, total in balances.items()}
    )
    return running_totals.filter(F.col("report_day") > baseline_date).drop("due", "met")


def rank_top_providers(
    orders: DataFrame, top_n: int = 10, buckets: int = 1024
) -> DataFrame:
    """Return each category's `top_n` providers by order count, with their category share and cancellation rate.

    One category can hold most of the providers. To avoid skew, they are first ranked and totalled within `buckets`
    hash buckets per category, and only each bucket's top rows are shuffled to one task for the final ranking.
    """
    provider_totals = (
        orders.dropna(subset=["category", "seller_np", "provider_id"])
        .groupBy("category", provider_key().alias("provider_key"))
        .agg(
            tallies.orders().alias("orders"),
            tallies.count_orders_with_status(CANCELLED).alias("cancelled"),
        )
        .filter("orders > 0")
    )

    def select_top_n(
        candidates: DataFrame, window: WindowSpec, sum_column: Column
    ) -> DataFrame:
        rank = F.row_number().over(window.orderBy(F.desc("orders"), "provider_key"))
        ranked = candidates.withColumns(
            {"place": rank, "total": F.sum(sum_column).over(window)}
        )
        return ranked.filter(F.col("place") <= top_n)

    bucketed = provider_totals.withColumn(
        "bucket", F.pmod(F.xxhash64("provider_key"), F.lit(buckets))
    )
    top_per_bucket = select_top_n(
        bucketed, Window.partitionBy("category", "bucket"), F.col("orders")
    )
    deduplicated_bucket_total = F.when(F.col("place") == 1, F.col("total"))
    return select_top_n(
        top_per_bucket, Window.partitionBy("category"), deduplicated_bucket_total
    ).selectExpr(
        "category",
        "place",
        "provider_key",
        "orders",
        "orders / total AS category_share",
        "cancelled / orders AS cancel_rate",
    )
