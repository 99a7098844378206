"""Data quality checks for the raw feeds. Rows that share a record ID are duplicates of the same record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import tallies
from orderloom.functions.feed_rules import is_rejected
from orderloom.functions.keys import ORDER_KEY
from orderloom.functions.text import (
    all_of,
    any_of,
    join_sorted,
    first_match,
    has_text,
    matching_names,
    null_if_empty,
)
from orderloom.functions.times import (
    is_garbled_time,
    parse_date_prefix,
    parse_timestamp,
)
from orderloom.schemas import (
    LOGISTICS_FEED_TIMESTAMP_COLUMNS,
    ORDER_FEED_TIMESTAMP_COLUMNS,
)


def build_order_checks() -> dict[str, Column]:
    """Map each order feed check to its failure condition. Failing records would be dropped or distort metrics."""
    earliest_end = F.least(
        *(
            parse_timestamp(name)
            for name in ("o_completed_at", "f_delivered_at", "o_cancelled_at")
        )
    )
    return {
        "rejected": is_rejected(),
        "no_update_time": parse_timestamp("row_updated_at").isNull(),
        "bad_time": any_of(
            is_garbled_time(name)
            for name in ORDER_FEED_TIMESTAMP_COLUMNS
            if name != "row_updated_at"
        ),
        "missing_order_key": ~(
            has_text("network_order_id") & has_text("network_transaction_id")
        ),
        "missing_seller_key": ~(has_text("seller_np") & has_text("provider_id")),
        "ends_before_start": earliest_end < parse_timestamp("o_created_at"),
    }


def build_logistics_checks() -> dict[str, Column]:
    """Map each logistics feed check to its failure condition."""
    booked_at = parse_timestamp("order_created_at")
    return {
        "no_update_day": parse_date_prefix("row_updated_at").isNull(),
        "missing_key": ~all_of(map(has_text, ("bpp_id", "order_id", "transaction_id")))
        | booked_at.isNull(),
        "bad_time": any_of(map(is_garbled_time, LOGISTICS_FEED_TIMESTAMP_COLUMNS)),
        "picked_before_booked": parse_timestamp("f_order_picked_up_date") < booked_at,
    }


def find_invalid_records(feed: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the distinct records that fail a check, adding `problems` (failed checks) and `copies` (row count)."""
    invalid_df = feed.withColumn("problems", matching_names(checks)).filter(
        "size(problems) > 0"
    )
    return invalid_df.groupBy(*invalid_df.columns).agg(F.count("*").alias("copies"))


def count_failures_by_carrier(feed: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count each carrier's distinct logistics feed records, invalid records and failures per check."""
    record_counts = feed.groupBy("bpp_id").agg(
        F.count_distinct("record_id").alias("records")
    )
    combined_df = record_counts.unionByName(
        invalid_df.select("bpp_id", "problems"), allowMissingColumns=True
    )
    return combined_df.groupBy("bpp_id").agg(
        F.sum("records").alias("records"),
        *(
            F.count_if(F.array_contains("problems", check)).alias(check)
            for check in build_logistics_checks()
        ),
        F.count("problems").alias("faulty"),
    )


def find_malformed_timestamp_days(order_feed: DataFrame) -> DataFrame:
    """Return the load days on which an accepted row has a malformed timestamp in a column used by the order load."""
    columns = [
        name
        for name in ORDER_FEED_TIMESTAMP_COLUMNS
        if name not in ("f_rto_requested_at", "row_updated_at")
    ]
    malformed_df = order_feed.filter(
        ~is_rejected() & any_of(map(is_garbled_time, columns))
    )
    return (
        malformed_df.select(
            "record_id", F.to_date(parse_timestamp("row_updated_at")).alias("load_day")
        )
        .dropna()
        .groupBy("load_day")
        .agg(
            F.count("*").alias("garbled_rows"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def compute_load_funnel(order_feed: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Count the rows at each step from the feed to the order table, per load day.

    Each feed row gets the first matching outcome: rejected, undated, missing order IDs, or used. Used rows are
    aggregated into staged rows, which are deduplicated by key and merged. Undated rows have a null load day.
    """
    load_day = F.to_date(parse_timestamp("row_updated_at"))
    missing_ids = F.isnull("network_order_id") | F.isnull("network_transaction_id")
    drop_rules = {
        "rejected_rows": is_rejected(),
        "undated_rows": load_day.isNull(),
        "unidentified_rows": missing_ids,
    }
    outcome = first_match(
        ((condition, name) for name, condition in drop_rules.items()),
        otherwise="used_rows",
    )
    feed_counts = (
        order_feed.select(load_day.alias("load_day"), outcome.alias("fate"))
        .groupBy("load_day")
        .agg(
            F.count("*").alias("feed_rows"),
            *(
                F.count_if(F.col("fate") == name).alias(name)
                for name in (*drop_rules, "used_rows")
            ),
        )
    )
    merged_rows = F.count_distinct(*map(F.lower, ORDER_KEY.columns)) + F.count_if(
        ~ORDER_KEY.is_complete()
    )
    stage_counts = staged_df.groupBy("load_day").agg(
        F.count("*").alias("staged_rows"), merged_rows.alias("merged_rows")
    )
    combined_df = feed_counts.unionByName(stage_counts, allowMissingColumns=True)
    return combined_df.groupBy("load_day").agg(
        *tallies.sum_counts(*combined_df.columns[1:])
    )


def compute_rejection_rates(
    order_feed: DataFrame, logistics_feed: DataFrame
) -> DataFrame:
    """Compute the rejection rate and most frequent error code for each seller and carrier."""

    def select_responses(
        feed: DataFrame, feed_name: str, participant_col: str
    ) -> DataFrame:
        return feed.select(
            F.lit(feed_name).alias("feed"),
            F.col(participant_col).alias("participant"),
            "record_id",
            is_rejected().alias("is_rejected"),
            null_if_empty("on_confirm_error_code").alias("code"),
        )

    records = (
        select_responses(order_feed, "order", "seller_np")
        .union(select_responses(logistics_feed, "logistics", "bpp_id"))
        .distinct()
    )
    code_counts = records.groupBy("feed", "participant", "code").agg(
        F.count("*").alias("answers"), F.count_if("is_rejected").alias("rejections")
    )
    most_frequent_first = F.when(
        F.isnotnull("code"), F.struct(-F.col("answers"), "code")
    )
    return code_counts.groupBy("feed", "participant").agg(
        F.sum("answers").alias("records"),
        F.sum("rejections").alias("rejected"),
        (F.sum("rejections") / F.sum("answers")).alias("rejection_rate"),
        F.min_by("code", most_frequent_first).alias("top_error_code"),
    )


def find_miscounted_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order and dashboard counting error: overcounted, uncounted, or under multiple statuses.

    Orders are keyed by seller, order ID and transaction ID, case-insensitively. Rows with a null order ID are excluded.
    """
    key_columns = ("seller_np", "network_order_id", "network_transaction_id")
    order_counts = (
        orders.dropna(subset="network_order_id")
        .groupBy(*(F.lower(name).alias(name) for name in key_columns))
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(~ORDER_KEY.is_complete()).alias("incomplete_rows"),
            tallies.orders().alias("times_counted"),
            F.collect_set("order_status").alias("statuses"),
        )
    )
    count = F.col("times_counted")
    problems = matching_names(
        {
            "overcounted": count > 1,
            "uncounted": count < 1,
            "mixed_status": F.size("statuses") > 1,
        }
    )
    detail_columns = (
        "order_rows",
        "incomplete_rows",
        count,
        join_sorted("statuses").alias("statuses"),
    )
    return order_counts.select(
        *key_columns, F.explode(problems).alias("problem"), *detail_columns
    )
