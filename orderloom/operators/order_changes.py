"""What a merge of staged orders does, loses and leaves behind."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.keys import ORDER_KEY
from orderloom.functions.text import matching_names
from orderloom.operators.joins import join_summary
from orderloom.operators.merge import KEY, RECENCY, get_latest_orders, with_order_key
from orderloom.sources.scratch import materialize

_KEY_NAMES = ORDER_KEY.names(KEY)
_KEY_OUTPUT_EXPRS = [
    f"{KEY}{name} AS {name}"
    for name in (
        "seller_np",
        "network_order_id",
        "provider_id",
        "network_transaction_id",
    )
]
_TRACKED_COLUMNS = (
    "cancellation_code",
    "category",
    "order_status",
    "promised_at",
    "shipped_at",
    "updated_at",
)


def find_key_conflicts(stage: DataFrame) -> DataFrame:
    """Keys that several rows of one load day share, so that the merge keeps only the winner's values."""
    key_day = [*_KEY_NAMES, "load_day"]
    # Distinct counts copy their input, so they are taken only over the few rows that collide.
    clashes = (
        _with_complete_key(stage)
        .withColumn("staged_rows", F.count("*").over(Window.partitionBy(*key_day)))
        .filter("staged_rows > 1")
        .groupBy(*key_day, "staged_rows")
        .agg(
            F.count_distinct(*ORDER_KEY.columns).alias("spellings"),
            F.count_distinct("buyer_np").alias("buyers"),
            F.max_by("last_record_id", F.struct(*RECENCY)).alias("winner_record_id"),
        )
    )
    return clashes.selectExpr(
        "load_day",
        *_KEY_OUTPUT_EXPRS,
        "staged_rows",
        "spellings",
        "buyers",
        "winner_record_id",
    )


def change_feed(stored: DataFrame, stage: DataFrame) -> DataFrame:
    """A dry run of the merge: one row per stored row that it would match, and per key that it would insert."""
    tracked = f"struct({', '.join(_TRACKED_COLUMNS)})"
    newest = materialize(
        get_latest_orders(stage).selectExpr(
            *_KEY_NAMES, "load_day", f"{tracked} AS new"
        )
    )
    current = _with_complete_key(stored).selectExpr(*_KEY_NAMES, f"{tracked} AS old")

    # One outer join would do, but it could not split a key that the stored side repeats very often.
    matched = current.join(newest, _KEY_NAMES)
    unmatched = newest.join(
        current.select(*_KEY_NAMES).distinct(), _KEY_NAMES, "left_anti"
    )
    differences = matching_names(
        {
            name: F.expr(f"old.{name} IS DISTINCT FROM new.{name}")
            for name in _TRACKED_COLUMNS
        }
    )
    return (
        matched.withColumn("changed_columns", F.array_join(differences, ","))
        .withColumn(
            "change_type",
            F.when(F.col("changed_columns") == "", "same").otherwise("update"),
        )
        .unionByName(
            unmatched.withColumn("change_type", F.lit("insert")),
            allowMissingColumns=True,
        )
        .selectExpr(
            *_KEY_OUTPUT_EXPRS,
            "load_day",
            "change_type",
            "changed_columns",
            "old.order_status AS old_status",
            "new.order_status AS new_status",
        )
    )


def daily_statuses(stage: DataFrame) -> DataFrame:
    """Per lower-cased complete key and load day, the status of the row that wins."""
    status = F.max_by("order_status", F.struct(*RECENCY)).alias("order_status")
    winners = _with_complete_key(stage).groupBy(*_KEY_NAMES, "load_day").agg(status)
    return winners.selectExpr(*_KEY_OUTPUT_EXPRS, "load_day", "order_status")


def status_intervals(statuses: DataFrame) -> DataFrame:
    """From `daily_statuses`: per key, one row for each run of days with the same status. `valid_to` is exclusive.

    The windows see one row per key and day, and all share one shuffle.
    """
    by_day = Window.partitionBy(*ORDER_KEY.columns).orderBy("valid_from")
    runs = (
        statuses.withColumnRenamed("load_day", "valid_from")
        .withColumn(
            "starts_run",
            ~F.col("order_status").eqNullSafe(F.lag("order_status").over(by_day)),
        )
        .withColumn("version_no", F.count_if("starts_run").over(by_day).cast("int"))
        .groupBy(*ORDER_KEY.columns, "version_no", "order_status")
        .agg(F.min("valid_from").alias("valid_from"), F.count("*").alias("days_seen"))
    )
    return runs.withColumn("valid_to", F.lead("valid_from").over(by_day))


def daily_merge_stats(stored: DataFrame, stage: DataFrame) -> DataFrame:
    """Per load day of a stage: its rows, the keys it updates and the rows it inserts when merged day by day.

    The stage is rolled up already, so a key has few rows. Their count, the join and the window share one shuffle.
    """
    key_days = (
        _with_complete_key(stage)
        .repartition(*_KEY_NAMES)
        .groupBy(*_KEY_NAMES, "load_day")
        .agg(F.count("*").alias("staged"))
    )
    stored_keys = (
        _with_complete_key(stored)
        .select(*_KEY_NAMES)
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    staged_earlier = F.col("load_day") > F.min("load_day").over(
        Window.partitionBy(*_KEY_NAMES)
    )
    keyed = key_days.join(stored_keys, _KEY_NAMES, "left").select(
        "load_day",
        "staged",
        (staged_earlier | F.isnotnull("is_stored")).alias("updates"),
    )
    unkeyed = stage.filter(~ORDER_KEY.is_complete()).selectExpr(
        "load_day", "1 AS staged", "false AS updates"
    )
    return (
        keyed.union(unkeyed)
        .groupBy("load_day")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.count_if("updates").alias("updated_keys"),
            F.count_if(~F.col("updates")).alias("inserted_rows"),
        )
    )


def affected_order_dates(stored: DataFrame, stage: DataFrame) -> DataFrame:
    """The distinct order dates on which the merge inserts a row, or from or to which it updates one."""
    staged_keys = _with_complete_key(stage).select(*_KEY_NAMES).distinct()
    old = join_summary(
        _with_complete_key(stored), staged_keys, _KEY_NAMES, "left_semi"
    ).select("order_date")
    new = get_latest_orders(stage).select("order_date")
    unkeyed = stage.filter(~ORDER_KEY.is_complete()).select("order_date")
    return old.union(new).union(unkeyed).dropna().distinct()


def drop_stale_rows(stored: DataFrame) -> DataFrame:
    """The order table without the old versions and copies that loads pile up under incomplete keys.

    Here a null key part equals a null. Rows without an order id cannot be told apart and all stay. Few keys repeat,
    so they are found by their hashes first, and only their rows are compared.
    """
    identified = with_order_key(stored.filter("network_order_id IS NOT NULL"))
    hashed = identified.withColumn("key_hash", F.xxhash64(*_KEY_NAMES))
    repeated = materialize(hashed.groupBy("key_hash").count().filter("count > 1"))
    suspects, unique = (
        hashed.join(repeated, "key_hash", how) for how in ("left_semi", "left_anti")
    )

    age = "struct(modified_date, updated_at)"
    versions = suspects.distinct()
    newest = suspects.groupBy(*_KEY_NAMES).agg(F.expr(f"max({age}) AS newest"))
    kept = (
        join_summary(versions, newest, _KEY_NAMES, nulls_match=True)
        .filter(f"{age} <=> newest")
        .drop("newest")
    )
    return (
        unique.unionByName(kept)
        .selectExpr(*stored.columns)
        .union(stored.filter("network_order_id IS NULL"))
    )


def _with_complete_key(orders: DataFrame) -> DataFrame:
    return with_order_key(orders.filter(ORDER_KEY.is_complete()))
