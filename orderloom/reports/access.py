"""Row-level security reports based on the buyer and seller access lists of dashboard users."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import tallies
from orderloom.functions.statuses import CANCELLED, DELIVERED
from orderloom.functions.text import has_text
from orderloom.operators import sheets
from orderloom.operators.lookups import UNLISTED, look_up
from orderloom.schemas import DATE, INT, STRING, schema
from orderloom.sources.records import from_records

_ACCESS_LAYOUTS = {"buyer": sheets.BUYER_ACCESS, "seller": sheets.SELLER_ACCESS}
_UNPIVOT_PARTICIPANTS_SQL = (
    "stack(2, 'buyer', buyer_np, 'seller', seller_np) AS (side, participant)"
)
_ACCEPTED_FETCH_SCHEMA = schema(
    side=STRING,
    sheet=STRING,
    fetched_on=DATE,
    fetch_no=INT,
    next_fetch=DATE,
    id_place=INT,
    email_place=INT,
)


def normalise_email(address: Column) -> Column:
    """Trim and lowercase a manually entered email address so it can identify the user."""
    return F.lower(F.trim(address))


def extract_grants(access_list: DataFrame, id_column: str, id_alias: str) -> DataFrame:
    """Return the distinct (`email`, participant ID) pairs in an access list, with the ID aliased to `id_alias`."""
    grants = access_list.select(
        normalise_email(F.col("email_address")).alias("email"),
        F.col(id_column).alias(id_alias),
    )
    return grants.filter(has_text("email") & has_text(id_alias)).distinct()


def build_user_scorecard(
    orders: DataFrame, buyer_access: DataFrame, seller_access: DataFrame
) -> DataFrame:
    """Aggregate the orders each user can access through buyer or seller grants, counting each order row once.

    Access depends only on buyer and seller, so orders are pre-aggregated by that pair before joining the grants.
    """
    pair_totals = orders.groupBy("buyer_np", "seller_np").agg(
        F.count("*").alias("visible_rows"),
        tallies.orders().alias("orders"),
        tallies.count_orders_with_status(DELIVERED).alias("delivered"),
        tallies.count_orders_with_status(CANCELLED).alias("cancelled"),
    )
    unpivoted_totals = pair_totals.selectExpr("*", _UNPIVOT_PARTICIPANTS_SQL)
    buyer_grants = extract_grants(buyer_access, "bapid", "participant").withColumn(
        "side", F.lit("buyer")
    )
    seller_grants = extract_grants(seller_access, "bppid", "participant").withColumn(
        "side", F.lit("seller")
    )
    visible_totals = buyer_grants.union(seller_grants).join(
        unpivoted_totals, ["side", "participant"], "left"
    )
    visible_totals = visible_totals.drop("side", "participant").distinct()
    return visible_totals.groupBy("email").agg(
        *tallies.sum_counts("visible_rows", "orders", "delivered", "cancelled")
    )


def build_seller_extract(
    orders: DataFrame, seller_access: DataFrame, buyers: DataFrame, since: date
) -> DataFrame:
    """Return each seller-side user's accessible order rows dated on or after `since`, with the buyer masked."""
    recent_orders = orders.filter(F.col("order_date") >= since)
    masked_orders = look_up(
        recent_orders,
        "buyer_np",
        buyers,
        "buyer_np_name",
        UNLISTED,
        buyer_mask="bnp_mask",
    )
    return masked_orders.join(
        extract_grants(seller_access, "bppid", "seller_np"), "seller_np"
    ).select(
        "email",
        "seller_np",
        "network_order_id",
        "provider_id",
        "buyer_mask",
        "order_date",
        "order_status",
        "category",
        "no_key",
    )


def compute_grant_periods(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per run of consecutive accepted fetches containing a grant (gaps and islands).

    `revoked_on` is the date of the next accepted fetch without the grant. Rejected fetches neither start nor end a
    period. The window operates on one row per grant and fetch.
    """
    participant = F.get("cells", "id_place")
    email = normalise_email(F.get("cells", "email_place"))
    grant_keys = ["side", "participant", "email"]
    return (
        sheet_rows.filter(F.col("row_no") != sheets.HEADER_ROW)
        .join(_get_accepted_fetches(sheet_rows), ["sheet", "fetched_on"])
        .withColumns({"participant": participant, "email": email})
        .filter(has_text("participant") & has_text("email"))
        .select(*grant_keys, "fetched_on", "fetch_no", "next_fetch")
        .distinct()
        .withColumn(
            "run",
            F.col("fetch_no")
            - F.row_number().over(Window.partitionBy(*grant_keys).orderBy("fetch_no")),
        )
        .groupBy(*grant_keys, "run")
        .agg(
            F.min("fetched_on").alias("granted_on"),
            F.max_by("next_fetch", "fetch_no").alias("revoked_on"),
        )
        .drop("run")
    )


def with_exposed_row_counts(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `exposed_rows`: the participant's order row count, excluding rows inserted on or after `revoked_on`.

    Orders are pre-aggregated by participant and day before joining the periods.
    """
    unpivoted = orders.selectExpr("modified_date", _UNPIVOT_PARTICIPANTS_SQL)
    daily_inserts = unpivoted.groupBy("side", "participant", "modified_date").agg(
        F.count("*").alias("inserted")
    )
    exposed_rows = F.expr(
        "coalesce(sum(if(modified_date >= revoked_on, 0, inserted)), 0) AS exposed_rows"
    )
    return (
        periods.join(daily_inserts, ["side", "participant"], "left")
        .groupBy(*periods.columns)
        .agg(exposed_rows)
    )


def _get_accepted_fetches(sheet_rows: DataFrame) -> DataFrame:
    """Return the accepted fetches of both access lists, with sequence numbers and ID and email column positions."""
    fetches = sheets.list_fetches(
        sheet_rows, [layout.sheet for layout in _ACCESS_LAYOUTS.values()]
    )
    records = []
    for side, layout in _ACCESS_LAYOUTS.items():
        accepted = [
            fetch
            for fetch in fetches
            if fetch.sheet == layout.sheet and fetch.outcome == sheets.LOADED
        ]
        for fetch_no, (fetch, next_fetch) in enumerate(pairwise([*accepted, None])):
            positions = map(
                layout.positions(fetch.header).get, (layout.columns[0], "email_address")
            )
            values = (
                side,
                fetch.sheet,
                fetch.fetched_on,
                fetch_no,
                next_fetch and next_fetch.fetched_on,
                *positions,
            )
            records.append(dict(zip(_ACCEPTED_FETCH_SCHEMA.names, values)))
    return from_records(sheet_rows.sparkSession, records, _ACCEPTED_FETCH_SCHEMA)
