"""Coverage checks for the manually maintained lookup tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_rules import UNDEFINED

_ORDER_LOOKUP_COLUMNS = {
    "seller": ("seller_np",),
    "buyer": ("buyer_np",),
    "pincode": ("seller_pincode", "delivery_pincode"),
    "cancellation_code": ("cancellation_code",),
}
_SHIPMENT_LOOKUP_COLUMNS = {
    "pincode": ("pick_up_pincode", "delivery_pincode"),
    "cancellation_code": ("cancellation_code",),
}


def find_unmapped_values(
    orders: DataFrame,
    shipments: DataFrame,
    sellers: DataFrame,
    buyers: DataFrame,
    pincodes: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """The participants, pincodes and cancellation codes in use that their lookup table lacks, and in how many rows.

    Each large table is read once, and counted per value before the values are looked up.
    """
    occurrences = _unpivot_lookup_values(
        orders, _ORDER_LOOKUP_COLUMNS, is_order=True
    ).union(_unpivot_lookup_values(shipments, _SHIPMENT_LOOKUP_COLUMNS, is_order=False))
    value_counts = (
        occurrences.filter(
            f"missing_value != '' AND NOT (kind = 'pincode' AND missing_value = '{UNDEFINED}')"
        )
        .groupBy("kind", "missing_value")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("shipment_rows"),
        )
    )
    lookups = {
        "seller": (sellers, "seller_np_name"),
        "buyer": (buyers, "buyer_np_name"),
        "pincode": (pincodes, "pincode"),
        "cancellation_code": (codes, "code"),
    }
    lookup_keys = (
        table.selectExpr(f"'{kind}' AS kind", f"{key} AS missing_value")
        for kind, (table, key) in lookups.items()
    )
    return value_counts.join(
        reduce(DataFrame.union, lookup_keys), ["kind", "missing_value"], "left_anti"
    )


def _unpivot_lookup_values(
    df: DataFrame, columns_by_kind: Mapping[str, Sequence[str]], is_order: bool
) -> DataFrame:
    """Unpivot the lookup columns into (kind, value) rows, deduplicated within each input row."""
    structs = (
        f"struct('{kind}' AS kind, {name} AS missing_value)"
        for kind in columns_by_kind
        for name in columns_by_kind[kind]
    )
    return df.selectExpr(
        f"inline(array_distinct(array({', '.join(structs)})))",
        f"{is_order} AS is_order",
    )
