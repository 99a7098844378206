"""Extract and normalise cancellation codes, which arrive as the suffix of a free-text field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.statuses import CANCELLED, RETURN_TO_ORIGIN
from orderloom.functions.text import strip_whitespace

# The network's standard reason codes, and the fallbacks used when no valid code was sent.
KNOWN_CODES = tuple(f"{number:03d}" for number in range(1, 23))
RETURN_TO_ORIGIN_CODE = "013"
MISSING_CODE = "050"
UNKNOWN_CODE = "052"


def normalised_code() -> Column:
    """Return an order feed row's normalised code, preferring the order code to the fulfilment code. Never null."""
    code_suffix = F.substring(
        F.coalesce("cancellation_code", "f_cancellation_code"), -3, 3
    )
    has_null_code = F.isnull("cancellation_code") | F.isnull("f_cancellation_code")
    return (
        F.when(
            F.col("fulfillment_status").contains(RETURN_TO_ORIGIN) & has_null_code,
            RETURN_TO_ORIGIN_CODE,
        )
        .when(code_suffix.isNull(), MISSING_CODE)
        .when(code_suffix.isin(*KNOWN_CODES), code_suffix)
        .otherwise(UNKNOWN_CODE)
    )


def item_code(status: Column) -> Column:
    """Return `normalised_code` for cancelled or return-to-origin items, otherwise null. Expects the repaired status."""
    fulfilment = F.col("fulfillment_status")
    is_cancelled_or_rto = (
        fulfilment.contains(RETURN_TO_ORIGIN)
        | (fulfilment == CANCELLED)
        | (strip_whitespace(status) == CANCELLED)
    )
    return F.when(is_cancelled_or_rto, normalised_code())


def shipment_code() -> Column:
    """Extract the first digit sequence from the last three characters of a shipment's code. Null unless cancelled."""
    code_suffix = F.when(
        F.length("cancellation_code") >= 3, F.substring("cancellation_code", -3, 3)
    )
    digits = F.regexp_substr(code_suffix, F.lit("[0-9]+"))
    return F.when(
        F.col("latest_order_status") == CANCELLED,
        F.coalesce(digits, F.lit(UNKNOWN_CODE)),
    )
