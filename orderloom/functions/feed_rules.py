"""Validation and cleaning rules shared by the order and logistics feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Undefined"


def is_rejected() -> Column:
    """Check whether the confirmation response is NACK (case-insensitive) or has an error code. Never null."""
    return F.upper("on_confirm_sync_response").eqNullSafe("NACK") | F.isnotnull(
        "on_confirm_error_code"
    )


def clean_pincode(column: str, mask_in_any_case: bool = False) -> Column:
    """Return the pincode, or 'Undefined' if it is missing or masked with '*' or 'XXX'."""
    pincode = F.col(column)
    is_masked = pincode.contains("*") | (
        F.upper(pincode) if mask_in_any_case else pincode
    ).contains("XXX")
    return F.when(~(is_masked | pincode.isin("", "null")), pincode).otherwise(UNDEFINED)


def is_six_digits(column: str) -> Column:
    return F.col(column).rlike(r"^[0-9]{6}\z")
