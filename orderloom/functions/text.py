"""String and boolean column helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_match(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Null conditions are treated as false."""
    (condition, value), *remaining_cases = cases
    case_expr = reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, value)
    )
    return case_expr.otherwise(otherwise)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Avoid array_compact, which would force interpreted evaluation of all the conditions instead of codegen.
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def has_text(column: str) -> Column:
    """Check that the column is neither null nor empty. The result is never null, so it is safe to negate."""
    return F.expr(f"`{column}` IS NOT NULL AND `{column}` != ''")


def null_if_empty(column: str) -> Column:
    """Convert empty strings to null."""
    return F.expr(f"nullif(`{column}`, '')")


def strip_whitespace(column: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks. Spark's built-in trim removes only spaces."""
    return F.btrim(column, F.lit(" \t\r\n"))


def join_sorted(values: Column | str) -> Column:
    """Sort an array by code point and join it into a comma-separated string."""
    return F.array_join(F.sort_array(values), ",")
