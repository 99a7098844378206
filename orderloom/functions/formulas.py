"""Extract table and measure references from dashboard formulas."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import matching_names

# Tables in the dashboard data model, using the catalogue's order and spelling.
SOURCE_TABLES = (
    "Ordernhm",
    "Cancellation code",
    "dimdate",
    "Social",
    "cred",
    "Itemnhm",
    "Seller NP",
)
SOURCE_SEPARATOR = ", "

_WORD_CHARS = r"\p{L}\p{N}_"


def _not_preceded_by(char_class: str, literal: str) -> str:
    """Build a regex that matches `literal` unless it is immediately preceded by a character in `char_class`.

    The lookbehind runs only after the literal matches, and spans up to two UTF-16 code units to cover surrogate pairs.
    """
    return f"{re.escape(literal)}(?<![{char_class}]{{1,2}}{re.escape(literal)})"


def extract_sources(
    formula_col: str, table_names: Sequence[str] = SOURCE_TABLES
) -> Column:
    """Return the `table_names` that appear in the formula as whole words (case-insensitive)."""
    patterns = {
        name: f"(?iu){_not_preceded_by(_WORD_CHARS, name)}(?![{_WORD_CHARS}])"
        for name in table_names
    }
    return matching_names(
        {name: F.col(formula_col).rlike(pattern) for name, pattern in patterns.items()}
    )


def parse_source_list(sources_col: str) -> Column:
    """Split a delimited source list into an array of table names."""
    return F.array_remove(F.split(sources_col, SOURCE_SEPARATOR), "")


def extract_measure_references(formula_col: str) -> Column:
    """Extract bracketed measure names. Brackets after a table name are column references and are skipped."""
    return F.regexp_extract_all(
        formula_col, F.lit(_not_preceded_by(_WORD_CHARS + "'", "[") + r"([^\[\]]*)\]")
    )
