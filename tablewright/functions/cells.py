"""Parse missing values, numbers and booleans from the string cells of delimited files."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nanvl, octet_length, replace, when

from tablewright.functions.text import trim

# Case-sensitive strings treated as missing values in every file.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
# Exploration also treats a single "." as missing.
EXPLORATION_MARKERS = (*MISSING_MARKERS, ".")

# Lowercase boolean tokens in English and Spanish.
YES_WORDS = ("yes", "y", "true", "si", "sí", "1")
NO_WORDS = ("no", "n", "false", "0")

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def present(
    cell: Column, markers: Collection[str] = MISSING_MARKERS, trimmed: bool = False
) -> Column:
    """Return the cell unchanged, or null if it is in ``markers``. With ``trimmed``, trim before comparing."""
    return when(~(trim(cell) if trimmed else cell).isin(*markers), cell)


def to_number(cell: Column, decimal_comma: bool = False) -> Column:
    """Parse a cell as a finite double, returning null if it is invalid.

    Accepts ``7``, ``-7.``, ``.5`` and ``1e+05``, with any surrounding whitespace. Rejects ``7d``, ``NaN``, ``inf`` and
    ``0x1p3``, although a plain cast accepts them. With ``decimal_comma``, ``1,234`` parses as 1.234.
    """
    separator = "[.,]" if decimal_comma else r"\."
    simple_pattern = rf"\A\d++{separator}?+\d*+\z"
    full_pattern = rf"\A{_WHITESPACE_PATTERN}[+-]?+(?:\d++{separator}?+\d*+|{separator}\d++)(?:[eE][+-]?+\d++)?+{_WHITESPACE_PATTERN}\z"
    # Fast path: nearly all numbers match the simple pattern and need no trimming.
    numeric_text = when(cell.rlike(simple_pattern), cell).when(
        cell.rlike(full_pattern), trim(cell)
    )
    number = (
        replace(numeric_text, lit(","), lit(".")) if decimal_comma else numeric_text
    ).try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow into NaN; adding zero normalizes -0 to 0.
    return nanvl(number % math.inf + 0.0, lit(None))


def to_boolean(
    cell: Column, yes: Collection[str] = YES_WORDS, no: Collection[str] = NO_WORDS
) -> Column:
    """Map ``yes`` tokens to true and ``no`` tokens to false, ignoring case. Any other value becomes null."""
    max_token_bytes = max(len(token.encode()) for token in (*yes, *no))
    token = lower(cell)
    return when(
        octet_length(cell) <= max_token_bytes,
        when(token.isin(*no), False).when(token.isin(*yes), True),
    )
