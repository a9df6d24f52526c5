"""String normalization and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    date_format,
    lit,
    lower,
    regexp_replace,
    rtrim,
)

# Every character with the Unicode White_Space property. Spark's built-in ``trim`` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Trim and lowercase ``text``."""
    return lower(trim(text))


def format_text(template: str, *values: Column | str) -> Column:
    """Substitute a column for each ``%s`` in ``template``, rendering nulls as empty strings."""
    literals = template.split("%s")
    parts = [lit(literals[0])]
    for value, literal in zip(values, literals[1:], strict=True):
        parts += [
            (col(value) if isinstance(value, str) else value).cast("string"),
            lit(literal),
        ]
    return concat_ws("", *parts)


def format_amount(amount: Column, scale: int) -> Column:
    """Round half away from zero and format without redundant zeros: ``40.``, ``3.25``, ``-.5``, ``0.``."""
    if not 1 <= scale <= 6:
        raise ValueError("scale must be between 1 and 6")
    amount_text = amount.cast(f"decimal(38,{scale})").cast("string")
    return regexp_replace(rtrim(amount_text, lit("0")), r"^(-?)0(?=\.\d)", "$1")


def format_day(day: Column) -> Column:
    """Format a date as ``DD-MM-YYYY``."""
    return date_format(day, "dd-MM-yyyy")


def indicator(text: Column, word: str) -> Column:
    """Return 1 where ``text`` equals ``word``, ignoring case, and 0 otherwise."""
    return lower(text).eqNullSafe(word.lower()).cast("int")
