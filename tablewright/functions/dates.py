"""Parse dates from strings, using a fixed format or inferring the format of each value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    regexp_replace,
    split_part,
    transform,
    try_element_at,
    when,
)

from tablewright.functions.text import clean_text

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_DAY = r"(?<day>0?[1-9]|[12]\d|3[01])"

# Supported column-level date formats, in the order they are tried.
DATE_FORMATS = {
    "year-first": f"{_YEAR}-{_MONTH}-{_DAY}",
    "day-first": f"{_DAY}/{_MONTH}/{_YEAR}",
    "month-first": f"{_MONTH}/{_DAY}/{_YEAR}",
}

# English and Spanish month names with their abbreviations, January to December.
MONTH_NAMES = (
    "january|jan|enero|ene",
    "february|feb|febrero",
    "march|mar|marzo",
    "april|apr|abril|abr",
    "may|mayo",
    "june|jun|junio",
    "july|jul|julio",
    "august|aug|agosto|ago",
    "september|sept|sep|septiembre",
    "october|oct|octubre",
    "november|nov|noviembre",
    "december|dec|diciembre|dic",
)

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
TWO_DIGIT_YEAR_PIVOT = 69

_ANY_YEAR = r"(?<year>(?!0000)\d{4}|\d{2})"
_MONTH_NAME = rf"(?<month>{'|'.join(MONTH_NAMES)})"
_SEPARATOR = r"(?: de | of |[-/., ]+)"
_ORDINAL = "(?:st|nd|rd|th)?"
_WEEKDAY = r"\A(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[., ]+"
_TIME = r"[t, ]+\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)? ?(?:[ap]m)? ?(?:z|utc|gmt|[+-]\d{2}(?::?\d{2})?)?\z"

_NUMERIC_FORMATS = {
    "year-first": f"{_YEAR}[-/. ]{_MONTH}[-/. ]{_DAY}",
    "day-first": f"{_DAY}[-/. ]{_MONTH}[-/. ]{_ANY_YEAR}",
    "month-first": f"{_MONTH}[-/. ]{_DAY}[-/. ]{_ANY_YEAR}",
    "compact": rf"{_YEAR}(?<month>0[1-9]|1[0-2])(?<day>[0-3]\d)",
}
_MONTH_NAME_FORMATS = (
    f"{_DAY}{_ORDINAL}{_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?{_ANY_YEAR}",
    f"{_MONTH_NAME}{_SEPARATOR}{_DAY}{_ORDINAL}{_SEPARATOR}{_ANY_YEAR}",
    f"{_YEAR}{_SEPARATOR}{_MONTH_NAME}{_SEPARATOR}{_DAY}",
)


def _extract_date_parts(text: Column, pattern: str) -> Column:
    """Extract the named groups of ``pattern`` as ``year-month-day``, or null unless the entire string matches."""
    anchored_pattern = rf"\A{pattern}\z"
    return when(
        text.rlike(anchored_pattern),
        regexp_replace(text, anchored_pattern, "${year}-${month}-${day}"),
    )


def to_date(cell: Column, layout: str) -> Column:
    """Parse a cell using ``DATE_FORMATS[layout]``. Return null unless it is an exact match and a valid date."""
    return _extract_date_parts(cell, DATE_FORMATS[layout]).try_cast("date")


def normalize_date_text(cell: Column) -> Column:
    """Trim and lowercase a cell, then strip any leading weekday and trailing time of day."""
    return regexp_replace(clean_text(cell), f"{_WEEKDAY}|{_TIME}", "")


def parse_date_candidates(text: Column) -> Column:
    """Parse the output of ``normalize_date_text`` into a map from each matching format to its date.

    ``03/04/2020`` has day-first and month-first candidates, ``4 march 2020`` has one, and ``pending`` has none.
    """
    month_name_parts = coalesce(
        *[_extract_date_parts(text, pattern) for pattern in _MONTH_NAME_FORMATS]
    )
    parts = array(
        *[_extract_date_parts(text, pattern) for pattern in _NUMERIC_FORMATS.values()],
        month_name_parts,
    )
    candidates = map_from_arrays(
        lit([*_NUMERIC_FORMATS, "month-name"]), transform(parts, _date_from_parts)
    )
    return map_filter(candidates, lambda _, date: date.isNotNull())


def resolve_date_candidates(candidates: Column, day_first: Column) -> Column:
    """Select one result of ``parse_date_candidates`` as a struct of ``key`` (the format) and ``value`` (the date).

    Ambiguous dates resolve to month-first unless ``day_first`` is true.
    """
    entries = map_entries(candidates)
    return try_element_at(entries, when(day_first, 1).otherwise(-1))


def guess_date(cell: Column) -> Column:
    """Parse a date in any supported format, preferring month-first if ambiguous. Return null if none matches."""
    return resolve_date_candidates(
        parse_date_candidates(normalize_date_text(cell)), lit(False)
    )["value"]


def _date_from_parts(parts: Column) -> Column:
    year, month, day = (
        split_part(parts, lit("-"), lit(position)) for position in (1, 2, 3)
    )
    century = (
        when(length(year) == 4, "")
        .when(year >= str(TWO_DIGIT_YEAR_PIVOT), "19")
        .otherwise("20")
    )
    month_cases = [
        when(month.isin(names.split("|")), str(number))
        for number, names in enumerate(MONTH_NAMES, 1)
    ]
    month = when(length(month) <= 2, month).otherwise(coalesce(*month_cases))
    return when(
        parts.isNotNull(),
        concat_ws("-", concat(century, year), month, day).try_cast("date"),
    )
