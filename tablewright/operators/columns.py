"""Select, validate and rename columns, and drop rows with missing values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tablewright.functions.names import (
    column,
    deduplicate_names,
    quoted,
    safe_name,
    standard_name,
)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Required columns are absent: {', '.join(missing)}")
        self.absent = list(missing)


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``standard_name`` and deduplicate the resulting names."""
    return df.toDF(*deduplicate_names(map(standard_name, df.columns)))


def sql_safe_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``safe_name`` and deduplicate the resulting names."""
    return df.toDF(*deduplicate_names(map(safe_name, df.columns)))


def select_rename(
    df: DataFrame, mapping: Mapping[str, str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select and rename the columns in ``mapping`` (default: all), in mapping order, excluding those in ``drop``.

    Headers are trimmed before matching, and missing columns are skipped.
    """
    headers = {header.strip(): header for header in df.columns}
    renames = mapping if mapping is not None else {name: name for name in headers}
    return df.select(
        [
            column(headers[old]).alias(new)
            for old, new in renames.items()
            if old in headers and old not in drop
        ]
    )


def require_columns(df: DataFrame, *required: str | Sequence[str]) -> list[str]:
    """Resolve each required column, given as a name or a list of alternatives, to the first name present.

    Raises a single ``MissingColumnsError`` listing all missing columns.
    """
    candidates = [[spec] if isinstance(spec, str) else list(spec) for spec in required]
    matches = [[name for name in names if name in df.columns] for names in candidates]
    missing = [
        " or ".join(names) for names, matched in zip(candidates, matches) if not matched
    ]
    if missing:
        raise MissingColumnsError(missing)
    return [matched[0] for matched in matches]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns. Booleans are not considered numeric."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Select the numeric columns, or the non-numeric ones if ``numeric`` is false."""
    numeric_cols = set(get_numeric_columns(df))
    return df.select(
        [quoted(name) for name in df.columns if (name in numeric_cols) == numeric]
    )


def drop_incomplete(
    df: DataFrame, all_of: Sequence[str] = (), any_of: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that have a value in every ``all_of`` column and in at least one ``any_of`` column."""
    complete_df = (
        df.dropna("any", subset=[quoted(name) for name in all_of]) if all_of else df
    )
    return (
        complete_df.dropna("all", subset=[quoted(name) for name in any_of])
        if any_of
        else complete_df
    )
