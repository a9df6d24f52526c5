"""Data cleaning: null handling, sparse column removal, deduplication and category normalization."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    replace,
    sha2,
    struct,
    transform,
    unhex,
)

from tablewright.functions.cells import MISSING_MARKERS, present
from tablewright.functions.constants import map_values
from tablewright.functions.names import quoted
from tablewright.functions.text import clean_text
from tablewright.operators.aggregates import concat_ordered
from tablewright.operators.columns import get_string_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.joins import lookup_large_rows
from tablewright.operators.profiling import null_profile, top_values, value_counts
from tablewright.operators.reshape import columns_to_array, map_columns, melt
from tablewright.workspace import stash

# Maps abbreviated and Spanish gender values to their canonical form.
GENDER_SYNONYMS = {
    "m": "male",
    "masculino": "male",
    "f": "female",
    "femenino": "female",
}

MAX_NULL_RATIO = 0.5


def normalize_nulls(
    df: DataFrame,
    null_markers: Collection[str] = MISSING_MARKERS,
    columns: Sequence[str] | None = None,
    trimmed: bool = False,
) -> DataFrame:
    """Replace ``null_markers`` with null in ``columns``, which defaults to all string columns."""
    columns = get_string_columns(df) if columns is None else columns
    return map_columns(df, columns, lambda value: present(value, null_markers, trimmed))


def drop_sparse_columns(
    df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO
) -> DataFrame:
    """Drop columns whose fraction of nulls exceeds ``max_null_ratio``."""
    sparse_cols = {
        row.column_name
        for row in null_profile(df)
        .filter(col("missing_rate") > max_null_ratio)
        .collect()
    }
    return df.select([quoted(name) for name in df.columns if name not in sparse_cols])


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column, omitting all-null columns."""
    medians = Distribution.of_columns(df, columns).quantiles({"median": 0.5})
    return dict(medians.select("variable", "median").collect())


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. Ties resolve to the lowest value."""
    modes = top_values(value_counts(df, columns).filter("value IS NOT NULL"), 1)
    return dict(modes.select("column_name", "value").collect())


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a value per column. Unlike ``fillna``, a float value widens an integer column."""
    return df.withColumns(
        {
            name: coalesce(quoted(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric columns with each column's exact median."""
    return fill_nulls(df, compute_medians(df, columns))


def dedup_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row in that order. Nulls compare equal."""
    group_cols = [quoted(name) for name in df.columns if name != order_by]
    return (
        df.groupBy(*group_cols)
        .agg(F.min(quoted(order_by)).alias(order_by))
        .select(*map(quoted, df.columns))
    )


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    keep: str = "first",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first or last row per key by ``order_by``. Null keys compare equal; ``count_as`` adds the row count.

    Implemented as an aggregation, so each task shuffles one row per key regardless of skew, and streaming is supported.
    """
    agg_func = {"first": min_by, "last": max_by}[keep]
    value_struct = struct(*[quoted(name) for name in df.columns if name not in keys])
    deduped = df.groupBy(*map(quoted, keys)).agg(
        agg_func(value_struct, quoted(order_by)).alias("_kept"), count("*").alias("_n")
    )
    output_cols = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return deduped.select(
        *output_cols, *([col("_n").alias(count_as)] if count_as else [])
    )


def normalize_category(
    text: Column, synonyms: Mapping[str, str] = GENDER_SYNONYMS
) -> Column:
    """Trim and lower-case ``text``, then map ``synonyms`` to their canonical form."""
    cleaned = clean_text(text)
    return map_values(cleaned, synonyms, default=cleaned)


def normalize_categories(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    synonyms: Mapping[str, str] = GENDER_SYNONYMS,
) -> DataFrame:
    """Apply ``normalize_category`` to ``columns``, which defaults to all string columns."""
    columns = get_string_columns(df) if columns is None else columns
    cleaned = map_columns(df, columns, clean_text)
    return map_columns(
        cleaned, columns, lambda text: map_values(text, synonyms, default=text)
    )


def find_duplicate_conflicts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str
) -> DataFrame:
    """Report ``first_line``, ``n_rows``, ``n_versions`` and the conflicting string ``columns`` per duplicate key.

    Null markers compare equal to each other and differ from any other value. Versions are identified by SHA-256 digest
    to avoid shuffling full rows. Only keys with multiple versions are compared column by column, and only column names
    are collected, so no task ever holds all rows of a key.
    """
    versions = df.groupBy(*keys, _hash_row(columns)).agg(
        F.min(order_by).alias("line"), count("*").alias("n")
    )
    key_stats = versions.groupBy(*keys).agg(
        F.min("line").alias("first_line"),
        F.sum("n").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    duplicate_keys = stash(key_stats.filter("n_rows > 1"), "repeated")

    conflicting_keys = duplicate_keys.filter("n_versions > 1").select(
        *keys, "first_line", col("n_rows").alias("_n_rows")
    )
    long_df = melt(
        lookup_large_rows(df, conflicting_keys, keys, nulls_match=True),
        columns,
        ["first_line", "_n_rows"],
    )
    # A column conflicts if a value appears in only some of the key's rows, so missing values need not be counted.
    conflicts = (
        long_df.filter(present(col("value")).isNotNull())
        .groupBy("first_line", "_n_rows", "column_name", "value")
        .count()
        .filter("count < _n_rows")
        .select("first_line", "column_name")
        .distinct()
        .groupBy("first_line")
        .agg(
            concat_ordered(col("column_name"), ["column_name"], ",").alias(
                "conflicting_columns"
            )
        )
    )
    return duplicate_keys.join(conflicts, "first_line", "left").fillna(
        "", "conflicting_columns"
    )


def _hash_row(columns: Sequence[str]) -> Column:
    """Hash a row's string ``columns``. Commas in values are escaped by doubling, so the delimiter is unambiguous."""
    escaped = transform(
        columns_to_array(columns),
        lambda value: replace(present(value), lit(","), lit(",,")),
    )
    return unhex(sha2(array_join(escaped, " , ", null_replacement=""), 256))
