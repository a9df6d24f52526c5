"""Exploratory profiling of raw string tables: numeric column detection and value distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tablewright.functions.cells import EXPLORATION_MARKERS, present, to_number
from tablewright.operators.correlation import (
    correlation_matrix,
    is_correlation_candidate,
)
from tablewright.operators.distribution import Distribution
from tablewright.operators.profiling import describe_categorical, value_counts
from tablewright.operators.reshape import create_literal_df
from tablewright.workspace import stash

_COLUMN_PROFILE_SCHEMA = "column_name string, kind string, n_rows bigint, n_missing bigint, n_distinct bigint"
_ColumnProfile = Row("column_name", "kind", "n_rows", "n_missing", "n_distinct")


@dataclass(frozen=True)
class TableProfiler:
    """Profiler for the string ``columns`` of ``rows``.

    A cell is treated as null if its trimmed value is a missing-value marker or a single period. A column is numeric if
    all its non-null cells parse as numbers. Value counts are computed in a single scan and every statistic except the
    correlations is derived from them, so each distinct value is parsed only once.
    """

    rows: DataFrame
    columns: Sequence[str]

    @cached_property
    def _cells(self) -> DataFrame:
        raw_value = col("value")
        parsed_cols = {
            "number": to_number(raw_value),
            "value": present(raw_value, EXPLORATION_MARKERS, trimmed=True),
        }
        return stash(
            value_counts(self.rows, self.columns).withColumns(parsed_cols), "cells"
        )

    @cached_property
    def _kinds(self) -> list[Row]:
        is_numeric = count("number") == count("value")
        stats_df = self._cells.groupBy("column_name").agg(
            when(is_numeric, "numeric").otherwise("categorical"),
            F.sum("n"),
            F.sum(when(col("value").isNull(), col("n")).otherwise(0)),
            when(is_numeric, count_distinct("number")).otherwise(count("value")),
        )
        profiles = {
            name: _ColumnProfile(name, *stats) for name, *stats in stats_df.collect()
        }
        return [
            profiles.get(name, _ColumnProfile(name, "numeric", 0, 0, 0))
            for name in self.columns
        ]

    def kinds(self) -> DataFrame:
        """Return ``kind``, ``n_rows``, ``n_missing`` and ``n_distinct`` per column, comparing numbers by value."""
        return create_literal_df(
            self.rows.sparkSession, self._kinds, _COLUMN_PROFILE_SCHEMA
        )

    def shape(self, max_null_share: float = 1.0) -> DataFrame:
        """Count rows, numeric and non-numeric columns, and null cells, excluding columns above ``max_null_share``."""
        is_numeric = col("kind") == "numeric"
        return (
            self.kinds()
            .filter(col("n_missing") <= max_null_share * col("n_rows"))
            .agg(
                F.max("n_rows").alias("n_rows"),
                count("*").cast("int").alias("n_columns"),
                count_if(is_numeric).cast("int").alias("n_numeric_columns"),
                count_if(~is_numeric).cast("int").alias("n_other_columns"),
                F.sum("n_missing").alias("n_null_cells"),
            )
        )

    def of_kind(self, kind: str) -> list[str]:
        """Return the names of the columns of the given ``kind``: ``numeric`` or ``categorical``."""
        return [profile.column_name for profile in self._kinds if profile.kind == kind]

    @cached_property
    def numbers(self) -> Distribution:
        """The value distribution of the numeric columns, grouped by ``column_name``."""
        numeric_df = self._cells.filter(
            col("column_name").isin(self.of_kind("numeric"))
        )
        return Distribution.of(numeric_df, "number", ["column_name"], weight="n")

    def summary(self) -> DataFrame:
        """Return counts for every column, plus mean, standard deviation, min, max and quartiles for numeric ones."""
        stat_cols = [
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "iqr",
        ]
        counts_df = self.kinds().selectExpr(
            "column_name",
            "kind",
            "n_rows - n_missing AS n",
            "try_divide(100 * n_missing, n_rows) AS missing_pct",
            "n_distinct",
        )
        return counts_df.join(
            self.numbers.summary().select("column_name", *stat_cols),
            "column_name",
            "left",
        )

    def categories(self, k: int = 5) -> DataFrame:
        """Summarize the categorical columns with ``describe_categorical``."""
        names = self.of_kind("categorical")
        counts_df = self._cells.filter(col("column_name").isin(names))
        return describe_categorical(
            counts_df.groupBy("column_name", "value").agg(F.sum("n").alias("n")),
            names,
            k,
        )

    def correlated_columns(self) -> list[str]:
        """Return the numeric columns to correlate, excluding flags, constants and identifiers."""
        numeric_profiles = [p for p in self._kinds if p.kind == "numeric"]
        return [
            p.column_name
            for p in numeric_profiles
            if is_correlation_candidate(p.column_name, p.n_distinct)
        ]

    def correlations(self) -> DataFrame:
        """Compute the ``correlation_matrix`` of ``correlated_columns``, using a second scan of only those columns."""
        return correlation_matrix(self.rows, self.correlated_columns(), parse=to_number)
