"""Exact quantiles, ranks and summary statistics that scale to any number and size of groups.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module pre-aggregates value
counts, which removes skew from hot values before the shuffle, then computes running totals over range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnan,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.names import column
from tablewright.operators.ordering import (
    SORT_KEY,
    cut_aggregate_into_ranges,
    add_running_totals,
    with_sort_key,
)
from tablewright.operators.reshape import melt

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts, materialized once and range-partitioned by value."""

    ranged: DataFrame
    by: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, value: str, by: Sequence[str], weight: str | None = None
    ) -> Distribution:
        """Build the per-group distribution of ``value``, ignoring nulls and NaNs. Each row counts ``weight`` times."""
        valid = column(value).isNotNull()
        if isinstance(df.schema[value].dataType, (DoubleType, FloatType)):
            valid &= ~isnan(column(value))
        # Give nulls and NaNs no weight instead of filtering them, which would evaluate a parse expression twice.
        counts = df.groupBy(*by, column(value)).agg(
            F.sum(when(valid, column(weight) if weight else 1)).alias("n")
        )
        counts = counts.withColumnRenamed(value, "value").filter("n > 0")
        return cls(
            cut_aggregate_into_ranges(*with_sort_key(counts, "value"), by), list(by)
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distributions of several numeric columns in one scan, grouped by ``variable`` and ``by``."""
        return cls.of(
            melt(df, columns, by, name="variable", data_type="double"),
            "value",
            ["variable", *by],
        )

    @property
    def counts(self) -> DataFrame:
        """One row per group and ``value``, with its frequency ``n``."""
        return self.ranged.select(*self.by, "value", "n")

    def only(self, condition: Column) -> Distribution:
        """Filter the distribution by a condition on the grouping columns."""
        return Distribution(self.ranged.filter(condition), self.by)

    def pooled(self, by: Sequence[str]) -> Distribution:
        """Roll the distribution up to a coarser grouping."""
        return (
            self
            if list(by) == self.by
            else Distribution.of(self.counts, "value", by, weight="n")
        )

    def positions(self, predicate: str = "true") -> DataFrame:
        """Return ``counts`` with ``n_before``, the number of smaller values in the group, and its size ``n_total``."""
        return self._totals(self.ranged, ["n"], predicate)

    def _totals(
        self, ranged: DataFrame, weights: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        order_by = [name for name in (SORT_KEY, "value") if name in ranged.columns]
        return add_running_totals(ranged, order_by, weights, self.by, predicate).drop(
            SORT_KEY
        )

    def ranks(self) -> DataFrame:
        """Return the 1-based ``rank`` of each value within its group. Ties get their average rank."""
        return self.positions().select(
            *self.by, "value", (col("n_before") + (col("n") + 1) / 2).alias("rank")
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's size ``n`` and one linearly interpolated quantile column per named probability."""
        quantiles = [
            interpolated_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
        predicate = build_quantile_predicate(*probabilities.values())
        return (
            self.positions(predicate)
            .groupBy(*self.by)
            .agg(F.max("n_total").alias("n"), *quantiles)
        )

    def summary(self) -> DataFrame:
        """Return each group's count, distinct count, mean, sample stddev, min, max, quartiles and smallest mode."""
        value, n = col("value"), col("n")
        totals = self._totals(self.ranged.withColumn("mass", value * n), ["n", "mass"])
        mean = col("mass_total") / col("n_total")
        has_variance = count("*") > 1
        sum_squares = when(has_variance, F.sum(n * F.pow(value - mean, 2))).otherwise(
            0.0
        )
        stats = totals.groupBy(*self.by).agg(
            F.sum(n).alias("n"),
            count("*").alias("n_distinct"),
            when(has_variance, F.max(mean)).otherwise(F.min(value)).alias("mean"),
            sqrt(try_divide(sum_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
            min_by(value, struct(-n, value)).alias("mode_value"),
            F.max(n).alias("mode_count"),
        )
        return stats.withColumns(
            {"iqr": expr("q3 - q1"), "value_range": expr("max_value - min_value")}
        )


def interpolated_quantile(probability: float) -> Column:
    """Aggregate the rows of ``Distribution.positions`` into one quantile. The result is exact for decimal values."""
    lower, upper = (
        f"max(IF({predicate}, value, NULL))"
        for predicate in _build_neighbour_predicates(probability)
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * ((max(n_total) - 1) * {_to_decimal(probability):f}BD % 1)"
    )


def build_quantile_predicate(*probabilities: float) -> str:
    """Build a SQL predicate matching the rows, or row ranges, of ``Distribution.positions`` that the quantiles need."""
    return " OR ".join(
        predicate for p in probabilities for predicate in _build_neighbour_predicates(p)
    )


def _to_decimal(probability: float) -> Decimal:
    """Round to a six-place decimal. In floating point, a position such as 100 * 0.29 would not be an exact integer."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"A quantile's share must be between 0 and 1, not {probability}"
        )
    return Decimal(str(round(probability, 6)))


def _build_neighbour_predicates(probability: float) -> list[str]:
    """Build SQL predicates matching the values at the floor and at the ceiling of the quantile's position."""
    numerator, denominator = _to_decimal(probability).as_integer_ratio()
    positions = [
        f"((n_total - 1) * {numerator} + {rounding}) div {denominator}"
        for rounding in (0, denominator - 1)
    ]
    return [
        f"({position} >= n_before AND {position} < n_before + n)"
        for position in positions
    ]
