"""Feature scaling: fit column statistics once and apply them to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.names import column, quoted
from tablewright.operators.reshape import create_literal_df

_SCHEMA = "variable string, mean double, std double, population_std double, low double, high double"


class ColumnStats(NamedTuple):
    """Summary statistics for one column.

    ``std`` is the sample standard deviation. All fields are ``None`` if the column has no non-null values.
    """

    mean: float | None
    std: float | None
    population_std: float | None
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        return self.low != self.high


@dataclass(frozen=True)
class Scaler:
    """Scales columns using fitted statistics, keyed by column name. Scaling is a simple projection with literals."""

    spreads: dict[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute statistics for all ``columns`` in a single scan."""
        template = "struct(avg({0}), stddev_samp({0}), stddev_pop({0}), double(min({0})), double(max({0})))"
        stats_row = df.selectExpr(
            *[template.format(quoted(name)) for name in columns]
        ).collect()[0]
        return cls(
            {name: ColumnStats(*stats) for name, stats in zip(columns, stats_row)}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to Parquet, with one row per column."""
        stats_df = create_literal_df(
            spark, [(name, *stats) for name, stats in self.spreads.items()], _SCHEMA
        )
        stats_df.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by ``save``."""
        return cls(
            {
                name: ColumnStats(*stats)
                for name, *stats in spark.read.schema(_SCHEMA).parquet(path).collect()
            }
        )

    def zscore(self, name: str) -> Column:
        """Compute the z-score using the population standard deviation. Constant columns are returned unscaled."""
        stats = self.spreads[name]
        return (
            (column(name) - stats.mean) / stats.population_std
            if stats.varies
            else column(name).cast("double")
        )

    def standardize(self, name: str) -> Column:
        """Standardize a column using the sample standard deviation. Returns null for constant columns."""
        stats = self.spreads[name]
        return (
            (column(name) - stats.mean) / stats.std
            if stats.varies
            else lit(None).cast("double")
        )

    def restore(self, name: str, standardized: Column) -> Column:
        """Invert ``standardize``, returning values on the original scale."""
        stats = self.spreads[name]
        return standardized * stats.std + stats.mean

    def minmax(self, name: str) -> Column:
        """Scale the fitted min and max to 0 and 1, without clipping. Constant columns are returned unscaled."""
        stats = self.spreads[name]
        value = column(name).cast("double")
        return (value - stats.low) / (stats.high - stats.low) if stats.varies else value
