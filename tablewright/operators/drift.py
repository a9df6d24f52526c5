"""Measure distribution drift in raw string columns across groups, such as survey cycles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tablewright.functions.cells import EXPLORATION_MARKERS, present, to_number
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import cut_aggregate_into_ranges, add_running_totals
from tablewright.operators.profiling import value_counts
from tablewright.workspace import write_with_metrics, stash

MAX_NON_NUMERIC_RATIO = 0.2


def compare_groups(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    max_non_numeric_ratio: float = MAX_NON_NUMERIC_RATIO,
) -> DataFrame:
    """Return ``kind``, ``n_rows``, ``n_missing`` and ``distance`` from the baseline per ``by`` group and string column.

    A value is treated as null if, after trimming, it is a missing-value marker or a single dot. A column is ``numeric``
    unless more than ``max_non_numeric_ratio`` of its non-null values, across the whole table, fail to parse as numbers.
    Decimal commas are accepted, and unparseable values in numeric columns become null. Rows with a null group are used
    only for this type inference.

    The baseline is the group with the smallest key. The distance is the Kolmogorov-Smirnov statistic for ``numeric``
    columns and the total variation distance for ``categorical`` ones. Both are exact, 0 for identical distributions and
    null if either side has no values. Value counts are computed in one scan and accumulated over range partitions, so
    columns may have any cardinality.
    """
    text = col("value")
    group_cols = [by, "column_name"]
    parsed = {
        "number": to_number(text, decimal_comma=True),
        "value": present(text, EXPLORATION_MARKERS, trimmed=True),
    }
    counts, metrics = write_with_metrics(
        value_counts(df, columns, [by]).withColumns(parsed), stash, first=F.min(by)
    )

    def count_non_null(value: Column) -> Column:
        return F.sum(when(value.isNotNull(), col("n")).otherwise(0))

    n_non_numeric = count_non_null(text) - count_non_null(col("number"))
    kinds = (
        counts.groupBy("column_name")
        .agg(
            n_non_numeric
            > count_non_null(text) * lit(Decimal(str(max_non_numeric_ratio)))
        )
        .collect()
    )
    categorical = col("column_name").isin(
        [name for name, is_categorical in kinds if is_categorical]
    )
    typed = {
        "number": when(~categorical, col("number")),
        "value": when(categorical, text),
    }
    counts = counts.dropna(subset=[by]).withColumns(typed)
    has_value = text.isNotNull() | col("number").isNotNull()

    n_missing = F.sum(when(has_value, 0).otherwise(col("n"))).alias("n_missing")
    sizes = stash(
        counts.groupBy(*group_cols).agg(F.sum("n").alias("n_rows"), n_missing), "sizes"
    )
    baseline = counts.filter(has_value & (col(by) == metrics["first"])).drop(by)
    baseline_per_group = lookup(
        baseline, sizes.select(*group_cols), "column_name"
    ).withColumnRenamed("n", "base")
    combined = (
        counts.filter(has_value)
        .unionByName(baseline_per_group, allowMissingColumns=True)
        .fillna(0, ["n", "base"])
    )
    combined = combined.groupBy(*group_cols, *typed).agg(
        F.sum("n").alias("n"), F.sum("base").alias("base")
    )
    totals = add_running_totals(
        cut_aggregate_into_ranges(combined, list(typed), group_cols),
        list(typed),
        ["n", "base"],
        group_cols,
    )

    diff = "abs(try_divide({}, n_total) - try_divide({}, base_total))".format
    ks_stat = expr(f"max({diff('n_before + n', 'base_before + base')})")
    l1_dist = expr(f"sum({diff('n', 'base')})")
    distances = totals.groupBy(*group_cols).agg(
        when(categorical, l1_dist / 2).otherwise(ks_stat).alias("distance")
    )
    kind = when(categorical, "categorical").otherwise("numeric").alias("kind")
    return sizes.join(distances, group_cols, "left").select(
        *group_cols, kind, "n_rows", "n_missing", "distance"
    )
