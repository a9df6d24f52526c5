"""Approximate statistics from fixed-size sketches, for tables where exact results would require a large shuffle."""

from __future__ import annotations

import sys
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrays_zip,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    mode,
)
from pyspark.sql.types import DoubleType

from tablewright.functions.cells import MISSING_MARKERS, present
from tablewright.functions.names import column
from tablewright.operators.joins import lookup
from tablewright.operators.profiling import top_values, value_counts
from tablewright.operators.reshape import (
    fill_missing_column_stats,
    create_literal_df,
    scan_cells,
)
from tablewright.workspace import stash

# 2^14 HyperLogLog registers per column give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the error in a frequency estimate is at most 0.04% of the total count.
TRACKED_VALUES = 10_000
# The inverse of the relative rank error of an approximate quantile.
QUANTILE_ACCURACY = 10_000


def _scan_non_missing_cells(
    rows: DataFrame, columns: Sequence[str], markers: Collection[str]
) -> DataFrame:
    return scan_cells(rows, columns).filter(present(col("value"), markers).isNotNull())


def approx_distinct(
    rows: DataFrame, columns: Sequence[str], markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Return the exact count ``n_present`` and approximate distinct count of non-missing values per string column."""
    sketch = hll_sketch_agg("value", DISTINCT_SKETCH_BITS)
    stats = (
        _scan_non_missing_cells(rows, columns, markers)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_present"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )
    return fill_missing_column_stats(
        stats, columns, zero=["n_present", "approx_distinct"]
    )


def approx_top_values(
    rows: DataFrame,
    columns: Sequence[str],
    k: int = 5,
    markers: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return each column's ``k`` most frequent strings with their ``approx_count``, and its exact non-missing count ``n``.

    The sketch only reports heavy hitters. In the rare case that it finds fewer than ``k`` and they do not account for
    all values, the column falls back to exact counts.
    """
    top_k_expr = expr(f"approx_top_k(value, {k}, {max(k, TRACKED_VALUES)})")
    sketch_rows = (
        _scan_non_missing_cells(rows, columns, markers)
        .groupBy("column_name")
        .agg(F.count("*"), top_k_expr)
        .collect()
    )
    fallback_totals = {
        name: n
        for name, n, top_k in sketch_rows
        if len(top_k) < k and sum(count for _, count in top_k) < n
    }
    records = [
        (name, seq, n, value, count)
        for name, n, top_k in sketch_rows
        if name not in fallback_totals
        for seq, (value, count) in enumerate(
            sorted(top_k, key=lambda entry: (-entry[1], entry[0])), 1
        )
    ]
    schema = "column_name string, seq int, n bigint, value string, approx_count bigint"
    approx_df = create_literal_df(rows.sparkSession, records, schema)
    if not fallback_totals:
        return approx_df
    exact_df = top_values(
        value_counts(rows, list(fallback_totals), markers=markers).filter(
            "value IS NOT NULL"
        ),
        k,
    )
    totals_df = create_literal_df(
        rows.sparkSession, fallback_totals.items(), "column_name string, n bigint"
    )
    return approx_df.unionByName(
        exact_df.withColumnRenamed("n", "approx_count").join(totals_df, "column_name")
    )


def approx_quantiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the exact count ``n`` and a quantile ``estimate`` per group and ``pct``.

    The relative rank error is at most ``1 / accuracy``. The sketch stores doubles, so if an estimate exceeds double
    precision, a second scan recovers the original value.
    """
    data_type = rows.schema[value_col].dataType
    non_null_df = rows.dropna(subset=[value_col]).select(
        *by, column(value_col), column(value_col).cast("double").alias("nearest")
    )
    sketch = approx_percentile("nearest", [pct / 100 for pct in percentiles], accuracy)
    sketch_df = non_null_df.groupBy(*by).agg(
        F.count("*").alias("n"), sketch.alias("found")
    )
    entries = arrays_zip(
        lit(list(percentiles)).alias("pct"), col("found").alias("nearest")
    )
    estimates = stash(sketch_df.select(*by, "n", inline(entries)), "estimates")
    precision_limit = 10.0 ** (sys.float_info.dig - getattr(data_type, "scale", 0))
    if (
        isinstance(data_type, DoubleType)
        or estimates.filter(F.abs("nearest") >= precision_limit).isEmpty()
    ):
        return estimates.select(
            *by, "pct", "n", col("nearest").cast(data_type).alias("estimate")
        )
    matched_df = lookup(non_null_df, estimates, [*by, "nearest"], nulls_match=True)
    return matched_df.groupBy(*by, "pct", "n").agg(
        mode(value_col, deterministic=True).alias("estimate")
    )
