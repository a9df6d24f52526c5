"""Outlier detection, capping and iterative trimming using the interquartile range (IQR) rule."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tablewright.functions.names import column
from tablewright.functions.numeric import TOLERANCE, clip
from tablewright.operators.distribution import (
    QUARTILES,
    Distribution,
    build_quantile_predicate,
    interpolated_quantile,
)
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.ordering import RANGE_ID
from tablewright.operators.reshape import union_by_name
from tablewright.workspace import stash, materialize_result

IQR_MULTIPLIER = 1.5
MIN_VALUES_TO_CAP = 5
MIN_COVERAGE_TO_CAP = 0.8
WINSOR_QUANTILES = (0.01, 0.99)


def fences(multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Build the Tukey fences ``fence_low`` and ``fence_high`` from ``q1`` and ``q3``. Exact for decimal columns."""
    margin = (col("q3") - col("q1")) * lit(Decimal(str(multiplier)))
    return {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}


def tukey_outliers(
    distribution: Distribution, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each group's size, quartiles, fences, whiskers and outlier counts (``n_below`` and ``n_above``).

    Values exactly on a fence are not outliers. The rule also applies when the IQR is zero: 1, 1, 1, 1, 9 has one outlier.
    """
    bounds = with_accurate_size(
        distribution.quantiles(QUARTILES).withColumns(fences(multiplier))
    )
    value, frequency = col("value"), col("copies")
    is_below = value < col("fence_low") - TOLERANCE
    is_above = value > col("fence_high") + TOLERANCE
    inlier_value = when(~is_below & ~is_above, value)
    return (
        lookup(
            distribution.counts.withColumnRenamed("n", "copies"),
            bounds,
            distribution.by,
            nulls_match=True,
        )
        .groupBy(*bounds.columns)
        .agg(
            F.sum(when(is_below, frequency).otherwise(0)).alias("n_below"),
            F.sum(when(is_above, frequency).otherwise(0)).alias("n_above"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
    )


def _cap_bounds(multiplier: float, min_values: int = MIN_VALUES_TO_CAP) -> list[Column]:
    should_cap = (col("n") >= min_values) & (col("q3") > col("q1"))
    return [
        when(should_cap, fence.cast("double")).alias(name)
        for name, fence in fences(multiplier).items()
    ]


def _clip_columns(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip columns to ``bounds``, which has at most one ``(column name, low, high)`` row per column."""
    return df.withColumns(
        {
            name: clip(column(name), low, high)
            for name, low, high in bounds.dropna().collect()
        }
    )


def cap_iqr(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    min_coverage: float = MIN_COVERAGE_TO_CAP,
) -> DataFrame:
    """Clip numeric columns to their Tukey fences.

    A column is skipped if it has fewer than five values, a non-missing fraction below ``min_coverage``, or an IQR of
    zero.
    """
    min_count = (
        math.ceil(Decimal(str(min_coverage)) * df.count()) if min_coverage else 0
    )
    quartiles = Distribution.of_columns(df, columns).quantiles(QUARTILES)
    return _clip_columns(
        df,
        quartiles.select(
            "variable", *_cap_bounds(multiplier, max(min_count, MIN_VALUES_TO_CAP))
        ),
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: tuple[float, float] = WINSOR_QUANTILES,
) -> DataFrame:
    """Clip each numeric column to its lower and upper quantiles. Integer values may become fractional."""
    bounds = Distribution.of_columns(df, columns).quantiles(
        dict(zip(("low", "high"), probabilities))
    )
    return _clip_columns(df, bounds.select("variable", "low", "high"))


def cap_within_groups(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    probabilities: tuple[float, float] = WINSOR_QUANTILES,
) -> DataFrame:
    """Add ``capped`` and ``winsorized`` versions of ``value_col`` per group. See ``cap_iqr`` and ``winsorize``."""
    quantiles = Distribution.of(df, value_col, by).quantiles(
        {**QUARTILES, "_low": probabilities[0], "_high": probabilities[1]}
    )
    bounds = quantiles.select(
        *by,
        *_cap_bounds(multiplier),
        col("_low").cast("double"),
        col("_high").cast("double"),
    )
    value = column(value_col).cast("double")
    return lookup(df, with_accurate_size(bounds), by, "left", nulls_match=True).select(
        *map(column, df.columns),
        clip(value, col("fence_low"), col("fence_high")).alias("capped"),
        clip(value, col("_low"), col("_high")).alias("winsorized"),
    )


def trim_until_stable(
    df: DataFrame, value_col: str, by: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove outliers from each group, recomputing the fences until no outliers remain.

    Returns ``n``, ``n_kept``, ``n_trims``, ``min_kept`` and ``max_kept`` per group. Retained values are always
    contiguous in sort order, so the data is range-partitioned once and each iteration only updates the bounds. Only
    ranges containing a quartile or a fence are read in full; the rest are represented by their subtotals.
    """
    return materialize_result(
        df.sparkSession,
        lambda: _trim(Distribution.of(df, value_col, by), multiplier),
        "trimmed",
    )


def _trim(distribution: Distribution, multiplier: float) -> DataFrame:
    by = distribution.by
    probabilities = {name: QUARTILES[name] for name in ("q1", "q3")}
    range_exprs = {
        "low": col("value"),
        "high": col("value"),
        RANGE_ID: spark_partition_id(),
    }
    detail_df = stash(
        distribution.positions().drop("n_total").withColumns(range_exprs).drop("value"),
        "positions",
    )
    range_aggs = [F.min("n_before"), F.sum("n"), F.min("low"), F.max("high")]
    subtotals = stash(
        detail_df.groupBy(RANGE_ID, *by)
        .agg(*range_aggs)
        .toDF(RANGE_ID, *by, "n_before", "n", "low", "high")
    )

    def read_ranges(groups: DataFrame, detail_predicate: str) -> DataFrame:
        """Read ``groups`` as individual values in ranges matching ``detail_predicate``, and as subtotals elsewhere."""

        def join_group_state(df: DataFrame) -> DataFrame:
            return lookup(df, groups, by, nulls_match=True).withColumn(
                "n_before", expr("n_before - start")
            )

        matching_ranges = (
            join_group_state(subtotals)
            .filter(detail_predicate)
            .select(RANGE_ID)
            .distinct()
            .collect()
        )
        needs_detail = col(RANGE_ID).isin([range_id for (range_id,) in matching_ranges])
        return join_group_state(
            detail_df.filter(needs_detail).unionByName(subtotals.filter(~needs_detail))
        )

    state_cols = [*by, "size", "n_total", "n_trims", "min_kept", "max_kept", "start"]
    initial_aggs = [
        F.sum("n"),
        F.sum("n"),
        lit(0),
        F.min("low"),
        F.max("high"),
        F.min("n_before"),
    ]
    active_df = stash(
        subtotals.groupBy(*by).agg(*initial_aggs).toDF(*state_cols), "groups"
    )
    converged_dfs = []
    while True:
        grouped = (
            read_ranges(active_df, build_quantile_predicate(*probabilities.values()))
            .withColumnRenamed("low", "value")
            .groupBy(*state_cols)
        )
        quartiles = grouped.agg(
            *[interpolated_quantile(p).alias(name) for name, p in probabilities.items()]
        )
        bounds = stash(quartiles.withColumns(fences(multiplier)), "fences")

        in_bounds = "{0} >= fence_low AND {0} >= min_kept AND {1} <= fence_high AND {1} <= max_kept".format
        is_inlier = in_bounds("low", "high")
        retained = read_ranges(
            bounds, f"{in_bounds('high', 'low')} AND NOT ({is_inlier})"
        ).groupBy(*state_cols)
        agg_funcs = {"n": "sum", "low": "min", "high": "max", "n_before": "min"}
        retained = retained.agg(
            *[
                expr(f"{func}({name}) FILTER (WHERE {is_inlier}) AS {name}")
                for name, func in agg_funcs.items()
            ]
        )
        retained = stash(retained, "groups")

        converged_dfs.append(retained.filter("(n < n_total) IS NOT TRUE"))
        active_df = retained.filter("n < n_total").select(
            *by, "size", "n", col("n_trims") + 1, "low", "high", "n_before"
        )
        active_df = active_df.toDF(*state_cols)
        if active_df.isEmpty():
            return (
                union_by_name(converged_dfs)
                .select(*state_cols[:-1])
                .withColumnsRenamed({"size": "n", "n_total": "n_kept"})
            )
