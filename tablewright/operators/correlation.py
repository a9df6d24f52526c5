"""Pearson and Spearman correlation using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.names import column, deduplicate_names, quoted
from tablewright.functions.numeric import zero_below
from tablewright.functions.significance import correlation_p_value
from tablewright.operators.columns import get_numeric_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.ordering import rank_top
from tablewright.operators.profiling import distinct_profile
from tablewright.operators.reshape import columns_to_array, create_literal_df
from tablewright.workspace import repartition_for_parallelism, stash, run_concurrently

# Columns with these names are row identifiers, not measures.
IDENTIFIER_NAMES = ("id", "identifier")
# A column with fewer distinct values is a flag or a constant.
MIN_DISTINCT_VALUES = 3

_MOMENTS_SCHEMA = (
    "i int, j int, n bigint, centre_x double, centre_y double, mean_x double, mean_y double, "
    "xx double, yy double, xy double, low_x double, high_x double, low_y double, high_y double"
)


def is_correlation_candidate(name: str, n_distinct: int) -> bool:
    """Return whether a numeric column is suitable for correlation: not an identifier, flag or constant."""
    return n_distinct >= MIN_DISTINCT_VALUES and name.lower() not in IDENTIFIER_NAMES


def find_correlation_candidates(df: DataFrame) -> list[str]:
    """Return the numeric columns of a typed DataFrame that are suitable for correlation, in schema order."""
    numeric_cols = get_numeric_columns(df)
    distinct_counts = dict(
        distinct_profile(df, numeric_cols).select("column_name", "n_distinct").collect()
    )
    return [
        name
        for name in numeric_cols
        if is_correlation_candidate(name, distinct_counts[name])
    ]


def _coefficient(xy: Column, xx: Column, yy: Column, both_vary: Column) -> Column:
    r = when(both_vary, try_divide(xy, sqrt(xx) * sqrt(yy)))
    return when(F.abs(r) > 1 - 1e-15, signum(r)).otherwise(zero_below(r))


def pearson(x: str, y: str) -> Column:
    """Aggregate two columns without nulls into Pearson's coefficient; null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return _coefficient(covar_pop(x, y), var_pop(x), var_pop(y), both_vary)


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute the complete row count ``n`` and Pearson's ``r`` for each ordered pair ``var1``, ``var2``.

    ``r`` is null where undefined. ``parse`` converts values to doubles if the columns are strings. All pairs are
    computed in a single scan: each task reduces its rows to partial moments with a few matrix products, and only those
    moments are shuffled.
    """
    n_cols = len(columns)
    pairs = [
        (i, j, var1, var2)
        for i, var1 in enumerate(columns)
        for j, var2 in enumerate(columns)
    ]
    pairs_df = create_literal_df(
        df.sparkSession, pairs, "i int, j int, var1 string, var2 string"
    )
    if not columns:
        return pairs_df.selectExpr("var1", "var2", "0L AS n", "0D AS r")
    values = (
        transform(columns_to_array(columns), lambda value: parse(value))
        if parse
        else columns_to_array(columns)
    )
    vectors = repartition_for_parallelism(df.select(*map(quoted, columns))).select(
        values.cast("array<double>").alias("cells")
    )
    partial_moments = vectors.mapInArrow(
        lambda batches: _compute_pairwise_moments(batches, n_cols), _MOMENTS_SCHEMA
    )

    # Each task's means are relative to its own centres. Rebase them on common centres, then subtract the global means.
    window = "OVER (PARTITION BY i, j)"
    means = {
        f"mean_{axis}": expr(
            f"centre_{axis} - min(centre_{axis}) {window} + mean_{axis}"
        )
        for axis in "xy"
    }
    offsets = {
        f"d{axis}": expr(
            f"mean_{axis} - sum(n * mean_{axis}) {window} / sum(n) {window}"
        )
        for axis in "xy"
    }
    xy, xx, yy = (expr(f"sum({a}{b} + n * d{a} * d{b})") for a, b in ("xy", "xx", "yy"))
    both_vary = expr("min(low_x) < max(high_x) AND min(low_y) < max(high_y)")
    merged = partial_moments.withColumns(means).withColumns(offsets).groupBy("i", "j")
    merged = merged.agg(
        F.sum("n").alias("n"), _coefficient(xy, xx, yy, both_vary).alias("r")
    )
    upper_triangle = pairs_df.withColumns(
        {"i": least("i", "j"), "j": greatest("i", "j")}
    )
    return (
        upper_triangle.join(merged, ["i", "j"], "left")
        .select("var1", "var2", "n", "r")
        .fillna(0, "n")
    )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch], n_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Matrix entry ``[i, j]`` describes column ``i`` where column ``j`` has a value."""
    counts, sums, squares, products = np.zeros((4, n_cols, n_cols))
    mins, maxs = np.full((2, n_cols, n_cols), np.nan)
    # Centre each column on a typical value before summing to avoid catastrophic cancellation.
    centres = np.full(n_cols, np.nan)
    for batch in batches:
        values = (
            batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)
        )
        is_valid = ~np.isnan(values)
        for j in np.flatnonzero(is_valid.any(axis=0)):
            valid_rows = values[is_valid[:, j]]
            if np.isnan(centres[j]):
                centres[j] = np.median(valid_rows[:, j])
            mins[:, j] = np.fmin(mins[:, j], np.fmin.reduce(valid_rows))
            maxs[:, j] = np.fmax(maxs[:, j], np.fmax.reduce(valid_rows))
        centred = np.where(is_valid, values - centres, 0.0)
        weights = is_valid.astype(float)
        counts += weights.T @ weights
        sums += centred.T @ weights
        squares += (centred * centred).T @ weights
        products += centred.T @ centred

    i, j = np.nonzero(np.triu(counts))
    n, x, y = counts[i, j], sums[i, j], sums[j, i]
    stats = [
        i.astype("int32"),
        j.astype("int32"),
        n.astype("int64"),
        centres[i],
        centres[j],
        x / n,
        y / n,
    ]
    stats += [
        squares[i, j] - x * x / n,
        squares[j, i] - y * y / n,
        products[i, j] - x * y / n,
    ]
    stats += [mins[i, j], maxs[i, j], mins[j, i], maxs[j, i]]
    yield pa.record_batch(
        stats, names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(", ")]
    )


def pivot_correlation_matrix(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot a ``correlation_matrix`` to wide format: one row and one column per variable, in the given order."""
    by_row = matrix.groupBy("var1").agg(
        map_from_entries(collect_list(struct("var2", "r"))).alias("r")
    )
    ordered = by_row.repartition(1).sortWithinPartitions(
        array_position(lit(["", *columns]), col("var1"))
    )
    label_col = deduplicate_names([*columns, "variable"])[-1]
    return ordered.select(
        col("var1").alias(label_col), *[col("r")[name].alias(name) for name in columns]
    )


def top_correlations(matrix: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` unique pairs of a ``correlation_matrix`` by absolute ``r``, with their rank as ``seq``."""
    abs_r = F.round(F.abs("r"), 9)
    return rank_top(
        matrix.filter("var1 < var2 AND r IS NOT NULL"),
        [abs_r.desc(), "var1", "var2"],
        k,
    )


def correlate(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Compute ``pearson_r`` and ``spearman_rho`` over each group's ``n`` complete rows. Ties get their average rank."""
    points = stash(
        df.select(*by, column(x).alias("x"), column(y).alias("y")).dropna(
            subset=["x", "y"]
        ),
        "points",
    )

    def compute_ranks(axis: str) -> DataFrame:
        return with_accurate_size(
            Distribution.of(points, axis, by).ranks().toDF(*by, axis, f"rank_{axis}")
        )

    x_ranks, y_ranks = run_concurrently(
        df.sparkSession, lambda: compute_ranks("x"), lambda: compute_ranks("y")
    )
    ranked = lookup(points, x_ranks, [*by, "x"], nulls_match=True)
    ranked = lookup(ranked, y_ranks, [*by, "y"], nulls_match=True, keys_from=points)
    return ranked.groupBy(*by).agg(
        count("*").alias("n"),
        pearson("x", "y").alias("pearson_r"),
        pearson("rank_x", "rank_y").alias("spearman_rho"),
    )


def correlation_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Run two-sided Pearson and Spearman tests on each column pair; null with fewer than three complete rows."""
    points = [
        struct(
            lit(pair_id).alias("pair"),
            column(x).cast("double").alias("x"),
            column(y).cast("double").alias("y"),
        )
        for pair_id, (x, y) in enumerate(pairs)
    ]
    corr_df = correlate(df.select(inline(array(*points))), "x", "y", ["pair"])
    pair_rows = [(pair_id, x, y) for pair_id, (x, y) in enumerate(pairs)]
    results = create_literal_df(
        df.sparkSession, pair_rows, "pair int, var_x string, var_y string"
    ).join(corr_df, "pair", "left")
    n = coalesce("n", lit(0))
    r, rho = (when(n >= 3, col(name)) for name in ("pearson_r", "spearman_rho"))
    return results.select(
        "var_x",
        "var_y",
        n.alias("n"),
        r.alias("pearson_r"),
        correlation_p_value(r, n).alias("pearson_p"),
        rho.alias("spearman_rho"),
        correlation_p_value(rho, n).alias("spearman_p"),
    )
