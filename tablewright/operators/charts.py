"""Aggregations that reduce data to a plottable size for histograms, density curves, box plots and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from tablewright.functions.names import column
from tablewright.functions.numeric import TOLERANCE, zero_below
from tablewright.operators.distribution import Distribution
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.outliers import tukey_outliers
from tablewright.operators.reshape import explode_range
from tablewright.workspace import stash

MIN_DENSITY = 1e-12

# Fast Gauss transform parameters: boxes per bandwidth, moments per box, and the cutoff radius in bandwidths.
BOXES_PER_BANDWIDTH = 4
NUM_MOMENTS = 18
KERNEL_RADIUS = 12


def compute_histogram(
    dist: Distribution,
    bins: int | None = None,
    split: str | None = None,
    classes: Sequence[Any] | None = None,
) -> DataFrame:
    """Count values in equal-width bins from each group's minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last bin includes both. A constant group spans its value +/- 0.5. If
    ``bins`` is omitted, the width is the smaller of the Sturges and Freedman-Diaconis widths.

    ``split`` names a grouping column whose classes share bin edges, as in a stacked histogram. ``classes`` lists the
    classes to include even when empty, and defaults to those present in the data.
    """
    group_cols = [name for name in dist.by if name != split]
    if bins is None:
        ranges = dist.pooled(group_cols).summary()
        num_bins = _automatic_bin_count()
    else:
        ranges = dist.counts.groupBy(*group_cols).agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value")
        )
        num_bins = lit(bins)
    margin = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
    edges = stash(
        ranges.select(
            *group_cols,
            (col("min_value") - margin).alias("low"),
            (col("max_value") + margin).alias("high"),
            num_bins.alias("bins"),
        ),
        "edges",
    )

    low, high = col("low"), col("high")
    width = (high - low) / col("bins")
    bin_no = least(
        floor((col("value") - low) / width + TOLERANCE).cast("int") + 1, "bins"
    )
    binned = (
        lookup(dist.counts, edges, group_cols, nulls_match=True)
        .withColumn("bin_no", bin_no)
        .drop("value")
    )
    if split and classes is not None:
        group_edges = edges.withColumn(split, explode(lit(list(classes))))
    elif split:
        group_edges = lookup(
            dist.counts.select(*dist.by).distinct(), edges, group_cols, nulls_match=True
        )
    else:
        group_edges = edges
    empty_bins = explode_range(group_edges, lit(1), col("bins"), "bin_no")
    empty_bins = empty_bins.withColumns(
        {"bin_no": col("bin_no").cast("int"), "n": lit(0)}
    )
    bin_low = low + (col("bin_no") - 1) * width
    bin_high = when(col("bin_no") < col("bins"), low + col("bin_no") * width).otherwise(
        high
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(
            *dist.by, "bin_no", bin_low.alias("bin_low"), bin_high.alias("bin_high")
        )
        .agg(F.sum("n").alias("n"))
    )


def _automatic_bin_count() -> Column:
    value_range = col("value_range")
    n = col("n")
    iqr = col("iqr")
    width = least(value_range / (log2(n) + 1), when(iqr > 0, 2 * iqr / cbrt(n)))
    return (
        when(value_range > 0, ceil(value_range / width - TOLERANCE))
        .otherwise(1)
        .cast("int")
    )


def density(dist: Distribution, points: int = 200) -> DataFrame:
    """Estimate a Gaussian kernel density (Scott's bandwidth) at evenly spaced ``points`` per non-constant group.

    Uses a fast Gauss transform (Yang, Duraiswami, Gumerov and Davis, 2003). Values are bucketed into narrow boxes. For
    a value s and a grid point t, both measured in bandwidths from the box centre, the kernel is
    exp(-t^2/2) exp(-s^2/2) exp(ts). A Taylor expansion of the last factor summarizes each box with a few moments, so
    each value is processed once and only the boxes are exploded across grid points.

    With |s| <= 1/8 and |t| <= 12, the relative truncation error per kernel is below 5e-12. Beyond that radius, a box
    would contribute less than 1e-30 of a kernel's peak.
    """
    bandwidth = (col("std") * F.pow("n", -0.2)).alias("bandwidth")
    step = ((col("max_value") - col("min_value")) / (points - 1)).alias("step")
    grids = dist.summary().filter("n_distinct > 1")
    grids = stash(
        grids.select(
            *dist.by, "min_value", "max_value", col("n").alias("size"), bandwidth, step
        )
    )

    scaled_value = (col("value") - col("min_value")) / col("bandwidth")
    centre = (floor(scaled_value * BOXES_PER_BANDWIDTH) + 0.5) / BOXES_PER_BANDWIDTH
    binned = lookup(dist.counts, grids, dist.by, nulls_match=True)
    binned = binned.withColumns({"centre": centre, "s": scaled_value - centre})
    moments = ", ".join(
        f"sum(weight{' * s' * power}) / {math.factorial(power)}"
        for power in reversed(range(NUM_MOMENTS))
    )
    boxes = binned.withColumn("weight", expr("n / size * exp(-s * s / 2)")).groupBy(
        *grids.columns, "centre"
    )
    boxes = boxes.agg(expr(f"array({moments}) AS moments"))

    spacing = col("step") / col("bandwidth")
    first = greatest(ceil((col("centre") - KERNEL_RADIUS) / spacing), lit(0))
    last = least(floor((col("centre") + KERNEL_RADIUS) / spacing), lit(points - 1))
    t = col("point") * spacing - col("centre")
    series = aggregate("moments", lit(0.0), lambda acc, moment: acc * col("t") + moment)
    contributions = boxes.withColumn(
        "point", explode(when(first <= last, sequence(first, last)))
    ).withColumn("t", t)
    contributions = contributions.withColumn(
        "height",
        series * expr(f"exp(-t * t / 2) / bandwidth / {math.sqrt(2 * math.pi)}D"),
    )

    grid_points = grids.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
    x = expr(f"IF(point < {points - 1}, min_value + point * step, max_value)")
    curve = contributions.unionByName(
        grid_points.withColumn("height", lit(0.0)), allowMissingColumns=True
    )
    curve = curve.groupBy(*dist.by, (col("point") + 1).cast("int").alias("point_no"))
    return curve.agg(
        F.max(x).alias("x"), zero_below(F.sum("height"), MIN_DENSITY).alias("density")
    )


def compute_box_stats(dist: Distribution) -> DataFrame:
    """Compute each group's size, quartiles, whiskers (extreme values within the Tukey fences) and outlier count."""
    n_outliers = (col("n_below") + col("n_above")).alias("n_outliers")
    return tukey_outliers(dist).select(
        *dist.by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", n_outliers
    )


def compute_distribution_by_class(
    long_df: DataFrame, split_cols: Sequence[str], overall: bool = True
) -> Distribution:
    """Compute the distribution of each ``variable`` per class of each of ``split_cols`` in a single scan.

    ``long_df`` has ``variable``, ``value`` and the split columns. Groups are keyed by ``split_by`` and ``group_name``,
    which are both ``all`` for the overall distribution. A row with a null class is excluded from that split only.
    """
    classes = {"all": lit("all")} if overall else {}
    classes |= {name: column(name).cast("string") for name in split_cols}
    groups = [
        struct(lit(name).alias("split_by"), group.alias("group_name"))
        for name, group in classes.items()
    ]
    counts = long_df.groupBy("variable", "value", *split_cols).count()
    class_counts = counts.select(
        "variable", "value", "count", inline(array(*groups))
    ).filter("group_name IS NOT NULL")
    return Distribution.of(
        class_counts, "value", ["variable", "split_by", "group_name"], weight="count"
    )


def scatter_points(rows: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Return the distinct non-null points per class, with their row count ``n`` and ``share`` of the class."""
    is_complete = column(by).isNotNull() & column(x).isNotNull() & column(y).isNotNull()
    counts = rows.groupBy(*map(column, (by, x, y))).agg(
        count_if(is_complete).alias("n")
    )
    points = stash(counts.filter("n > 0"), "points")
    class_sizes = with_accurate_size(
        points.groupBy(column(by)).agg(F.sum("n").alias("size"))
    )
    return (
        lookup(points, class_sizes, by)
        .withColumn("share", col("n") / col("size"))
        .drop("size")
    )
