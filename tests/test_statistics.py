"""Tests for quantiles, outliers, chart tables and correlations, using NumPy and pandas as references."""

import random
from decimal import Decimal
from statistics import quantiles

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tablewright.operators import charts, correlation, outliers
from tablewright.operators.distribution import Distribution
from tablewright.operators.reshape import explode_range
from tests.support import assert_same_rows, values


@pytest.fixture
def samples():
    """Return samples for long-tailed, duplicate-heavy, single-row, constant and null-keyed groups."""
    rng = np.random.default_rng(1)
    return {
        "tail": rng.lognormal(0, 2, 700).round(3),
        "hot": np.where(rng.random(300) < 0.6, 1.0, rng.integers(-5, 20, 300)),
        "one": np.array([4.0]),
        "flat": np.full(9, 0.1),
        None: 1e9 + rng.integers(0, 100, 101),
    }


@pytest.fixture
def distribution(frame, samples, at_any_size):
    rows = [(group, float(x)) for group, xs in samples.items() for x in xs]
    rows += [("tail", None), ("tail", float("nan")), ("empty", None)]
    return Distribution.of(frame("g string, x double", *rows), "x", ["g"])


def test_quantiles_are_exact_and_interpolated(distribution, samples):
    probabilities = [0, 0.01, 0.29, 0.5, 0.99, 1]
    result_df = distribution.quantiles(
        {f"q{i}": probability for i, probability in enumerate(probabilities)}
    )
    assert_same_rows(
        result_df,
        [
            (group, len(xs), *np.quantile(xs, probabilities))
            for group, xs in samples.items()
        ],
    )


def test_summary_matches_numpy_and_pandas(distribution, samples):
    expected = []
    for group, xs in samples.items():
        counts = pd.Series(xs).value_counts().sort_index()
        std = xs.std(ddof=1) if len(xs) > 1 else None
        expected.append(
            (
                group,
                len(counts),
                xs.mean(),
                std,
                np.median(xs),
                counts.idxmax(),
                int(counts.max()),
            )
        )
    columns = ["g", "n_distinct", "mean", "std", "median", "mode_value", "mode_count"]
    assert_same_rows(distribution.summary().select(columns), expected)


def test_fixed_bin_histograms_match_numpy(distribution, samples):
    bin_rows = (
        charts.compute_histogram(distribution, bins=7).orderBy("bin_no").collect()
    )
    for group, xs in samples.items():
        counts, edges = np.histogram(xs, 7)
        assert [row.n for row in bin_rows if row.g == group] == list(counts)
        assert [row.bin_low for row in bin_rows if row.g == group] == pytest.approx(
            edges[:-1]
        )


def test_split_histogram_classes_share_bin_edges(frame):
    df = frame("x double, kind string", (0.0, "a"), (1.0, "a"), (2.0, "b"), (3.0, "b"))
    histogram_df = charts.compute_histogram(
        Distribution.of_columns(df, ["x"], ["kind"]), split="kind"
    )
    expected = [
        ("a", 0.0, 1),
        ("a", 1.0, 1),
        ("a", 2.0, 0),
        ("b", 0.0, 0),
        ("b", 1.0, 0),
        ("b", 2.0, 2),
    ]
    assert_same_rows(histogram_df.select("kind", "bin_low", "n"), expected)


def test_density_matches_gaussian_kde(frame):
    xs = np.array([1.0, 2.0, 2.0, 6.0])
    df = frame("x double, flat double", *[(x, 3.0) for x in xs])
    bw = xs.std(ddof=1) * len(xs) ** -0.2
    expected = {
        x: np.exp(-(((x - xs) / bw) ** 2) / 2).mean() / bw / (2 * np.pi) ** 0.5
        for x in (1.0, 3.5, 6.0)
    }
    density_df = charts.density(Distribution.of_columns(df, ["x", "flat"]), points=3)
    assert_same_rows(density_df.select("x", "density"), expected.items())


def test_density_matches_direct_sum_for_one_million_distinct_values(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate(
        [rng.lognormal(size=900_000), rng.normal(-40, 0.01, 99_999), [300.0]]
    )
    density_df = charts.density(
        Distribution.of_columns(spark.createDataFrame(pa.table({"x": points})), ["x"])
    )
    curve = density_df.orderBy("point_no").toPandas()
    bandwidth = points.std(ddof=1) * len(points) ** -0.2
    expected = [
        np.exp(-0.5 * ((x - points) / bandwidth) ** 2).mean()
        for x in np.linspace(points.min(), 300, 200)
    ]
    expected = np.array(expected) / (bandwidth * np.sqrt(2 * np.pi))
    assert list(curve.density) == pytest.approx(
        np.where(expected < 1e-12, 0, expected), rel=1e-9, abs=0
    )
    assert 0 < curve.density[curve.density > 0].min() < 1e-10


def test_capping_skips_columns_with_zero_iqr_or_too_few_values(frame):
    columns = [[1, 2, 3, 4, 100, None], [1, 1, 1, 1, 9, 1], [1, 2, 3, 100, None, None]]
    capped_df = outliers.cap_iqr(
        frame("a int, b int, c int", *zip(*columns)), ["a", "b", "c"]
    )
    assert [values(capped_df, name) for name in "abc"] == [
        [1, 2, 3, 4, 7, None],
        *columns[1:],
    ]


def test_box_stats_count_outliers_when_iqr_is_zero(frame):
    box_stats_df = charts.compute_box_stats(
        Distribution.of_columns(frame("x int", 1, 1, 1, 1, 9), ["x"])
    )
    assert_same_rows(box_stats_df, [("x", 5, 1.0, 1.0, 1.0, 1.0, 1.0, 1)])


def test_winsorize_preserves_nulls(frame):
    clipped_df = outliers.winsorize(
        frame("x int, y int", (0, None), (10, None), (None, None)), ["x", "y"]
    )
    assert_same_rows(clipped_df, [(0.1, None), (9.9, None), (None, None)])


def test_trim_until_stable_matches_iterative_iqr_filter(frame, at_any_size):
    rng = random.Random(6)
    groups = {
        1: [round(Decimal(rng.lognormvariate(0, 1.2)), 6) for _ in range(150)],
        None: [Decimal(number**2) for number in range(30)] + [Decimal(5000)],
        2: [Decimal(1)] * 4 + [Decimal(9)],
        3: [Decimal("0.000001")],
    }
    expected = []
    for group, amounts in groups.items():
        remaining, n_iterations = amounts, 0
        while len(remaining) > 1:
            q1, _, q3 = quantiles(remaining, method="inclusive")
            inliers = [
                x
                for x in remaining
                if q1 - (q3 - q1) * 3 / 2 <= x <= q3 + (q3 - q1) * 3 / 2
            ]
            if inliers == remaining:
                break
            remaining, n_iterations = inliers, n_iterations + 1
        expected.append(
            (
                group,
                len(amounts),
                len(remaining),
                n_iterations,
                min(remaining),
                max(remaining),
            )
        )
    df = frame(
        "g int, x decimal(20,6)",
        (1, None),
        *[(group, x) for group, xs in groups.items() for x in xs],
    )
    assert_same_rows(outliers.trim_until_stable(df, "x", ["g"]), expected)


@pytest.fixture
def gappy():
    """Return data with NaNs, a large offset, disjoint columns, and a column constant where another is non-null."""
    rng = np.random.default_rng(2)
    a = rng.normal(size=400).round(1)
    first_half = np.arange(400) < 200
    return pd.DataFrame(
        {
            "a": np.where(rng.random(400) < 0.2, np.nan, a),
            "far": 1e6 + a + rng.normal(size=400).round(1),
            "early": np.where(first_half, rng.normal(size=400), np.nan),
            "late": np.where(first_half, np.nan, -a),
            "steady": np.where(first_half, 0.1, a),
        }
    )


def _to_spark_df(frame, pandas_df):
    rows = [
        tuple(None if np.isnan(x) else x for x in row) for row in pandas_df.to_numpy()
    ]
    return frame(", ".join(f"{name} double" for name in pandas_df), *rows).repartition(
        3
    )


def test_correlation_matrix_uses_pairwise_complete_rows(frame, gappy):
    matrix_df = correlation.correlation_matrix(_to_spark_df(frame, gappy), list(gappy))
    # Centering leaves the coefficients unchanged and avoids pandas rounding errors caused by the large offset.
    r = (gappy - gappy.median()).corr()
    n = gappy.notna().astype(int).T @ gappy.notna().astype(int)
    expected = [
        (x, y, int(n[x][y]), None if np.isnan(r[x][y]) else r[x][y])
        for x in gappy
        for y in gappy
    ]
    assert_same_rows(matrix_df, expected)
    pivoted_df = correlation.pivot_correlation_matrix(matrix_df, list(gappy))
    assert pivoted_df.columns[1:] == values(pivoted_df, "variable") == list(gappy)


def test_spearman_ranks_within_pairwise_complete_rows(frame, gappy, at_any_size):
    pairs = [("a", "far"), ("a", "late"), ("early", "late"), ("early", "steady")]
    result_df = correlation.correlation_tests(_to_spark_df(frame, gappy), pairs)
    r, rho = gappy.corr(), gappy.corr("spearman")
    expected = [(x, y, r[x][y], rho[x][y]) for x, y in pairs[:2]] + [
        (x, y, None, None) for x, y in pairs[2:]
    ]
    assert_same_rows(
        result_df.select("var_x", "var_y", "pearson_r", "spearman_rho"), expected
    )


def test_correlation_statistics_are_null_for_two_rows(frame):
    result_df = correlation.correlation_tests(
        frame("x int, y int", (1, 2), (2, 5)), [("x", "y")]
    )
    assert_same_rows(result_df, [("x", "y", 2, None, None, None, None)])


def test_correlation_candidates_exclude_flags_and_identifiers(frame):
    df = frame(
        "ID int, flag int, x double, name string",
        (1, 0, 1.0, "a"),
        (2, 1, 2.0, "b"),
        (3, 1, 4.0, "c"),
    )
    assert correlation.find_correlation_candidates(df) == ["x"]


def test_bins_for_extreme_outlier_are_split_across_partitions(frame):
    exploded_df = explode_range(frame("last int", 10**7, 0), lit(1), col("last"), "n")
    assert exploded_df.agg(count("*"), F.sum("n")).first() == (
        10**7,
        10**7 * (10**7 + 1) // 2,
    )
    assert exploded_df.select(spark_partition_id()).distinct().count() > 1
    numbers = [*map(float, range(8)), 2e6]
    histogram_df = charts.compute_histogram(
        Distribution.of_columns(frame("x double", *numbers), ["x"])
    )
    assert histogram_df.agg(count("*"), F.sum("n")).first() == (
        len(np.histogram_bin_edges(numbers, "fd")) - 1,
        9,
    )
