"""Tests for exact and approximate column profiling."""

from decimal import Decimal

import pandas as pd
import pytest

from tablewright.operators import profiling, sketches
from tablewright.operators.exploration import TableProfiler
from tablewright.plans.complaints.analysis import approx_top_values
from tablewright.plans.raw_tables import approx_distinct_profile
from tests.support import assert_same_rows, read_raw_table, values


@pytest.fixture
def typed(frame):
    rows = [
        (1, 1.0, True, None),
        (1, 2.0, True, None),
        (1, 3.0, None, None),
        (1, 10.0, True, None),
    ]
    return frame(
        "id int, x double, flag boolean, empty double", *rows, (1, None, True, None)
    )


def test_table_shape_and_null_profile(typed):
    assert_same_rows(profiling.table_shape(typed), [(5, 4, 3, 1, 7)])
    assert values(profiling.null_profile(typed), "column_name") == [
        "empty",
        "flag",
        "x",
        "id",
    ]


def test_flags_constant_columns(typed):
    def get_constant_columns(**options):
        flagged_df = profiling.flag_constant_columns(
            profiling.distinct_profile(typed), **options
        )
        return set(values(flagged_df.where("is_constant"), "column_name"))

    assert get_constant_columns() == {"id", "flag", "empty"}
    assert get_constant_columns(count_null=True, protect=["id"]) == {"empty"}


def test_describe_numeric_includes_all_null_columns(typed):
    summary_df = profiling.describe_numeric(typed).select(
        "column_name", "n", "q1", "median", "q3", "missing_pct"
    )
    expected = [
        ("id", 5, 1.0, 1.0, 1.0, 0.0),
        ("x", 4, 1.75, 2.5, 4.75, 20.0),
        ("empty", 0, None, None, None, 100.0),
    ]
    assert_same_rows(summary_df, expected)


def test_null_is_listed_but_never_the_top_value(frame):
    df = frame("a string, b string", *[(text, None) for text in (None, None, "y", "x")])
    summary_df = profiling.describe_categorical(
        profiling.value_counts(df, ["a", "b"]), ["a", "b"], k=2
    )
    assert_same_rows(
        summary_df,
        [("a", 2, 2, "x", 1, "nan (2); x (1)"), ("b", 0, 0, None, None, "nan (4)")],
    )


def test_missing_percentages_round_half_to_even(frame):
    df = frame(
        "column_name string, kind string, n_rows int, n_missing int",
        ("a", "", 800, 1),
        ("b", "", 800, 3),
    )
    result_df = profiling.build_data_dictionary(df, {"a": "known"}, "unknown").select(
        "missing_pct", "description", "seq"
    )
    assert_same_rows(
        result_df, [(Decimal("0.12"), "known", 2), (Decimal("0.38"), "unknown", 1)]
    )


def test_profiler_compares_numbers_by_value_and_strings_verbatim(frame):
    df = frame(
        "x string, word string",
        ("7", "a"),
        ("7.0", "a "),
        (" . ", "7"),
        ("-0", None),
        ("0", None),
    )
    expected = [("x", "numeric", 5, 1, 2), ("word", "categorical", 5, 2, 3)]
    assert_same_rows(TableProfiler(df, df.columns).kinds(), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, larger_data_dir):
    tables = {
        name: read_raw_table(larger_data_dir, name)
        for name in ("health_survey", "complaints")
    }
    profile_rows = approx_distinct_profile(spark, larger_data_dir).collect()
    assert len(profile_rows) == 90
    for table_name, column_name, non_null_count, approx_distinct in profile_rows:
        column = tables[table_name][column_name]
        assert non_null_count == column.count()
        assert abs(approx_distinct - column.nunique()) <= max(
            0.05 * column.nunique(), 2
        )


def test_approx_top_values_match_exact_counts(spark, rough_dir):
    complaints = read_raw_table(rough_dir, "complaints")
    for name, top_values in (
        approx_top_values(spark, rough_dir)
        .toPandas()
        .sort_values("seq")
        .groupby("column_name")
    ):
        counts = complaints[name].value_counts()
        assert (
            list(top_values.approx_count)
            == list(counts[:5])
            == list(counts[top_values.value])
        )
        assert set(top_values.n) == {counts.sum()}


def test_approx_top_values_fills_top_k_with_infrequent_values(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id < 20000, 'hot', string(id)) AS a", "string(id % 2) AS b"
    )
    result_df = sketches.approx_top_values(df, ["a", "b"], k=3).select(
        "column_name", "seq", "n", "approx_count"
    )
    expected = [
        ("a", 1, 20_000),
        ("a", 2, 1),
        ("a", 3, 1),
        ("b", 1, 30_000),
        ("b", 2, 30_000),
    ]
    assert_same_rows(
        result_df, [(name, seq, 60_000, count) for name, seq, count in expected]
    )


def test_approx_quantiles_preserve_decimal_precision(frame):
    amount = Decimal("99999999999999.999999")
    df = frame("g int, x decimal(20,6)", (1, amount), (1, amount), (1, Decimal(1)))
    assert_same_rows(
        sketches.approx_quantiles(df, "x", ["g"], [1, 75]),
        [(1, 1, 3, 1), (1, 75, 3, amount)],
    )
