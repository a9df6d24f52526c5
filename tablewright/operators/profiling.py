"""Column profiling: missing values, distinct counts, frequent values and summary statistics."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    try_divide,
    when,
)

from tablewright.functions.cells import present
from tablewright.functions.constants import map_values
from tablewright.functions.names import quoted
from tablewright.functions.numeric import exact_ratio
from tablewright.functions.text import format_text
from tablewright.operators.aggregates import concat_ordered
from tablewright.operators.columns import get_numeric_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.ordering import (
    ascending,
    descending,
    number_report_rows,
    top_per_group,
)
from tablewright.operators.reshape import fill_missing_column_stats, melt, scan_cells

# Display label for nulls in a list of top values.
NULL_LABEL = "nan"


def null_profile(rows: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and ``missing_rate`` per column, sorted by descending null count."""
    null_count_exprs = [
        f"count(1) - count({quoted(name)}) AS {quoted(name)}" for name in rows.columns
    ]
    counts = rows.selectExpr("count(1) AS _rows", *null_count_exprs)
    profile = melt(
        counts, rows.columns, ["_rows"], value="n_missing", data_type="bigint"
    ).selectExpr(
        "column_name",
        "_rows AS n_rows",
        "n_missing",
        "try_divide(n_missing, _rows) AS missing_rate",
    )
    return profile.sortWithinPartitions(descending("n_missing"), "column_name")


def missing_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``null_profile`` statistics for raw string columns, treating missing-value markers as null."""
    n_missing = count_if(present(col("value")).isNull()).alias("n_missing")
    counts = (
        scan_cells(rows, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_rows"), n_missing)
    )
    profile = fill_missing_column_stats(counts, columns, zero=["n_rows", "n_missing"])
    return profile.withColumn("missing_rate", try_divide("n_missing", "n_rows"))


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns, numeric and non-numeric columns, and null values."""
    n_numeric = len(get_numeric_columns(rows))
    return null_profile(rows).agg(
        F.max("n_rows").alias("n_rows"),
        lit(len(rows.columns)).alias("n_columns"),
        lit(n_numeric).alias("n_numeric_columns"),
        lit(len(rows.columns) - n_numeric).alias("n_other_columns"),
        F.sum("n_missing").alias("n_null_cells"),
    )


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    markers: Collection[str] = (),
) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` per column, including null.

    Values are cast to string, and ``markers`` are treated as null.
    """
    long_df = scan_cells(rows, columns, by)
    value = present(col("value"), markers) if markers else col("value")
    return long_df.groupBy(*by, "column_name", value.alias("value")).agg(
        count("*").alias("n")
    )


def distinct_profile(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    markers: Collection[str] = (),
) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and exact distinct counts (with and without null) per column and group."""
    columns = (
        [name for name in rows.columns if name not in by]
        if columns is None
        else columns
    )
    profile = compute_distinct_stats(value_counts(rows, columns, by, markers), by)
    return (
        profile
        if by
        else fill_missing_column_stats(profile, columns, zero=profile.columns[1:])
    )


def compute_distinct_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``distinct_profile`` statistics from the output of ``value_counts``."""
    return counts.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(col("value").isNull(), col("n")).otherwise(0)).alias("n_null"),
        count("value").alias("n_distinct"),
        count("*").alias("n_distinct_with_null"),
    )


def flag_constant_columns(
    profile: DataFrame, count_null: bool = False, protect: Collection[str] = ()
) -> DataFrame:
    """Add ``is_constant`` to a ``distinct_profile``.

    A column is flagged if it has at most one distinct value and is not listed in ``protect``.
    """
    is_constant = col("n_distinct_with_null" if count_null else "n_distinct") <= 1
    return profile.withColumn(
        "is_constant", is_constant & ~col("column_name").isin(*protect)
    )


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent values per column from ``value_counts``, ranked as ``seq``.

    Ties are broken by value, with nulls last.
    """
    return top_per_group(
        counts, ["column_name"], [descending("n"), ascending("value")], k
    )


def describe_categorical(
    counts: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Summarize ``value_counts`` per column: non-null count, distinct count, top value and a list of the top ``k``.

    The list is formatted as ``a (7); nan (3); b (1)``. Null can appear in the list but is never the top value.
    """
    is_not_null = col("value").isNotNull()
    count_stats = counts.groupBy("column_name").agg(
        F.sum(when(is_not_null, col("n"))).alias("n"),
        count("value").alias("n_distinct"),
    )
    entry = format_text("%s (%s)", coalesce("value", lit(NULL_LABEL)), "n")
    top_stats = (
        top_values(counts, max(k, 2))
        .groupBy("column_name")
        .agg(
            min_by("value", when(is_not_null, col("seq"))).alias("top_value"),
            F.max(when(is_not_null, col("n"))).alias("top_count"),
            concat_ordered(when(col("seq") <= k, entry), ["seq"], "; ").alias(
                "top_list"
            ),
        )
    )
    summary = fill_missing_column_stats(
        count_stats.join(top_stats, "column_name"), columns, zero=["n", "n_distinct"]
    )
    return summary.fillna("", "top_list")


def describe_numeric(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``Distribution.summary`` and the missing percentage for each numeric column, including empty columns."""
    columns = get_numeric_columns(rows) if columns is None else columns
    summary = (
        Distribution.of_columns(rows, columns)
        .summary()
        .withColumnRenamed("variable", "column_name")
    )
    n_rows = lit(rows.count())
    missing_pct = try_divide(100 * (n_rows - col("n")), n_rows)
    return fill_missing_column_stats(
        summary, columns, zero=["n", "n_distinct"]
    ).withColumn("missing_pct", missing_pct)


def describe_dispersion(distribution: Distribution) -> DataFrame:
    """Return dispersion statistics for each non-empty group."""
    stat_cols = [
        "n",
        "mean",
        "median",
        "std",
        "min_value",
        "max_value",
        "iqr",
        "value_range",
    ]
    return distribution.summary().select(*distribution.by, *stat_cols)


def describe_central_tendency(distribution: Distribution) -> DataFrame:
    """Return the mean, median, mode and range of each non-empty group."""
    stat_cols = [
        "mean",
        "median",
        "mode_value",
        "mode_count",
        "min_value",
        "max_value",
        "value_range",
    ]
    return distribution.summary().select(*distribution.by, *stat_cols)


def build_data_dictionary(
    columns: DataFrame, descriptions: Mapping[str, str], default: str
) -> DataFrame:
    """Build a data dictionary, sorted by descending missing count.

    ``columns`` must contain ``column_name``, ``kind``, ``n_rows`` and ``n_missing``.
    """
    missing_pct = bround(exact_ratio(100 * col("n_missing"), col("n_rows")), 2).cast(
        "decimal(5,2)"
    )
    entries = columns.select(
        "column_name",
        "kind",
        "n_rows",
        "n_missing",
        missing_pct.alias("missing_pct"),
        map_values(col("column_name"), descriptions, default).alias("description"),
    )
    return number_report_rows(entries, [descending("n_missing"), "column_name"])
