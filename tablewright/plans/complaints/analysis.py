"""Cleaning, type conversion, profiling and encoding of the raw complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, trunc, when

from tablewright.functions.cells import MISSING_MARKERS, to_boolean, to_number
from tablewright.functions.dates import to_date
from tablewright.functions.text import clean_text
from tablewright.operators import profiling, sketches
from tablewright.operators.cleaning import dedup_by_key, normalize_nulls
from tablewright.operators.columns import get_string_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.encoding import (
    build_dimensions,
    find_levels,
    indicator_flags,
    ordinal_encode,
    write_one_hot,
)
from tablewright.operators.headers import normalize_headers
from tablewright.operators.inference import guess_dates, parse_dates, recover_dates
from tablewright.plans.cleaner import clean_csv
from tablewright.plans.complaints.source import (
    read_complaint_columns,
    export_complaints_csv,
    read_complaints_table,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.sources.tables import read_table
from tablewright.workspace import make_scratch_path, repartition_for_parallelism, stash

DATE_COLUMNS = ("date_received", "date_sent", "date_closed")
TYPED_DATE_COLUMNS = ("date_incident", "date_account_opened", "date_followup")
# High-cardinality columns for which exact counts are expensive.
SKETCHED_COLUMNS = ("company", "issue", "zip_code")
ENCODED_COLUMNS = {"product": "product_name", "channel": "submitted_via"}


def compute_monthly_trend(complaints_df: DataFrame) -> DataFrame:
    """Compute the complaint count, dispute rate and median relief per month and product.

    Complaints are deduplicated by ID, keeping the first submission. Rows with a null ID are not deduplicated.
    """
    parsed_df = normalize_nulls(
        complaints_df, columns=["complaint_id", "product_name"]
    ).select(
        LINE_NO_COLUMN,
        "complaint_id",
        when(col("complaint_id").isNull(), col(LINE_NO_COLUMN)).alias("own_line"),
        trunc(to_date(col("date_received"), "month-first"), "month").alias(
            "month_start"
        ),
        clean_text(col("product_name")).alias("product"),
        to_boolean(col("consumer_disputed")).cast("int").alias("disputed"),
        to_number(col("relief_amount"), decimal_comma=True).alias("relief"),
    )
    group_cols = ["month_start", "product"]
    deduped_df = dedup_by_key(
        parsed_df, ["complaint_id", "own_line"], LINE_NO_COLUMN
    ).dropna(subset=group_cols)
    stored_df = stash(
        deduped_df.select(*group_cols, "disputed", "relief"), "complaints"
    )
    medians_df = (
        Distribution.of(stored_df, "relief", group_cols)
        .quantiles({"median_relief": 0.5})
        .drop("n")
    )
    rates_df = stored_df.groupBy(*group_cols).agg(
        count("*").alias("n_complaints"), avg("disputed").alias("dispute_rate")
    )
    return rates_df.join(medians_df, group_cols, "left")


def complaints_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic cleaner on a CSV export of the complaints and return the stored result in long format."""
    output_dir = make_scratch_path(spark, "complaints-clean")
    return clean_csv(
        spark, export_complaints_csv(spark, data_dir), output_dir, keys=["complaint_id"]
    ).cells()


def complaints_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_monthly_trend`` on the complaints in ``data_dir``."""
    return compute_monthly_trend(read_complaints_table(spark, data_dir))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each of the three date columns using its dominant date format."""
    return parse_dates(
        read_complaints_table(spark, data_dir).select(LINE_NO_COLUMN, *DATE_COLUMNS),
        DATE_COLUMNS,
    )


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-form complaint dates as the cleaner parses them, with its inference result for each column."""
    return recover_dates(
        read_table(spark, data_dir, "complaint_dates"),
        TYPED_DATE_COLUMNS,
        keep=[LINE_NO_COLUMN],
    )


def hand_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered complaint dates, inferring the format per value because no format is dominant."""
    dates_df = normalize_nulls(read_table(spark, data_dir, "complaint_dates"))
    parsed_df = guess_dates(dates_df, TYPED_DATE_COLUMNS, keep=[LINE_NO_COLUMN])
    return parsed_df.select(
        LINE_NO_COLUMN, "column_name", "text", "date", "form", "ambiguous"
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column with its counts, cardinality and five most frequent values."""
    complaints_df = read_complaints_table(spark, data_dir)
    columns = get_string_columns(complaints_df)
    counts_df = profiling.value_counts(complaints_df, columns, markers=MISSING_MARKERS)
    return profiling.describe_categorical(counts_df, columns).withColumnRenamed(
        "top_list", "top_five"
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five most frequent companies, issues and postal codes."""
    return sketches.approx_top_values(
        read_complaints_table(spark, data_dir), SKETCHED_COLUMNS
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaints with product and channel one-hot encoded, and return each row's ordinal codes and flags.

    The flags are strings with one 0 or 1 per level, which gives the result a fixed schema.
    """
    columns = list(ENCODED_COLUMNS.values())
    encoded_df = read_complaint_columns(spark, data_dir, *columns)
    levels_df = find_levels(encoded_df, columns)
    write_one_hot(
        repartition_for_parallelism(read_complaints_table(spark, data_dir)),
        levels_df,
        LINE_NO_COLUMN,
        make_scratch_path(spark, "encoded"),
    )
    cardinalities = dict(levels_df.groupBy("column_name").count().collect())
    flags = {}
    for prefix, name in ENCODED_COLUMNS.items():
        encoded_df = ordinal_encode(encoded_df, name, f"{prefix}_code", levels_df)
        flags[f"{prefix}_flags"] = indicator_flags(
            col(f"{prefix}_code"), cardinalities.get(name, 0)
        )
    return encoded_df.drop(*columns).withColumns(flags)


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the distinct issues as column headers under both naming rules, in order of first appearance."""
    issues_df = build_dimensions(
        read_complaint_columns(spark, data_dir, "issue"), ["issue"], LINE_NO_COLUMN
    )
    return normalize_headers(
        issues_df.selectExpr("int(id) AS column_no", "name AS header")
    )
