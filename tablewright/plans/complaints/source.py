"""Read and export the raw complaints, which consist of a ``line_no`` and string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.names import safe_name
from tablewright.operators.cleaning import normalize_nulls
from tablewright.sources.csv_files import LINE_NO_COLUMN, read_csv_text
from tablewright.sources.csv_records import UTF8
from tablewright.sources.deliveries import stage_csv
from tablewright.sources.tables import read_table


def read_complaints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw complaints table from ``data_dir``."""
    return read_table(spark, data_dir, "complaints")


def read_complaint_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``line_no`` and ``columns`` from the complaints table, converting missing markers to null."""
    return normalize_nulls(
        read_complaints_table(spark, data_dir).select(LINE_NO_COLUMN, *columns)
    )


def export_complaints_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the complaints to CSV with source-style headers such as ``Product Name`` and return the path."""
    df = read_complaints_table(spark, data_dir)
    return stage_csv(df.toDF(*[name.replace("_", " ").title() for name in df.columns]))


def read_complaints(
    spark: SparkSession, path: str, first_line: int = 1, encoding: str = UTF8
) -> DataFrame:
    """Read CSV files as strings, with SQL-safe header names, a ``line_no`` and missing markers converted to null."""
    return read_csv_text(
        spark, path, rename=safe_name, first_line=first_line, encoding=encoding
    )
