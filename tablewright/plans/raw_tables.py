"""Column profiling across all raw text tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.operators.columns import get_string_columns
from tablewright.operators.inference import infer_types
from tablewright.operators.profiling import missing_profile
from tablewright.operators.reshape import union_by_name
from tablewright.operators.sketches import approx_distinct
from tablewright.sources.tables import read_table

RAW_TABLES = ("health_survey", "complaints")


def _profile_raw_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return union_by_name(
        profile_fn(df, get_string_columns(df)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type (boolean, date, number or text) of each raw text column from all of its values."""
    result_cols = ["n_present", "n_numbers", "kind", "date_layout", "strictly_numeric"]
    return _profile_raw_tables(spark, data_dir, infer_types).select(
        "table_name", "column_name", *result_cols
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw text column."""
    return _profile_raw_tables(spark, data_dir, approx_distinct)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of missing values in each raw text column."""
    return _profile_raw_tables(spark, data_dir, missing_profile)
