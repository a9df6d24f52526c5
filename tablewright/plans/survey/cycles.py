"""Column-level drift checks across survey cycles, run before the cycles are pooled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.constants import map_values
from tablewright.operators.cleaning import normalize_nulls
from tablewright.operators.columns import require_columns
from tablewright.operators.drift import compare_groups
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    DEFAULT_DESCRIPTION,
    get_answer_columns,
    read_codebook,
    read_survey,
)
from tablewright.sources import filesystem
from tablewright.sources.csv_files import write_csv
from tablewright.sources.csv_records import UTF8
from tablewright.workspace import materialize_result


def compare_cycles(survey: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Return each answer column's description with its per-cycle missing count and drift from the first cycle."""
    answer_columns = get_answer_columns(survey.drop("id"))
    drift_df = compare_groups(
        normalize_nulls(survey, columns=require_columns(survey, CYCLE_COLUMN)),
        answer_columns,
        CYCLE_COLUMN,
    )
    description = map_values(
        col("column_name"), descriptions, DEFAULT_DESCRIPTION
    ).alias("description")
    return drift_df.select(
        CYCLE_COLUMN,
        "column_name",
        "kind",
        description,
        "n_rows",
        "n_missing",
        "distance",
    )


def write_cycle_report(
    spark: SparkSession, source: str, codebook: str, output: str, encoding: str = UTF8
) -> DataFrame:
    """Build and return the drift report from survey CSV files and a codebook, overwriting ``cycles.csv`` in ``output``."""
    filesystem.require_paths(spark, source, codebook)

    def build_report() -> DataFrame:
        survey = read_survey(spark, source, encoding=encoding)
        return compare_cycles(survey, read_codebook(spark, codebook, survey.columns))

    report = materialize_result(spark, build_report, "cycles")
    write_csv(report.orderBy("column_name", CYCLE_COLUMN), f"{output}/cycles.csv")
    return report
