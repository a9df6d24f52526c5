"""Read and parse the raw health survey: ``line_no``, survey cycle, respondent ``id`` and string answer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from tablewright.functions.cells import present, to_boolean, to_number
from tablewright.functions.names import standard_name
from tablewright.operators.columns import MissingColumnsError, get_string_columns
from tablewright.operators.reshape import melt
from tablewright.sources.csv_files import LINE_NO_COLUMN, read_csv_text
from tablewright.sources.csv_records import UTF8, read_csv_records
from tablewright.sources.deliveries import stage_csv
from tablewright.sources.tables import read_table

CYCLE_COLUMN = "surveyyr"
RESPONDENT_KEY = (CYCLE_COLUMN, "id")
DEFAULT_DESCRIPTION = "See the codebook"


def read_survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw survey table from ``data_dir``."""
    return read_table(spark, data_dir, "health_survey")


def export_survey_csv(spark: SparkSession, data_dir: str) -> str:
    """Stage the full survey table as CSV input for a job and return the path."""
    return stage_csv(read_survey_table(spark, data_dir))


def read_survey(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    strict: bool = True,
    encoding: str = UTF8,
) -> DataFrame:
    """Read the raw survey from CSV files with headers. ``id`` stays a string, with integers in canonical form."""
    df = read_csv_text(
        spark, path, columns, strict, (), standard_name, first_line=1, encoding=encoding
    )
    normalized_id = coalesce(
        col("id").try_cast("long").cast("string"), present(col("id"))
    )
    return df.withColumn("id", normalized_id) if "id" in df.columns else df


def read_codebook(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[str, str]:
    """Look up ``columns`` in a codebook: a CSV file with a header that maps exact column names to descriptions.

    If a column has multiple entries, the first non-empty description is used.
    """
    codebook = read_csv_records(spark, path)
    if len(codebook.names) < 2:
        raise MissingColumnsError([f"the descriptions in {path}"])
    entries_df = (
        codebook.rows(codebook.names[:2])
        .select("record_no", "cells.*")
        .toDF("record_no", "name", "description")
    )
    matched_df = entries_df.filter(
        col("name").isin(*columns) & (col("description") != "")
    )
    return dict(
        matched_df.groupBy("name").agg(min_by("description", "record_no")).collect()
    )


def restore_id_type(df: DataFrame) -> DataFrame:
    """Cast ``id`` back to long after a CSV round trip of the survey table."""
    return df.withColumn("id", col("id").cast("long"))


def get_answer_columns(survey_df: DataFrame) -> list[str]:
    """Return the names of all string columns except the survey cycle."""
    return [name for name in get_string_columns(survey_df) if name != CYCLE_COLUMN]


def parse_answers(
    survey_df: DataFrame,
    keep: Sequence[str] = (LINE_NO_COLUMN,),
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns and parse the given answer columns. Missing or unparseable values become null."""
    parsers = [(texts, present), (numbers, to_number), (flags, to_boolean)]
    return survey_df.select(
        *keep,
        *[parse(col(name)).alias(name) for names, parse in parsers for name in names],
    )


def unpivot_numeric_columns(
    survey_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the string ``columns`` into ``variable`` and numeric ``value``. Non-numeric values become null."""
    return melt(survey_df, columns, keep, name="variable").withColumn(
        "value", to_number(col("value"))
    )


def get_first_cycle(parsed_df: DataFrame) -> str | None:
    """Return the earliest survey cycle in the parsed rows."""
    return parsed_df.agg(F.min(CYCLE_COLUMN)).collect()[0][0]
