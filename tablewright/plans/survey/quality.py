"""Cleaning and data quality checks for the raw survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.cells import MISSING_MARKERS
from tablewright.operators.cleaning import (
    MAX_NULL_RATIO,
    find_duplicate_conflicts,
    fill_nulls,
    compute_medians,
    compute_modes,
    normalize_nulls,
)
from tablewright.operators.columns import get_string_columns
from tablewright.operators.exploration import TableProfiler
from tablewright.operators.profiling import flag_constant_columns, distinct_profile
from tablewright.operators.reshape import union_by_name
from tablewright.plans.cleaner import audit_stages, clean_csv, type_and_deduplicate
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    RESPONDENT_KEY,
    get_answer_columns,
    parse_answers,
    export_survey_csv,
    read_survey_table,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.workspace import make_scratch_path, run_concurrently

IMPUTED_MEASURES = ("bmi", "totchol", "testosterone")
IMPUTED_CATEGORIES = ("education", "maritalstatus")

# A column is categorical if its distinct count is below this percentage of its row count.
CATEGORY_PERCENT = 5


def survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic cleaner on a CSV export of the survey and return the saved table in long format."""
    return clean_csv(
        spark,
        export_survey_csv(spark, data_dir),
        make_scratch_path(spark, "survey-clean"),
        keys=["id"],
    ).cells()


def survey_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each stage of the generic cleaner changes the survey's row, column and null counts."""
    return audit_stages(
        spark,
        type_and_deduplicate(read_survey_table(spark, data_dir), keys=["id"]).stages,
    )


def survey_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the survey's shape and missing values after profiler type inference, for ``all`` and ``dense`` columns."""
    survey = read_survey_table(spark, data_dir)
    profiler = TableProfiler(survey, get_string_columns(survey))
    null_thresholds = {"all": 1.0, "dense": MAX_NULL_RATIO}
    return union_by_name(
        profiler.shape(threshold).select(lit(name).alias("columns"), "*")
        for name, threshold in null_thresholds.items()
    )


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute three numeric columns with the median and two categorical columns with the mode.

    ``n_filled`` counts the imputed values in each row.
    """
    df = parse_answers(
        read_survey_table(spark, data_dir),
        numbers=IMPUTED_MEASURES,
        texts=IMPUTED_CATEGORIES,
    )
    medians, modes = run_concurrently(
        spark,
        lambda: compute_medians(df, IMPUTED_MEASURES),
        lambda: compute_modes(df, IMPUTED_CATEGORIES),
    )
    fill_values = medians | modes
    n_filled = sum((col(name).isNull().cast("int") for name in fill_values), lit(0))
    imputed_df = fill_nulls(df.withColumn("n_filled", n_filled), fill_values)
    return imputed_df.select(
        LINE_NO_COLUMN, *IMPUTED_MEASURES, *IMPUTED_CATEGORIES, "n_filled"
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per answer column and cycle, flagging constant and likely categorical columns."""
    survey = normalize_nulls(read_survey_table(spark, data_dir), columns=[CYCLE_COLUMN])
    profile = distinct_profile(
        survey, get_answer_columns(survey), by=[CYCLE_COLUMN], markers=MISSING_MARKERS
    )
    is_category = 100 * col("n_distinct") < CATEGORY_PERCENT * col("n_rows")
    return (
        flag_constant_columns(profile)
        .withColumn("is_category", is_category)
        .drop("n_null")
    )


def survey_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate respondents and the conflicting values that keep-first deduplication would discard."""
    survey = normalize_nulls(read_survey_table(spark, data_dir), columns=[CYCLE_COLUMN])
    return find_duplicate_conflicts(
        survey, RESPONDENT_KEY, get_answer_columns(survey), LINE_NO_COLUMN
    )
