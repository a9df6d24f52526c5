"""Cohort and cleaning report for the analysis of sleep hours versus bad mental-health days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.numeric import null_outside_range
from tablewright.operators.cleaning import dedup_by_key
from tablewright.operators.columns import drop_incomplete, require_columns
from tablewright.operators.correlation import correlation_tests
from tablewright.operators.distribution import Distribution
from tablewright.operators.outliers import tukey_outliers, winsorize
from tablewright.operators.profiling import flag_constant_columns, distinct_profile
from tablewright.operators.reshape import create_literal_df
from tablewright.operators.scaling import Scaler
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    RESPONDENT_KEY,
    parse_answers,
    read_survey,
    export_survey_csv,
    read_survey_table,
    restore_id_type,
)
from tablewright.sources.csv_files import (
    LINE_NO_COLUMN,
    read_csv_typed,
    write_csv,
    write_reports,
)
from tablewright.sources.text_files import write_text
from tablewright.workspace import make_scratch_path, stash, step, run_concurrently

HOURS, DAYS = "sleephrsnight", "daysmenthlthbad"
INPUT_COLUMNS = (*RESPONDENT_KEY, "gender", "age", HOURS, DAYS)
COHORT_SCHEMA = (
    "line_no bigint, surveyyr string, id string, gender string, age double, sleephrsnight double, "
    "daysmenthlthbad double, sleephrsnight_z double, sleephrsnight_minmax double, daysmenthlthbad_z double, "
    "daysmenthlthbad_minmax double"
)
CORRELATION_PAIRS = ((HOURS, DAYS), (HOURS, "age"), ("age", DAYS))

# Cleaning metrics and their display labels, in report order.
REPORT_LABELS = {
    "rows_initial": "Rows read",
    "removed_duplicates": "Removed as repeats of a respondent",
    "removed_incomplete": "Removed for lack of plausible hours or days",
    "rows_final": "Rows in the cohort",
    "missing_gender": "Without gender",
    "missing_age": "Without age",
    "hours_outliers": "Outliers in hours of sleep",
    "days_outliers": "Outliers in bad days",
}


@dataclass(frozen=True)
class SleepCohort:
    """The cohort ``rows`` and the unfiltered, deduplicated ``respondents``, with source row counts in ``n_seen``."""

    rows: DataFrame
    respondents: DataFrame

    def figures(self) -> dict[str, int]:
        """Compute the cleaning metrics listed in ``REPORT_LABELS``."""
        in_cohort = f"({HOURS} IS NOT NULL AND {DAYS} IS NOT NULL)"
        counts_df = self.respondents.selectExpr(
            "coalesce(sum(n_seen), 0) AS rows_initial",
            "coalesce(sum(n_seen - 1), 0) AS removed_duplicates",
            f"count_if(NOT {in_cohort}) AS removed_incomplete",
            f"count_if({in_cohort}) AS rows_final",
            f"count_if({in_cohort} AND gender IS NULL) AS missing_gender",
            f"count_if({in_cohort} AND age IS NULL) AS missing_age",
        )
        outliers_df = tukey_outliers(Distribution.of_columns(self.rows, [HOURS, DAYS]))
        outlier_counts = dict(
            outliers_df.selectExpr("variable", "n_below + n_above").collect()
        )
        metrics = counts_df.collect()[0].asDict()
        return {
            **metrics,
            "hours_outliers": outlier_counts.get(HOURS, 0),
            "days_outliers": outlier_counts.get(DAYS, 0),
        }


def parse_sleep_answers(survey_df: DataFrame) -> DataFrame:
    """Select ``line_no`` and ``INPUT_COLUMNS``, with the answers parsed to their types."""
    parsed_df = parse_answers(
        survey_df,
        [LINE_NO_COLUMN, "id"],
        texts=[CYCLE_COLUMN, "gender"],
        numbers=["age", HOURS, DAYS],
    )
    return parsed_df.select(LINE_NO_COLUMN, *INPUT_COLUMNS)


def build_cohort(survey_df: DataFrame) -> SleepCohort:
    """Keep each respondent's first row if its hours and days are in range; add z-scores and min-max values for both.

    Hours are winsorized before incomplete rows are dropped. Only the hours and days columns are required; without an
    ``id`` column, no rows are treated as duplicates.
    """
    require_columns(survey_df, HOURS, DAYS)
    missing_columns = [name for name in INPUT_COLUMNS if name not in survey_df.columns]
    null_columns = {
        name: lit(None).cast("long" if name == "id" else "string")
        for name in missing_columns
    }
    parsed_df = parse_sleep_answers(survey_df.withColumns(null_columns))
    deduped_df = dedup_by_key(
        parsed_df,
        [LINE_NO_COLUMN] if "id" in missing_columns else RESPONDENT_KEY,
        LINE_NO_COLUMN,
        count_as="n_seen",
    )
    validated_columns = {
        HOURS: null_outside_range(col(HOURS), 0, 24, closed="right"),
        DAYS: null_outside_range(col(DAYS), 0, 30),
    }
    respondents_df = stash(deduped_df.withColumns(validated_columns), "respondents")

    cohort_df = drop_incomplete(
        winsorize(respondents_df, [HOURS]), all_of=[HOURS, DAYS]
    ).drop("n_seen")
    scaler = Scaler.fit(cohort_df, [HOURS, DAYS])
    for name in (HOURS, DAYS):
        cohort_df = cohort_df.withColumns(
            {f"{name}_z": scaler.zscore(name), f"{name}_minmax": scaler.minmax(name)}
        )
    return SleepCohort(cohort_df, respondents_df)


def write_report(
    spark: SparkSession,
    metrics: dict[str, int],
    path: str,
    test_result: Row | None = None,
) -> None:
    """Overwrite the text file at ``path`` with the cleaning metrics and an optional ``correlation_tests`` row."""
    lines = ["Cleaning of the sleep cohort", ""]
    lines += [f"{label}: {metrics[name]}" for name, label in REPORT_LABELS.items()]
    if test_result is not None:
        correlations = {
            "Pearson r": (test_result.pearson_r, test_result.pearson_p),
            "Spearman ρ": (test_result.spearman_rho, test_result.spearman_p),
        }
        lines += ["", "Hours of sleep against bad days"]
        for name, (r, p) in correlations.items():
            lines.append(
                f"{name}: undefined" if r is None else f"{name}: {r:.3f} (p={p:.3g})"
            )
    write_text(
        create_literal_df(spark, enumerate(lines), "seq int, line string"),
        path,
        "line",
        ["seq"],
    )


def write_cohort(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build the cohort from survey CSV files, write it to ``output`` and read it back.

    Overwrites ``cohort.csv``, ``columns.csv`` (missing counts, distinct counts and constant flags) and ``report.txt``.
    """
    with step(spark):
        cohort = build_cohort(read_survey(spark, source, INPUT_COLUMNS, strict=False))
        profile_df = flag_constant_columns(
            distinct_profile(cohort.rows.drop(LINE_NO_COLUMN)), protect=RESPONDENT_KEY
        )
        reports = {
            "cohort": lambda: cohort.rows,
            "columns": lambda: profile_df.coalesce(1),
        }
        metrics, (test_result,), _ = run_concurrently(
            spark,
            cohort.figures,
            lambda: correlation_tests(cohort.rows, [(HOURS, DAYS)]).collect(),
            lambda: write_reports(spark, output, reports),
        )
    write_report(spark, metrics, f"{output}/report.txt", test_result)
    return read_cohort(spark, f"{output}/cohort.csv")


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort CSV using ``COHORT_SCHEMA``."""
    return read_csv_typed(spark, path, COHORT_SCHEMA)


def sleep_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job on a CSV export of the survey and return the written cohort."""
    return restore_id_type(
        write_cohort(
            spark, export_survey_csv(spark, data_dir), make_scratch_path(spark, "sleep")
        )
    )


def sleep_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning report to a scratch directory and return its metrics as a single row."""
    metrics = build_cohort(read_survey_table(spark, data_dir)).figures()
    write_report(spark, metrics, f"{make_scratch_path(spark, 'sleep')}/report.txt")
    return create_literal_df(
        spark, [list(metrics.values())], ", ".join(f"{name} bigint" for name in metrics)
    )


def sleep_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test correlations among sleep hours, bad days and age, write the results to a scratch CSV and read them back."""
    results_df = correlation_tests(
        build_cohort(read_survey_table(spark, data_dir)).rows, CORRELATION_PAIRS
    )
    path = f"{make_scratch_path(spark, 'sleep')}/correlation_tests.csv"
    write_csv(results_df, path)
    return read_csv_typed(spark, path, results_df.schema)
