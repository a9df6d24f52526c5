"""Study of onset age versus partner counts among adults: cohort, report tables and two baseline models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from tablewright.functions.cells import to_boolean
from tablewright.functions.numeric import bin_by_edges, null_outside_range, null_when
from tablewright.functions.text import indicator, trim
from tablewright.operators.charts import (
    compute_box_stats,
    compute_histogram,
    compute_distribution_by_class,
)
from tablewright.operators.cleaning import dedup_by_key
from tablewright.operators.columns import drop_incomplete
from tablewright.operators.correlation import (
    correlation_matrix,
    correlation_tests,
    pivot_correlation_matrix,
)
from tablewright.operators.distribution import Distribution
from tablewright.operators.linear_models import fit_linear
from tablewright.operators.metrics import regression_metrics
from tablewright.operators.outliers import winsorize
from tablewright.operators.profiling import flag_constant_columns, distinct_profile
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import train_test_split
from tablewright.operators.scaling import Scaler
from tablewright.operators.trees import fit_tree
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    RESPONDENT_KEY,
    parse_answers,
    read_survey,
    export_survey_csv,
    read_survey_table,
    restore_id_type,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN, read_csv_typed, write_reports
from tablewright.sources.deliveries import stage_csv
from tablewright.workspace import (
    ensure_columnar,
    make_scratch_path,
    stash,
    step,
    run_concurrently,
)

ONSET_AGE_COLUMN = "sexage"
PARTNER_COUNT_COLUMNS = ("sexnumpartnlife", "sexnumpartyear")
INPUT_COLUMNS = (
    *RESPONDENT_KEY,
    "gender",
    "age",
    "sexever",
    ONSET_AGE_COLUMN,
    *PARTNER_COUNT_COLUMNS,
)
COHORT_SCHEMA = (
    "line_no bigint, surveyyr string, id string, gender string, age double, sexever boolean, sexage double, "
    "sexnumpartnlife double, sexnumpartyear double, sexnumpartnlife_log1p double, sexnumpartyear_log1p double, "
    "sexage_z double"
)

VALID_ONSET_AGE_RANGE = (8, 60)
AGE_EDGES = (10, 20, 30, 40, 50, 60, 80)
CORRELATION_PAIRS = [
    (ONSET_AGE_COLUMN, count_column) for count_column in PARTNER_COUNT_COLUMNS
]

FEATURES = (ONSET_AGE_COLUMN, "age", "male")
TEST_FRACTION = 0.25
TREE_DEPTH = 4


def build_cohort(survey: DataFrame) -> DataFrame:
    """Deduplicate by respondent and keep eligible rows with a valid onset age and at least one partner count.

    Deduplication keeps each respondent's first row. Partner counts are then winsorized and log-transformed,
    and onset age is standardized, using statistics from the filtered rows.
    """
    df = parse_answers(
        survey,
        [LINE_NO_COLUMN, "id", "sexever"],
        texts=[CYCLE_COLUMN, "gender"],
        numbers=["age", ONSET_AGE_COLUMN, *PARTNER_COUNT_COLUMNS],
    )
    df = df.withColumn(
        "sexever", to_boolean(trim(col("sexever")), yes=("yes", "y"), no=("no", "n"))
    )
    eligible_df = dedup_by_key(
        df.select(LINE_NO_COLUMN, *INPUT_COLUMNS), RESPONDENT_KEY, LINE_NO_COLUMN
    ).filter("sexever")

    onset_age = null_outside_range(col(ONSET_AGE_COLUMN), *VALID_ONSET_AGE_RANGE)
    validated_columns = {
        name: null_outside_range(col(name), low=0) for name in PARTNER_COUNT_COLUMNS
    }
    validated_columns[ONSET_AGE_COLUMN] = null_when(onset_age, onset_age > col("age"))
    cohort = stash(
        drop_incomplete(
            eligible_df.withColumns(validated_columns),
            all_of=[ONSET_AGE_COLUMN],
            any_of=PARTNER_COUNT_COLUMNS,
        ),
        "cohort",
    )

    winsorized_df, scaler = run_concurrently(
        survey.sparkSession,
        lambda: winsorize(cohort, PARTNER_COUNT_COLUMNS),
        lambda: Scaler.fit(cohort, [ONSET_AGE_COLUMN]),
    )
    log_columns = {f"{name}_log1p": log1p(name) for name in PARTNER_COUNT_COLUMNS}
    return winsorized_df.withColumns(
        {**log_columns, f"{ONSET_AGE_COLUMN}_z": scaler.zscore(ONSET_AGE_COLUMN)}
    )


def write_cohort(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build the cohort from survey CSV files, write it and read it back.

    Overwrites ``cohort.csv``, ``constant_columns.csv`` and ``correlation_tests.csv`` in ``output``.
    """
    with step(spark):
        cohort = build_cohort(read_survey(spark, source, INPUT_COLUMNS))
        constant_columns_df = flag_constant_columns(
            distinct_profile(cohort.drop(LINE_NO_COLUMN)), count_null=True
        ).filter("is_constant")
        reports = {
            "cohort": lambda: cohort,
            "constant_columns": lambda: constant_columns_df.select(
                "column_name"
            ).coalesce(1),
            "correlation_tests": lambda: correlation_tests(cohort, CORRELATION_PAIRS),
        }
        write_reports(spark, output, reports)
    return read_cohort(spark, f"{output}/cohort.csv")


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort CSV using ``COHORT_SCHEMA``."""
    return read_csv_typed(spark, path, COHORT_SCHEMA)


def _build_distribution(
    cohort: DataFrame, splits: Sequence[str], overall: bool
) -> Distribution:
    binned_df = cohort.withColumn(
        "age_bin", bin_by_edges(col("age"), AGE_EDGES, right=False)
    )
    return compute_distribution_by_class(
        melt(
            binned_df,
            [ONSET_AGE_COLUMN, *PARTNER_COUNT_COLUMNS],
            splits,
            "variable",
            data_type="double",
        ),
        splits,
        overall,
    )


def _filter_by_split(stats_df: DataFrame, split: str) -> DataFrame:
    return (
        stats_df.filter(col("split_by") == split)
        .drop("split_by")
        .withColumnRenamed("group_name", split)
    )


def predict_yearly_count(cohort: DataFrame) -> DataFrame:
    """Fit a linear regression and a shallow decision tree on the training set, and score all complete rows with both."""
    complete_df = drop_incomplete(cohort, all_of=["sexnumpartyear", "age", "gender"])
    male = indicator(col("gender"), "male").alias("male")
    actual = col("sexnumpartyear").alias("actual")
    split_df = train_test_split(
        complete_df.select(LINE_NO_COLUMN, ONSET_AGE_COLUMN, "age", male, actual),
        LINE_NO_COLUMN,
        TEST_FRACTION,
    )
    train_df = split_df.filter("NOT is_test")
    linear_model, tree_model = run_concurrently(
        cohort.sparkSession,
        lambda: fit_linear(train_df, FEATURES, "actual"),
        lambda: fit_tree(train_df, FEATURES, "actual", TREE_DEPTH),
    )
    return tree_model.predict(
        split_df.withColumn("linear_prediction", linear_model.score()),
        "tree_prediction",
    )


def analyse_cohort(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read a cohort CSV and overwrite its chart tables, correlation matrix and model metrics in ``output``.

    Returns the predictions.
    """
    cohort = ensure_columnar(read_cohort(spark, source))
    correlation_columns = [ONSET_AGE_COLUMN, *PARTNER_COUNT_COLUMNS, "age"]
    reports = {
        "correlation_matrix": lambda: pivot_correlation_matrix(
            correlation_matrix(cohort, correlation_columns), correlation_columns
        )
    }

    def write_chart_tables() -> None:
        distribution = _build_distribution(cohort, ["gender", "age_bin"], overall=True)
        box_stats_df = stash(compute_box_stats(distribution), "boxes")
        tables = {
            "histograms": lambda: compute_histogram(
                distribution.only(col("split_by") == "all")
            ).drop("split_by", "group_name"),
            "boxes_by_gender": lambda: _filter_by_split(box_stats_df, "gender"),
            "boxes_by_age": lambda: _filter_by_split(box_stats_df, "age_bin"),
        }
        write_reports(spark, output, tables)

    def train_and_evaluate() -> DataFrame:
        predictions = predict_yearly_count(cohort)
        metrics_df = regression_metrics(
            predictions.filter("is_test"),
            "actual",
            ["linear_prediction", "tree_prediction"],
        )
        model_scores_df = metrics_df.selectExpr(
            "split_part(predictor, '_', 1) AS model", "rmse", "r2"
        )
        write_reports(
            spark, output, {"model_scores": lambda: model_scores_df.coalesce(1)}
        )
        return predictions

    return run_concurrently(
        spark,
        train_and_evaluate,
        write_chart_tables,
        lambda: write_reports(spark, output, reports),
    )[0]


def behavior_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job on a CSV export of the survey and return the saved cohort."""
    return restore_id_type(
        write_cohort(
            spark,
            export_survey_csv(spark, data_dir),
            make_scratch_path(spark, "behavior"),
        )
    )


def behavior_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the cohort's onset age and partner counts by left-closed age bin."""
    distribution = _build_distribution(
        build_cohort(read_survey_table(spark, data_dir)), ["age_bin"], overall=False
    )
    return _filter_by_split(compute_box_stats(distribution), "age_bin")


def behavior_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson and Spearman correlation tests of onset age against lifetime and yearly partner counts."""
    return correlation_tests(
        build_cohort(read_survey_table(spark, data_dir)), CORRELATION_PAIRS
    )


def behavior_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cohort as CSV, run its analysis, and return both models' predictions."""
    cohort_path = stage_csv(build_cohort(read_survey_table(spark, data_dir)))
    return analyse_cohort(
        spark, cohort_path, make_scratch_path(spark, "behavior-analysis")
    )
