"""Standalone modelling steps on the raw survey: splitting, scaling, fitting and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tablewright.operators import metrics
from tablewright.operators.linear_models import fit_linear_per_group
from tablewright.operators.sampling import is_held_out
from tablewright.operators.scaling import Scaler
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    get_first_cycle,
    parse_answers,
    read_survey_table,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.workspace import make_scratch_path

HOLD_OUT_PERCENTS = (20, 25, 30)
SCALED_MEASURES = ("age", "bmi", "hhincomemid")
PRESSURE_READINGS = ("bpsys1", "bpsys2", "bpsys3")
MOOD_ANSWERS = ("depressed", "littleinterest")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deterministic 20%, 25% and 30% holdout sets, keyed by ID so no respondent is in both train and test."""
    flags = [
        is_held_out("id", percent / 100).alias(f"test_{percent}")
        for percent in HOLD_OUT_PERCENTS
    ]
    return read_survey_table(spark, data_dir).select(LINE_NO_COLUMN, "id", *flags)


def scaler_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the first cycle, then load it to scale and inverse-transform all cycles."""
    df = parse_answers(
        read_survey_table(spark, data_dir),
        texts=[CYCLE_COLUMN],
        numbers=SCALED_MEASURES,
    )
    path = make_scratch_path(spark, "scaling")
    Scaler.fit(
        df.filter(col(CYCLE_COLUMN) == get_first_cycle(df)), SCALED_MEASURES
    ).save(spark, path)
    scaler = Scaler.load(spark, path)

    def build_scaled_struct(name: str) -> Column:
        z = scaler.standardize(name)
        restored = F.round(scaler.restore(name, z), 6).alias("restored")
        scaled_struct = struct(
            lit(name).alias("variable"),
            z.alias("z"),
            scaler.minmax(name).alias("minmax"),
            restored,
        )
        return when(col(name).isNotNull(), scaled_struct)

    return df.select(
        LINE_NO_COLUMN, inline(array(*map(build_scaled_struct, SCALED_MEASURES)))
    ).filter("variable IS NOT NULL")


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of systolic blood pressure on age and BMI per cycle, and report goodness of fit."""
    df = parse_answers(
        read_survey_table(spark, data_dir),
        texts=[CYCLE_COLUMN],
        numbers=["age", "bmi", "bpsysave"],
    )
    return fit_linear_per_group(
        df.filter(col(CYCLE_COLUMN).isNotNull()),
        ["age", "bmi"],
        "bpsysave",
        by=[CYCLE_COLUMN],
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each blood pressure reading as a predictor of the mean reading."""
    df = parse_answers(
        read_survey_table(spark, data_dir), numbers=["bpsysave", *PRESSURE_READINGS]
    )
    return metrics.regression_metrics(df, "bpsysave", PRESSURE_READINGS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the depression and lack-of-interest answers, including zero-count cells."""
    return metrics.confusion_matrix(
        parse_answers(read_survey_table(spark, data_dir), texts=MOOD_ANSWERS),
        *MOOD_ANSWERS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the lack-of-interest answer as a predictor of the depression answer."""
    df = parse_answers(read_survey_table(spark, data_dir), texts=MOOD_ANSWERS)
    return metrics.classification_report(df, *MOOD_ANSWERS)
