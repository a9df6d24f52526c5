"""Chart data for the three studies: density curves, scatter plots and the prediction plot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablewright.functions.numeric import zero_below
from tablewright.operators.charts import density
from tablewright.operators.distribution import Distribution
from tablewright.operators.ordering import number_within_groups
from tablewright.operators.reshape import melt, union_by_name
from tablewright.plans.survey import behavior, diabetes, sleep
from tablewright.plans.survey.sleep_models import (
    predict_bad_days,
    build_prediction_plot_reports,
)
from tablewright.plans.survey.source import read_survey_table
from tablewright.sources.csv_files import LINE_NO_COLUMN, read_csv, write_reports
from tablewright.sources.deliveries import stage_csv
from tablewright.workspace import (
    make_scratch_path,
    stash,
    materialize_result,
    run_concurrently,
)

MIN_COORDINATE = 1e-12
_FIGURE_KEYS = ["figure", "group_name"]
_COLUMNS = [*_FIGURE_KEYS, "point_no", "x", "y", "n"]


def build_density_figures(
    behavior_cohort: DataFrame, sleep_cohort: DataFrame
) -> DataFrame:
    """Compute density curves for onset age, both partner counts and sleep hours. ``n`` is the sample size."""
    inputs = [
        (behavior_cohort, [behavior.ONSET_AGE_COLUMN, *behavior.PARTNER_COUNT_COLUMNS]),
        (sleep_cohort, [sleep.HOURS]),
    ]
    long_df = union_by_name(
        melt(df, columns, name="figure", data_type="double") for df, columns in inputs
    )
    distribution = Distribution.of(long_df, "value", ["figure"])
    curves_df = density(distribution).join(
        distribution.counts.groupBy("figure").agg(F.sum("n").alias("n")), "figure"
    )
    x = zero_below(col("x"), MIN_COORDINATE)
    return curves_df.select(
        "figure", lit("all"), col("point_no").cast("long"), x, "density", "n"
    ).toDF(*_COLUMNS)


def build_scatter_figures(
    behavior_cohort: DataFrame, sleep_cohort: DataFrame, diabetes_view: DataFrame
) -> DataFrame:
    """Return the distinct points of the four scatter plots, numbered within each group, with their row count ``n``."""

    def select_points(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
        coordinates = [zero_below(col(name), MIN_COORDINATE) for name in (x, y)]
        return df.select(lit(f"{x}_vs_{y}"), col(by).cast("string"), *coordinates).toDF(
            *_FIGURE_KEYS, "x", "y"
        )

    plots = [
        select_points(
            behavior_cohort, behavior.ONSET_AGE_COLUMN, count_column, "gender"
        )
        for count_column in behavior.PARTNER_COUNT_COLUMNS
    ]
    plots.append(select_points(sleep_cohort, sleep.HOURS, sleep.DAYS, "gender"))
    plots.append(select_points(diabetes_view, "age_z", "physactivedays_z", "diabetes"))
    point_counts_df = (
        union_by_name(plots)
        .dropna()
        .groupBy(*_FIGURE_KEYS, "x", "y")
        .agg(count("*").alias("n"))
    )
    return number_within_groups(
        point_counts_df, _FIGURE_KEYS, ["x", "y"], "point_no", aggregated=True
    ).select(*_COLUMNS)


def write_study_figures(
    spark: SparkSession,
    behavior_csv: str,
    sleep_csv: str,
    diabetes_csv: str,
    output: str,
) -> DataFrame:
    """Read both cohort CSVs and the diabetes feature view CSV, and overwrite the chart tables in ``output``.

    Writes ``densities.csv``, ``scatter.csv`` and the reports from ``build_prediction_plot_reports``.
    Returns the union of the density and scatter tables.
    """
    read_study = partial(
        read_csv, spark, texts=[LINE_NO_COLUMN, "gender", "diabetes"], markers=()
    )
    study_dfs = run_concurrently(
        spark,
        *[
            partial(read_study, path)
            for path in (behavior_csv, sleep_csv, diabetes_csv)
        ],
    )
    density_df, scatter_df, predictions = run_concurrently(
        spark,
        lambda: stash(build_density_figures(*study_dfs[:2]), "densities"),
        lambda: stash(build_scatter_figures(*study_dfs), "scatter"),
        lambda: predict_bad_days(
            study_dfs[1].withColumn(LINE_NO_COLUMN, col(LINE_NO_COLUMN).cast("long"))
        ),
    )
    reports = {
        "densities": lambda: density_df,
        "scatter": lambda: scatter_df,
        **build_prediction_plot_reports(predictions),
    }
    write_reports(spark, output, reports)
    return density_df.unionByName(scatter_df)


def study_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three study datasets, write their chart tables to a scratch directory, and return all curves and points."""
    survey = read_survey_table(spark, data_dir)
    output = make_scratch_path(spark, "figures")

    def build_figures() -> DataFrame:
        staged_paths = run_concurrently(
            spark,
            lambda: stage_csv(behavior.build_cohort(survey)),
            lambda: stage_csv(sleep.build_cohort(survey).rows),
            lambda: stage_csv(diabetes.build_feature_view(survey)[0]),
        )
        return write_study_figures(spark, *staged_paths, output)

    return materialize_result(spark, build_figures, "figures")
