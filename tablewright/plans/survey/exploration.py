"""Exploratory analysis of the raw survey. Rows are not deduplicated and values are not validated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.cells import to_boolean
from tablewright.operators import charts, correlation, outliers, profiling
from tablewright.operators.cleaning import normalize_nulls
from tablewright.operators.columns import get_string_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.exploration import TableProfiler
from tablewright.operators.reshape import fill_missing_column_stats
from tablewright.operators.sampling import sample_rows
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    DEFAULT_DESCRIPTION,
    unpivot_numeric_columns,
    parse_answers,
    read_codebook,
    read_survey,
    export_survey_csv,
    read_survey_table,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN, write_csv, write_reports
from tablewright.sources.csv_records import UTF8
from tablewright.workspace import (
    ensure_columnar,
    make_scratch_path,
    stash,
    materialize_result,
    run_concurrently,
)

KEY_MEASURES = ("bmi", "height", "pulse", "bpsysave", "bpdiaave", "totchol")
SPLITS = ("gender", "agedecade")
RISK_FACTORS = (
    "age",
    "bmi",
    "physactivedays",
    "hhincomemid",
    "sleephrsnight",
    "alcoholyear",
)
RISK_BINS = 30

DESCRIPTIONS = {"age": "Age in years", "bmi": "Body mass index"}

PREVIEW_ROWS = 5
PREVIEW_SEED = 7


def _build_exploration(survey: DataFrame) -> TableProfiler:
    return TableProfiler(survey, get_string_columns(survey.drop("id")))


def _build_key_measure_distribution(survey: DataFrame) -> Distribution:
    return Distribution.of(
        unpivot_numeric_columns(survey, KEY_MEASURES), "value", ["variable"]
    )


def _build_split_distribution(
    survey: DataFrame, measures: Sequence[str], splits: Sequence[str]
) -> Distribution:
    return charts.compute_distribution_by_class(
        unpivot_numeric_columns(
            normalize_nulls(survey, columns=splits), measures, splits
        ),
        splits,
    )


def explore_csv(
    spark: SparkSession,
    source: str,
    output: str,
    measures: Sequence[str] = KEY_MEASURES,
    splits: Sequence[str] = SPLITS,
    descriptions: Mapping[str, str] = DESCRIPTIONS,
    codebook: str | None = None,
    encoding: str = UTF8,
) -> DataFrame:
    """Profile CSV files with headers, overwrite one CSV per report in ``output``, and return the column summary.

    Dispersion, histogram and box plot tables are computed for ``measures``; box plots are also grouped by each
    column in ``splits``. Measures and splits missing from the input are skipped. An optional ``codebook`` file
    is merged into ``descriptions``. The input files are parsed only once.
    """
    survey = read_survey(spark, source, encoding=encoding)
    if codebook:
        descriptions = {
            **descriptions,
            **read_codebook(spark, codebook, survey.columns),
        }
    survey = ensure_columnar(survey)
    profiler = _build_exploration(survey)
    measures, splits = (
        [name for name in names if name in survey.columns]
        for names in (measures, splits)
    )

    def write_column_reports() -> DataFrame:
        column_kinds = profiler.kinds()
        summary, matrix = run_concurrently(
            spark,
            lambda: stash(profiler.summary()),
            lambda: stash(profiler.correlations()),
        )
        reports = {
            "shape": lambda: profiler.shape().select(
                "n_rows", "n_columns", "n_numeric_columns"
            ),
            "summary": lambda: summary.coalesce(1),
            "dictionary": lambda: profiling.build_data_dictionary(
                column_kinds, descriptions, DEFAULT_DESCRIPTION
            ),
            "top_values": lambda: profiler.categories().coalesce(1),
            "correlation_matrix": lambda: correlation.pivot_correlation_matrix(
                matrix, profiler.correlated_columns()
            ),
            "top_correlations": lambda: correlation.top_correlations(matrix),
        }
        write_reports(spark, output, reports)
        return summary

    def write_measure_reports() -> None:
        distribution = _build_split_distribution(survey, measures, splits)
        overall = distribution.only(col("split_by") == "all")
        reports = {
            "dispersion": lambda: profiling.describe_dispersion(overall).drop(
                "split_by", "group_name"
            ),
            "histograms": lambda: charts.compute_histogram(overall).drop(
                "split_by", "group_name"
            ),
            "boxes": lambda: charts.compute_box_stats(distribution),
        }
        write_reports(spark, output, reports)

    return run_concurrently(spark, write_column_reports, write_measure_reports)[0]


def survey_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis on a CSV export of the survey and return the column summary."""
    output = make_scratch_path(spark, "exploration")
    return materialize_result(
        spark,
        lambda: explore_csv(spark, export_survey_csv(spark, data_dir), output),
        "summary",
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's kind, missing rate and description, highest missing rate first."""
    return profiling.build_data_dictionary(
        _build_exploration(read_survey_table(spark, data_dir)).kinds(),
        DESCRIPTIONS,
        DEFAULT_DESCRIPTION,
    )


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, mode and range of every numeric column with at least one non-null value."""
    return profiling.describe_central_tendency(
        _build_exploration(read_survey_table(spark, data_dir)).numbers
    )


def survey_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and five most frequent values of every categorical column."""
    return (
        _build_exploration(read_survey_table(spark, data_dir))
        .categories()
        .withColumnRenamed("top_list", "top_five")
    )


def survey_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency and dispersion statistics for the key health measures."""
    return profiling.describe_dispersion(
        _build_key_measure_distribution(read_survey_table(spark, data_dir))
    )


def tukey_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Tukey (IQR) fences for every numeric column and count the outliers beyond each fence."""
    profiler = _build_exploration(read_survey_table(spark, data_dir))
    fences = [F.round(name, 9).alias(name) for name in ("fence_low", "fence_high")]
    outlier_counts_df = outliers.tukey_outliers(profiler.numbers).select(
        "column_name", "n", *fences, "n_below", "n_above"
    )
    return fill_missing_column_stats(
        outlier_counts_df, profiler.of_kind("numeric"), zero=["n", "n_below", "n_above"]
    )


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the key health measures, choosing the number of bins from the data."""
    return charts.compute_histogram(
        _build_key_measure_distribution(read_survey_table(spark, data_dir))
    )


def histogram_by_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked histograms of the risk factors for respondents with and without diabetes."""
    survey = read_survey_table(spark, data_dir).withColumn(
        "diabetes", to_boolean(col("diabetes"))
    )
    long_df = unpivot_numeric_columns(
        survey.filter("diabetes IS NOT NULL"), RISK_FACTORS, ["diabetes"]
    )
    distribution = Distribution.of(long_df, "value", ["variable", "diabetes"])
    return charts.compute_histogram(
        distribution, RISK_BINS, split="diabetes", classes=[False, True]
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each key health measure."""
    return charts.density(
        _build_key_measure_distribution(read_survey_table(spark, data_dir))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the key health measures: overall, by gender and by age decade."""
    return charts.compute_box_stats(
        _build_split_distribution(
            read_survey_table(spark, data_dir), KEY_MEASURES, SPLITS
        )
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of sleep hours versus poor mental health days, by gender."""
    df = parse_answers(
        read_survey_table(spark, data_dir),
        texts=["gender"],
        numbers=["sleephrsnight", "daysmenthlthbad"],
    )
    return charts.scatter_points(df, "sleephrsnight", "daysmenthlthbad", by="gender")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson correlations of the numeric columns and write the square matrix to a scratch CSV."""
    profiler = _build_exploration(read_survey_table(spark, data_dir))
    matrix = stash(profiler.correlations(), "matrix")
    write_csv(
        correlation.pivot_correlation_matrix(matrix, profiler.correlated_columns()),
        make_scratch_path(spark, "matrix"),
    )
    return matrix


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most strongly correlated column pairs."""
    top_pairs_df = correlation.top_correlations(
        _build_exploration(read_survey_table(spark, data_dir)).correlations()
    )
    return top_pairs_df.select("seq", "var1", "var2", "n", "r")


def survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row sample of the full survey as a preview."""
    df = read_survey_table(spark, data_dir).select(
        LINE_NO_COLUMN, "id", CYCLE_COLUMN, "gender", "age"
    )
    return sample_rows(df, PREVIEW_ROWS, LINE_NO_COLUMN, PREVIEW_SEED).select(
        col("seq").alias("draw_no"), *df.columns
    )
