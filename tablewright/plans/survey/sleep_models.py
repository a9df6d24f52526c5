"""Feature engineering, regression, classification and clustering for the sleep cohort."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tablewright.functions.numeric import bin_by_edges, deficit, excess, level_code
from tablewright.functions.text import indicator
from tablewright.operators.charts import compute_box_stats, compute_histogram
from tablewright.operators.cleaning import normalize_category
from tablewright.operators.clustering import fit_centroids, assign_cluster
from tablewright.operators.columns import drop_incomplete
from tablewright.operators.correlation import correlation_tests
from tablewright.operators.distribution import Distribution
from tablewright.operators.encoding import ordinal_encode
from tablewright.operators.linear_models import fit_linear, fit_logistic
from tablewright.operators.metrics import (
    classification_report,
    confusion_matrix,
    regression_metrics,
)
from tablewright.operators.sampling import train_test_split
from tablewright.operators.scaling import Scaler
from tablewright.plans.survey.sleep import (
    DAYS,
    HOURS,
    CORRELATION_PAIRS,
    build_cohort,
    read_cohort,
)
from tablewright.plans.survey.source import (
    RESPONDENT_KEY,
    read_survey_table,
    restore_id_type,
)
from tablewright.sources.csv_files import (
    LINE_NO_COLUMN,
    read_csv_typed,
    write_csv,
    write_reports,
)
from tablewright.sources.deliveries import stage_csv
from tablewright.workspace import ensure_columnar, make_scratch_path, run_concurrently

RECOMMENDED_HOURS = (7, 9)
# Edges and labels of the right-closed sleep-hour bins, in ascending order.
HOUR_EDGES = (-math.inf, 5, 7, 9, math.inf)
HOUR_BINS = ("muy_bajo", "adecuado_bajo", "adecuado_alto", "alto")

HISTOGRAM_BINS = 24
TEST_FRACTION = 0.2
HIGH_BURDEN_DAYS = 14
NUM_SEGMENTS = 4


def _add_sleep_deficit_and_excess(cohort: DataFrame) -> DataFrame:
    min_hours, max_hours = RECOMMENDED_HOURS
    hours = col(HOURS)
    return cohort.withColumns(
        {
            "sleep_deficit": deficit(hours, min_hours),
            "sleep_excess": excess(hours, max_hours),
        }
    )


def build_feature_view(cohort: DataFrame) -> DataFrame:
    """Derive sleep deficit and excess, a deficit-age interaction, sleep bins, and ordinal codes for bin and gender."""
    sleep_cat = bin_by_edges(col(HOURS), HOUR_EDGES, HOUR_BINS)
    return _add_sleep_deficit_and_excess(
        ordinal_encode(cohort, "gender", "gender_num")
    ).select(
        LINE_NO_COLUMN,
        *RESPONDENT_KEY,
        "gender",
        "gender_num",
        "age",
        HOURS,
        f"{HOURS}_z",
        "sleep_deficit",
        "sleep_excess",
        (col("sleep_deficit") * col("age")).alias("sleep_deficit_x_age"),
        sleep_cat.alias("sleep_cat"),
        level_code(sleep_cat, HOUR_BINS).alias("sleep_cat_num"),
        DAYS,
    )


def write_feature_view(cohort: DataFrame, output: str) -> DataFrame:
    """Replace ``features.csv`` in ``output`` by the ``feature_view``, and return it as written."""
    features_df = build_feature_view(cohort)
    path = f"{output}/features.csv"
    write_csv(features_df, path)
    return read_csv_typed(cohort.sparkSession, path, features_df.schema)


def predict_bad_days(cohort: DataFrame) -> DataFrame:
    """Fit a linear regression on hours, age and encoded gender using the training split; score all complete rows."""
    features = [HOURS, "age", "gender_num"]
    complete_df = drop_incomplete(
        ordinal_encode(cohort, "gender", "gender_num"), all_of=["age", "gender"]
    )
    split_df = train_test_split(
        complete_df.select(LINE_NO_COLUMN, *features, col(DAYS).alias("actual")),
        LINE_NO_COLUMN,
        TEST_FRACTION,
    )
    return split_df.withColumn(
        "prediction",
        fit_linear(split_df.filter("NOT is_test"), features, "actual").score(),
    )


def build_prediction_plot_reports(
    predictions_df: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders for a test-set plot: actual vs. predicted points and the actual range for the diagonal."""
    test_df = predictions_df.filter("is_test")
    return {
        "actual_against_predicted": lambda: test_df.select(
            LINE_NO_COLUMN, "actual", "prediction"
        ),
        "actual_range": lambda: test_df.agg(
            F.min("actual").alias("lowest"), F.max("actual").alias("highest")
        ),
    }


def analyse_cohort(cohort: DataFrame, output: str) -> DataFrame:
    """Overwrite the chart tables, correlation tests and model metrics in ``output`` and return the predictions."""
    spark, cohort = cohort.sparkSession, ensure_columnar(cohort)
    reports = {
        "histogram": lambda: compute_histogram(
            Distribution.of_columns(cohort, [HOURS]), HISTOGRAM_BINS
        ),
        "boxes": lambda: compute_box_stats(
            Distribution.of_columns(
                cohort.dropna(subset=["gender"]), [HOURS], ["gender"]
            )
        ),
        "correlation_tests": lambda: correlation_tests(cohort, CORRELATION_PAIRS),
    }

    def train_and_evaluate() -> DataFrame:
        predictions_df = predict_bad_days(cohort)
        metrics_df = regression_metrics(
            predictions_df.filter("is_test"), "actual", ["prediction"]
        )
        model_reports = {
            "model_scores": lambda: metrics_df.select("mae", "r2"),
            **build_prediction_plot_reports(predictions_df),
        }
        write_reports(spark, output, model_reports)
        return predictions_df

    return run_concurrently(
        spark, train_and_evaluate, lambda: write_reports(spark, output, reports)
    )[0]


def classify_burden(cohort: DataFrame, output: str) -> DataFrame:
    """Fit a logistic regression on sleep, age and gender; return each complete row's probability of 14+ bad days.

    Overwrites the classification view and the test-set confusion matrix and metrics in ``output``. High burden is rare,
    so the decision threshold is the positive rate of the training set rather than 0.5.
    """
    features = [HOURS, "sleep_deficit", "age", "male"]
    features_df = _add_sleep_deficit_and_excess(
        drop_incomplete(cohort, all_of=["age", "gender"])
    ).withColumns(
        {
            "male": indicator(normalize_category(col("gender")), "male"),
            "high_burden": col(DAYS) >= HIGH_BURDEN_DAYS,
        }
    )
    split_df = train_test_split(
        features_df.select(LINE_NO_COLUMN, *features, "high_burden"),
        LINE_NO_COLUMN,
        TEST_FRACTION,
    )
    train_df = split_df.filter("NOT is_test")
    positive_rate = lit(
        train_df.agg(avg(col("high_burden").cast("double"))).collect()[0][0]
    )
    model = fit_logistic(train_df, features, "high_burden")
    scored_df = split_df.withColumn(
        "probability", coalesce(model.probability(), positive_rate)
    )
    test_df = scored_df.filter("is_test").withColumn(
        "called_high", col("probability") > positive_rate
    )
    reports = {
        "classification_view": lambda: split_df,
        "confusion_matrix": lambda: confusion_matrix(
            test_df, "high_burden", "called_high", labels=[False, True]
        ),
        "class_scores": lambda: classification_report(
            test_df, "high_burden", "called_high"
        ),
    }
    write_reports(cohort.sparkSession, output, reports)
    return scored_df.select(LINE_NO_COLUMN, "high_burden", "is_test", "probability")


def segment_cohort(cohort: DataFrame, output: str, k: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster respondents on standardized hours, age and bad days, and return their ``segment`` assignments.

    Overwrites the segmentation view and the table of segment sizes and centroids in ``output``.
    """
    zscore_columns = {"hours_z": HOURS, "age_z": "age", "days_z": DAYS}
    complete_df = drop_incomplete(cohort, all_of=["age"])
    scaler = Scaler.fit(complete_df, list(zscore_columns.values()))
    scaled_df = complete_df.select(
        LINE_NO_COLUMN,
        *[
            scaler.zscore(source_column).alias(name)
            for name, source_column in zscore_columns.items()
        ],
    )
    clustered_df = scaled_df.withColumn(
        "segment",
        assign_cluster(
            list(zscore_columns), fit_centroids(scaled_df, list(zscore_columns), k)
        ),
    )
    centroids_df = clustered_df.groupBy("segment").agg(
        count("*").alias("n"), *[avg(name).alias(name) for name in zscore_columns]
    )
    write_reports(
        cohort.sparkSession,
        output,
        {"segmentation_view": lambda: clustered_df, "segments": lambda: centroids_df},
    )
    return clustered_df


def _load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cohort(read_survey_table(spark, data_dir)).rows


def _round_trip_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort(spark, stage_csv(_load_cohort(spark, data_dir)))


def sleep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cohort through CSV, then write and return its feature view."""
    features_df = write_feature_view(
        _round_trip_cohort(spark, data_dir), make_scratch_path(spark, "sleep-features")
    )
    return restore_id_type(features_df)


def sleep_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cohort through CSV, run the analysis and return the predicted bad days."""
    return analyse_cohort(
        _round_trip_cohort(spark, data_dir), make_scratch_path(spark, "sleep-analysis")
    )


def sleep_burden_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cohort member's probability of a high mental-health burden from sleep, age and gender."""
    return classify_burden(
        _load_cohort(spark, data_dir), make_scratch_path(spark, "sleep-burden")
    )


def sleep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cohort into four segments by sleep, age and bad days."""
    return segment_cohort(
        _load_cohort(spark, data_dir), make_scratch_path(spark, "sleep-segments")
    )
