"""Diabetes classification from lifestyle factors and body measurements: feature view and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tablewright.functions.numeric import bin_equal_width
from tablewright.operators.charts import compute_box_stats, compute_histogram
from tablewright.operators.cleaning import normalize_category
from tablewright.operators.correlation import (
    correlation_matrix,
    pivot_correlation_matrix,
)
from tablewright.operators.distribution import Distribution
from tablewright.operators.encoding import one_hot_encode
from tablewright.operators.linear_models import (
    LinearModel,
    fit_logistic,
    fit_svm,
    refine_logistic,
)
from tablewright.operators.metrics import classification_report, confusion_matrix
from tablewright.operators.reshape import union_by_name
from tablewright.operators.sampling import oversample, train_test_split
from tablewright.operators.scaling import Scaler
from tablewright.operators.trees import fit_forest
from tablewright.plans.survey.source import (
    CYCLE_COLUMN,
    get_first_cycle,
    parse_answers,
    read_survey,
    export_survey_csv,
    read_survey_table,
)
from tablewright.sources.csv_files import (
    LINE_NO_COLUMN,
    read_csv_typed,
    write_csv,
    write_reports,
)
from tablewright.workspace import (
    ensure_columnar,
    make_scratch_path,
    stash,
    step,
    run_concurrently,
)

MEASURES = ("age", "bmi", "physactivedays", "hhincomemid", "sleephrsnight")
INPUT_COLUMNS = ("diabetes", "gender", *MEASURES, "alcoholyear", "smokenow")
STANDARDIZED = (*MEASURES, "bmi_ageratio")
NUMERIC_COLUMNS = (*(f"{name}_z" for name in STANDARDIZED), "alcoholyear")

# Labels for the low, medium and high equal-width bins of drinking days.
ALCOHOL_BINS = ("bajo", "medio", "alto")
LEVELS = {
    "gender": ("female", "male"),
    "alcohol_cat": ALCOHOL_BINS,
    "smokenow": ("no", "yes"),
}
INDICATORS = tuple(
    f"{name}_{level}" for name, levels in LEVELS.items() for level in levels
)

FEATURES = (
    *(name for name in NUMERIC_COLUMNS if name != "physactivedays_z"),
    *INDICATORS,
)
TEST_FRACTION = 0.3
HISTOGRAM_BINS = 30

# These features are rarely missing, so a model trained on them can score nearly all of a new cycle.
SCREENING_FEATURES = ("age", "bmi", "hhincomemid")


def build_feature_view(survey: DataFrame) -> tuple[DataFrame, Scaler]:
    """Build standardized, ratio, binned and one-hot features from complete rows; return them with the fitted scaler."""
    df = parse_answers(
        survey,
        texts=["gender"],
        numbers=[*MEASURES, "alcoholyear"],
        flags=["diabetes", "smokenow"],
    )
    derived_columns = {
        "gender": normalize_category(col("gender")),
        "smokenow": when(col("smokenow"), "yes").otherwise("no"),
        "bmi_ageratio": try_divide("bmi", "age"),
    }
    complete_df = stash(df.dropna().withColumns(derived_columns), "complete")
    scaler = Scaler.fit(complete_df, [*STANDARDIZED, "alcoholyear"])
    alcohol_stats = scaler.spreads["alcoholyear"]
    scaled_df = complete_df.select(
        LINE_NO_COLUMN,
        "diabetes",
        "gender",
        *[scaler.standardize(name).alias(f"{name}_z") for name in STANDARDIZED],
        "alcoholyear",
        bin_equal_width(
            col("alcoholyear"), alcohol_stats.low, alcohol_stats.high, ALCOHOL_BINS
        ).alias("alcohol_cat"),
        "smokenow",
    )
    view, _ = one_hot_encode(scaled_df, LEVELS)
    return view.drop("smokenow"), scaler


def write_view(spark: SparkSession, source: str, output: str) -> DataFrame:
    """From survey CSV files, replace ``features.csv`` and ``scaling.parquet`` in ``output``; return the view."""
    features_path = f"{output}/features.csv"
    scaler_path = f"{output}/scaling.parquet"
    with step(spark):
        view, scaler = build_feature_view(read_survey(spark, source, INPUT_COLUMNS))
        run_concurrently(
            spark,
            lambda: write_csv(view, features_path, keep_empty=True),
            lambda: scaler.save(spark, scaler_path),
        )
    return read_view(spark, features_path)


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature view CSV with an explicit schema."""
    fields = [
        "line_no bigint",
        "diabetes boolean",
        "gender string",
        *(f"{name} double" for name in NUMERIC_COLUMNS),
    ]
    fields += ["alcohol_cat string", *(f"{name} boolean" for name in INDICATORS)]
    return read_csv_typed(spark, path, ", ".join(fields))


def _split(view: DataFrame) -> DataFrame:
    df = view.select(
        LINE_NO_COLUMN, col("diabetes").alias("actual"), *FEATURES
    ).dropna()
    return train_test_split(df, LINE_NO_COLUMN, TEST_FRACTION)


def _balance_classes(train_df: DataFrame) -> DataFrame:
    return stash(
        oversample(train_df, "actual", LINE_NO_COLUMN).select("actual", *FEATURES),
        "balanced",
    )


def predict_diabetes(view: DataFrame, balance: bool = False) -> DataFrame:
    """Fit a regularized logistic regression on the training set, optionally oversampled, and score every row."""
    split_df = _split(view)
    train_df = split_df.filter("NOT is_test")
    model = fit_logistic(
        _balance_classes(train_df) if balance else train_df, FEATURES, "actual"
    )
    scored_df = split_df.select(
        LINE_NO_COLUMN, "actual", "is_test", model.probability().alias("probability")
    )
    return scored_df.withColumn("predicted", col("probability") > 0.5)


def analyse_view(view: DataFrame, output: str, balance: bool = False) -> DataFrame:
    """Overwrite the view's correlations, chart tables and test metrics in ``output``, and return the predictions."""
    spark, view = view.sparkSession, ensure_columnar(view)
    reports = {
        "correlation_matrix": lambda: pivot_correlation_matrix(
            correlation_matrix(view, NUMERIC_COLUMNS), NUMERIC_COLUMNS
        )
    }

    def write_chart_tables() -> None:
        distribution = Distribution.of_columns(
            view, NUMERIC_COLUMNS, ["gender", "diabetes"]
        )
        tables = {
            "boxes": lambda: compute_box_stats(
                distribution.pooled(["variable", "gender"])
            ),
            "histograms": lambda: compute_histogram(
                distribution.pooled(["variable", "diabetes"]),
                HISTOGRAM_BINS,
                "diabetes",
                [False, True],
            ),
        }
        write_reports(spark, output, tables)

    def train_and_evaluate() -> DataFrame:
        predictions = predict_diabetes(view, balance)
        _write_scores({"logistic": predictions}, output)
        return predictions

    return run_concurrently(
        spark,
        train_and_evaluate,
        write_chart_tables,
        lambda: write_reports(spark, output, reports),
    )[0]


def _write_scores(predictions_by_model: dict[str, DataFrame], output: str) -> None:
    matrices, class_reports = [], []
    for model_name, predictions in predictions_by_model.items():
        pair_counts_df = stash(
            predictions.filter("is_test").groupBy("actual", "predicted").count(),
            "pairs",
        )
        model_column = lit(model_name).alias("model")
        label_columns = ("actual", "predicted")
        matrices.append(
            confusion_matrix(
                pair_counts_df, *label_columns, labels=[False, True], weight="count"
            ).select(model_column, "*")
        )
        class_reports.append(
            classification_report(
                pair_counts_df, *label_columns, weight="count"
            ).select(model_column, "*")
        )
    reports = {
        "confusion_matrix": lambda: union_by_name(matrices),
        "class_scores": lambda: union_by_name(class_reports),
    }
    write_reports(matrices[0].sparkSession, output, reports)


def compare_models(view: DataFrame, output: str) -> DataFrame:
    """Train logistic regression, random forest and SVM classifiers on the same balanced data, and score every row.

    Only the training set is oversampled, so the shared test set is unchanged. Overwrites test metrics in ``output``.
    """
    split_df = _split(view)
    train_df = _balance_classes(split_df.filter("NOT is_test"))
    logistic, forest, svm = run_concurrently(
        view.sparkSession,
        lambda: fit_logistic(train_df, FEATURES, "actual"),
        lambda: fit_forest(train_df, FEATURES, "actual"),
        lambda: fit_svm(train_df, FEATURES, "actual"),
    )

    def build_prediction_struct(
        model_name: str, score: Column, threshold: float
    ) -> Column:
        return struct(
            lit(model_name).alias("model"),
            score.alias("score"),
            (score > threshold).alias("predicted"),
        )

    decision_rules = {
        "logistic": (logistic.probability(), 0.5),
        "forest": (col("forest"), 0.5),
        "svm": (svm.score(), 0.0),
    }
    scored_df = forest.predict(split_df, "forest").select(
        LINE_NO_COLUMN,
        "actual",
        "is_test",
        inline(
            array(
                *[
                    build_prediction_struct(model_name, *rule)
                    for model_name, rule in decision_rules.items()
                ]
            )
        ),
    )
    scored_df = stash(
        scored_df.select(
            "model", LINE_NO_COLUMN, "actual", "is_test", "score", "predicted"
        ),
        "scores",
    )
    _write_scores(
        {
            model_name: scored_df.filter(col("model") == model_name)
            for model_name in decision_rules
        },
        output,
    )
    return scored_df


def _parse_screening_answers(survey: DataFrame) -> DataFrame:
    df = parse_answers(
        survey, texts=[CYCLE_COLUMN], numbers=SCREENING_FEATURES, flags=["diabetes"]
    )
    return df.dropna(subset=SCREENING_FEATURES)


def _standardize_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(scaler.standardize(name), lit(0.0))
            for name in SCREENING_FEATURES
        }
    )


def _fit_screening(train_df: DataFrame) -> LinearModel:
    return refine_logistic(
        fit_logistic(train_df, SCREENING_FEATURES, "diabetes"), train_df, "diabetes"
    )


def train_screening_model(survey: DataFrame, folder: str) -> str | None:
    """Fit a logistic regression on the first cycle, save the model and scaler to ``folder``, and return that cycle."""
    spark = survey.sparkSession
    df = ensure_columnar(_parse_screening_answers(survey))
    cycle = get_first_cycle(df)
    train_df = stash(
        df.filter((col(CYCLE_COLUMN) == cycle) & col("diabetes").isNotNull()),
        "training",
    )
    scaler = Scaler.fit(train_df, SCREENING_FEATURES)
    model = _fit_screening(_standardize_features(train_df, scaler))
    run_concurrently(
        spark,
        lambda: scaler.save(spark, f"{folder}/scaling.parquet"),
        lambda: model.save(spark, f"{folder}/model.parquet"),
    )
    return cycle


def score_survey(survey: DataFrame, folder: str) -> DataFrame:
    """Predict the ``probability`` of diabetes for rows with complete features, using the model saved in ``folder``."""
    spark = survey.sparkSession
    scaler = Scaler.load(spark, f"{folder}/scaling.parquet")
    model = LinearModel.load(spark, f"{folder}/model.parquet")
    scaled_df = _standardize_features(_parse_screening_answers(survey), scaler)
    return scaled_df.select(
        LINE_NO_COLUMN, CYCLE_COLUMN, model.probability().alias("probability")
    )


def diabetes_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature view from a CSV export of the survey and return the saved view."""
    return write_view(
        spark, export_survey_csv(spark, data_dir), make_scratch_path(spark, "diabetes")
    )


def diabetes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the feature view of the survey in ``data_dir`` and return the logistic regression predictions."""
    view, _ = build_feature_view(read_survey_table(spark, data_dir))
    return analyse_view(view, make_scratch_path(spark, "diabetes-analysis"))


def diabetes_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the feature view with three classifiers for comparison on a shared test set."""
    view, _ = build_feature_view(read_survey_table(spark, data_dir))
    return compare_models(view, make_scratch_path(spark, "diabetes-comparison"))


def diabetes_score_new_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the first cycle, then load it to score the later cycles."""
    survey = read_survey_table(spark, data_dir)
    model_dir = make_scratch_path(spark, "screening-model")
    training_cycle = train_screening_model(survey, model_dir)
    return score_survey(survey, model_dir).filter(col(CYCLE_COLUMN) != training_cycle)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a regularized logistic regression on unscaled age, BMI and income."""
    train_df = stash(
        _parse_screening_answers(read_survey_table(spark, data_dir))
        .drop(LINE_NO_COLUMN, CYCLE_COLUMN)
        .dropna(),
        "training",
    )
    return (
        _fit_screening(train_df)
        .terms(spark)
        .withColumn("n", lit(train_df.count()).cast("long"))
    )


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority diabetes class with replacement to match the size of the majority class."""
    labelled_df = parse_answers(read_survey_table(spark, data_dir), flags=["diabetes"])
    return oversample(labelled_df, "diabetes", LINE_NO_COLUMN).select(
        "diabetes", "slot", "is_redraw", LINE_NO_COLUMN
    )
