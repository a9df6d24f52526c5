"""Ordinary least squares, logistic regression and linear support vector classification.

A fitted model consists only of its coefficients, so scoring is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    pandas_udf,
    when,
)

from tablewright.functions.names import column, quoted
from tablewright.operators.reshape import create_literal_df

MAX_ITERATIONS = 1_000
INTERCEPT = "intercept"

# Features are treated as collinear if their correlation matrix has an eigenvalue this small relative to its largest.
_COLLINEARITY_TOLERANCE = 1e-12
_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. If the model could not be fit, all are ``None`` and scores are null."""

    intercept: float | None
    weights: dict[str, float | None]

    @classmethod
    def of(
        cls, features: Sequence[str], coefficients: Sequence[float] | None
    ) -> LinearModel:
        """Create a model from ``coefficients``: the intercept followed by the feature weights."""
        if coefficients is None:
            return cls(None, dict.fromkeys(features))
        intercept, *weights = map(float, coefficients)
        return cls(intercept, dict(zip(features, weights, strict=True)))

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            column(name).cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))

    def probability(self) -> Column:
        """Apply the logistic function to ``score``."""
        return 1 / (1 + exp(-self.score()))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient``, starting with the intercept."""
        return create_literal_df(
            spark, [(INTERCEPT, self.intercept), *self.weights.items()], _SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``terms`` to ``path`` as Parquet."""
        self.terms(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        weights = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
        return cls(weights.pop(INTERCEPT), weights)


def with_feature_vector(
    rows: DataFrame, features: Sequence[str], label: str | None = None
) -> DataFrame:
    """Add the ``features`` vector column, and optionally the ``label`` column, that MLlib expects."""
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(rows)
    return (
        assembled_df.withColumn("label", column(label).cast("double"))
        if label
        else assembled_df
    )


def count_classes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the ``(negative, positive)`` row counts for a boolean ``label``."""
    return tuple(
        rows.agg(count_if(~column(label)), count_if(column(label))).collect()[0]
    )


def _moments(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count, means and covariances.

    Covariances involving a constant column are set to exactly 0, since rounding error could make them nonzero.
    """
    columns = [quoted(name) for name in columns]
    covariances = [
        f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({min(a, b)}, {max(a, b)}), 0D)"
        for a in columns
        for b in columns
    ]
    return [
        count("*").alias("n"),
        array(*map(avg, columns)).cast("array<double>").alias("means"),
        expr(f"array({', '.join(covariances)})").alias("covariances"),
    ]


def _solve_normal_equations(
    means: Sequence[float], covariances: Sequence[float]
) -> dict[str, object]:
    """Solve the normal equations with the last variable as the target.

    If the solution is not unique, return the minimum-norm solution for the standardized features.
    """
    cov_matrix = np.reshape(covariances, (len(means), -1))
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    target_variance = cov_matrix[-1, -1]
    scales = np.where(cov_xx.diagonal() > 0, np.sqrt(cov_xx.diagonal()), 1.0)
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        cov_xx / np.outer(scales, scales),
        cov_xy / scales,
        rcond=_COLLINEARITY_TOLERANCE,
    )
    weights = scaled_weights / scales
    mse = target_variance - weights @ cov_xy
    mse = mse if mse > 1e-14 * target_variance else 0.0
    return {
        "coefficients": [means[-1] - weights @ means[:-1], *weights],
        "is_unique": rank == len(weights),
        "rmse": mse**0.5,
        "r2": 1 - mse / target_variance if target_variance else None,
    }


def fit_linear(train: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Fit ordinary least squares with an intercept in a single scan. The input must not contain nulls."""
    n, means, covariances = train.agg(*_moments([*features, target])).collect()[0]
    return LinearModel.of(
        features,
        _solve_normal_equations(means, covariances)["coefficients"] if n else None,
    )


def fit_linear_per_group(
    rows: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares per group in a single scan.

    Returns ``n``, ``intercept``, ``coef_FEATURE``, ``rmse`` and ``r2`` for each group. All except ``n`` are null if the
    solution is not unique.
    """

    @pandas_udf("coefficients array<double>, is_unique boolean, rmse double, r2 double")
    def solve(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for means, covariances in batches:
            yield pd.DataFrame(list(map(_solve_normal_equations, means, covariances)))

    non_null_df = rows.dropna(subset=[*features, target])
    fits_df = (
        non_null_df.groupBy(*by)
        .agg(*_moments([*features, target]))
        .withColumn("fit", solve("means", "covariances"))
    )
    fit = when(col("fit.is_unique"), col("fit"))
    names = [INTERCEPT, *(f"coef_{name}" for name in features)]
    coefficients = [fit["coefficients"][i].alias(name) for i, name in enumerate(names)]
    return fits_df.select(
        *by, "n", *coefficients, fit["rmse"].alias("rmse"), fit["r2"].alias("r2")
    )


def fit_logistic(train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit L2-regularized logistic regression on unstandardized features.

    Minimizes the summed log loss plus half the sum of squared weights; the intercept is not penalized. Returns an
    unfitted model unless both classes are present.
    """
    class_counts = count_classes(train, label)
    if 0 in class_counts:
        return LinearModel.of(features, None)
    # MLlib averages the loss, so divide the penalty by the row count to get the same optimum.
    estimator = LogisticRegression(
        regParam=1 / sum(class_counts),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-7,
    )
    model = estimator.fit(with_feature_vector(train, features, label))
    return LinearModel.of(features, [model.intercept, *model.coefficients])


def refine_logistic(model: LinearModel, train: DataFrame, label: str) -> LinearModel:
    """Refine a ``fit_logistic`` result with one Newton step. Use this when reporting the coefficients themselves.

    The optimizer converges to about six correct digits; the Newton step doubles that at the cost of one scan.
    """
    if model.intercept is None:
        return model
    inputs = [lit(1.0), *(column(name).cast("double") for name in model.weights)]
    prob = col("_chance")
    grad_expr = array(
        *[F.sum((prob - column(label).cast("double")) * x) for x in inputs]
    )
    hessian_expr = array(
        *[array(*[F.sum(prob * (1 - prob) * x * y) for y in inputs]) for x in inputs]
    )
    gradient, hessian = (
        train.withColumn("_chance", model.probability())
        .agg(grad_expr, hessian_expr)
        .collect()[0]
    )
    coefficients = np.array([model.intercept, *model.weights.values()])
    penalty = np.diag([0.0] + [1.0] * len(model.weights))
    step = np.linalg.solve(
        np.array(hessian) + penalty, np.array(gradient) + penalty @ coefficients
    )
    return LinearModel.of(list(model.weights), coefficients - step)


def fit_svm(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 0.01,
    iterations: int = 30,
) -> LinearModel:
    """Fit a linear support vector classifier, where a positive score predicts a true ``label``.

    Returns an unfitted model unless both classes are present.
    """
    if 0 in count_classes(train, label):
        return LinearModel.of(features, None)
    model = LinearSVC(regParam=penalty, maxIter=iterations, tol=1e-4).fit(
        with_feature_vector(train, features, label)
    )
    return LinearModel.of(features, [model.intercept, *model.coefficients])
