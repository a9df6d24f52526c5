"""Evaluation metrics for regression and classification."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tablewright.functions.names import column
from tablewright.operators.joins import join_chain
from tablewright.operators.ordering import add_row_ids
from tablewright.operators.reshape import (
    fill_missing_column_stats,
    create_literal_df,
    melt,
)
from tablewright.workspace import stash

_SCORES = ("precision", "recall", "f1")


def regression_metrics(
    df: DataFrame, actual_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` per ``predictor`` over the ``n`` rows with non-null prediction and actual."""
    pairs = melt(
        df,
        prediction_cols,
        [actual_col],
        name="predictor",
        value="_predicted",
        data_type="double",
    ).dropna()
    actual = column(actual_col)
    error = actual - col("_predicted")
    unexplained_ratio = try_divide(avg(error * error), var_pop(actual))
    metrics = pairs.groupBy("predictor").agg(
        count("*").alias("n"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) < F.max(actual), 1 - unexplained_ratio).alias("r2"),
    )
    return fill_missing_column_stats(
        metrics, prediction_cols, zero=["n"], name="predictor"
    )


def _count_label_pairs(
    df: DataFrame, actual_col: str, predicted_col: str, weight: str | None
) -> DataFrame:
    pairs = df.select(
        column(actual_col), column(predicted_col), column(weight) if weight else lit(1)
    )
    return (
        pairs.toDF("actual", "predicted", "n")
        .dropna()
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def confusion_matrix(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    labels: Sequence[Any] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` for each pair of ``actual`` and ``predicted`` labels, including zero counts.

    Zero-count pairs are generated from ``labels``, which defaults to all labels observed in either column. Rows are
    weighted by the ``weight`` column, if given.
    """
    spark = df.sparkSession
    counts = _count_label_pairs(df, actual_col, predicted_col, weight)
    if labels is not None:
        zero_counts = create_literal_df(
            spark, product(labels, labels, [0]), counts.schema
        )
    else:
        counts = stash(counts, "pairs")
        distinct_labels = counts.select(
            explode(array("actual", "predicted")).alias("label")
        ).distinct()
        label_ids = add_row_ids(distinct_labels, ["label"])
        size = label_ids.count()
        grid = spark.range(size * size).selectExpr(
            f"id div {size or 1} + 1 AS row", f"id % {size or 1} + 1 AS col"
        )
        label_joins = (label_ids.toDF("actual", "row"), "row"), (
            label_ids.toDF("predicted", "col"),
            "col",
        )
        zero_counts = join_chain(grid, *label_joins).selectExpr(
            "actual", "predicted", "0L AS n"
        )
    return (
        counts.unionByName(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def classification_report(
    df: DataFrame, actual_col: str, predicted_col: str, weight: str | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per ``label``, plus macro and weighted averages and accuracy.

    ``row_kind`` identifies the type of each output row. Division by zero yields a score of 0. Input rows are weighted
    by the ``weight`` column, if given.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    label_counts = _count_label_pairs(df, actual_col, predicted_col, weight).selectExpr(
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (label, support, claimed, hits)"
    )
    support = F.sum("support")
    n_predicted = F.sum("claimed")
    true_positives = F.sum("hits")
    class_metrics = label_counts.groupBy(
        col("label").cast("string").alias("label")
    ).agg(
        safe_divide(true_positives, n_predicted).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(2 * true_positives, n_predicted + support).alias("f1"),
        support.alias("support"),
        true_positives.alias("hits"),
    )
    averages = {
        "macro": [avg(score) for score in _SCORES],
        "weighted": [
            safe_divide(F.sum(col(score) * col("support")), support)
            for score in _SCORES
        ],
        "accuracy": [safe_divide(true_positives, support) for _ in _SCORES],
    }
    summary_structs = [
        struct(
            lit(kind).alias("row_kind"),
            *[score.alias(name) for name, score in zip(_SCORES, scores)],
        )
        for kind, scores in averages.items()
    ]
    summary = class_metrics.agg(
        array(*summary_structs).alias("lines"), support.alias("support")
    ).filter("support > 0")
    return class_metrics.select(
        lit("class").alias("row_kind"), "label", *_SCORES, "support"
    ).unionByName(summary.select(inline("lines"), lit("").alias("label"), "support"))
