"""Regression trees and random forests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, nanvl, posexplode, when

from tablewright.functions.names import column
from tablewright.operators.linear_models import count_classes, with_feature_vector
from tablewright.operators.ordering import cut_aggregate_into_ranges, add_running_totals
from tablewright.operators.sampling import DEFAULT_SEED
from tablewright.workspace import stash


@dataclass(frozen=True)
class RegressionTree:
    """A fitted regression tree. Nodes are numbered from 1, and node n has children 2n and 2n + 1.

    ``splits`` maps each internal node to its feature index and threshold. Rows below the threshold go to the left child.
    """

    features: Sequence[str]
    splits: Mapping[int, tuple[int, float]]
    means: Mapping[int, float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's leaf mean, or null if the tree is empty or a feature on the decision path is null."""
        feature_cols = [column(feature) for feature in self.features]
        return df.withColumn(
            output_col,
            _traverse_tree(self.splits, feature_cols, self.means.get).cast("double"),
        )


def _traverse_tree(
    splits: Mapping, values: Sequence[Column] | Column, leaf_fn: Callable, node: int = 1
) -> Column:
    if node not in splits:
        return lit(leaf_fn(node))
    (feature, threshold), children = splits[node], (2 * node, 2 * node + 1)
    left, right = (_traverse_tree(splits, values, leaf_fn, child) for child in children)
    return when(values[feature] < threshold, left).when(
        values[feature].isNotNull(), right
    )


def fit_tree(
    train_df: DataFrame, features: Sequence[str], target: str, max_depth: int = 4
) -> RegressionTree:
    """Fit a squared-error regression tree with exact greedy splits, ignoring rows with missing values.

    Thresholds are midpoints between adjacent values. Each level takes one pass for all its nodes: rows are aggregated
    by node, feature and value, and running totals score every candidate split regardless of feature cardinality.
    """
    numeric_cols = [
        nanvl(column(name).cast("double"), lit(None)) for name in (target, *features)
    ]
    samples_df = train_df.select(
        numeric_cols[0].alias("y"), array(*numeric_cols[1:]).alias("point")
    )
    grouped = samples_df.filter(
        "y IS NOT NULL AND size(array_compact(point)) = size(point)"
    ).groupBy("point")
    points_df, splits = (
        stash(grouped.agg(count("*").alias("n"), F.sum("y").alias("y")), "points"),
        {},
    )

    def explode_features() -> DataFrame:
        node = _traverse_tree(splits, col("point"), int).alias("node")
        return points_df.select(
            node, "n", "y", posexplode("point").alias("feature", "value")
        )

    keys = ["node", "feature"]
    mean_diff = "y_before / n_before - (y_total - y_before) / (n_total - n_before)"
    # Use single precision so that summation order does not break ties between equally good splits.
    gain = f"float(n_before / n_total * (n_total - n_before) * pow({mean_diff}, 2))"
    for depth in range(max_depth):
        sums_df = (
            explode_features()
            .filter(col("node") >= 2**depth)
            .groupBy(*keys, "value")
            .agg(*[F.sum(c).alias(c) for c in "ny"])
        )
        totals_df = add_running_totals(
            cut_aggregate_into_ranges(sums_df, ["value"], keys),
            ["value"],
            ["n", "y"],
            keys,
        )
        best_df = (
            totals_df.filter("n_before > 0")
            .groupBy("node")
            .agg(expr(f"max(struct({gain}, feature, value))"))
        )
        if not (
            new_splits := {
                node: (feature, value)
                for node, (score, feature, value) in best_df.collect()
                if score > 0
            }
        ):
            break
        splits |= new_splits

    leaf_stats = (
        explode_features()
        .groupBy(*keys)
        .agg(F.max("value"), F.sum("y") / F.sum("n"))
        .collect()
    )
    max_values = {(node, feature): value for node, feature, value, _ in leaf_stats}
    for node in sorted(splits, reverse=True):
        for feature in range(len(features)):
            max_values[node, feature] = max(
                max_values[2 * node, feature], max_values[2 * node + 1, feature]
            )
        feature, right_min = splits[node]
        midpoint = (max_values[2 * node, feature] + right_min) / 2
        splits[node] = feature, (
            midpoint if midpoint > max_values[2 * node, feature] else right_min
        )
    return RegressionTree(
        features, splits, {node: mean for node, _, _, mean in leaf_stats}
    )


@dataclass(frozen=True)
class Forest:
    """A random forest classifier. ``fitted`` is ``None`` if no model could be trained."""

    fitted: Model | None
    features: Sequence[str]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability, or null if there is no fitted model."""
        if self.fitted is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        scored_df = self.fitted.transform(with_feature_vector(df, self.features))
        return scored_df.select(
            *map(column, df.columns),
            vector_to_array(col("_chances"))[1].alias(output_col),
        )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    num_trees: int = 30,
    max_depth: int = 5,
) -> Forest:
    """Fit a random forest on a boolean ``label``. Training is skipped unless both classes are present."""
    if 0 in count_classes(train_df, label):
        return Forest(None, features)
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        predictionCol="_value",
        probabilityCol="_chances",
        rawPredictionCol="_votes",
        seed=DEFAULT_SEED,
    )
    # Copy the model to drop its training summary. The summary references the session, which cannot be serialized
    # to executors once it has observed a write.
    return Forest(
        estimator.fit(with_feature_vector(train_df, features, label)).copy(), features
    )
