"""Reproducible k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, lit

from tablewright.functions.names import column
from tablewright.operators.linear_models import with_feature_vector
from tablewright.operators.sampling import DEFAULT_SEED
from tablewright.workspace import stash, run_concurrently

POINTS_PER_TASK = 200_000


def fit_centroids(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    n_init: int = 3,
) -> list[list[float]]:
    """Return the sorted centroids of the best of ``n_init`` k-means runs; fewer than ``k`` if there are too few points.

    Points are deduplicated and weighted by their count. MLlib samples initial centroids per partition, so the points
    are repartitioned and sorted by feature value to make the result independent of input order and partitioning.
    """
    rounded = [F.round(column(name), 9).alias(name) for name in features]
    points = stash(
        df.groupBy(*features)
        .count()
        .groupBy(*rounded)
        .agg(F.sum("count").alias("_weight")),
        "points",
    )
    n_points = points.count()
    if n_points <= k:
        return sorted(list(point) for point in points.select(*features).collect())
    partitioned = points.repartition(
        n_points // POINTS_PER_TASK + 1, *features
    ).sortWithinPartitions(*features)
    vectors = with_feature_vector(partitioned, features)

    def fit_model(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + seed_offset, weightCol="_weight", maxIter=100, tol=1e-3
        ).fit(vectors)

    models = run_concurrently(
        df.sparkSession,
        *[partial(fit_model, seed_offset) for seed_offset in range(n_init)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_cluster(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of each row's nearest centroid."""
    if not centroids:
        return lit(None).cast("int")
    distances = array(
        *[
            sum(
                F.pow(column(name) - x, 2)
                for name, x in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return array_position(distances, array_min(distances)).cast("int")
