"""Temperature regimes: k-means clusters of cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEEDS = range(10)
# Features are clipped to this bound because distances cannot be computed from infinite values.
_LARGE_DISTANCE = 1e100


def fit_regimes(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Cluster the points with k-means and add a zero-based ``regime`` label.

    Produces ``k`` non-empty regimes, or one per distinct point if there are fewer than ``k``.
    """
    clipped = F.array(
        *[
            F.least(F.greatest(name, F.lit(-_LARGE_DISTANCE)), F.lit(_LARGE_DISTANCE))
            for name in feature_cols
        ]
    )
    k = points.select(clipped).distinct().limit(k).count()
    if k < 2:
        return points.withColumn("regime", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(clipped))
    kmeans = KMeans(k=k, predictionCol="regime", maxIter=300, tol=1e-9)
    # A poor initialisation can leave a cluster empty, so retry with different seeds.
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors).drop("features")
    raise RuntimeError(f"found no {k} non-empty regimes")


def regime_centres(
    labelled_points: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the centroid of each regime."""
    return labelled_points.groupBy("regime").agg(
        *[F.avg(name).alias(name) for name in feature_cols]
    )


def assign_regimes(
    points: DataFrame, centroids: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Assign each point the ``regime`` of its nearest centroid.

    ``centroids`` is collected to the driver and is expected to be small.
    """
    candidates = [
        F.struct(
            sum((F.col(name) - centroid[name]) ** 2 for name in feature_cols).alias(
                "distance"
            ),
            F.lit(centroid.regime).alias("regime"),
        )
        for centroid in centroids.collect()
    ]
    return points.withColumn("regime", F.array_min(F.array(*candidates))["regime"])
