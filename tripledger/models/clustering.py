"""K-means with multiple restarts to reduce sensitivity to initialization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tripledger.runtime import run_concurrently

_NUM_RESTARTS = 3
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-2


def fit_best_kmeans(df: DataFrame, k: int, weight: str | None = None) -> KMeansModel:
    """Fit k-means on ``features`` with several seeds and return the lowest-cost model."""

    def fit(seed: int) -> KMeansModel:
        # Spark's block solver fails if there are fewer than k distinct points.
        kmeans = KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, solver="row"
        )
        return (kmeans.setWeightCol(weight) if weight else kmeans).fit(df)

    models = run_concurrently(df.sparkSession, fit, range(_NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)
