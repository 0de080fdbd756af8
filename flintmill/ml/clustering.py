"""K-means clustering and selection of the number of clusters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame

from flintmill.concurrency import map_concurrently
from flintmill.ml.training import repartition_deterministically
from flintmill.operators.relational import cached
from flintmill.operators.sampling import sample_rows

# Cost relative to a linear model: each iteration compares every row with every centroid.
_COST_PER_ROW = 5


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model with its cluster sizes on the full dataset. ``silhouette`` is None for one cluster."""

    model: KMeansModel
    members: dict[int, int]
    silhouette: float | None

    @property
    def centres(self) -> list[list[float]]:
        """The coordinates of each cluster centroid."""
        return [centroid.tolist() for centroid in self.model.clusterCenters()]


def cluster_kmeans(
    df: DataFrame, keys: Sequence[str], k: int, seed: int = 1
) -> Segmentation:
    """Fit k-means on the ``features`` column of all rows. The model's prediction column is ``cluster``."""
    # Leave the input uncached: MLlib then caches it as vectors, which it reads twice as fast as a cached DataFrame.
    points_df = repartition_deterministically(
        df.select(*keys, "features"), keys, _COST_PER_ROW
    )
    model = _build_kmeans(k, seed).fit(points_df)
    return _evaluate_clustering(
        model, points_df, dict(enumerate(model.summary.clusterSizes))
    )


def sweep_cluster_count(
    df: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    fraction: float = 0.1,
    min_sample: int = 50,
    seed: int = 1,
    sample_seed: int = 42,
) -> dict[int, Segmentation]:
    """Fit k-means for each of ``k_values`` on the same sample, and evaluate each model on the full dataset.

    Falls back to fitting on the full dataset if the sample has fewer than ``min_sample`` rows.
    """
    points_df = df.select(*keys, "features")
    sample_df = sample_rows(points_df, keys, fraction, sample_seed)
    train_df = repartition_deterministically(
        sample_df if sample_df.count() >= min_sample else points_df, keys, _COST_PER_ROW
    )

    def fit_and_evaluate(k: int) -> Segmentation:
        model = _build_kmeans(k, seed).setInitSteps(4).fit(train_df)
        return _evaluate_clustering(
            model,
            points_df,
            dict(model.transform(points_df).groupBy("cluster").count().collect()),
        )

    with cached(points_df):
        return dict(
            zip(k_values, map_concurrently(df.sparkSession, fit_and_evaluate, k_values))
        )


def _build_kmeans(k: int, seed: int) -> KMeans:
    """Build a k-means estimator that uses the row solver.

    The block solver loses precision on large values, and fails with fewer than ``k`` distinct rows.
    """
    return KMeans(
        k=k, seed=seed, maxIter=20, tol=1e-4, solver="row", predictionCol="cluster"
    )


def _evaluate_clustering(
    model: KMeansModel, df: DataFrame, cluster_sizes: dict[int, int]
) -> Segmentation:
    if sum(size > 0 for size in cluster_sizes.values()) < 2:
        return Segmentation(model, cluster_sizes, None)
    return Segmentation(
        model,
        cluster_sizes,
        ClusteringEvaluator(predictionCol="cluster").evaluate(model.transform(df)),
    )
