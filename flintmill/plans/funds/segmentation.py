"""Models for the ranked funds: k-means segmentation and linear regression of the total rank."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from flintmill.concurrency import run_concurrently
from flintmill.filesystem import join_path, require_path_absent
from flintmill.functions.arrays import zero_non_finite
from flintmill.ml.clustering import Segmentation, cluster_kmeans
from flintmill.ml.inspection import describe_model
from flintmill.ml.metrics import compute_regression_metrics
from flintmill.operators.profiling import null_counts
from flintmill.operators.sampling import split_rows, get_training_rows
from flintmill.plans.funds.ranking import rank_funds
from flintmill.plans.funds.records import (
    add_label_indexes,
    flatten_funds,
    fit_label_indexes,
    get_measure_columns,
)
from flintmill.sources.tables import create_local_dataframe
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

KEY_COLUMNS = ["record_id"]


@dataclass(frozen=True)
class FundFeatures:
    """Flattened funds with their ranks and label indexes, and the ``names`` of the feature columns."""

    rows: DataFrame
    names: list[str]

    def vectors(self) -> DataFrame:
        """Assemble each fund's unscaled ``features`` vector. Infinite values become 0, as missing values do."""
        feature_arrays = self.rows.select(
            *KEY_COLUMNS,
            "name",
            "category",
            "total_rank",
            array(*self.names).alias("features")
        )
        return feature_arrays.withColumn(
            "features", array_to_vector(zero_non_finite("features"))
        )


def build_fund_features(records: DataFrame) -> FundFeatures:
    """Build the feature columns from nested records: measures, ranks and label indexes, in that order."""
    funds = flatten_funds(records)
    ranked, dictionary = run_concurrently(
        records.sparkSession,
        lambda: rank_funds(funds),
        lambda: fit_label_indexes(funds),
    )
    encoded = add_label_indexes(ranked, dictionary)
    feature_names = get_measure_columns(encoded)
    return FundFeatures(
        materialize(encoded.select(*KEY_COLUMNS, "name", "category", *feature_names)),
        feature_names,
    )


def get_segment_centroids(
    features: FundFeatures, segmentation: Segmentation
) -> DataFrame:
    """Return one row per cluster and feature, with the cluster size and the centroid's ``value``."""
    coordinates = [
        (cluster, segmentation.members.get(cluster, 0), name, value)
        for cluster, centroid in enumerate(segmentation.centres)
        for name, value in zip(features.names, centroid)
    ]
    schema = "cluster int, members bigint, feature string, value double"
    return create_local_dataframe(features.rows.sparkSession, coordinates, schema)


def run_segmentation_job(
    records: DataFrame, output_path: str, num_segments: int = 3
) -> DataFrame:
    """Cluster the funds, write ``centres`` and ``members`` under ``output_path``, and return the assignments."""
    spark = records.sparkSession
    assignments_path = join_path(output_path, "members")
    centroids_path = join_path(output_path, "centres")
    require_path_absent(spark, assignments_path)
    features, nulls_by_column = run_concurrently(
        spark, lambda: build_fund_features(records), lambda: null_counts(records)
    )
    logger.info("Columns that hold nulls: %s.", nulls_by_column)

    vectors = features.vectors()
    segmentation = cluster_kmeans(vectors, KEY_COLUMNS, num_segments)
    logger.info(
        "Segment sizes %s, silhouette %s.",
        segmentation.members,
        segmentation.silhouette,
    )

    assignments = segmentation.model.transform(vectors).drop("features")
    run_concurrently(
        spark,
        lambda: assignments.write.parquet(assignments_path, partitionBy="cluster"),
        lambda: get_segment_centroids(features, segmentation).write.parquet(
            centroids_path
        ),
    )
    return spark.read.schema(assignments.schema).parquet(assignments_path)


@dataclass(frozen=True)
class RankRegression:
    """A fitted model, its feature names (``inputs``), and each fund's train/test split and prediction."""

    model: LinearRegressionModel
    inputs: list[str]
    predictions: DataFrame


def regress_total_rank(features: FundFeatures, seed: int = 0) -> RankRegression:
    """Fit an elastic-net model that predicts the total rank from all other features, using a 70% training split."""
    predictors = FundFeatures(
        features.rows, [name for name in features.names if name != "total_rank"]
    )
    dataset = split_rows(predictors.vectors(), KEY_COLUMNS, 0.7, seed)
    regression = LinearRegression(
        labelCol="total_rank", maxIter=10, regParam=0.3, elasticNetParam=0.8
    )
    model = regression.fit(get_training_rows(dataset))
    predictions = model.transform(dataset).select(
        *KEY_COLUMNS, "split", "total_rank", "prediction"
    )

    logger.info("Total rank model: %s.", describe_model(model, predictors.names))
    for metrics in compute_regression_metrics(
        predictions, "total_rank", by=["split"]
    ).collect():
        logger.info(
            "On %d %s rows: RMSE %s, R-squared %s.",
            metrics.rows,
            metrics.split,
            metrics.rmse,
            metrics.r2,
        )
    return RankRegression(model, predictors.names, predictions)
