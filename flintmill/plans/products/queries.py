"""Queries over the ``products``, ``reviews`` and ``product_vectors`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from flintmill.functions.numeric import is_finite
from flintmill.ml.metrics import compute_regression_metrics
from flintmill.operators.indexing import index_strings
from flintmill.operators.joins import lookup_join
from flintmill.operators.relational import (
    except_distinct,
    frequency_table,
    intersect_distinct,
    reconcile_counts,
)
from flintmill.operators.similarity import VectorSearch
from flintmill.operators.tile_scoring import COSINE, SIGMOID_DOT
from flintmill.sources.keyed_table import KeyedTable
from flintmill.sources.tables import load_table
from flintmill.workspace import new_scratch_path

# Scores that match to this many decimal places are ties, so floating-point error does not affect the ranking.
TIE_DIGITS = 9


def reviewed_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reviewed product IDs that are in the catalog."""
    return intersect_distinct(
        _load_reviews(spark, data_dir).select("asin"),
        _load_products(spark, data_dir).select("asin"),
    )


def reviewed_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reviewed product IDs that are missing from the catalog."""
    return except_distinct(
        _load_reviews(spark, data_dir).select("asin"),
        _load_products(spark, data_dir).select("asin"),
    )


def review_id_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each product and reviewer ID, and map each index back to its ID."""
    ids = _load_reviews(spark, data_dir).select(
        col("asin").alias("product"), col("reviewer_id").alias("reviewer")
    )
    string_index = index_strings(ids, ids.columns)
    entries = string_index.entries().toDF("kind", "id", "reviews", "id_index")
    products, reviewers = (
        string_index.restore_labels(
            entries.where(col("kind") == kind), kind, "id_index", "restored_id"
        )
        for kind in ids.columns
    )
    return products.union(reviewers)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for the baseline that predicts each product's mean rating."""
    ratings = (
        _load_reviews(spark, data_dir)
        .where(is_finite("overall"))
        .select("asin", "overall")
    )
    mean_ratings = ratings.groupBy("asin").agg(
        avg("overall").alias("prediction"), count("*").alias("ratings")
    )
    predictions = lookup_join(ratings, mean_ratings, ["asin"], frequency="ratings")
    return compute_regression_metrics(predictions, "overall").withColumnRenamed(
        "rows", "reviews"
    )


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "products")


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews")
