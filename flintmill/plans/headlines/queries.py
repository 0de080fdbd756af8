"""Queries over the ``headlines`` table."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from flintmill.ml.features import FeatureScaler
from flintmill.ml.naive_bayes import fit_term_naive_bayes
from flintmill.ml.text import build_hashed_tf_idf_pipeline, build_vocabulary, tf_idf
from flintmill.operators.relational import frequency_table
from flintmill.plans.headlines import classification
from flintmill.plans.headlines.classification import KEY_COLUMNS, tokenize
from flintmill.sources.tables import load_table
from flintmill.workspace import materialize


def headline_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per category, largest first, to expose class imbalance and invalid labels."""
    return frequency_table(_load_headlines(spark, data_dir), "category", "headlines")


def headline_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample with a higher fraction for the minority class."""
    return classification.balance_categories(_load_headlines(spark, data_dir)).select(
        *KEY_COLUMNS, "title", "category"
    )


def headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned title, words and category index of each valid headline."""
    return tokenize(_load_headlines(spark, data_dir), index_labels=True).select(
        *KEY_COLUMNS,
        "category",
        col("label").cast("int"),
        col("clean_text").alias("clean_title"),
        "words",
    )


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each valid headline, with English stop words removed."""
    return tokenize(_load_headlines(spark, data_dir)).select(
        *KEY_COLUMNS, "category", "tokens"
    )


def headline_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's term counts and TF-IDF weights across 20 hash buckets."""
    documents = headline_tokens(spark, data_dir)
    hashed = (
        build_hashed_tf_idf_pipeline(classification.HASH_BUCKETS)
        .fit(documents)
        .transform(documents)
    )
    return hashed.select(
        *KEY_COLUMNS,
        size("tokens").alias("token_count"),
        vector_to_array(col("counts")).cast("array<int>").alias("counts"),
        vector_to_array(col("weights")).alias("weights"),
    )


def headline_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title vocabulary with each term's index, total count and document frequency."""
    vocabulary = build_vocabulary(headline_tokens(spark, data_dir))
    return vocabulary.select(
        "term", "term_index", "occurrences", col("documents").alias("headlines")
    )


def headline_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each title."""
    return tf_idf(headline_tokens(spark, data_dir), KEY_COLUMNS)


def headline_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each title as the mean of its learned word vectors, scaled to [0, 1]."""
    documents = materialize(
        headline_tokens(spark, data_dir).withColumn("token_count", size("tokens"))
    )
    embedded = classification.mean_word_vectors(documents, learn_from=documents)
    scaler = FeatureScaler(
        inputCols=classification.WORD_VECTOR_COLUMNS, treatSkew=False
    )
    return scaler.fit(embedded).transform(embedded)


def headline_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's category with tuned one-vs-rest logistic regression."""
    return classification.classify_one_vs_rest(_load_headlines(spark, data_dir))


def headline_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's category with naive Bayes over the training vocabulary."""
    return classification.classify_naive_bayes(_load_headlines(spark, data_dir))


def headline_telling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms per category, using naive Bayes fitted on all valid headlines."""
    model = fit_term_naive_bayes(headline_tokens(spark, data_dir), "category")
    return model.telling_terms(20).select(
        col("label").alias("category"), "position", "term", "log_ratio"
    )


def _load_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "headlines")
