"""Predict a headline's category from its title."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from threading import Semaphore

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from flintmill.concurrency import map_concurrently, run_concurrently
from flintmill.ml.classifiers import ALL_FAMILIES, ONE_VS_REST, ClassifierFamily
from flintmill.ml.features import build_feature_pipeline
from flintmill.ml.metrics import compute_confusion_matrix
from flintmill.ml.naive_bayes import fit_term_naive_bayes
from flintmill.ml.tabular import PreparedDataset, audit_input, prepare_dataset
from flintmill.ml.text import build_hashed_tf_idf_pipeline, build_text_pipeline
from flintmill.ml.training import count_rows_by_class, estimate_fit_parallelism
from flintmill.ml.word_vectors import fit_word_vectors
from flintmill.operators.sampling import (
    get_test_rows,
    sample_stratified,
    split_rows,
    get_training_rows,
)
from flintmill.sources.csv_files import FREE_TEXT_OPTIONS, scan_csv_by_header
from flintmill.sources.tables import create_local_dataframe
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

HEADLINE_SCHEMA = "headline_id bigint, title string, publisher string, category string"
KEY_COLUMNS = ["headline_id"]

# Business, entertainment, health and technology, with the sampling fractions that balance the classes.
CATEGORIES = ("b", "e", "m", "t")
SAMPLING_FRACTIONS = {"b": 0.1, "e": 0.1, "m": 0.25, "t": 0.1}

HASH_BUCKETS = 20
WORD_VECTOR_COLUMNS = ("v1", "v2", "v3")
TRAIN_FRACTION = 0.7
SPLIT_SEED = 11
FOLDS = 2

_COMPARISON_SCHEMA = """
    vectorizer string, classifier string, skipped boolean, used_rows bigint, test_rows bigint, accuracy_pct double
"""


def is_valid_headline() -> Column:
    """Return a predicate matching headlines with a non-null title and a known category."""
    return col("title").isNotNull() & col("category").isin(*CATEGORIES)


def balance_categories(headlines: DataFrame, seed: int = 0) -> DataFrame:
    """Return a deterministic stratified sample of valid headlines, with a higher fraction for the minority class."""
    return sample_stratified(
        headlines.where(is_valid_headline()),
        KEY_COLUMNS,
        "category",
        SAMPLING_FRACTIONS,
        seed,
    )


def tokenize(
    headlines: DataFrame,
    stop_words: Sequence[str] | None = None,
    index_labels: bool = False,
) -> DataFrame:
    """Return valid headlines with ``clean_text``, ``words``, ``tokens`` and, if ``index_labels`` is set, ``label``."""
    valid_df = headlines.where(is_valid_headline())
    return (
        build_text_pipeline("title", "category" if index_labels else None, stop_words)
        .fit(valid_df)
        .transform(valid_df)
    )


def tokenize_and_split(headlines: DataFrame) -> DataFrame:
    """Tokenize valid headlines, assign a train/test ``split`` and materialize the result."""
    documents = tokenize(headlines).select(*KEY_COLUMNS, "category", "tokens")
    return materialize(split_rows(documents, KEY_COLUMNS, TRAIN_FRACTION, SPLIT_SEED))


def mean_word_vectors(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Replace each title's tokens with the three components of its mean word vector."""
    embedded = fit_word_vectors(learn_from, len(WORD_VECTOR_COLUMNS)).embed(documents)
    components = {
        name: col("vector")[index] for index, name in enumerate(WORD_VECTOR_COLUMNS)
    }
    return materialize(embedded.withColumns(components).drop("vector"))


@dataclass(frozen=True)
class Corpus:
    """Train/test documents whose ``label`` indexes ``categories``, or is -1 for a category unseen in training."""

    documents: DataFrame
    categories: list[str]

    def hashed_examples(self) -> dict[str, PreparedDataset]:
        """Vectorize titles as hashed term counts and as TF-IDF weights, fitting IDF on the training set."""
        tf_idf_model = build_hashed_tf_idf_pipeline(HASH_BUCKETS).fit(
            get_training_rows(self.documents)
        )
        hashed = materialize(tf_idf_model.transform(self.documents).drop("tokens"))
        feature_names = [f"bucket_{bucket}" for bucket in range(HASH_BUCKETS)]
        return {
            vectorizer: PreparedDataset(
                hashed.withColumnRenamed(column, "features"),
                KEY_COLUMNS,
                "label",
                len(self.categories),
                feature_names,
            )
            for vectorizer, column in (
                ("hashed_counts", "counts"),
                ("tf_idf", "weights"),
            )
        }

    def word_vector_examples(self) -> dict[str, PreparedDataset]:
        """Vectorize titles as mean word vectors, fitting the embeddings and scaler on the training set."""
        embedded = mean_word_vectors(
            self.documents, learn_from=get_training_rows(self.documents)
        )
        scaling_pipeline = build_feature_pipeline(
            WORD_VECTOR_COLUMNS, treat_skew=False, clip=True
        )
        return {
            "word_vectors": prepare_dataset(
                embedded, scaling_pipeline, KEY_COLUMNS, "label", len(self.categories)
            )
        }


def build_corpus(headlines: DataFrame) -> Corpus:
    """Tokenize and split valid headlines, and index the categories present in the training set."""
    documents = tokenize_and_split(headlines)
    categories = list(count_rows_by_class(get_training_rows(documents), "category"))
    return Corpus(
        documents.withColumn(
            "label", array_position(lit(categories), col("category")) - 1
        ),
        categories,
    )


def run_classification_job(
    spark: SparkSession,
    headlines_path: str,
    families: Sequence[ClassifierFamily] = ALL_FAMILIES,
    balanced: bool = False,
) -> DataFrame:
    """Read headlines from CSV and return the test accuracy of each vectorizer and classifier combination.

    Uses all valid headlines by default, or a class-balanced sample if ``balanced`` is set.
    """
    headlines = scan_csv_by_header(
        spark, headlines_path, HEADLINE_SCHEMA, FREE_TEXT_OPTIONS
    )
    headlines = materialize(balance_categories(headlines) if balanced else headlines)
    used_rows, corpus = run_concurrently(
        spark,
        lambda: audit_input(headlines, is_valid_headline(), "category"),
        lambda: build_corpus(headlines),
    )
    test_rows = get_test_rows(corpus.documents).count()
    fit_slots = Semaphore(estimate_fit_parallelism(spark, used_rows - test_rows))

    def compare_classifiers(named_dataset: tuple[str, PreparedDataset]) -> list[tuple]:
        vectorizer, dataset = named_dataset
        return [
            (
                vectorizer,
                classifier,
                test_metrics is None,
                used_rows,
                test_rows,
                test_metrics and test_metrics.accuracy_pct,
            )
            for classifier, _, test_metrics, _ in dataset.compare(
                families, FOLDS, fit_slots=fit_slots
            )
        ]

    hashed_results, word_vector_results = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, compare_classifiers, corpus.hashed_examples().items()
        ),
        lambda: map_concurrently(
            spark, compare_classifiers, corpus.word_vector_examples().items()
        ),
    )
    return create_local_dataframe(
        spark, chain(*hashed_results, *word_vector_results), _COMPARISON_SCHEMA
    )


def classify_one_vs_rest(headlines: DataFrame) -> DataFrame:
    """Classify all valid headlines with tuned one-vs-rest logistic regression on hashed TF-IDF features."""
    corpus = build_corpus(headlines)
    logger.info(
        "One model for each of the categories %s, in this order.", corpus.categories
    )
    dataset = corpus.hashed_examples()["tf_idf"]
    scored = dataset.tune(ONE_VS_REST, FOLDS).model.transform(dataset.rows)
    predicted_category = lit(corpus.categories)[col("prediction").cast("int")]
    return _log_prediction_metrics(
        scored.select(
            *KEY_COLUMNS, "split", "category", predicted_category.alias("prediction")
        )
    )


def classify_naive_bayes(headlines: DataFrame) -> DataFrame:
    """Classify all valid headlines with naive Bayes over the full training vocabulary."""
    _, documents = run_concurrently(
        headlines.sparkSession,
        lambda: audit_input(headlines, is_valid_headline(), "category"),
        lambda: tokenize_and_split(headlines),
    )
    model = fit_term_naive_bayes(get_training_rows(documents), "category")
    return _log_prediction_metrics(
        materialize(
            model.predict(documents.select(*KEY_COLUMNS, "split", "category", "tokens"))
        )
    )


def _log_prediction_metrics(predictions: DataFrame) -> DataFrame:
    test_metrics = compute_confusion_matrix(get_test_rows(predictions), "category")
    logger.info(
        "On %d test rows: accuracy %s, error %s.",
        test_metrics.rows,
        test_metrics.accuracy,
        test_metrics.error,
    )
    return predictions
