"""Queries over the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.words import (
    count_words,
    group_by_prefix,
    top_words_lexicographic,
)
from flintmill.sources.tables import load_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return count_words(_load_documents(spark, data_dir), "text")


def words_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group word counts by the first ten characters of each word."""
    return group_by_prefix(word_count(spark, data_dir), length=10)


def largest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three words in descending code point order, including duplicates."""
    return top_words_lexicographic(_load_documents(spark, data_dir), "text", k=3)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True)
