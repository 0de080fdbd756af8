"""Word statistics over text columns. Tokenization preserves case and punctuation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    sort_array,
    struct,
    substring,
)

from flintmill.functions.text import split_words_verbatim
from flintmill.operators.ordering import top_k
from flintmill.operators.relational import group_count


def explode_tokens(df: DataFrame, text_column: str) -> DataFrame:
    """Explode a text column into one ``word`` row per token."""
    return df.select(explode(split_words_verbatim(text_column)).alias("word"))


def count_words(df: DataFrame, text_column: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct word."""
    return group_count(explode_tokens(df, text_column), ["word"], "occurrences")


def group_by_prefix(word_counts: DataFrame, length: int) -> DataFrame:
    """Group word counts by the first ``length`` characters of each word.

    Each group stores distinct words and their counts, so repeated words do not increase its size.
    """
    return (
        word_counts.groupBy(substring("word", 1, length).alias("prefix"))
        .agg(
            sort_array(collect_list(struct("word", "occurrences"))).alias("entries"),
            F.sum("occurrences").alias("occurrences"),
        )
        .select(
            "prefix",
            col("entries.word").alias("words"),
            col("entries.occurrences").alias("counts"),
            "occurrences",
        )
    )


def top_words_lexicographic(df: DataFrame, text_column: str, k: int) -> DataFrame:
    """Return the top ``k`` words in descending code point order, including duplicates."""
    return top_k(explode_tokens(df, text_column), [desc("word")], k).select(
        "position", "word"
    )
