"""Read and tokenize text files line by line."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.text import split_words
from flintmill.sources.text_files import scan_text


def read_tokenized_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` and tokenize each line into lowercase ``words``. Blank lines have no tokens."""
    return scan_text(spark, path).withColumn("words", split_words("line"))
