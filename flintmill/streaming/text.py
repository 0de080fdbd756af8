"""Streaming text sources and transformations. Every source returns a single ``line`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size
from pyspark.sql.streaming import StreamingQuery

from flintmill.functions.text import split_keeping_empty
from flintmill.operators.relational import group_count
from flintmill.streaming.sinks import read_batches, stream_to_batches
from flintmill.streaming.topics import Topic

SPLIT_LINES_SCHEMA = "line string, fields array<string>, field_count int"


def stream_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and new files under ``path``, recursively. Each file is processed once."""
    return spark.readStream.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def stream_topic_lines(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream the topic's message values as strings."""
    return topic.subscribe(spark).select(col("value").cast("string").alias("line"))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. This source is not replayable, so use it only for testing."""
    stream = spark.readStream.format("socket").options(host=host, port=port).load()
    return stream.withColumnRenamed("value", "line")


def split_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Split each line on every separator, including those inside quotes."""
    split_df = lines.select(
        "line", split_keeping_empty("line", separator).alias("fields")
    )
    return split_df.withColumn("field_count", size("fields"))


def count_words_per_batch(
    lines: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count words in each micro-batch independently, splitting on single spaces and keeping empty tokens.

    A streaming aggregation would keep running totals, causing unbounded state growth.
    """

    def count_words(batch_df: DataFrame) -> DataFrame:
        words = batch_df.select(explode(split_keeping_empty("line", " ")).alias("word"))
        return group_count(words, ["word"], "occurrences")

    return stream_to_batches(lines, path, checkpoint, interval, count_words)


def sum_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return each word's ``total`` count across all batches written so far."""
    counts = read_batches(spark, path, "word string, occurrences bigint")
    return counts.groupBy("word").agg(F.sum("occurrences").alias("total"))
