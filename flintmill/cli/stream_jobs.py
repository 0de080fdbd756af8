"""Command-line streaming jobs, each returning a StreamingQuery."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flintmill.cli.options import (
    JobGroup,
    optional_option,
    key_value_option,
    required_option,
)
from flintmill.plans.products import catalog
from flintmill.plans.travel import feeds
from flintmill.streaming import sinks, text
from flintmill.streaming.topics import FolderTopic, KafkaTopic, Topic

STREAM_JOBS = JobGroup(
    required_option("checkpoint", "folder to resume from"),
    optional_option(
        "interval",
        "time between batches, such as '2 seconds'; by default stop once caught up",
    ),
)
job = STREAM_JOBS.job

_TOPIC_OPTIONS = (
    required_option("topic", "Kafka topic, or folder of messages"),
    optional_option(
        "kafka-servers", "bootstrap servers; without them the topic is a folder"
    ),
    key_value_option(
        "kafka-option",
        "further option of the Kafka connector; keep credentials in --config",
    ),
)
_COUNTS = required_option("counts", "folder of the per-batch counts")


@job(
    required_option("responses", "watched folder of Parquet responses"), *_TOPIC_OPTIONS
)
def publish_travel(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish entries from incoming travel responses to a topic."""
    return feeds.stream_publish(
        spark, args.responses, _build_topic(args), args.checkpoint, args.interval
    )


@job(*_TOPIC_OPTIONS, required_option("entries", "folder of the JSON entries"))
def ingest_travel(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append a topic's travel entries to JSON files."""
    return feeds.stream_ingest(
        spark, _build_topic(args), args.entries, args.checkpoint, args.interval
    )


@job(*_TOPIC_OPTIONS)
def preview_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Print the first messages of each micro-batch from a topic."""
    return sinks.stream_to_console(
        feeds.cast_messages_to_text(_build_topic(args).subscribe(spark)),
        args.checkpoint,
        args.interval,
    )


@job(*_TOPIC_OPTIONS, _COUNTS)
def count_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count the words in each micro-batch from a topic."""
    lines_df = text.stream_topic_lines(spark, _build_topic(args))
    return text.count_words_per_batch(
        lines_df, args.counts, args.checkpoint, args.interval
    )


@job(
    required_option("host", "server that sends lines"),
    required_option("port", "its port", type=int),
    _COUNTS,
)
def count_socket_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count the words in each micro-batch from a socket, triggering every second by default."""
    lines_df = text.stream_socket_lines(spark, args.host, args.port)
    return text.count_words_per_batch(
        lines_df, args.counts, args.checkpoint, args.interval or "1 second"
    )


@job(
    required_option("watched", "folder in which text files arrive"),
    required_option("fields", "folder of the split lines as JSON"),
)
def split_lines(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Split the lines of incoming files on commas."""
    fields_df = text.split_lines(text.stream_folder_lines(spark, args.watched))
    return sinks.stream_to_files(fields_df, args.fields, args.checkpoint, args.interval)


@job(
    required_option("updates", "watched folder of Parquet vector updates"),
    required_option("catalog", "folder of the catalogue"),
)
def upsert_vectors(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert incoming vector updates into the catalog."""
    table = catalog.open_catalog(spark, args.catalog)
    updates_df = catalog.watch_updates(spark, args.updates)
    return catalog.stream_vector_upserts(
        updates_df, table, args.checkpoint, args.interval
    )


def _build_topic(args: Namespace) -> Topic:
    if args.kafka_servers:
        return KafkaTopic(args.kafka_servers, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic)
