"""Parse travel entries from stored API responses, publish them as messages, and ingest them into files.

Batch and streaming jobs share the same transformations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from flintmill.filesystem import join_path
from flintmill.functions.json_text import decode_json, extract_envelope_entries
from flintmill.functions.temporal import parse_day_first
from flintmill.operators.ordering import group_row_number
from flintmill.sources.csv_files import write_csv
from flintmill.streaming.sinks import read_committed, start_stream, stream_to_files
from flintmill.streaming.topics import Topic, encode_json_messages
from flintmill.workspace import materialize

RESPONSE_SCHEMA = "response_id bigint, body string"
ENTRY_FIELDS = ("pid", "address", "timefrom", "timeto")
ENTRY_SCHEMA = StructType([StructField(name, StringType()) for name in ENTRY_FIELDS])
MESSAGE_TEXT_SCHEMA = "msg_offset bigint, key_text string, value_text string"

_TIME_ORDER = ("started_at", "response_id", "entry_no")


def parse_travel_entries(responses: DataFrame) -> DataFrame:
    """Explode ``travel_history`` into one row per entry. Truncated, HTML and error responses produce no rows."""
    entries = posexplode(
        extract_envelope_entries("body", "travel_history", ENTRY_SCHEMA)
    )
    exploded = responses.select("response_id", entries.alias("entry_no", "entry"))
    return exploded.select("response_id", "entry_no", "entry.*")


def add_entry_timestamps(entries: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``ended_at``, materializing the result so that a sort does not parse them twice."""
    timestamp_columns = {
        "started_at": parse_day_first("timefrom"),
        "ended_at": parse_day_first("timeto"),
    }
    return materialize(entries.withColumns(timestamp_columns))


def timeline(timestamped_entries: DataFrame) -> DataFrame:
    """Sort entries by ``started_at``, with missing or unparseable start times first."""
    return timestamped_entries.orderBy(*_TIME_ORDER)


def build_person_timelines(timestamped_entries: DataFrame) -> DataFrame:
    """Add a chronological row number per person as ``stop_no``. Scales to any number of entries per person."""
    return group_row_number(timestamped_entries, ["pid"], _TIME_ORDER, "stop_no")


def run_timeline_job(responses: DataFrame, pid: str, output_path: str) -> DataFrame:
    """Write the timeline for ``pid`` as CSV and return the timeline for all people."""
    timestamped_entries = add_entry_timestamps(parse_travel_entries(responses))
    write_csv(timeline(timestamped_entries.where(col("pid") == pid)), output_path)
    return timeline(timestamped_entries)


def publish_entries(entries: DataFrame, topic: Topic) -> None:
    """Publish each entry's ``ENTRY_FIELDS`` as one JSON message."""
    topic.publish(encode_json_messages(entries, ENTRY_FIELDS))


def stream_publish(
    spark: SparkSession,
    responses_path: str,
    topic: Topic,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream responses from a Parquet directory and publish their entries to ``topic``."""
    entries = parse_travel_entries(
        spark.readStream.schema(RESPONSE_SCHEMA).parquet(responses_path)
    )
    return start_stream(
        topic.stream_writer(encode_json_messages(entries, ENTRY_FIELDS)),
        checkpoint_path,
        trigger_interval,
    )


def cast_messages_to_text(messages: DataFrame) -> DataFrame:
    """Return each message's offset, with its key and value cast to strings."""
    return messages.select(
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("key_text"),
        col("value").cast("string").alias("value_text"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into exactly one row. All entry fields are null if the value is not a JSON object."""
    entry = decode_json("value_text", ENTRY_SCHEMA)
    return (
        cast_messages_to_text(messages)
        .select("msg_offset", entry.alias("entry"))
        .select("msg_offset", "entry.*")
    )


def stream_ingest(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a topic's decoded messages to JSON files, exactly once across restarts."""
    return stream_to_files(
        decode_messages(topic.subscribe(spark)),
        output_path,
        checkpoint_path,
        trigger_interval,
    )


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rows that :func:`stream_ingest` has committed so far."""
    return read_committed(
        spark, output_path, f"msg_offset bigint, {ENTRY_SCHEMA.toDDL()}"
    )


def run_feed_to_files_job(
    spark: SparkSession,
    responses_path: str,
    topic: Topic,
    output_path: str,
    checkpoint_root: str,
) -> DataFrame:
    """Publish and ingest entries from responses added since the last run, then return all ingested entries."""
    stream_publish(
        spark, responses_path, topic, join_path(checkpoint_root, "publish")
    ).awaitTermination()
    stream_ingest(
        spark, topic, output_path, join_path(checkpoint_root, "ingest")
    ).awaitTermination()
    return read_ingested(spark, output_path).select(*ENTRY_FIELDS)
