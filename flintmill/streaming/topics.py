"""Message topics backed by Kafka or by files. Both use binary ``key`` and ``value`` columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flintmill.functions.json_text import encode_json

MESSAGE_SCHEMA = "key binary, value binary, offset bigint"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The cluster must provide Spark's Kafka connector.

    New subscriptions start at the earliest offset so that previously published messages are not missed.
    Use ``options`` to override this or to configure security and rate limits.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**connection_options, "startingOffsets": "earliest", **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return spark.readStream.format("kafka").options(**self.read_options()).load()

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic."""
        messages.write.format("kafka").options(**self.write_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery: a batch may be duplicated after a failure."""
        return messages.writeStream.format("kafka").options(**self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. ``offset`` is null unless the publisher supplies it.

    Write to a folder with either ``publish`` or a single ``stream_writer``, but not both.
    """

    path: str
    max_files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages to the folder."""
        messages.write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that writes each batch to the folder exactly once."""
        return messages.writeStream.format("parquet").option("path", self.path)


Topic = KafkaTopic | FolderTopic


def encode_json_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize each row to a message with a null key and a UTF-8 JSON object of ``fields`` as its value."""
    return df.select(
        lit(None).cast("binary").alias("key"),
        encode_json(fields).cast("binary").alias("value"),
    )
