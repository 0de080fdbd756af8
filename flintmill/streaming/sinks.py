"""Streaming sinks with exactly-once output across restarts.

``interval`` is the processing-time trigger interval, such as ``"2 seconds"``. If omitted, the query processes all
available data and stops, which suits scheduled jobs. In both cases it resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flintmill.sources.folder_series import FolderSeries
from flintmill.sources.tables import create_local_dataframe


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a checkpointed query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


def stream_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    file_format: str = "json",
) -> StreamingQuery:
    """Append the stream's rows to a file sink at ``path``."""
    writer = (
        stream.writeStream.outputMode("append").format(file_format).option("path", path)
    )
    return start_stream(writer, checkpoint, interval)


def read_committed(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "json"
) -> DataFrame:
    """Read the committed output of :func:`stream_to_files`.

    ``path`` must be the output folder itself for Spark to use the sink's commit log. A glob pattern
    would also match uncommitted files from failed batches.
    """
    return spark.read.format(file_format).schema(schema).load(path)


def stream_to_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch under its ``batch_id``, first applying ``transform`` to it if given."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result = transform(batch_df) if transform else batch_df
        FolderSeries(path).write(
            result.withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
            "batch",
        )

    return start_stream(
        stream.writeStream.foreachBatch(write_batch), checkpoint, interval
    )


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read the output of :func:`stream_to_batches`. Replayed batches are read only once."""
    schema = f"{columns}, batch_id bigint"
    folders = [entry.path for entry in FolderSeries(path).entries(spark)]
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_dataframe(spark, [], schema)
    )


def stream_to_console(
    stream: DataFrame, checkpoint: str, interval: str | None = None, rows: int = 20
) -> StreamingQuery:
    """Print the first rows of each micro-batch.

    Spark's console sink collects the entire batch to the driver before printing; this limits the fetch to ``rows``.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch_df.show(rows, truncate=False)

    return start_stream(
        stream.writeStream.foreachBatch(show_batch), checkpoint, interval
    )
