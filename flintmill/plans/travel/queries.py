"""Queries over the ``travel_feeds`` table."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.json_text import encode_json
from flintmill.plans.travel import feeds
from flintmill.sources.tables import load_table
from flintmill.streaming.topics import FolderTopic
from flintmill.workspace import materialize, new_scratch_path

# Default person ID for the timeline export.
TRACED_PID = "P35"


def travel_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored entries to a ``FolderTopic`` and return them with their JSON messages."""
    entries = materialize(feeds.parse_travel_entries(_load_responses(spark, data_dir)))
    feeds.publish_entries(entries, FolderTopic(new_scratch_path(spark, "topic")))
    return entries.withColumn("message", encode_json(feeds.ENTRY_FIELDS))


def travel_timeline_job(
    spark: SparkSession, data_dir: str, pid: str = TRACED_PID
) -> DataFrame:
    """Write the timeline for ``pid`` as CSV and return all entries in chronological order."""
    return feeds.run_timeline_job(
        _load_responses(spark, data_dir), pid, new_scratch_path(spark, "timeline")
    )


def travel_person_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's travel history, with stops numbered chronologically."""
    return feeds.build_person_timelines(
        feeds.add_entry_timestamps(
            feeds.parse_travel_entries(_load_responses(spark, data_dir))
        )
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "travel_feeds", spread=True)
