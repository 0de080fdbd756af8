"""Tests for batch and stream processing of travel entries."""

import json

from pyspark.sql.functions import col, lit

from flintmill.plans.travel import feeds, queries, sql
from flintmill.session import sql_settings
from flintmill.sources.tables import load_table
from flintmill.streaming.topics import FolderTopic
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    check_query,
    get_physical_plan,
    read_rows,
    sql_cases,
)


@sql_cases(
    (queries.travel_feed_publish, sql.PUBLISHED_MESSAGES),
    (queries.travel_timeline_job, sql.TIMELINE),
    (queries.travel_person_timeline, sql.PERSON_TIMELINE),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_timeline_is_sorted_regardless_of_session_time_zone(spark, sample_dir):
    with sql_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timeline = queries.travel_timeline_job(spark, sample_dir)
        assert_matches_sql(timeline, sql.TIMELINE, sample_dir)
        start_times = [row.started_at for row in timeline.collect()]
    assert start_times == [None] * start_times.count(None) + sorted(
        filter(None, start_times)
    )


def test_each_response_body_is_parsed_once(spark, sample_dir):
    entries = feeds.parse_travel_entries(load_table(spark, sample_dir, "travel_feeds"))
    assert get_physical_plan(entries.where("pid = 'P35'")).count("from_json") == 1


def test_responses_are_written_exactly_once_across_runs(spark, awkward_dir, tmp_path):
    input_dir, topic_dir, output_dir, checkpoints = (
        str(tmp_path / name) for name in ("inbox", "topic", "output", "checkpoints")
    )
    responses = load_table(spark, awkward_dir, "travel_feeds")
    for batch_filter in (col("response_id") >= 2, col("response_id") < 2, lit(False)):
        responses.where(batch_filter).write.mode("append").parquet(input_dir)
        entries = feeds.run_feed_to_files_job(
            spark, input_dir, FolderTopic(topic_dir), output_dir, checkpoints
        )
    assert_matches_sql(
        entries,
        f"SELECT pid, address, timefrom, timeto FROM ({sql.ENTRIES})",
        awkward_dir,
    )


def test_ingest_produces_one_row_per_message(spark, awkward_dir, tmp_path):
    def parse_fields(payload):
        try:
            entry = json.loads(payload)
            return [
                None if entry.get(name) is None else str(entry[name])
                for name in feeds.ENTRY_FIELDS
            ]
        except (ValueError, TypeError, AttributeError):
            return [None] * 4

    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1)
    output_dir = str(tmp_path / "output")
    messages = load_table(spark, awkward_dir, "travel_messages").toDF(
        "offset", "sent_at", "key", "value"
    )
    topic.publish(messages.repartition(3))
    feeds.stream_ingest(
        spark, topic, output_dir, str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected = [
        (row["msg_offset"], *parse_fields(row["msg_value"]))
        for row in read_rows(awkward_dir, "travel_messages")
    ]
    assert_same_rows(feeds.read_ingested(spark, output_dir), expected)
