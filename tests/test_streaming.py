"""Tests for exactly-once stream processing across micro-batch boundaries, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from flintmill.sources.tables import create_local_dataframe
from flintmill.streaming import sinks, text
from flintmill.streaming.topics import FolderTopic, KafkaTopic
from tests.support import assert_same_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1)


def publish_messages(spark, topic, *values):
    topic.publish(
        create_local_dataframe(
            spark, [(value.encode(),) for value in values], "value binary"
        ).coalesce(1)
    )


def test_word_counts_reset_for_each_batch(spark, topic, tmp_path):
    counts_dir = str(tmp_path / "counts")
    checkpoint = str(tmp_path / "checkpoint")
    assert text.sum_word_counts(spark, counts_dir).collect() == []
    for messages in (["a a  b"], ["a", ""]):
        publish_messages(spark, topic, *messages)
        text.count_words_per_batch(
            text.stream_topic_lines(spark, topic), counts_dir, checkpoint
        ).awaitTermination()
    batch_counts = sinks.read_batches(
        spark, counts_dir, "word string, occurrences bigint"
    )
    assert_same_rows(
        batch_counts, [("a", 2, 0), ("", 1, 0), ("b", 1, 0), ("a", 1, 1), ("", 1, 1)]
    )
    assert_same_rows(
        text.sum_word_counts(spark, counts_dir), [("a", 3), ("", 2), ("b", 1)]
    )


def test_replayed_batch_is_counted_once(spark, topic, tmp_path, monkeypatch):
    counts_dir = str(tmp_path / "counts")
    checkpoint = str(tmp_path / "checkpoint")
    publish_messages(spark, topic, "a b a")
    original_write = sinks.FolderSeries.write

    def write_then_crash(*args):
        original_write(*args)
        raise RuntimeError("crashed before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.FolderSeries, "write", write_then_crash)
        text.count_words_per_batch(
            text.stream_topic_lines(spark, topic), counts_dir, checkpoint
        ).awaitTermination()
    text.count_words_per_batch(
        text.stream_topic_lines(spark, topic), counts_dir, checkpoint
    ).awaitTermination()

    assert len(list(tmp_path.glob("counts/batch-00000000-*/_SUCCESS"))) == 2
    assert_same_rows(text.sum_word_counts(spark, counts_dir), [("a", 2), ("b", 1)])


def test_only_committed_files_are_read_after_a_failure(spark, topic, tmp_path):
    output_dir = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    publish_messages(spark, topic, "first")
    publish_messages(spark, topic, "second", "poison")
    lines = text.stream_topic_lines(spark, topic)
    failing_stream = lines.where(assert_true(col("line") != "poison").isNull())
    with pytest.raises(StreamingQueryException):
        sinks.stream_to_files(failing_stream, output_dir, checkpoint).awaitTermination()
    (tmp_path / "output" / "part-left-behind.json").write_text('{"line": "second"}\n')
    assert_same_rows(
        sinks.read_committed(spark, output_dir, "line string"), [("first",)]
    )

    sinks.stream_to_files(lines, output_dir, checkpoint).awaitTermination()
    assert_same_rows(
        sinks.read_committed(spark, output_dir, "line string"),
        [("first",), ("second",), ("poison",)],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "early.csv").write_text('a,"b,c",\n\n')
    fields = text.split_lines(text.stream_folder_lines(spark, str(input_dir)))
    query = sinks.stream_to_files(
        fields, output_dir, str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "late.csv").write_text("d\n")
        (tmp_path / "late.csv").rename(input_dir / "late.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [('a,"b,c",', ["a", '"b', 'c"', ""], 4), ("", [""], 1), ("d", ["d"], 1)]
    assert_same_rows(
        sinks.read_committed(spark, output_dir, text.SPLIT_LINES_SCHEMA), expected
    )


def test_console_sink_prints_first_rows_of_batch(spark, topic, tmp_path, capsys):
    publish_messages(spark, topic, "shown", "hidden")
    sinks.stream_to_console(
        text.stream_topic_lines(spark, topic), str(tmp_path / "checkpoint"), rows=1
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "|shown|" in stdout and "hidden" not in stdout


def test_kafka_starting_offsets_default_to_earliest_unless_overridden():
    broker_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    topic = KafkaTopic("broker.example:9092", "travel")
    assert topic.read_options() == {
        **broker_options,
        "subscribe": "travel",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**broker_options, "topic": "travel"}
    assert (
        KafkaTopic("", "", {"startingOffsets": "latest"}).read_options()[
            "startingOffsets"
        ]
        == "latest"
    )
