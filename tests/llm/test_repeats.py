"""Tests for suffix sorting and repeated-substring removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flintmill.llm import queries
from flintmill.llm.repeats.removal import remove_repeats
from flintmill.llm.repeats.seeds import Seeding
from flintmill.llm.repeats.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import read_rows

REPEATED_SEGMENT = st.tuples(
    st.text("ab\0", min_size=1, max_size=70), st.integers(1, 9)
)
REPETITIVE_BYTES = st.lists(REPEATED_SEGMENT, max_size=5).map(
    lambda parts: "".join(text * count for text, count in parts).encode()
)


def reference_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text by counting every window of ``length`` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, texts, length, **options):
    actual = collect_by_id(
        remove_repeats(make_corpus(spark, texts), length, **options),
        "removed_spans",
        "kept_bytes",
    )
    assert [
        (list(map(tuple, spans)), kept_bytes) for spans, kept_bytes in actual
    ] == list(reference_remove_repeats(texts, length))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(REPETITIVE_BYTES, st.sampled_from([7, 100, 10_000]))
@settings(deadline=None, max_examples=60)
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size):
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(
    st.lists(REPETITIVE_BYTES, max_size=3),
    st.sampled_from([Seeding(1, 1), Seeding(12, 4), Seeding(40, 13)]),
)
@settings(deadline=None, max_examples=60)
def test_identical_windows_share_a_seed_detected_as_repeated(texts, seeding):
    runs, length = seeding.runs(texts), seeding.length
    window_seeds = [
        (texts[text_index][i : i + length], seed)
        for text_index, start, num_windows, seed, _ in zip(*runs)
        for i in range(start, start + num_windows)
    ]
    assert [window for window, _ in window_seeds] == [
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    ]
    assert len(set(window_seeds)) == len(dict(window_seeds))
    for seed in {
        seed for (_, seed), count in Counter(window_seeds).items() if count > 1
    }:
        assert (1 + runs.recurs)[runs.seed == seed].sum() > 1


def test_removes_repeats_at_minimum_length_and_keeps_shorter_ones(spark):
    at_threshold, below_threshold, split_text = (
        "".join(random.Random(n).choices("abcdefgh", k=n)) for n in (200, 199, 300)
    )
    passage = prose(1, 120)
    texts = [
        *(f"{delimiter}{at_threshold}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{below_threshold}{delimiter}" for delimiter in "XY"),
        *(split_text[:150], split_text[150:], split_text),
        f"{passage} {prose(2, 50)} {passage}",
        *("x" * 200, "y" * 201, "ab" * 40_000, "tiny", "tiny", "", None),
        f"{prose(3, 5000)} {prose(4, 9000)} {prose(5, 10)}",
        f"{prose(6, 7)} {prose(4, 9000)}",
    ]
    assert_matches_reference(spark, texts, 200)


@pytest.mark.parametrize("length", [1, 9])
def test_matches_reference_for_short_window_lengths(spark, length):
    assert_matches_reference(
        spark, [prose(seed, 40) for seed in range(30)] + ["Q"], length
    )


def test_matches_reference_when_frequent_passage_is_split_across_shards(
    spark, large_table_plans
):
    texts = [
        f"{prose(seed, 20)} {prose(0, 30)} {prose(-seed - 500, 20)}"
        for seed in range(1, 150)
    ]
    assert_matches_reference(spark, texts, 60, shard_bytes=2000)


def test_split_utf8_character_is_replaced_in_text_but_not_in_bytes(spark):
    cleaned = remove_repeats(make_corpus(spark, ["sameé!", "sameè?"]), length=5)
    assert collect_by_id(cleaned, "kept_bytes", "kept_text") == [
        (b"\xa9!", "�!"),
        (b"\xa8?", "�?"),
    ]


def test_query_reports_removal_statistics_per_document(spark, small_dir):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            len(row["text"].encode()),
            len(row["text"].encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            docs, reference_remove_repeats([row["text"] for row in docs], 200)
        )
    ]
    report = queries.suffix_array_dedup(spark, small_dir)
    assert (
        collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
