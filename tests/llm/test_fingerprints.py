"""Test document fingerprints, which are additive multiset hashes over paragraphs."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from flintmill.llm.fingerprints import (
    MultisetHash,
    fingerprint_documents,
    from_hex,
    to_hex,
)
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import evaluate, get_physical_plan

HASHING = MultisetHash()


def reference_fingerprint(text):
    lanes = [0] * (32 + 12 * 64)
    for paragraph in filter(None, (text or "").split("\n")):
        digests = b"".join(
            hashlib.sha512(f"{salt}:{paragraph}".encode()).digest() for salt in range(2)
        )
        dense_lanes = struct.unpack(">32I", digests)
        lanes[:32] = map(sum, zip(lanes, dense_lanes))
        for level in range(12):
            if dense_lanes[2] % 4**level == 0:
                lanes[32 + 64 * level + dense_lanes[0] % 64] += dense_lanes[1] | 1
    return [lane % 2**32 for lane in lanes]


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    texts = [
        None,
        "",
        "\n\n",
        " ",
        "é\n😀\r\n",
        "\n".join(prose(seed, 5) for seed in range(3000)),
    ]
    fingerprinted_df = fingerprint_documents(make_corpus(spark, texts))
    assert collect_by_id(fingerprinted_df, "fingerprint") == [
        reference_fingerprint(text) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(fingerprinted_df)


def test_fingerprint_depends_on_multiplicity_but_not_order(spark):
    fingerprints = evaluate(
        spark,
        to_hex(HASHING.of("x")),
        ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "ab\nb"],
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_stored_fingerprint_supports_incremental_insert_and_delete(spark):
    updated = HASHING.delete(HASHING.insert(from_hex("x"), lit("new\nb")), lit("a\nc"))
    stored = evaluate(spark, to_hex(HASHING.of("x")), ["a\nb\nc"])
    assert evaluate(spark, updated, stored) == [reference_fingerprint("b\nb\nnew")]


def test_aggregate_fingerprint_matches_concatenated_texts(spark):
    texts = ["a\nb", None, "c", "a"]
    fingerprinted_df = fingerprint_documents(make_corpus(spark, texts))
    assert fingerprinted_df.agg(HASHING.total("fingerprint")).first()[
        0
    ] == reference_fingerprint("a\nb\nc\na")
    assert fingerprinted_df.limit(0).agg(HASHING.total("fingerprint")).first()[
        0
    ] == reference_fingerprint("")


def test_similarity_decreases_as_more_paragraphs_change(spark):
    def make_revision(n_changed):
        return "\n".join(
            prose(line_no + 100 * (line_no < n_changed), 6) for line_no in range(12)
        )

    similarity = HASHING.likeness(HASHING.of(lit(make_revision(0))), HASHING.of("x"))
    unchanged, one_changed, half_changed, all_changed, empty = evaluate(
        spark, similarity, [*map(make_revision, (0, 1, 6, 12)), ""]
    )
    assert 1 == unchanged > one_changed > half_changed > all_changed == empty == 0
    assert evaluate(
        spark, HASHING.likeness(HASHING.of("x"), HASHING.of("x")), [None]
    ) == [1]


@pytest.mark.parametrize("paragraphs", [400, 5000])
def test_similarity_approximates_jaccard_for_long_texts(spark, paragraphs):
    def make_revision(n_changed):
        return "\n".join(
            f"{'new' if line_no < n_changed else 'old'} line {line_no}"
            for line_no in range(paragraphs)
        )

    similarity = HASHING.likeness(HASHING.of(lit(make_revision(0))), HASHING.of("x"))
    change_counts = 0, 1, paragraphs // 10, paragraphs // 2, paragraphs
    unchanged, one_changed, tenth_changed, half_changed, all_changed = evaluate(
        spark, similarity, [*map(make_revision, change_counts)]
    )
    assert 1 == unchanged > one_changed > 0.99 and all_changed == 0
    assert (tenth_changed, half_changed) == pytest.approx((9 / 11, 1 / 3), abs=0.15)
