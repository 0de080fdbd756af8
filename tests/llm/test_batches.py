"""Test that vectorized tokenization and hashing match word-by-word processing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flintmill.llm.batches import HashIndex, Words, iter_text_batches

TEXTS = st.lists(
    st.text("aab \t\n\x0b\x0c\r\x00\x1cé\xa0", max_size=60).map(str.encode), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(texts)
    assert words.to_arrow().to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]


def test_hashes_are_equal_iff_words_are_equal():
    distinct_words = [
        b"a" * length + suffix
        for length in range(1, 40)
        for suffix in (b"", b"\0", b"b")
    ]
    distinct_words += [b"12345678abcdefghABCDEFGH", b"12345678ABCDEFGHabcdefgh"]
    hashes = (
        Words.of([b" ".join(distinct_words), b"\n".join(reversed(distinct_words))])
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(distinct_words)
    assert hashes == hashes[::-1]


@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
@settings(deadline=None)
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    positions = HashIndex.of(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_batches_preserve_whole_texts_in_order():
    texts = ["", "x" * 5000, "é", "y" * 3000, ""]
    batches = list(iter_text_batches(pa.array(texts), max_bytes=2048))
    assert len(batches) > 1
    assert [
        (offset + i, text.decode())
        for offset, batch in batches
        for i, text in enumerate(batch)
    ] == [*enumerate(texts)]
    assert not list(iter_text_batches(pa.array([], pa.string())))
