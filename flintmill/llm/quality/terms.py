"""Extract fixed-width term count vectors from full texts.

Word features capture the topic. The other four feature groups are better indicators of whether a text is prose:
word shapes, word lengths, line lengths and n-gram repetition.
"""

import string
from collections.abc import Sequence

import numpy as np

from flintmill.llm.batches import GOLDEN_GAMMA, Words, mix64, segment_positions

_WORD_BUCKETS = 768
_SHAPE_BUCKETS = 256
_WORD_LENGTHS = 24
_LINE_LENGTHS = 12
_NGRAM_SIZES = (1, 2, 4)
NUM_TERMS = (
    _WORD_BUCKETS
    + _SHAPE_BUCKETS
    + _WORD_LENGTHS
    + _LINE_LENGTHS
    + 2 * len(_NGRAM_SIZES)
)

# A word shape keeps punctuation and collapses each run of uppercase letters, other letters or digits to one symbol.
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_TEXT_INDEX_BITS = np.uint64(20)


def count_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``NUM_TERMS`` counts per text. A blank text yields all zeros."""
    words = Words.of([text.lower() for text in texts])
    hashes = words.hashes()
    text_indices = words.owners

    def build_histogram(
        rows: np.ndarray, terms: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_bins + terms.astype(np.int64), minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)

    line_starts, line_lengths = _get_line_spans(words)
    feature_groups = [
        build_histogram(text_indices, hashes % np.uint64(_WORD_BUCKETS), _WORD_BUCKETS),
        build_histogram(
            text_indices,
            _hash_word_shapes(texts) % np.uint64(_SHAPE_BUCKETS),
            _SHAPE_BUCKETS,
        ),
        build_histogram(
            text_indices,
            np.minimum(words.stops - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        build_histogram(
            text_indices[line_starts],
            np.minimum(np.log2(line_lengths), _LINE_LENGTHS - 1),
            _LINE_LENGTHS,
        ),
        *(
            build_histogram(*_find_repeated_ngrams(words, hashes, ngram_size), 2)
            for ngram_size in _NGRAM_SIZES
        ),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _hash_word_shapes(texts: Sequence[bytes]) -> np.ndarray:
    symbols = np.frombuffer(b" ".join([b"", *texts]).translate(_SHAPE_TABLE), np.uint8)
    continues_run = (symbols == np.roll(symbols, 1)) & (
        (symbols == ord("a")) | (symbols == ord("A")) | (symbols == ord("0"))
    )
    return Words.of([symbols[~continues_run].tobytes()]).hashes()


def _get_line_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the word count of each non-blank line."""
    starts_line = np.zeros(len(words.starts) + 1, bool)
    starts_line[words.bounds] = starts_line[
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    ] = True
    boundaries = np.flatnonzero(starts_line)
    return boundaries[:-1], np.diff(boundaries)


def _find_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's text index and whether it repeats an n-gram already seen in that text."""
    ngram_counts = np.maximum(words.counts - ngram_size + 1, 0)
    text_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    starts = words.bounds[text_indices] + segment_positions(ngram_counts)
    ngram_hashes = np.zeros(len(text_indices), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + hashes[starts + offset]
    sorted_keys = np.sort(
        text_indices.view(np.uint64) << (np.uint64(64) - _TEXT_INDEX_BITS)
        | mix64(ngram_hashes) >> _TEXT_INDEX_BITS
    )
    return text_indices, np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0
