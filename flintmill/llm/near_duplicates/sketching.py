"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Each pass hashes every shingle to one sketch bin, and each bin keeps the minimum hash from the earliest pass
that hit it. A text is finished once all its bins are filled, which takes a single pass for long texts. If bins
are still empty after as many passes as there are bins, each further pass assigns all shingles to one bin,
which guarantees that every bin is filled. The probability that two sketches agree in a bin is the Jaccard similarity
of their sets, and the number of matching bins obeys the same Chernoff bounds as for independent MinHashes.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flintmill.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    compute_offsets,
    iter_text_batches,
    segment_positions,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# A bin value packs the pass index into the high bits, followed by this many hash bits.
_HASH_BITS = np.uint64(48)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHashSketcher:
    """Builds sketches of ``bands * rows`` bins from shingles of ``shingle_words`` words.

    With the defaults, the false negative rate (no matching band) is about one in four million pairs at
    similarity 0.75, and one in five billion at similarity 0.8.
    """

    shingle_words: int = 5
    bands: int = 56
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows) < 1 or self.bins >= 1 << 15:
            raise ValueError("Shingles need a word, and a sketch 1 to 32,767 bins.")

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = Words.of([text.lower() for text in texts])
        hashes = np.append(words.hashes(), np.zeros(self.shingle_words, np.uint64))
        word_counts = words.counts
        sizes = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = np.repeat(words.bounds[:-1], sizes) + segment_positions(sizes)
        available_words = np.repeat(word_counts, sizes)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = shingles * GOLDEN_GAMMA + hashes[starts + offset] * (
                offset < available_words
            )
        sorted_shingles = map(
            np.sort, np.split(mix64(shingles), compute_offsets(sizes)[1:-1])
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_shingles
        ]

    def sketches(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of bins per shingle set. Only an empty set leaves bins unfilled."""
        sketches = np.full((len(sets), self.bins), _EMPTY_BIN, np.uint64)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        unfilled = np.flatnonzero(sizes)
        shingles = np.concatenate(sets)
        for pass_index, salt in enumerate(
            np.arange(1, 2 * self.bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ):
            hashes = mix64(shingles + salt)
            if pass_index < self.bins:
                bins = (
                    hashes.astype(np.uint32) * np.uint64(self.bins) >> _HALF_WORD_BITS
                ).view(np.int64)
            else:
                bins = pass_index - self.bins
            values = np.uint64(pass_index) << _HASH_BITS | hashes >> (
                np.uint64(64) - _HASH_BITS
            )
            np.minimum.at(
                sketches.ravel(),
                np.repeat(unfilled * self.bins, sizes[unfilled]) + bins,
                values,
            )

            has_empty_bins = sketches[unfilled].max(axis=1) == _EMPTY_BIN
            unfilled, shingles = (
                unfilled[has_empty_bins],
                shingles[np.repeat(has_empty_bins, sizes[unfilled])],
            )
            if not len(unfilled):
                break
        return sketches

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Hash each band of each sketch, together with its band index, into an LSH bucket key."""
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + sketches[:, row :: self.rows])
        return keys.view(np.int64)

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return the ``size``, 128-bit ``digest`` and LSH ``buckets`` of each text's shingle set."""
        sizes, digests, buckets = [], [], []
        for _, batch in iter_text_batches(texts):
            sets = self.shingle_sets(batch)
            sizes += map(len, sets)
            digests += [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ]
            buckets += list(self.band_keys(self.sketches(sets)))
        columns = (
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(buckets, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(columns, ["size", "digest", "buckets"])

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        """Return the full shingle set of each text."""
        sets = [
            shingle_set.view(np.int64)
            for _, batch in iter_text_batches(texts)
            for shingle_set in self.shingle_sets(batch)
        ]
        return pa.array(sets, pa.list_(pa.int64()))
