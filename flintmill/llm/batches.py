"""Vectorized tokenization and hashing of text batches, using flat NumPy arrays within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Minimum size counted per text, since even an empty one uses memory in the per-text arrays.
_MIN_TEXT_BYTES = 1024


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices in ``[bounds[i], bounds[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenize on ASCII whitespace: spaces, tabs, line endings, vertical tabs and form feeds."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        word_mask = _is_word_byte(data)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            stops,
            np.searchsorted(starts, compute_offsets([len(text) + 1 for text in texts])),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = sliding_int64_view(self.data, "<u8")
        lengths = self.stops - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * (segment_positions(extra_chunks) + 1)
        chunk = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(chunk + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            compute_offsets(self.stops - self.starts).astype(np.int32),
            self.data[_is_word_byte(self.data)],
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )


class HashIndex(NamedTuple):
    """Lookup index that buckets 64-bit hashes by their leading bits. Several times faster than binary search."""

    ordered: np.ndarray
    places: np.ndarray
    shift: np.uint64
    starts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashIndex":
        order = np.argsort(hashes)
        prefix_bits = len(hashes).bit_length() + 1
        shift = np.uint64(64 - prefix_bits)
        sorted_hashes = np.append(hashes[order], ~np.uint64(0))
        bucket_starts = np.searchsorted(
            sorted_hashes >> shift, np.arange(1 << prefix_bits, dtype=np.uint64)
        )
        return cls(
            sorted_hashes,
            np.append(order, -1).astype(np.int32),
            shift,
            bucket_starts.astype(np.int32),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original array, or -1 if it is not found."""
        slots = self.starts.take((hashes >> self.shift).view(np.int64)).astype(np.int64)
        pending = np.flatnonzero(self.ordered.take(slots) < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.ordered.take(slots[pending]) < hashes[pending]]
        return self.places.take(np.where(self.ordered.take(slots) == hashes, slots, -1))


def iter_text_batches(
    texts: pa.Array, max_bytes: int = 1 << 20
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start row, UTF-8 texts) batches of about ``max_bytes`` each, without splitting any text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    batch_starts = np.flatnonzero(
        np.diff(compute_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts.tolist(), len(texts)]):
        yield start, texts[start:stop].cast(pa.binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def compute_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its segment: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = compute_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of overlapping 64-bit integers, one at each byte offset except the last seven."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
