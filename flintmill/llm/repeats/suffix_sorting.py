"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen, 2003; Kärkkäinen, 2007).

Only the suffixes at the cover's positions are ranked in advance. The others are sorted one bucket at a time, by
at most their first ``PERIOD`` bytes: any two suffixes reach sampled positions at a common offset within one period,
and those sample ranks break a tie of any length. The full suffix array is never materialized.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flintmill.llm.batches import sliding_int64_view

# A difference cover: every residue modulo the period is the difference of two of its elements.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# A 64-bit sort key packs a tie group's ID with this many bytes that order the group's members.
_KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * _KEY_BYTES)
_MAX_TEXT_BYTES = 1 << 25

_IS_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_SAMPLE_RANKS = np.cumsum(_IS_SAMPLED[:PERIOD]) - 1
_IS_SAMPLED_AT_OFFSET = sliding_window_view(_IS_SAMPLED, PERIOD)[:PERIOD]
# For each pair of residues, the smallest offset that moves both to sampled positions.
_COMMON_SAMPLE_OFFSET = (
    _IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None, :]
).argmax(axis=2)


class SuffixSorter:
    """Sorts arbitrary subsets of a text's suffixes."""

    def __init__(self, text: bytes) -> None:
        if len(text) > _MAX_TEXT_BYTES:
            raise ValueError(
                f"One sorter takes {_MAX_TEXT_BYTES} bytes at most, not {len(text)}."
            )
        num_periods = len(text) // PERIOD + 2
        self._data = np.frombuffer(
            text.ljust((num_periods + 2) * PERIOD, b"\0"), np.uint8
        )
        self._eights = sliding_int64_view(self._data, ">u8").astype(np.uint64)
        self._sample_ranks = self._rank_samples(
            (PERIOD * np.arange(num_periods)[:, None] + DIFFERENCE_COVER).ravel()
        )

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive blocks of about ``bucket_size``."""
        prefixes = self._eights[positions]
        splitters = np.unique(np.sort(prefixes)[bucket_size::bucket_size])
        buckets = np.searchsorted(splitters, prefixes, side="right")
        for bucket in range(len(splitters) + 1):
            order = self._sort_one_period(positions[buckets == bucket])
            while len(order.tied):
                order.refine(
                    self._compare_by_samples(order.tied_positions(), order.pivots()) + 1
                )
            yield order.positions

    def repeated(
        self, positions: np.ndarray, length: int, bucket_size: int = 1 << 15
    ) -> np.ndarray:
        """Return the sorted positions whose ``length``-byte prefix also occurs at another of ``positions``."""
        is_repeated = np.zeros(len(self._data), bool)
        previous = positions[:0]
        for bucket in self.sorted_buckets(positions, bucket_size):
            # Suffixes with a common prefix are adjacent in the suffix array.
            block = np.concatenate([previous, bucket])
            prefixes = sliding_window_view(self._data, length)[block]
            is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            is_repeated[block[1:][is_equal]] = is_repeated[block[:-1][is_equal]] = True
            previous = block[-1:]
        return np.flatnonzero(is_repeated)

    def _sort_one_period(self, positions: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(positions)
        for depth in range(0, PERIOD, _KEY_BYTES):
            order.refine(
                self._eights[order.tied_positions() + depth]
                >> (np.uint64(64) - _KEY_BITS)
            )
        return order

    def _rank_samples(self, positions: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which works because sampled positions recur every period."""
        order = self._sort_one_period(positions)
        count = len(positions)
        ranks = np.zeros(count, np.int64)
        changed = np.arange(count)
        stride = len(DIFFERENCE_COVER)
        while True:
            ranks[_get_sample_index(order.positions[changed])] = order.group_starts(
                changed
            )
            changed = order.tied
            if not len(changed):
                return ranks
            lookahead = _get_sample_index(order.tied_positions()) + stride
            # Past the end of the text, the shorter suffix sorts first.
            order.refine(
                np.where(
                    lookahead < count,
                    stride + ranks[lookahead % count],
                    stride + count - 1 - lookahead,
                )
            )
            stride *= 2

    def _compare_by_samples(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Compare pairs of suffixes that match in their first period, returning -1, 0 or 1 for each pair."""
        offsets = _COMMON_SAMPLE_OFFSET[positions % PERIOD, other_positions % PERIOD]
        ranks, other_ranks = (
            self._sample_ranks[_get_sample_index(start + offsets)]
            for start in (positions, other_positions)
        )
        return np.sign(ranks - other_ranks)


class _PartialOrder:
    """Suffixes partially sorted into ordered tie groups. ``tied`` holds the indices in groups of two or more."""

    def __init__(self, positions: np.ndarray) -> None:
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self._starts_group = np.zeros(len(positions) + 1, bool)
        self._starts_group[[0, -1]] = True

    def tied_positions(self) -> np.ndarray:
        return self.positions[self.tied]

    def group_starts(self, indices: np.ndarray) -> np.ndarray:
        """Return the start of each index's group. ``indices`` must be ascending and cover whole groups."""
        return np.maximum.accumulate(np.where(self._starts_group[indices], indices, 0))

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle suffix of its group."""
        starts = np.flatnonzero(self._starts_group[self.tied])
        sizes = np.diff(starts, append=len(self.tied))
        return np.repeat(self.positions[self.tied[starts] + sizes // 2], sizes)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by key, and split it where the keys differ."""
        tied, starts_group = self.tied, self._starts_group
        group_ids = np.cumsum(starts_group[tied], dtype=np.uint64) - np.uint64(1)
        keys = group_ids << _KEY_BITS | keys.view(np.uint64)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        self.positions[tied] = self.positions[tied[sort_order]]
        starts_group[tied[1:]] = keys[1:] != keys[:-1]
        self.tied = tied[~(starts_group[tied] & starts_group[tied + 1])]


def _get_sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _SAMPLE_RANKS[positions % PERIOD]
    )
