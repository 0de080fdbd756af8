"""Partition suffixes by content, so that equal prefixes are co-located and adjacent suffixes are shuffled together.

A window is the first ``length`` bytes of a suffix. Its seed is the minimum hash over its ``seed_length``-byte
substrings: the minimizer of Roberts et al. (2004). Equal windows have equal seeds, and a run of adjacent windows
shares one seed, so a single text segment carries many suffixes to the partition where they are sorted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from flintmill.llm.batches import (
    GOLDEN_GAMMA,
    sliding_int64_view,
    mix64,
    compute_offsets,
    segment_positions,
)

# Number of windows hashed at a time. Keeps the working arrays small regardless of text length.
_BLOCK_SIZE = 1 << 15


class SeedRuns(NamedTuple):
    """Runs of windows that share a seed, in text order. ``recurs`` flags runs whose seed is known to repeat."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class Seeding:
    """A minimizer scheme with windows of ``length`` bytes and seeds of ``seed_length`` bytes."""

    length: int
    seed_length: int

    @property
    def is_finest(self) -> bool:
        """Whether a seed covers its whole window, so that distinct windows no longer share a seed."""
        return self.seed_length == self.length

    def finer(self) -> "Seeding":
        """Return a scheme with longer seeds, to separate windows that share only a substring."""
        return replace(
            self, seed_length=self.length - (self.length - self.seed_length) // 8
        )

    def runs(self, texts: Sequence[bytes]) -> SeedRuns:
        """Assign every window of the texts to exactly one run, with at most ``length`` windows per run."""
        data = b"".join(texts)
        offsets = compute_offsets([len(text) for text in texts])
        # Split long texts at fixed offsets, so their runs do not depend on the other texts in the batch.
        block_counts = (
            np.maximum(np.diff(offsets) - self.length + _BLOCK_SIZE, 0) // _BLOCK_SIZE
        )
        block_text_ids = np.repeat(np.arange(len(texts)), block_counts)
        starts = offsets[block_text_ids] + segment_positions(block_counts) * _BLOCK_SIZE
        stops = np.minimum(
            starts + _BLOCK_SIZE, offsets[block_text_ids + 1] - self.length + 1
        )

        results = [SeedRuns(*np.zeros((len(SeedRuns._fields), 0), np.int64))]
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(starts // _BLOCK_SIZE, prepend=-1)), len(starts)]
        ):
            chunk_offset = starts[low]
            chunk = data[chunk_offset : stops[high - 1] + self.length - 1]
            runs = self._runs_within(
                chunk, starts[low:high] - chunk_offset, stops[low:high] - chunk_offset
            )
            text_ids = block_text_ids[low + runs.text]
            results.append(
                runs._replace(
                    text=text_ids, start=runs.start + chunk_offset - offsets[text_ids]
                )
            )
        return SeedRuns(*map(np.concatenate, zip(*results)))

    def _runs_within(
        self, data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> SeedRuns:
        """Compute the runs for the windows in each ``[start, stop)`` range."""
        hashes = self._hashes(data)
        seeds = hashes
        for step in _doubling_steps(1, self.length - self.seed_length + 1):
            seeds = np.minimum(seeds[:-step], seeds[step:])

        is_boundary = np.concatenate([[True], seeds[1:] != seeds[:-1], [True]])
        is_boundary[starts] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        block_ids = np.searchsorted(starts, boundaries[:-1], side="right") - 1
        split_counts = np.where(
            boundaries[:-1] < stops[block_ids],
            -(-np.diff(boundaries) // self.length),
            0,
        )
        run_ids = np.repeat(np.arange(len(split_counts)), split_counts)
        run_starts = boundaries[run_ids] + segment_positions(split_counts) * self.length
        window_counts = np.minimum(boundaries[run_ids + 1] - run_starts, self.length)
        return SeedRuns(
            block_ids[run_ids],
            run_starts,
            window_counts,
            seeds[run_starts].view(np.int64),
            _is_repeated_seed(seeds[run_starts], hashes),
        )

    def _hashes(self, data: bytes) -> np.ndarray:
        """Hash the ``seed_length`` bytes starting at each position."""
        width = min(8, self.seed_length)
        words = sliding_int64_view(
            np.frombuffer(data + bytes(8 - width), np.uint8), "<u8"
        )
        hashes = mix64(words & np.uint64((1 << 8 * width) - 1))
        for step in _doubling_steps(width, self.seed_length):
            hashes = (
                hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), step, 1 << 64))
                + hashes[step:]
            )
        return hashes


def _doubling_steps(span: int, target_span: int) -> Iterator[int]:
    """Yield the offsets at which to merge pairs of spans until they cover ``target_span``."""
    while span < target_span:
        step = min(span, target_span - span)
        yield step
        span += step


def _is_repeated_seed(seeds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    seed_bitmap = np.zeros(1 << 16, bool)
    seed_bitmap[seeds.astype(np.uint16)] = True
    candidates = np.sort(hashes[seed_bitmap.take(hashes.astype(np.uint16))])
    return (
        np.searchsorted(candidates, seeds, side="right")
        - np.searchsorted(candidates, seeds)
        > 1
    )
