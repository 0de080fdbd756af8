"""Batch scoring and training for the maximum-entropy model (Goodman, 2001; Mikolov et al., 2011).

The next token is predicted by a hierarchical softmax: first its class, then its cell within the class, then each
branch of the cell's tree down to the word. Each context feature is hashed to one weight row per softmax, so a
token accesses only a few rows of a fixed-size table. The softmaxes reweight a unigram prior, so zero weights
give the unigram distribution.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from flintmill.llm.batches import (
    GOLDEN_GAMMA,
    HashIndex,
    Words,
    mix64,
    segment_positions,
)
from flintmill.llm.language_model.tokens import encode_suffixes
from flintmill.llm.language_model.trees import (
    BATCH_TOKENS,
    NUM_CELLS,
    BRANCHING_FACTOR,
    Lexicon,
    take_unchecked,
)

_MAX_LOGIT = np.float32(30)
_CLASS_SALTS = mix64(np.arange(1, BRANCHING_FACTOR + 1, dtype=np.uint64) * GOLDEN_GAMMA)
_CELL_HASHES = mix64(np.arange(1, NUM_CELLS + 1, dtype=np.uint64))
_ROW_BYTES = 4 * BRANCHING_FACTOR
_WIDTH_BITS = BRANCHING_FACTOR.bit_length() - 1
# Matrix multiplication is fastest on small blocks of this many rows.
_MATMUL_BLOCK_ROWS = 512
# Multiplying a matrix by these gives its row sums and its row-wise cumulative sums, respectively.
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_TRIANGLE = np.triu(np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32))


@dataclass(frozen=True)
class FeatureTemplates:
    """The model's context features. Each template lists the lags of the tokens it uses.

    The defaults are the word bigram and trigram contexts, plus the cell of each of the last three tokens (two of
    which are skip-gram features). Cells let rare words with the same suffix share parameters.
    """

    word_templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2))
    cell_templates: tuple[tuple[int, ...], ...] = ((1,), (2,), (3,))
    table_bits: int = 18

    def hashes(
        self,
        word_hashes: np.ndarray,
        cells: np.ndarray,
        positions: np.ndarray,
        selection: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return feature hashes with one row per template and one column per token in ``selection``.

        ``positions`` holds the 0-based position of each token within its text.
        """
        templates = self.word_templates + self.cell_templates
        positions = positions[selection]
        max_lag = max((lag for template in templates for lag in template), default=0)
        padded_words, padded_cells = (
            np.pad(sequence, (max_lag, 0))
            for sequence in (word_hashes, take_unchecked(_CELL_HASHES, cells))
        )
        sequences = [padded_words] * len(self.word_templates) + [padded_cells] * len(
            self.cell_templates
        )
        hashes = np.empty((len(templates), len(positions)), np.uint64)
        short_context_idx = np.flatnonzero(positions < max_lag)
        for template_idx, (row, sequence, template) in enumerate(
            zip(hashes, sequences, templates)
        ):
            row[:] = template_idx + 1
            for lag in template:
                lagged = sequence[max_lag - lag :][: len(word_hashes)][selection]
                cross_boundary_idx = short_context_idx[
                    positions[short_context_idx] < lag
                ]
                row += lagged
                row[cross_boundary_idx] -= lagged[cross_boundary_idx]
                row *= GOLDEN_GAMMA
        return hashes


@dataclass(frozen=True)
class Pace:
    """Per-row learning rate schedule: ``rate / sqrt(damping + update_count)``, using the count at mid-batch."""

    rate: float
    damping: float

    @classmethod
    def of(cls, rate: float, features: FeatureTemplates, num_tokens: int) -> "Pace":
        """Set damping from the table's load factor, since early updates affect every context hashed to the same row."""
        load_factor = (
            num_tokens
            * len(features.word_templates + features.cell_templates)
            / (1 << features.table_bits)
        )
        return cls(rate, min(load_factor, BRANCHING_FACTOR))


@dataclass(frozen=True)
class Predictor:
    """Next-token predictor. Words in ``shortlist`` get the first cells; other words are assigned a cell by suffix."""

    features: FeatureTemplates
    shortlist: HashIndex
    ending_cells: np.ndarray
    masses: np.ndarray

    def log_ratios(
        self, weights: np.ndarray, tokens: Words, lexicon: Lexicon | None = None
    ) -> np.ndarray:
        """Return log10(cell probability / cell mass) for each token.

        For frequent words in ``lexicon``, the ratio uses the word's own probability and mass instead.
        """
        word_hashes, feature_hashes, cells = self.events(tokens)
        ratios = self.cell_ratios(weights, feature_hashes, cells)
        if lexicon:
            ratios += self.leaf_ratios(
                weights, feature_hashes, lexicon, lexicon.frequent.find(word_hashes)
            )
        return ratios

    def cell_ratios(
        self, weights: np.ndarray, feature_hashes: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Compute the root-to-cell term of ``log_ratios``, grouping tokens that read the same weights."""
        order = np.argsort(
            (cells // BRANCHING_FACTOR * NUM_CELLS + np.roll(cells, 1)).astype(
                np.uint16
            ),
            kind="stable",
        )
        ratios = np.empty(len(cells))
        ratios[order] = compute_log_ratios(
            weights,
            self._choices(
                take_unchecked(feature_hashes, order, axis=1),
                take_unchecked(cells, order),
            ),
            len(cells),
        )
        return ratios - np.log10(self.masses.sum())

    def leaf_ratios(
        self,
        weights: np.ndarray,
        feature_hashes: np.ndarray,
        lexicon: Lexicon,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Compute the cell-to-leaf term of ``log_ratios``, which is 0 where the leaf is -1."""
        tree_choices = lexicon.forest.choices(
            truncate_hashes(feature_hashes),
            leaves,
            self.features.table_bits,
            by_node=True,
        )
        return compute_log_ratios(weights, tree_choices, len(leaves))

    def learn(
        self,
        weights: np.ndarray,
        update_counts: np.ndarray,
        tokens: Words,
        lexicon: Lexicon,
        schedule: Pace,
    ) -> None:
        """Run SGD over shuffled mini-batches, updating each softmax on the path to a token's leaf in ``lexicon``."""
        word_hashes, feature_hashes, cells = self.events(tokens)
        rng = np.random.default_rng(len(cells))
        order = rng.permutation(len(cells))
        feature_hashes = take_unchecked(feature_hashes, order, axis=1)
        leaves = take_unchecked(lexicon.leaves(word_hashes, cells), order)
        tree_choices = lexicon.forest.choices(
            truncate_hashes(feature_hashes), leaves, self.features.table_bits
        )
        for choices in (
            self._choices(feature_hashes, take_unchecked(cells, order)),
            tree_choices,
        ):
            apply_sgd_updates(weights, update_counts, choices, schedule, rng)

    def events(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes, context feature hashes and cells of the tokens."""
        word_hashes = tokens.hashes()
        cells = self.cells(tokens, word_hashes)
        return (
            word_hashes,
            self.features.hashes(word_hashes, cells, segment_positions(tokens.counts)),
            cells,
        )

    def cells(self, tokens: Words, word_hashes: np.ndarray) -> np.ndarray:
        """Look up each token's cell by its word hash, falling back to its suffix."""
        shortlist_cells = self.shortlist.find(word_hashes)
        return np.where(
            shortlist_cells >= 0,
            shortlist_cells,
            self.ending_cells.take(encode_suffixes(tokens)),
        ).astype(np.int64)

    def _choices(
        self, feature_hashes: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (batch slice, weight rows, priors, targets) for each mini-batch's class softmax, then its cell softmax."""
        shift = np.uint64(64 - self.features.table_bits)
        classes = cells // BRANCHING_FACTOR
        cell_offsets = cells - classes * BRANCHING_FACTOR
        masses = self.masses.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        class_priors = np.tile(
            (masses.sum(axis=1) / masses.sum()).astype(np.float32), (BATCH_TOKENS, 1)
        )
        cell_priors = (
            masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)
        for start in range(0, len(cells), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            keys = feature_hashes[:, batch]
            batch_classes = classes[batch]
            yield batch, (keys >> shift).view(np.int64), class_priors[
                : len(batch_classes)
            ], batch_classes
            keys = keys + take_unchecked(_CLASS_SALTS, batch_classes)
            yield batch, (keys >> shift).view(np.int64), take_unchecked(
                cell_priors, batch_classes
            ), cell_offsets[batch]


def compute_log_ratios(
    weights: np.ndarray, choices: Iterable[tuple], num_tokens: int
) -> np.ndarray:
    """Return log10(probability / prior) for each token, summed over its softmax ``choices``."""
    ratios = np.ones(num_tokens)
    scratch = _allocate_scratch_buffers()
    for batch, rows, priors, targets in choices:
        scores = _unnormalized_softmax(weights, rows, priors, scratch)
        target_idx = np.arange(0, priors.size, BRANCHING_FACTOR) + targets
        ratios[batch] *= take_unchecked(scores.ravel(), target_idx) / (
            take_unchecked(priors.ravel(), target_idx) * (scores @ _ONES)
        )
    return np.log10(ratios)


def apply_sgd_updates(
    weights: np.ndarray,
    update_counts: np.ndarray,
    choices: Iterable[tuple],
    schedule: Pace,
    rng: np.random.Generator,
) -> None:
    """Apply an in-place SGD update for each of the ``choices``. A row's step size decays with its update count.

    The softmax gradient is the target outcome minus the expected outcome. A single sample from the softmax is an
    unbiased estimate of the expectation, so each update changes two weights instead of the whole row.

    All updates in a mini-batch are computed from the same weights, so their sum overshoots when many tokens share
    a context. In that case, the combined update to each weight is clipped to ``max_update``. As in iterative
    scaling, a logit then moves by at most the log ratio of its outcome's observed count to its sampled count.
    """
    flat_weights = weights.ravel()
    scratch = _allocate_scratch_buffers()
    for _, rows, priors, targets in choices:
        (pos_updates, batch_counts), max_update = _visit(
            update_counts, rows.ravel(), schedule
        ), 2 / len(rows)
        (clip_idx,), neg_updates, row_offsets = (
            (batch_counts * pos_updates > max_update).nonzero(),
            -pos_updates,
            rows << _WIDTH_BITS,
        )
        target_idx = (row_offsets + targets).ravel()
        sampled_idx = (
            row_offsets + _sample_outcomes(weights, rows, priors, rng, scratch)
        ).ravel()
        if len(clip_idx):
            weight_idx = np.array([target_idx[clip_idx], sampled_idx[clip_idx]])
            sorted_idx = np.sort(weight_idx, axis=None)
            updates_per_weight = sorted_idx.searchsorted(
                weight_idx, "right"
            ) - sorted_idx.searchsorted(weight_idx)
            clipped = pos_updates[clip_idx] * np.minimum(
                1, max_update / (updates_per_weight * pos_updates[clip_idx])
            )
            pos_updates[clip_idx], neg_updates[clip_idx] = clipped[0], -clipped[1]
        np.add.at(flat_weights, target_idx, pos_updates)
        np.add.at(flat_weights, sampled_idx, neg_updates)


def truncate_hashes(feature_hashes: np.ndarray) -> np.ndarray:
    """Return the high 32 bits of each feature hash, used to look up weight rows for tree levels below the cells."""
    return (feature_hashes >> np.uint64(32)).astype(np.uint32)


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a float32 copy with each row aligned to a pair of cache lines, which CPUs fetch together."""
    buffer = np.empty((len(weights) + 1) * _ROW_BYTES, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _ROW_BYTES :][: len(weights) * _ROW_BYTES]
        .view(np.float32)
        .reshape(weights.shape)
    )
    aligned[:] = weights
    return aligned


def _allocate_scratch_buffers(num_tokens: int = BATCH_TOKENS) -> list[np.ndarray]:
    """Allocate two scratch buffers. Reusing them across mini-batches keeps them in the CPU cache."""
    return [
        aligned_copy(np.broadcast_to(0, (num_tokens, BRANCHING_FACTOR)))
        for _ in range(2)
    ]


def _visit(
    update_counts: np.ndarray, rows: np.ndarray, schedule: Pace
) -> tuple[np.ndarray, np.ndarray]:
    """Increment ``update_counts`` for ``rows``. Return each entry's step size and its row's count in the mini-batch."""
    midpoint_counts = take_unchecked(update_counts, rows)
    np.add.at(update_counts, rows, update_counts.dtype.type(1))
    batch_counts = take_unchecked(update_counts, rows) - midpoint_counts
    midpoint_counts += batch_counts + 1 >> 1
    step_sizes = midpoint_counts.astype(np.float32)
    step_sizes += schedule.damping
    return np.divide(
        schedule.rate, np.sqrt(step_sizes, out=step_sizes), out=step_sizes
    ), batch_counts.astype(np.float32)


def _sample_outcomes(
    weights: np.ndarray,
    rows: np.ndarray,
    priors: np.ndarray,
    rng: np.random.Generator,
    scratch: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Sample one outcome from each token's softmax using inverse transform sampling."""
    uniforms = rng.random(len(priors), np.float32)
    scratch = scratch or _allocate_scratch_buffers(len(priors))
    scores = _unnormalized_softmax(weights, rows, priors, scratch)
    cumulative = scratch[1][: len(priors)]
    for start in range(0, len(priors), _MATMUL_BLOCK_ROWS):
        block = slice(start, start + _MATMUL_BLOCK_ROWS)
        np.matmul(scores[block], _TRIANGLE, out=cumulative[block])
    within_threshold = cumulative.ravel() <= (cumulative[:, -1] * uniforms).repeat(
        BRANCHING_FACTOR
    )
    counts = np.bitwise_count(
        np.packbits(within_threshold, bitorder="little").view(
            f"u{BRANCHING_FACTOR // 8}"
        )
    )
    return (counts & BRANCHING_FACTOR - 1).astype(np.int64)


def _unnormalized_softmax(
    weights: np.ndarray, rows: np.ndarray, priors: np.ndarray, scratch: list[np.ndarray]
) -> np.ndarray:
    """Compute each token's unnormalized softmax from its features' weight ``rows``, writing into ``scratch[0]``."""
    scores, row_weights = (buffer[: len(priors)] for buffer in scratch)
    take_unchecked(weights, rows[0], out=scores)
    for row in rows[1:]:
        scores += take_unchecked(weights, row, out=row_weights)
    if max(scores.max(), -scores.min()) > _MAX_LOGIT:
        scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores)
    np.exp(scores, out=scores)
    scores *= priors
    return scores
