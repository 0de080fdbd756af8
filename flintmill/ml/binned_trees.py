"""Histogram-based regression trees grown level by level, and the blocks of binned rows they are trained on.

A histogram holds the row count and target sum for each node of a level, feature and bin.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from flintmill.operators.parcels import coalesce_batches

BINNED_SCHEMA = "fit long, bins binary, signs binary"

# Approximate in-memory size of a block's features before binning.
_BLOCK_BYTES = 8 << 20
# Gains, and relative differences between gains, below these thresholds are floating-point noise.
_LEAST_GAIN, _TIED = 1e-16, 1e-12


class Tree:
    """A regression tree rooted at node 1, where node n has children 2n and 2n + 1.

    A node with zero ``gain`` sends all rows left. ``on_signs`` indicates that all targets are 1 or -1.
    """

    def __init__(self, depth: int, on_signs: bool = False) -> None:
        self.depth = depth
        self.on_signs = on_signs
        num_nodes = 2 << depth
        self.feature = np.zeros(num_nodes, np.intp)
        self.last_left_bin = np.full(num_nodes, 255, np.uint8)
        self.rows, self.total, self.gain = np.zeros((3, num_nodes))
        self.leaf_squares = np.zeros(1 << depth)

    def grow(
        self, partial_histogram: np.ndarray, parent_histogram: np.ndarray | None = None
    ) -> np.ndarray:
        """Split the next level's nodes and return their histogram, given that of the root or the smaller siblings."""
        histogram = partial_histogram
        if parent_histogram is not None:
            histogram = np.repeat(parent_histogram - partial_histogram, 2, axis=0)
            histogram[self.smaller_children(len(parent_histogram)) - len(histogram)] = (
                partial_histogram
            )
            histogram[histogram[..., 0] == 0] = 0
        for node, node_histogram in enumerate(histogram, start=len(histogram)):
            self._split(node, node_histogram.cumsum(axis=1))
        return histogram

    def _split(self, node: int, left: np.ndarray) -> None:
        """Choose the split with the largest variance reduction, taking the first on ties."""
        parent, right = left[0, -1], left[:, -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = np.where(
                left[..., 0] * right[..., 0] > 0, self._gains(parent, left, right), 0
            )
        gain_threshold = gains.max() * (1 if self.on_signs else 1 - _TIED)
        best = np.unravel_index(np.argmax(gains >= gain_threshold), gains.shape)
        left_stats = parent
        if gains[best] > _LEAST_GAIN and (node == 1 or self.gain[node // 2]):
            (
                (self.feature[node], self.last_left_bin[node]),
                self.gain[node],
                left_stats,
            ) = (best, gains[best], left[best])
        node_and_children = [node, 2 * node, 2 * node + 1]
        self.rows[node_and_children], self.total[node_and_children] = np.transpose(
            [parent, left_stats, parent - left_stats]
        )

    def _gains(self, *stats: np.ndarray) -> np.ndarray:
        """Compute split gains. Targets of 1 or -1 often tie exactly, so match MLlib's rounding to pick its split."""
        counts, totals = (
            [node_stats[..., column] for node_stats in stats] for column in (0, 1)
        )
        left_weight = counts[1] / counts[0]
        right_weight = counts[2] / counts[0]
        if not self.on_signs:
            return (
                left_weight
                * right_weight
                * (totals[1] / counts[1] - totals[2] / counts[2]) ** 2
            )
        impurity, left_impurity, right_impurity = (
            (count - total * total / count) / count
            for count, total in zip(counts, totals)
        )
        return impurity - left_weight * left_impurity - right_weight * right_impurity

    def smaller_children(self, num_parents: int) -> np.ndarray:
        """Return the child with fewer rows for each node on the level that has ``num_parents`` nodes."""
        left_children = 2 * np.arange(num_parents, 2 * num_parents)
        return left_children + (self.rows[left_children + 1] < self.rows[left_children])

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Return the node that each sample (a column of ``bins``) reaches at ``level``."""
        row_indices = np.arange(bins.shape[1])
        feature_offsets = self.feature * bins.shape[1]
        nodes = np.ones_like(row_indices)
        for _ in range(level):
            nodes += nodes + (
                bins.take(feature_offsets.take(nodes) + row_indices)
                > self.last_left_bin.take(nodes)
            )
        return nodes

    def sums(self, node: int) -> list[float]:
        """Return a node's row count, sum of targets and sum of squared targets."""
        num_leaves = 1 << (self.depth + 1 - node.bit_length())
        sum_squares = self.leaf_squares[node * num_leaves - len(self.leaf_squares) :][
            :num_leaves
        ].sum()
        return [float(self.rows[node]), float(self.total[node]), float(sum_squares)]


@dataclass(frozen=True)
class Block:
    """A batch of samples for one ``fit``. ``bins`` has one row per feature; ``signs`` holds the labels as 1 or -1.

    After the first tree it also holds ``margins``, and the sum of squared targets for each leaf of the latest tree.
    """

    fit: int
    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | None = None
    leaf_squares: np.ndarray | float = 0.0

    @classmethod
    def from_row(cls, row: tuple[int, bytes, bytes]) -> "Block":
        """Deserialize a row produced by :func:`bin_rows`."""
        fit_index, bins, signs = row
        return cls(
            fit_index,
            np.frombuffer(bins, np.uint8).reshape(-1, len(signs)),
            np.frombuffer(signs, np.int8),
        )

    def targets(self, row_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the next tree's targets: the signs for the first tree, then the negative gradient of the log loss."""
        signs = self.signs[row_indices].astype(float)
        return (
            signs
            if self.margins is None
            else 4 * signs / (1 + np.exp(2 * signs * self.margins[row_indices]))
        )

    def boosted(self, trees: Sequence[Tree], weight: float) -> "Block":
        """Return a copy with margins and leaf statistics updated after adding this fit's tree to the ensemble."""
        tree = trees[self.fit]
        first_leaf = 1 << trees[self.fit].depth
        leaves = tree.nodes(self.bins, tree.depth)
        updates = (tree.total / np.maximum(tree.rows, 1) * weight).take(leaves)
        sum_squares = np.bincount(leaves, self.targets() ** 2, 2 * first_leaf)[
            first_leaf:
        ]
        return replace(
            self,
            margins=updates if self.margins is None else self.margins + updates,
            leaf_squares=sum_squares,
        )

    def histogram(self, tree: Tree, level: int, bins: int) -> np.ndarray:
        """Build the histogram of the root or, on deeper levels, of the smaller node in each sibling pair."""
        num_parents, nodes, row_indices = (
            max(1, (1 << level) // 2),
            tree.nodes(self.bins, level),
            slice(None),
        )
        if level:
            row_indices = np.flatnonzero(
                np.isin(
                    np.arange(4 * num_parents), tree.smaller_children(num_parents)
                ).take(nodes)
            )
        offsets = (nodes[row_indices] >> 1 & num_parents - 1) * bins
        targets = self.targets(row_indices)
        flat_indices = (
            offsets + feature_bins[row_indices] for feature_bins in self.bins
        )
        sums = [
            [
                np.bincount(indices, weights, num_parents * bins)
                for weights in (None, targets)
            ]
            for indices in flat_indices
        ]
        return np.reshape(sums, (len(sums), 2, num_parents, bins)).transpose(2, 0, 3, 1)


def bin_rows(
    batches: Iterable[pa.RecordBatch],
    held_out_folds: Sequence[int | None],
    thresholds: Sequence[Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Bin ``features`` by each fit's thresholds and pack them with ``label``, excluding its held-out ``fold``."""
    for table in coalesce_batches(batches, _BLOCK_BYTES):
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        labels = table["label"].to_numpy()
        folds = table["fold"].to_numpy()
        if not (np.isfinite(features).all() and np.isin(labels, (0, 1)).all()):
            raise ValueError(
                "Boosted trees need finite features, and labels that are 0 or 1."
            )
        for fit_index, (fold, bin_edges) in enumerate(zip(held_out_folds, thresholds)):
            if (train_mask := folds != fold).any():
                bins = np.array(
                    [
                        np.searchsorted(*args)
                        for args in zip(bin_edges, features[train_mask].T)
                    ],
                    np.uint8,
                )
                signs = (2 * labels[train_mask] - 1).astype(np.int8)
                yield pa.record_batch(
                    {
                        "fit": [fit_index],
                        "bins": [bins.tobytes()],
                        "signs": [signs.tobytes()],
                    }
                )


def tally(
    blocks: Iterable[Block], trees: Sequence[Tree], level: int, bins: int
) -> Iterator[list[np.ndarray]]:
    """Sum each fit's histogram and ``leaf_squares`` over the blocks. Yield nothing if there are no blocks."""
    histograms = None
    sum_squares = np.zeros((len(trees), 1 << trees[0].depth))
    for block in blocks:
        block_histogram = block.histogram(trees[block.fit], level, bins)
        if histograms is None:
            histograms = np.zeros((len(trees), *block_histogram.shape))
        histograms[block.fit] += block_histogram
        sum_squares[block.fit] += block.leaf_squares
    if histograms is not None:
        yield [histograms, sum_squares]


# Pickle this module by value, so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
