"""Hierarchical softmax trees from cells down to individual words (Morin and Bengio, 2005)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flintmill.llm.batches import HashIndex, mix64, compute_offsets, segment_positions

# Number of outcomes per softmax: classes, cells per class, and branches per tree node.
BRANCHING_FACTOR = 32
NUM_CELLS = BRANCHING_FACTOR * BRANCHING_FACTOR
BATCH_TOKENS = 1024


@dataclass(frozen=True)
class Forest:
    """One tree per cell, sized to fit its leaves. Branch ``b`` of node ``n`` has id ``n * BRANCHING_FACTOR + b``.

    ``to_leaves`` and ``to_nodes`` hold the incoming branch id of each leaf and internal node, or -1 if it has none.
    """

    to_leaves: np.ndarray
    to_nodes: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, masses: np.ndarray) -> "Forest":
        """Build each tree in heap layout, with the highest-mass leaves nearest the root. Zero-mass leaves get no branch."""
        order = np.lexsort((-masses, cells))
        order = order[masses[order] > 0]
        leaf_counts = np.bincount(cells[order], minlength=NUM_CELLS)
        node_counts = (leaf_counts + BRANCHING_FACTOR - 3) // (BRANCHING_FACTOR - 1)
        roots = compute_offsets(node_counts)[:-1]

        def get_branch_ids(positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.where(
                positions > 0,
                np.repeat(roots, counts) * BRANCHING_FACTOR + positions - 1,
                -1,
            )

        to_leaves = np.full(len(cells), -1)
        to_nodes = get_branch_ids(segment_positions(node_counts), node_counts)
        to_leaves[order] = get_branch_ids(
            np.repeat(node_counts, leaf_counts) + segment_positions(leaf_counts),
            leaf_counts,
        )
        branch_masses = np.zeros((len(to_nodes), BRANCHING_FACTOR))
        for leaf_idx, branches in _iter_ancestor_branches(to_leaves, to_nodes):
            np.add.at(branch_masses.ravel(), branches, masses[leaf_idx].astype(float))
        return cls(
            to_leaves,
            to_nodes,
            (branch_masses / branch_masses.sum(axis=1, keepdims=True)).astype(
                np.float32
            ),
        )

    def choices(
        self,
        histories: np.ndarray,
        leaves: np.ndarray,
        table_bits: int,
        by_node: bool = False,
    ) -> Iterator[tuple]:
        """Yield mini-batches of the softmax decisions on the path to each token's leaf, skipping tokens with leaf -1.

        ``by_node`` groups tokens by node for cache locality, so their shared weights are fetched from memory once.
        """
        salts = (
            mix64(np.arange(1, len(self.to_nodes) + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        for token_idx, branches in _iter_ancestor_branches(
            np.append(self.to_leaves, -1).take(leaves), self.to_nodes
        ):
            if by_node:
                order = np.argsort(
                    (branches // BRANCHING_FACTOR).astype(np.uint16), kind="stable"
                )
                token_idx = take_unchecked(token_idx, order)
                branches = take_unchecked(branches, order)
            nodes = branches // BRANCHING_FACTOR
            outcomes = branches - nodes * BRANCHING_FACTOR
            weight_rows = take_unchecked(histories, token_idx, axis=1)
            weight_rows *= take_unchecked(salts, nodes)
            weight_rows >>= 32 - table_bits
            for start in range(0, len(token_idx), BATCH_TOKENS):
                batch = slice(start, start + BATCH_TOKENS)
                priors = take_unchecked(self.priors, nodes[batch])
                yield token_idx[batch], weight_rows[:, batch].astype(
                    np.int64
                ), priors, outcomes[batch]


@dataclass(frozen=True)
class Lexicon:
    """The softmax trees that are broadcast to every task.

    Leaves are ordered: ``frequent`` words, one per cell for unseen words, then one per shard and cell for rare words.
    """

    frequent: HashIndex
    counts: np.ndarray
    shards: int
    forest: Forest

    @classmethod
    def of(
        cls,
        frequent: HashIndex,
        cells: np.ndarray,
        counts: np.ndarray,
        masses: np.ndarray,
        rare_masses: np.ndarray,
    ) -> "Lexicon":
        """Build the lexicon. ``rare_masses`` has one row per shard; the remainder of ``masses`` goes to unseen words."""
        unseen_masses = (
            masses - np.bincount(cells, counts + 1, NUM_CELLS) - rare_masses.sum(axis=0)
        )
        all_cells = np.concatenate(
            [cells, np.tile(np.arange(NUM_CELLS), 1 + len(rare_masses))]
        )
        forest = Forest.of(
            all_cells, np.concatenate([counts + 1, unseen_masses, rare_masses.ravel()])
        )
        return cls(frequent, counts, len(rare_masses), forest)

    def leaves(
        self, word_hashes: np.ndarray, cells: np.ndarray, seen: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return each word's leaf index. ``seen`` indicates whether a non-frequent word occurs in the training data."""
        frequent_idx = self.frequent.find(word_hashes)
        return np.where(
            frequent_idx >= 0,
            frequent_idx,
            len(self.counts)
            + seen * (1 + get_shard_ids(word_hashes, self.shards)) * NUM_CELLS
            + cells,
        )


def take_unchecked(
    values: np.ndarray,
    indices: np.ndarray,
    axis: int = 0,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Run ``take`` without the overhead of NumPy's bounds check. All ``indices`` must be in ``[0, length)``."""
    return values.take(indices, axis, out, mode="clip")


def get_shard_ids(word_hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each word hash to the shard that stores the word if it is rare."""
    return (word_hashes >> np.uint64(32)).view(np.int64) * n_shards >> 32


def _iter_ancestor_branches(
    branches: np.ndarray, to_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk from ``branches`` up to the roots, yielding the active path indices and their branch ids at each level."""
    path_idx = np.arange(len(branches))
    while len(active_idx := np.flatnonzero(branches >= 0)):
        path_idx = take_unchecked(path_idx, active_idx)
        branches = take_unchecked(branches, active_idx)
        yield path_idx, branches
        branches = take_unchecked(to_nodes, branches // BRANCHING_FACTOR)
