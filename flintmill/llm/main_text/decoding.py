"""Decode per-node boosted tree scores into a consistent node selection for each page."""

from dataclasses import dataclass
from itertools import compress

import numpy as np

from flintmill.llm.main_text.dom import Forest


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Both ``children`` of a leaf point to the leaf itself."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin (half the log odds of being main text) for each column of ``features``."""
        n_samples = features.shape[1]
        total = np.zeros(n_samples)
        columns = np.arange(n_samples)
        flat_features = features.ravel()
        row_offsets = self.feature * n_samples
        for root in self.roots:
            nodes = np.full(n_samples, root)
            for _ in range(self.depth):
                nodes = self.children.take(
                    2 * nodes
                    + (
                        flat_features.take(row_offsets.take(nodes) + columns)
                        > self.threshold.take(nodes)
                    )
                )
            total += self.value.take(nodes)
        return total


def normalize_chain_margins(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Scale margins so that a chain of nested wrappers around the same text counts as a single node."""
    chain_ids = np.cumsum(~forest.is_only_child)
    return margins / np.bincount(chain_ids)[chain_ids]


def decode(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the total margin, where selecting a node requires selecting its parent.

    A subtree's score is its root's margin plus the positive scores of its child subtrees. High-scoring paragraphs can
    therefore retain a borderline container, while a strongly negative container drops a borderline paragraph.
    """
    subtree_scores = margins.tolist()
    for node, parent in reversed(list(enumerate(forest.parent.tolist()))):
        if subtree_scores[node] > 0 and parent != node:
            subtree_scores[parent] += subtree_scores[node]
    return forest.above(np.array(subtree_scores) <= 0) == 0


def collect_selected_blocks(forest: Forest, selected: np.ndarray) -> list[list[str]]:
    """Return the selected text blocks of each page, in document order."""
    page_slices = (slice(root, forest.end[root]) for root in forest.roots)
    return [
        list(filter(None, compress(forest.texts[page], selected[page].tolist())))
        for page in page_slices
    ]
