"""Latent semantic analysis (Deerwester et al., 1990) with exact k-nearest-neighbour voting."""

from typing import NamedTuple

import numpy as np

# Unit vectors are scaled by this factor and rounded to integers. Their dot products stay below 2^24, where
# float32 is exact, so a text's neighbours never depend on which block it is multiplied in.
_QUANTIZATION_SCALE = 4000
_BLOCK_ROWS = 256
# Exponent applied to cosine similarities, so that two close examples of a rare kind outweigh five distant ones.
_VOTE_SHARPNESS = 8


class LabelledSpace(NamedTuple):
    """A ``projection`` from term weights to latent vectors, and the ``vectors`` and ``labels`` of the examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls, counts: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "LabelledSpace":
        """Fit a truncated SVD of the examples' TF-IDF matrix, using square-root counts and L2-normalized rows."""
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        blocks = np.array_split(counts, len(counts) // _BLOCK_ROWS + 1)
        gram = sum(
            rows.T @ rows
            for rows in (_normalize_rows(np.sqrt(block) * idf) for block in blocks)
        )
        projection = idf[:, None] * np.linalg.eigh(gram).eigenvectors[:, -dimensions:]
        return cls(
            projection,
            np.vstack(
                [_project_to_latent_space(block, projection) for block in blocks]
            ),
            labels,
        )

    def vote(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours, including ties.

        A row with no positive cosine similarity gets the mean of all labels, or 0.5 if there are no examples.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        scores = np.full(len(counts), self.labels.mean())
        kth = -min(neighbours, len(self.labels))
        for start in range(0, len(counts), _BLOCK_ROWS):
            similarities = (
                _project_to_latent_space(
                    counts[start : start + _BLOCK_ROWS], self.projection
                )
                @ self.vectors.T
            )
            rows, neighbour_indices = np.nonzero(
                similarities >= np.maximum(np.partition(similarities, kth)[:, [kth]], 1)
            )
            weights = (
                similarities[rows, neighbour_indices].astype(float) ** _VOTE_SHARPNESS
            )
            positive_weight, total_weight = (
                np.bincount(rows, votes, len(similarities))
                for votes in (weights * self.labels[neighbour_indices], weights)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def _project_to_latent_space(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_SCALE * _normalize_rows(np.sqrt(counts, dtype=float) @ projection)
    ).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
