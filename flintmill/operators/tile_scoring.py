"""Score a tile of similarity search queries against a shard of candidates using matrix multiplication."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

COSINE = "cosine"
SIGMOID_DOT = "sigmoid_dot"
DOT = "dot"

# Number of dot products held in memory at a time.
_MAX_MATRIX_CELLS = 1 << 20
# Each query's dot products are split round-robin into this many bands; only bands with a high maximum are scanned.
_BANDS = 256
# Single precision cannot overflow for vector norms below this limit.
_SINGLE_PRECISION_LIMIT = 1e15


@dataclass(frozen=True)
class TileScorer:
    """Finds each query's top ``k`` candidates, ranked by score rounded to ``digits``, then by candidate id."""

    k: int
    metric: str
    exclude_self: bool
    digits: int | None

    @property
    def keep(self) -> int:
        """Number of matches to retrieve, including one extra if self-matches are excluded."""
        return self.k + self.exclude_self

    @property
    def tolerance(self) -> float:
        """Upper bound on the difference between two scores that tie after rounding."""
        return 1e-12 + (0 if self.digits is None else 10.0**-self.digits)

    def best_matches(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top matches, pruning those that cannot reach ``floor``, its threshold from a prior pass."""
        if not queries.num_rows:
            return pa.table({})
        shard = shard.sort_by("candidate_id")
        unique_queries, inverse_idx = _distinct_rows(self._matrix(queries["vector"]))
        thresholds = np.full(len(unique_queries), np.inf)
        np.minimum.at(thresholds, inverse_idx, queries["floor"].to_numpy())
        top_idx, scores = (
            result[inverse_idx]
            for result in self._search(unique_queries, thresholds, shard["vector"])
        )

        is_match = top_idx >= 0
        if self.exclude_self:
            self_idx = (
                pc.index_in(queries["query_id"], shard["candidate_id"])
                .fill_null(-1)
                .to_numpy()
            )
            is_match &= top_idx != self_idx[:, None]
        ranks = is_match.cumsum(axis=1, dtype=np.int32)
        match_idx = np.nonzero(is_match & (ranks <= self.k))
        return pa.table(
            {
                "group": queries["group"].take(match_idx[0]),
                "query_id": queries["query_id"].take(match_idx[0]),
                "position": ranks[match_idx],
                "candidate_id": shard["candidate_id"].take(top_idx[match_idx]),
                "score": scores[match_idx],
                "rounded_score": self._rounded(scores[match_idx]),
            }
        )

    def best_packed_matches(self, tiles: pa.Table, shard: pa.Table) -> pa.Table:
        """Run ``best_matches`` on tiles and a shard that are each packed into one row with a ``members`` list."""
        queries, candidates = (
            pa.Table.from_struct_array(pc.list_flatten(table["members"]))
            for table in (tiles, shard)
        )
        group = tiles["group"].take(np.zeros(queries.num_rows, int))
        return self.best_matches(queries.append_column("group", group), candidates)

    def _search(
        self, queries: np.ndarray, thresholds: np.ndarray, vectors: pa.ChunkedArray
    ) -> list[np.ndarray]:
        """Return the row indices (padded with -1) and scores of each query's top candidates."""
        candidates = self._matrix(vectors, queries.shape[1])
        candidate_mask = (
            candidates.any(axis=1)
            if self.metric == COSINE
            else vectors.is_valid().to_numpy()
        )
        query_mask = queries.any(axis=1) | (self.metric != COSINE)
        top_idx = np.full((len(queries), self.keep), -1)
        scores = np.zeros(top_idx.shape)
        for rows, columns in self._shortlists(
            queries, thresholds, candidates, candidate_mask, query_mask
        ):
            # Matrix multiplication rounding error varies by cell. Recompute each pair separately so that
            # identical vectors get identical scores and scores are symmetric.
            dots = (queries[rows] * candidates[columns]).sum(axis=1)
            exact_scores = self._score(
                np.where(query_mask[rows] & candidate_mask[columns], dots, -np.inf)
            )
            order = np.lexsort((columns, -self._rounded(exact_scores), rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            in_top_k = ranks < self.keep
            top_idx[rows[in_top_k], ranks[in_top_k]] = columns[order[in_top_k]]
            scores[rows[in_top_k], ranks[in_top_k]] = exact_scores[order[in_top_k]]
        return [top_idx, scores]

    def _shortlists(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        candidates: np.ndarray,
        candidate_mask: np.ndarray,
        query_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and candidate indices of possible top-k pairs, in ascending query order.

        Dot products use single precision where safe. Every threshold is lowered by ``error_bound`` to allow
        for their rounding error.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        max_candidate_norm = np.linalg.norm(candidates, axis=1).max()
        dtype = (
            np.float32
            if max(query_norms.max(), max_candidate_norm) < _SINGLE_PRECISION_LIMIT
            else np.float64
        )
        error_bound = (
            (queries.shape[1] + 2)
            * np.finfo(dtype).eps
            * query_norms
            * max_candidate_norm
        )
        num_bands = min(len(candidates), max(_BANDS, self.keep))
        padded = np.zeros(
            (queries.shape[1], len(candidates) + -len(candidates) % num_bands), dtype
        )
        padded[:, : len(candidates)] = candidates.T
        invalid_columns = np.append(
            np.flatnonzero(~candidate_mask), np.arange(len(candidates), padded.shape[1])
        )

        batch_size = max(1, _MAX_MATRIX_CELLS // len(candidates))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            approx_dots = queries[batch].astype(dtype) @ padded
            approx_dots[:, invalid_columns] = -np.inf
            approx_dots[~query_mask[batch]] = -np.inf
            banded_dots = approx_dots.reshape(len(approx_dots), -1, num_bands)
            band_maxima = banded_dots.max(axis=1)
            batch_thresholds = thresholds[batch]
            if num_bands >= self.keep:
                kth_lower_bound = (
                    np.partition(band_maxima, -self.keep)[:, -self.keep]
                    - error_bound[batch]
                )
                batch_thresholds = np.maximum(
                    batch_thresholds, self._score(kth_lower_bound)
                )
            min_dots = (self._least_dot(batch_thresholds) - error_bound[batch])[:, None]
            rows, band_idx = np.nonzero(band_maxima >= min_dots)
            hits, offsets = np.nonzero(banded_dots[rows, :, band_idx] >= min_dots[rows])
            columns = offsets * num_bands + band_idx[hits]
            in_bounds = columns < len(candidates)
            yield start + rows[hits][in_bounds], columns[in_bounds]

    def _matrix(
        self, vectors: pa.ChunkedArray, dimensions: int | None = None
    ) -> np.ndarray:
        """Stack vectors as matrix rows, filling null vectors with zeros and L2-normalizing for cosine."""
        is_valid = vectors.is_valid().to_numpy()
        values = vectors.combine_chunks().flatten().to_numpy()
        matrix = np.zeros((len(vectors), dimensions or len(values) // len(vectors)))
        matrix[is_valid] = values.reshape(-1, matrix.shape[1])
        if self.metric == COSINE:
            norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
            np.divide(matrix, norms, out=matrix, where=norms > 0)
        return matrix

    def _score(self, dots: np.ndarray) -> np.ndarray:
        if self.metric == COSINE:
            return 1 + np.clip(dots, -1, 1)
        if self.metric == SIGMOID_DOT:
            with np.errstate(over="ignore"):
                return 1 / (1 + np.exp(-dots))
        return dots

    def _least_dot(self, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the dot product needed to tie or beat each score."""
        min_scores = scores - self.tolerance * np.maximum(1, np.abs(scores))
        if self.metric == DOT:
            return min_scores
        with np.errstate(divide="ignore", invalid="ignore"):
            dots = (
                min_scores - 1
                if self.metric == COSINE
                else np.log(min_scores / (1 - min_scores))
            )
        return np.where(min_scores > 0, dots, -np.inf)

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        return scores if self.digits is None else np.round(scores, self.digits)


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and the inverse indices that reconstruct the original matrix."""
    row_bytes = matrix.view(
        np.dtype((np.void, matrix.itemsize * matrix.shape[1]))
    ).ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[unique_idx], inverse_idx


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
