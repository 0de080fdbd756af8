"""Tests for the vector search matrix kernel against a brute-force, double-precision ranking."""

import numpy as np
import pyarrow as pa
import pytest

from flintmill.operators.tile_scoring import COSINE, DOT, SIGMOID_DOT, TileScorer

K = 7


def best_matches(metric, queries, candidates, floor=-np.inf):
    query_tile = pa.table(
        {
            "group": [0] * len(queries),
            "query_id": range(len(queries)),
            "vector": queries.tolist(),
            "floor": [floor] * len(queries),
        }
    )
    candidate_shard = pa.table(
        {"candidate_id": range(len(candidates)), "vector": candidates.tolist()}
    )
    return (
        TileScorer(K, metric, exclude_self=False, digits=None)
        .best_matches(query_tile, candidate_shard)
        .to_pandas()
    )


def reference_score_matrix(metric, queries, candidates):
    if metric == COSINE:
        queries, candidates = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for matrix in (queries, candidates)
        )
    dot_products = (queries[:, None] * candidates).sum(axis=2)
    if metric == SIGMOID_DOT:
        return 1 / (1 + np.exp(-dot_products.clip(-700, 700)))
    return 1 + dot_products.clip(-1, 1) if metric == COSINE else dot_products


@pytest.mark.parametrize("metric", [COSINE, SIGMOID_DOT, DOT])
@pytest.mark.parametrize("count", [3, K, 256, 1000])
@pytest.mark.parametrize("scale, spread", [(1, 1), (1, 1e-7), (1e-25, 1), (1e30, 1)])
def test_candidate_pruning_preserves_exact_top_k(metric, count, scale, spread):
    """Cover float32 limits: a spread of 1e-7 is too small to resolve, and the extreme scales underflow and overflow."""
    rng = np.random.default_rng(count)
    queries = scale * rng.normal(size=(40, 25))
    candidates = scale * (rng.normal(size=25) + spread * rng.normal(size=(count, 25)))
    expected = np.argsort(
        -reference_score_matrix(metric, queries, candidates), axis=1, kind="stable"
    )[:, :K]
    actual = best_matches(metric, queries, candidates).pivot(
        index="query_id", columns="position", values="candidate_id"
    )
    assert actual.to_numpy().tolist() == expected.tolist()


def test_scores_queries_across_multiple_matmul_batches():
    queries, candidates = np.random.default_rng(14).normal(size=(2, 1500, 3))
    matches = best_matches(DOT, queries, candidates)
    assert (
        matches.query("position == 1")["candidate_id"].tolist()
        == (queries @ candidates.T).argmax(axis=1).tolist()
    )


def test_excludes_matches_below_score_threshold():
    matches = best_matches(DOT, np.array([[1.0]]), np.arange(10.0)[:, None], floor=7.0)
    assert matches["score"].tolist() == [9, 8, 7]
