"""Tests for tiled vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from flintmill.operators.similarity import VectorSearch
from flintmill.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, read_rows


def tables(spark, items):
    df = create_local_dataframe(
        spark, items, "group string, id string, vector array<double>"
    )
    return df.withColumnRenamed("id", "query_id"), df.withColumnRenamed(
        "id", "candidate_id"
    )


def reference_pair_score(metric, query, candidate):
    if candidate is None:
        return -math.inf if metric == "dot" else 0.0
    dot = float(np.dot(query, candidate))
    norm_product = math.hypot(*query) * math.hypot(*candidate)
    if metric == "cosine":
        return 1 + dot / norm_product if norm_product else 0.0
    return dot if metric == "dot" else 1 / (1 + math.exp(-dot))


def brute_force_search(search, items):
    expected = []
    for group, query_id, query in items:
        scored = [
            (candidate_id, reference_pair_score(search.metric, query, candidate))
            for candidate_group, candidate_id, candidate in items
            if query
            and candidate_group == group
            and not (search.exclude_self and candidate_id == query_id)
        ]
        scored.sort(key=lambda match: (-round(match[1], search.digits), match[0]))
        expected += [
            (group, query_id, rank, *match)
            for rank, match in enumerate(scored[: search.k], start=1)
        ]
    return expected


@pytest.fixture(scope="module")
def items():
    """Several small groups and one large group with duplicate, zero, null and sigmoid-saturating vectors."""
    rng = np.random.default_rng(4)
    random_vectors = (
        rng.normal(size=(90, 4)) * rng.choice([0.3, 1, 4], size=(90, 1))
    ).tolist()
    large_group = [
        *random_vectors,
        *[[1.0, 1.0, 0.0, 0.0]] * 30,
        *[[0.0] * 4] * 8,
        *[None] * 8,
        [-1.0, -1.0, 0.0, 0.0],
    ]
    groups = {
        "hot": large_group,
        "gaps": [None, None, random_vectors[0]],
        "single": random_vectors[:1],
        "no vectors": [None],
        None: random_vectors[:6],
    }
    return [
        (group, f"{item_id}é", vector)
        for group, vectors in groups.items()
        for item_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


@pytest.mark.parametrize(
    "metric, exclude_self", [("cosine", True), ("sigmoid_dot", True), ("dot", False)]
)
@pytest.mark.parametrize("shard_size", [1000, 8])
def test_search_matches_brute_force(spark, items, metric, exclude_self, shard_size):
    search = VectorSearch(
        5, metric, exclude_self, digits=9, shard_size=shard_size, tile_size=40
    )
    assert_same_rows(
        search.top_matches(*tables(spark, items)), brute_force_search(search, items)
    )


def test_search_handles_shard_replicated_across_many_tiles(spark, items):
    search = VectorSearch(5, "sigmoid_dot", digits=9, tile_size=3)
    assert_same_rows(
        search.top_matches(*tables(spark, items)), brute_force_search(search, items)
    )


def test_search_handles_shards_smaller_than_k(spark, items, large_table_plans):
    search = VectorSearch(
        5, "cosine", exclude_self=True, digits=9, shard_size=3, tile_size=100
    )
    assert_same_rows(
        search.top_matches(*tables(spark, items)), brute_force_search(search, items)
    )


def test_search_prunes_distant_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    clustered_vectors = np.repeat(np.eye(8), 20, axis=0) + rng.normal(
        scale=0.02, size=(160, 8)
    )
    items = [
        ("all", f"{item_id:03}", vector)
        for item_id, vector in enumerate(clustered_vectors.tolist())
    ]
    route_counts = []
    original_visit = VectorSearch._visit

    def spy_on_visit(search, routes_df, *args):
        route_counts.append(routes_df.count())
        return original_visit(search, routes_df, *args)

    monkeypatch.setattr(VectorSearch, "_visit", spy_on_visit)
    search = VectorSearch(3, "cosine", digits=9, shard_size=20, tile_size=10)
    assert_same_rows(
        search.top_matches(*tables(spark, items)), brute_force_search(search, items)
    )
    assert route_counts == [16, 0]


def test_sharded_search_matches_brute_force_on_sample_vectors_in_single_group(
    spark, sample_dir
):
    vectors = [row["model_factor"] for row in read_rows(sample_dir, "product_vectors")]
    items = [
        ("all", f"{item_id:04}", vector)
        for item_id, vector in enumerate(vectors)
        if len(vector or ()) == 25
    ]
    search = VectorSearch(
        10, "cosine", exclude_self=True, digits=9, shard_size=40, tile_size=30
    )
    assert_same_rows(
        search.top_matches(*tables(spark, items)), brute_force_search(search, items)
    )


def test_search_rejects_unsupported_metric():
    with pytest.raises(ValueError, match="manhattan"):
        VectorSearch(1, "manhattan")
