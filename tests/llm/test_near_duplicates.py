"""Tests for MinHash similarity estimates and near-duplicate clustering against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from flintmill.llm import queries
from flintmill.llm.near_duplicates.components import connected_components
from flintmill.llm.near_duplicates.grouping import (
    find_near_duplicates,
    select_representatives,
)
from flintmill.llm.near_duplicates.sketching import MinHashSketcher
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import collect_by_id, make_corpus, prose, words
from tests.support import read_rows


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_duplicate_clusters(texts):
    """Return each text's shingle count and the lowest index in its cluster, using all-pairs Jaccard similarity."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    return list(
        zip(map(len, shingles), reference_connected_components(len(shingles), edges))
    )


def apply_random_edits(tokens, seed, num_edits):
    rng, edited = random.Random(seed), list(tokens)
    for i in rng.sample(range(len(tokens)), num_edits):
        edited[i] = rng.choice(["this", "that"])
    return " ".join(edited)


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(union):
    sketcher = MinHashSketcher()
    elements = np.random.default_rng(union).integers(0, 2**64, (100, union), np.uint64)
    full_sketches = sketcher.sketches(list(elements))
    subset_sketches = sketcher.sketches(list(elements[:, union // 4 :]))
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert similarity.mean() == pytest.approx(0.75, abs=0.01)
    assert similarity.std() < 1.2 * np.sqrt(0.75 * 0.25 / sketcher.bins)
    assert (
        (sketcher.band_keys(full_sketches) == sketcher.band_keys(subset_sketches))
        .any(axis=1)
        .all()
    )


def test_threshold_is_exact_and_short_texts_have_one_shingle(spark):
    tokens = words(1, 104)
    texts = [
        *map(" ".join, (tokens, tokens[:79], tokens[26:])),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    expected = [
        (100, 0),
        (75, 0),
        (74, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
        (1, 7),
        (0, 8),
        (0, 9),
        (0, 10),
    ]
    assert (
        collect_by_id(
            find_near_duplicates(make_corpus(spark, texts)),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def test_clusters_match_reference_for_chains_variants_and_shared_passages(
    spark, large_table_plans
):
    tokens, passage = words(2, 400), prose(3, 70)
    texts = [" ".join(tokens[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(words(4, 120), seed, 1 + seed % 6) for seed in range(200)
    ]
    texts += [f"{passage} {prose(seed, 8 + seed % 30)}" for seed in range(100, 220)]
    texts += [prose(5, 30_000), prose(5, 29_000)] + [prose(6, 20)] * 150
    random.Random(0).shuffle(texts)
    clusters = find_near_duplicates(make_corpus(spark, texts), block_shingles=4096)
    assert collect_by_id(
        clusters, "n_shingles", "component_id"
    ) == reference_duplicate_clusters(texts)


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(60, 300), rng.randrange(60, 300)) for _ in range(150)),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == [
        pair
        for pair in enumerate(reference_connected_components(300, edges))
        if pair[0] != pair[1]
    ]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1, 50), prose(2, 50)
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (8, text_a + " more"),
        (None, text_b),
        (None, text_b),
        (9, None),
        (10, None),
    ]
    deduplicated = select_representatives(
        find_near_duplicates(
            create_local_dataframe(spark, rows, "doc_id long, text string")
        )
    )
    assert sorted(deduplicated.select("doc_id", "text").collect(), key=str) == [
        (10, None),
        (7, text_a),
        (9, None),
        (None, text_b),
    ]


def test_query_matches_reference_clusters(spark, small_dir):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    clusters = reference_duplicate_clusters([row["text"] for row in docs])
    expected = [
        (size, docs[root]["doc_id"], root == i)
        for i, (size, root) in enumerate(clusters)
    ]
    assert (
        collect_by_id(
            queries.near_duplicate_classes(spark, small_dir),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
