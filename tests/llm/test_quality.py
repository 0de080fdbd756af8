"""Tests for the quality classifier: exact k-nearest-neighbour voting and generalisation to held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flintmill.llm import queries
from flintmill.llm.quality.classifier import fit_quality_classifier
from flintmill.llm.quality.neighbours import LabelledSpace
from flintmill.llm.quality.terms import count_terms
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import get_physical_plan, read_rows


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    return prose(seed, 60).upper().replace(" ", "!!! ")


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_term_counts_are_independent_of_batching():
    texts = [
        b"",
        b"one",
        b"a b a b a b\nc",
        b" \n ",
        prose(1, 300).encode(),
        make_low_quality_text(2).encode(),
        b"a b a b",
    ]
    batch_counts = count_terms(texts)
    assert (batch_counts == np.vstack([count_terms([text]) for text in texts])).all()
    assert batch_counts[2, -6:].tolist() == [3, 4, 3, 3, 3, 1]
    assert not batch_counts[[0, 3]].any()


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    counts = rng.poisson(1, (700, 40)).astype(np.float32)
    train_labels = rng.integers(0, 2, 700)
    space = LabelledSpace.fit(counts, train_labels, dimensions=8)
    expected = []
    for cosines in space.vectors.astype(np.int64) @ space.vectors.astype(np.int64).T:
        neighbour_mask = cosines >= sorted(cosines)[-5]
        expected.append(
            np.average(
                train_labels[neighbour_mask], weights=cosines[neighbour_mask] ** 8.0
            )
        )
    assert space.vote(counts, neighbours=5) == pytest.approx(expected)


def test_classifies_unlabelled_documents(spark):
    texts = [
        prose(seed, 60) if seed % 4 else make_low_quality_text(seed)
        for seed in range(64)
    ]
    docs = make_corpus(spark, [*texts, None, " "])
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(40)] + [
        (None, 0),
        (50, None),
        (51, 7),
        (999, 0),
    ]
    scored = fit_quality_classifier(docs, labels(spark, label_rows)).score(docs)
    assert collect_by_id(scored, "score") == [
        float(seed % 4 > 0) for seed in range(64)
    ] + [0.75, 0.75]
    assert "Exchange" not in get_physical_plan(scored)
    assert (
        get_physical_plan(scored.where("predicted = 1")).count(") ArrowEvalPython") == 1
    )


def test_includes_tied_neighbours_and_averages_duplicate_labels(spark):
    docs = make_corpus(spark, ["the same text"] * 4)
    train_labels = labels(spark, [(0, 1), (1, 0), (2, 0), (3, 1), (3, 0)])
    classifier = fit_quality_classifier(docs, train_labels, neighbours=1)
    assert collect_by_id(classifier.score(docs), "score") == [pytest.approx(0.375)] * 4


def test_learns_minority_class_from_two_examples(spark):
    docs = make_corpus(
        spark,
        [
            make_low_quality_text(seed) if seed in (0, 1, 30) else prose(seed, 60)
            for seed in range(32)
        ],
    )
    classifier = fit_quality_classifier(
        docs, labels(spark, [(seed, int(seed > 1)) for seed in range(30)])
    )
    assert collect_by_id(classifier.score(docs, threshold=0.3), "predicted")[30:] == [
        0,
        1,
    ]


def test_respects_max_examples_and_handles_empty_labels(spark):
    docs = make_corpus(spark, [prose(seed, 9) for seed in range(30)])
    train_labels = labels(spark, [(seed, 1) for seed in range(300)])
    assert (
        len(
            fit_quality_classifier(
                docs.union(docs), train_labels, max_examples=12
            ).space.vectors
        )
        == 12
    )
    assert set(
        collect_by_id(
            fit_quality_classifier(docs, train_labels.limit(0)).score(docs), "score"
        )
    ) == {0.5}


def test_query_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )

    rows = [
        row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
