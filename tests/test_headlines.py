"""Tests for headline text features and classifiers."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from flintmill.ml import classifiers, tabular
from flintmill.plans.headlines import classification, queries, sql
from flintmill.sources.csv_files import write_csv
from flintmill.sources.tables import create_local_dataframe, load_table
from tests.baselines import squared_distances
from tests.support import check_query, read_rows, sql_cases


@sql_cases(
    (queries.headline_category_counts, sql.CATEGORY_COUNTS),
    (queries.headline_words, sql.WORDS),
    (queries.headline_tokens, sql.TOKENS),
    (queries.headline_vocabulary, sql.VOCABULARY),
    (queries.headline_tf_idf, sql.TERM_WEIGHTS),
    (queries.headline_telling_terms, sql.DISTINCTIVE_TERMS),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_stratified_sample_uses_per_category_rates(spark, sample_dir):
    sampled_counts = Counter(
        row.category
        for row in queries.headline_stratified_sample(spark, sample_dir).collect()
    )
    totals = Counter(
        row["category"]
        for row in read_rows(sample_dir, "headlines")
        if row["title"] is not None
    )
    assert set(sampled_counts) == set(classification.CATEGORIES)
    for category, rate in classification.SAMPLING_FRACTIONS.items():
        assert abs(sampled_counts[category] - totals[category] * rate) <= 4 * math.sqrt(
            totals[category] * rate * (1 - rate)
        )


def test_hashed_counts_sum_to_token_count_and_are_idf_weighted(spark, data_dir):
    _, token_counts, counts, weights = map(
        np.array, zip(*queries.headline_hashed_features(spark, data_dir).collect())
    )
    assert counts.shape[1] == 20 and (counts.sum(axis=1) == token_counts).all()
    assert np.allclose(
        weights, counts * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    )


def test_title_embeddings_are_closer_within_category(spark, sample_dir):
    rows = queries.headline_word_vectors(spark, sample_dir).collect()
    points = np.array([row[3:] for row in rows])
    categories = np.array([row.category for row in rows])
    assert points.min(axis=0).tolist() == [0, 0, 0] and points.max(axis=0).tolist() == [
        1,
        1,
        1,
    ]
    distances = np.sqrt(squared_distances(points, points))
    same_category = categories[:, None] == categories
    assert (
        distances[same_category & ~np.eye(len(rows), dtype=bool)].mean()
        < distances[~same_category].mean()
    )


def test_naive_bayes_predicts_highest_scoring_category(spark, data_dir):
    tokens_by_id = {
        row.headline_id: row.tokens
        for row in queries.headline_tokens(spark, data_dir).collect()
    }
    rows = queries.headline_naive_bayes_job(spark, data_dir).collect()
    assert sorted(row.headline_id for row in rows) == sorted(tokens_by_id)

    title_counts = Counter()
    term_counts = defaultdict(Counter)
    for row in rows:
        if row.split == "train":
            title_counts[row.category] += 1
            term_counts[row.category].update(tokens_by_id[row.headline_id])
    vocabulary = set().union(*term_counts.values())
    smoothed_totals = {
        category: counts.total() + len(vocabulary)
        for category, counts in term_counts.items()
    }
    for row in rows:
        known_tokens = [
            token for token in tokens_by_id[row.headline_id] if token in vocabulary
        ]
        scores = {
            category: math.log(count + 1)
            + sum(
                math.log((term_counts[category][token] + 1) / smoothed_totals[category])
                for token in known_tokens
            )
            for category, count in title_counts.items()
        }
        assert scores[row.prediction] == pytest.approx(max(scores.values()), abs=1e-9)


def test_one_vs_rest_beats_majority_class_baseline(spark, sample_dir):
    test_pdf = (
        queries.headline_one_vs_rest(spark, sample_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert (test_pdf["prediction"] == test_pdf["category"]).mean() >= test_pdf[
        "category"
    ].value_counts(normalize=True).max() + 0.05


def test_classifier_comparison_covers_every_vectorizer(spark, sample_dir, tmp_path):
    write_csv(load_table(spark, sample_dir, "headlines"), str(tmp_path / "headlines"))
    report = classification.run_classification_job(
        spark, str(tmp_path / "headlines")
    ).collect()
    category_counts = Counter(
        row.category for row in queries.headline_tokens(spark, sample_dir).collect()
    )

    vectorizers = ["hashed_counts", "tf_idf", "word_vectors"]
    names = [family.name for family in classifiers.ALL_FAMILIES]
    assert [row[:2] for row in report] == [
        (vectorizer, name) for vectorizer in vectorizers for name in names
    ]
    assert {row.used_rows for row in report} == {category_counts.total()} and len(
        {row.test_rows for row in report}
    ) == 1
    for row in report:
        assert (
            row.skipped
            == (row.accuracy_pct is None)
            == (row.classifier in ("linear_svc", "boosted_trees"))
        )
    majority_baseline = 100 * max(category_counts.values()) / category_counts.total()
    accuracies = [row.accuracy_pct for row in report if not row.skipped]
    assert (
        min(accuracies) >= majority_baseline - 6
        and max(accuracies) >= majority_baseline + 5
    )


def test_any_two_categories_are_treated_as_binary_classification(spark, tmp_path):
    """Use synthetic titles."""
    titles = {
        "b": "Shares fall as banks merge",
        "t": "New phone gets faster chip",
        "junk": "Unusable",
    }
    rows = [
        (row_id, title, None, category)
        for row_id, (category, title) in enumerate([*titles.items()] * 40)
    ]
    write_csv(
        create_local_dataframe(spark, rows, classification.HEADLINE_SCHEMA),
        str(tmp_path / "headlines"),
    )
    families = [
        replace(classifiers.LINEAR_SVC, grid={"maxIter": (5,)}),
        replace(classifiers.NAIVE_BAYES, grid={}),
    ]
    report_df = classification.run_classification_job(
        spark, str(tmp_path / "headlines"), families
    )
    hashed_df = report_df.where("vectorizer = 'hashed_counts'").select(
        "classifier", "skipped", "used_rows", "accuracy_pct"
    )
    assert hashed_df.collect() == [
        ("linear_svc", False, 80, 100),
        ("naive_bayes", False, 80, 100),
    ]


def test_vectorizers_share_fit_concurrency_limit(spark, tmp_path, monkeypatch):
    """Use synthetic titles."""
    titles = {"b": "Shares fall as banks merge", "t": "New phone gets faster chip"}
    rows = [
        (row_id, title, None, category)
        for row_id, (category, title) in enumerate([*titles.items()] * 40)
    ]
    write_csv(
        create_local_dataframe(spark, rows, classification.HEADLINE_SCHEMA),
        str(tmp_path / "headlines"),
    )
    fit_slots = []
    monkeypatch.setattr(
        tabular,
        "compare_classifiers",
        lambda training, *_: fit_slots.append(training.fit_slots) or [],
    )
    classification.run_classification_job(spark, str(tmp_path / "headlines"))
    assert len(fit_slots) == 3 and len(set(fit_slots)) == 1
