"""Tests for profiling, feature preparation and classification of heart exams."""

import logging
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from flintmill.ml import classifiers
from flintmill.ml.metrics import compute_confusion_matrix
from flintmill.operators.sampling import get_test_rows, split_rows
from flintmill.plans.heart import classification, queries, sql
from flintmill.plans.heart.classification import FEATURES
from flintmill.sources.csv_files import write_csv
from flintmill.sources.tables import load_table
from tests.baselines import logistic_accuracy, is_within_rank_error
from tests.support import assert_same_rows, check_query, read_rows, sql_cases


@sql_cases(
    (queries.heart_null_profile, sql.NULL_PROFILE),
    (queries.heart_distribution_profile, sql.DISTRIBUTION_PROFILE),
    (queries.heart_feature_preparation, sql.PREPARED_FEATURES),
    (queries.heart_chi_square_selection, sql.CHI_SQUARE_RANKING),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_tail_percentiles_are_within_rank_error(spark, data_dir):
    exams = read_rows(data_dir, "heart_records")
    for feature, count, p01, p99 in queries.heart_tail_percentiles(
        spark, data_dir
    ).collect():
        values = [
            exam[feature]
            for exam in exams
            if exam[feature] is not None and math.isfinite(exam[feature])
        ]
        assert (
            count == len(values)
            and is_within_rank_error(p01, values, 0.01, 1e-4)
            and is_within_rank_error(p99, values, 0.99, 1e-4)
        )


@pytest.fixture(scope="module")
def exams(spark, sample_dir):
    valid_df = load_table(spark, sample_dir, "heart_records").where(
        classification.is_valid_exam()
    )
    return split_rows(
        valid_df,
        classification.KEY_COLUMNS,
        classification.TRAIN_FRACTION,
        classification.SPLIT_SEED,
    )


def reference_accuracy(exams_df, features=FEATURES):
    pdf = exams_df.toPandas()
    train_mask = (pdf["split"] == "train").to_numpy()
    return logistic_accuracy(
        pdf[features].to_numpy(float), pdf["target"].to_numpy(), train_mask, ~train_mask
    )


def test_saved_models_reproduce_reported_accuracy(
    spark, sample_dir, exams, tmp_path, caplog
):
    """Use only the first hyperparameter combination of each family; tuning is tested separately."""
    write_csv(load_table(spark, sample_dir, "heart_records"), str(tmp_path / "exams"))
    families = [
        replace(family, grid={name: values[:1] for name, values in family.grid.items()})
        for family in classifiers.ALL_FAMILIES
    ]
    with caplog.at_level(logging.INFO, "flintmill"):
        report_df = classification.run_classification_job(
            spark, f"{tmp_path}/exams", f"{tmp_path}/models", families
        )
    assert all(
        phrase in caplog.text
        for phrase in ("Nulls per column", "rows dropped", "is negative", "419 weights")
    )

    test_df = get_test_rows(exams)
    majority_baseline = (
        max(test_df.where("target = 0").count(), test_df.where("target = 1").count())
        / test_df.count()
    )
    min_accuracy = (majority_baseline + reference_accuracy(exams)) / 2 - 0.03
    assert report_df.count() == 8
    for row in report_df.collect():
        assert (row.used_rows, row.test_rows) == (exams.count(), test_df.count())
        assert row.accuracy_pct >= 100 * min_accuracy, row.classifier
        if row.classifier in ("one_vs_rest", "boosted_trees"):
            saved_model = PipelineModel.load(str(tmp_path / "models" / row.classifier))
            assert (
                compute_confusion_matrix(
                    saved_model.transform(test_df), "target"
                ).correct
                == row.correct_rows
            )


def test_logistic_accuracy_is_close_to_converged_baseline(spark, sample_dir, exams):
    predictions_df = queries.heart_logistic_predictions(spark, sample_dir)
    assert predictions_df.count() == exams.count()
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in predictions_df.collect()
    )
    assert (
        compute_confusion_matrix(get_test_rows(predictions_df), "target").accuracy
        >= reference_accuracy(exams) - 0.03
    )


def test_refit_accuracy_matches_baseline_on_selected_features(spark, sample_dir, exams):
    top_six_refit, full_refit = sorted(
        queries.heart_selected_refit(spark, sample_dir).collect()
    )
    assert top_six_refit.features == full_refit.features[:6] and sorted(
        full_refit.features
    ) == sorted(FEATURES)
    for refit in (top_six_refit, full_refit):
        assert refit.accuracy_pct == pytest.approx(
            100 * reference_accuracy(exams, refit.features), abs=6
        )


def test_cross_validation_scores_every_depth_on_same_folds(spark, awkward_dir):
    rows = queries.heart_cross_validation(spark, awkward_dir).collect()
    fold_sizes = {(row.fold, row.tp + row.fn, row.tn + row.fp) for row in rows}
    assert len(rows) == 9 and len(fold_sizes) == 3
    assert (
        sum(positives + negatives for _, positives, negatives in fold_sizes)
        == rows[0].used_rows
    )
    for row in rows:
        positive_f1, negative_f1 = (
            correct * 2 / (correct * 2 + row.fp + row.fn)
            for correct in (row.tp, row.tn)
        )
        assert row.weighted_f1 == pytest.approx(
            np.average(
                [positive_f1, negative_f1], weights=[row.tp + row.fn, row.tn + row.fp]
            )
        )
    best_depth = min(rows, key=lambda row: (-row.mean_f1, row.max_depth)).max_depth
    assert all(row.best == (row.max_depth == best_depth) for row in rows)


def test_reported_coefficients_classify_prepared_exams(spark, sample_dir, exams):
    prepared_pdf = queries.heart_feature_preparation(spark, sample_dir).toPandas()
    coefficients_pdf = queries.heart_model_coefficients(spark, sample_dir).toPandas()
    assert len(coefficients_pdf) == 56
    for model_name, model_pdf in coefficients_pdf.groupby("model"):
        weights = model_pdf.set_index("term")["coefficient"]
        predicted_positive = (
            prepared_pdf[FEATURES] @ weights[FEATURES] + weights["intercept"] > 0
        )
        actual_positive = prepared_pdf["target"] == (
            0 if model_name == "one_vs_rest_0" else 1
        )
        assert (predicted_positive == actual_positive).mean() >= reference_accuracy(
            exams
        ) - 0.05
        assert (
            model_pdf.dropna()
            .sort_values("position")["coefficient"]
            .is_monotonic_decreasing
        )


def test_importances_sum_to_one_and_favour_predictive_features(spark, sample_dir):
    importances = queries.heart_feature_importances(spark, sample_dir).toPandas()
    assert importances.groupby("model")["importance"].sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    assert not set(importances.query("position == 1")["feature"]) & {
        "fbs",
        "restecg",
        "chol",
    }


def test_importances_match_per_tree_impurity_reductions(
    spark, sample_dir, tmp_path, monkeypatch
):
    models, original_fit_each = {}, queries._fit_each
    monkeypatch.setattr(
        queries,
        "_fit_each",
        lambda *args: models.update(original_fit_each(*args)) or models,
    )
    importances_df = queries.heart_feature_importances(spark, sample_dir)
    expected = []
    for name, model in models.items():
        model.save(str(tmp_path / name))
        node_rows = pq.read_table(tmp_path / name / "data").to_pylist()
        reductions = np.zeros(
            (1 + max(row.get("treeID", 0) for row in node_rows), len(FEATURES))
        )
        for tree_id, node in (
            (row.get("treeID", 0), row.get("nodeData", row)) for row in node_rows
        ):
            if node["leftChild"] >= 0:
                reductions[tree_id, node["split"]["featureIndex"]] += (
                    node["gain"] * node["rawCount"]
                )
        # Boosted trees are weighted by impurity reduction; other models weight each tree equally.
        totals = (
            reductions
            if name == "boosted_trees"
            else reductions / reductions.sum(axis=1)[:, None]
        ).sum(axis=0)
        ranked = sorted(
            zip(FEATURES, (totals / totals.sum()).tolist()),
            key=lambda pair: (-pair[1], pair[0]),
        )
        expected += [
            (name, *pair, position) for position, pair in enumerate(ranked, start=1)
        ]
    assert len(expected) == 39
    assert_same_rows(importances_df, expected)


def test_classifier_families_define_expected_param_grids():
    assert {family.name: dict(family.grid) for family in classifiers.ALL_FAMILIES} == {
        "logistic": {"maxIter": (10, 15, 20)},
        "one_vs_rest": {"regParam": (0.1, 0.01)},
        "linear_svc": {"maxIter": (10, 15), "regParam": (0.1, 0.01)},
        "naive_bayes": {"smoothing": (0.0, 0.2, 0.4, 0.6)},
        "random_forest": {"maxDepth": (2, 5, 10)},
        "boosted_trees": {"maxIter": (10, 15, 50, 100)},
        "decision_tree": {"maxBins": (10, 20, 40, 80, 100)},
        "perceptron": {},
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.heart_perceptron_predictions,
        queries.heart_decision_tree_predictions,
        queries.heart_boosted_tree_predictions,
    ],
)
def test_model_accuracy_is_close_to_logistic_baseline(spark, sample_dir, exams, query):
    assert (
        compute_confusion_matrix(
            get_test_rows(query(spark, sample_dir)), "target"
        ).accuracy
        >= reference_accuracy(exams) - 0.07
    )


def test_saved_model_scores_exams_with_missing_values(spark, awkward_dir):
    predictions = dict(
        queries.heart_saved_model_predictions(spark, awkward_dir).collect()
    )
    assert predictions.keys() == {
        exam["exam_id"] for exam in read_rows(awkward_dir, "heart_records")
    }
    assert set(predictions.values()) == {0, 1}
    valid_rows = queries.heart_logistic_predictions(spark, awkward_dir).collect()
    assert all(predictions[row.exam_id] == row.prediction for row in valid_rows)

    breakdown = (
        queries.heart_prediction_breakdown(spark, awkward_dir)
        .where("breakdown = 'target_prediction'")
        .collect()
    )
    expected_counts = Counter(
        (row.target, row.prediction) for row in valid_rows if row.split == "test"
    )
    assert {
        (row.target, row.prediction): row.exams for row in breakdown
    } == expected_counts
