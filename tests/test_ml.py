"""Tests for feature engineering, tuning, metrics and models on small synthetic datasets."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, OneVsRestModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col, concat_ws, lit, pmod, xxhash64

from flintmill.ml import classifiers, training
from flintmill.ml.clustering import cluster_kmeans, sweep_cluster_count
from flintmill.ml.features import FeatureScaler, build_feature_pipeline
from flintmill.ml.metrics import (
    compute_confusion_matrix,
    compute_exact_auc,
    compute_regression_metrics,
)
from flintmill.ml.naive_bayes import fit_term_naive_bayes
from flintmill.ml.rules import Rule, RuleAugmentedEstimator
from flintmill.ml.silhouette import silhouette_by_group
from flintmill.ml.text import count_terms, build_text_pipeline
from flintmill.ml.tuning import compare_classifiers, cross_validate
from flintmill.ml.word_vectors import fit_word_vectors
from flintmill.sources.tables import create_local_dataframe
from tests.support import NAN, assert_same_rows, get_physical_plan


def make_examples(spark, points, labels):
    rows = zip(range(len(points)), points.tolist(), map(int, labels))
    df = create_local_dataframe(
        spark, rows, "id int, features array<double>, label int"
    )
    return df.withColumn("features", array_to_vector(col("features")))


@pytest.fixture(scope="module")
def checkerboard(spark):
    """Two classes in an XOR pattern, which no single split can separate."""
    points = np.random.default_rng(6).uniform(-1, 1, size=(600, 2))
    return make_examples(spark, points, (points[:, 0] > 0.3) != (points[:, 1] > 0.3))


@pytest.fixture(scope="module")
def blobs(spark):
    """Three well-separated classes."""
    labels = np.arange(150) % 3
    return make_examples(
        spark,
        9 * np.eye(3)[labels] + np.random.default_rng(7).uniform(size=(150, 3)),
        labels,
    )


def test_skew_transform_is_applied_only_when_output_is_finite(spark):
    skewed_values = [0.0] * 90 + [1.0] * 8 + [9.0, 500.0]
    df = create_local_dataframe(
        spark,
        [(x, -x, x - 1, 800 - x, 0.1) for x in skewed_values],
        "right double, left double, low double, high double, flat double",
    )
    model = FeatureScaler(inputCols=df.columns).fit(df)
    assert [treatment.curve for treatment in model.treatments] == [
        "log",
        "exp",
        None,
        None,
        None,
    ]
    row = model.transform(df.where("right = 1")).first()
    expected_left = (math.exp(-1) - math.exp(-500)) / (1 - math.exp(-500))
    assert row == pytest.approx(
        (math.log(2) / math.log(10), expected_left, 1 / 500, 499 / 500, 0.5)
    )


def test_saved_feature_pipeline_applies_fitted_transforms_to_new_rows(spark, tmp_path):
    schema = "size double, colour string, kind string"
    train_df = create_local_dataframe(
        spark, [(0.0, "red", "b"), (5.0, "blue", "b"), (10.0, "blue", "a")], schema
    )
    build_feature_pipeline(["size"], ["colour"], "kind", clip=True).fit(train_df).save(
        str(tmp_path / "model")
    )
    new_df = create_local_dataframe(
        spark, [(2.5, "red", "a"), (-4.0, "blue", "b"), (NAN, "green", "b")], schema
    )
    transformed = (
        PipelineModel.load(str(tmp_path / "model")).transform(new_df).collect()
    )
    assert [(row.label, *row.features.toArray()) for row in transformed] == [
        (1, 0.25, 1),
        (0, 0, 0),
        (0, 0.5, 1),
    ]


def test_cross_validation_selects_best_max_depth(checkerboard):
    with training.training_set(checkerboard, ["id"]) as train_set:
        tuned = cross_validate(
            replace(classifiers.RANDOM_FOREST, grid={"maxDepth": (1, 5)}), train_set
        )
    assert tuned.describe_setting() == "maxDepth=5"
    assert [sum(fold.rows for fold in trial.folds) for trial in tuned.trials] == [
        600,
        600,
    ]
    assert compute_confusion_matrix(tuned.model.transform(checkerboard)).accuracy > 0.9


def test_truncated_ensemble_matches_model_trained_with_fewer_iterations(checkerboard):
    with training.training_set(checkerboard, ["id"]) as train_set:
        small_model, large_model = (
            classifiers.BOOSTED_TREES.fit(train_set, {"maxIter": n}) for n in (2, 4)
        )
    truncated_model = classifiers.first_trees(large_model, {"maxIter": 2})
    assert (
        truncated_model.transform(checkerboard).collect()
        == small_model.transform(checkerboard).collect()
    )
    assert truncated_model.featureImportances == small_model.featureImportances


def test_model_is_reused_only_if_converged_within_max_iter(checkerboard):
    with training.training_set(checkerboard, ["id"]) as train_set:
        converged_model = classifiers.LOGISTIC.fit(train_set, {"maxIter": 100})
        num_iterations = converged_model.summary.totalIterations
        capped_model = classifiers.LOGISTIC.fit(train_set, {"maxIter": num_iterations})
    assert (
        classifiers.if_converged(converged_model, {"maxIter": num_iterations})
        is converged_model
    )
    assert (
        classifiers.if_converged(converged_model, {"maxIter": num_iterations - 1})
        is None
    )
    assert capped_model.coefficients.toArray() == pytest.approx(
        converged_model.coefficients.toArray()
    )


def test_single_row_is_fitted_without_tuning_trials(blobs):
    with training.training_set(blobs.where("id = 1"), ["id"]) as train_set:
        tuned = cross_validate(classifiers.DECISION_TREE, train_set)
    assert not tuned.trials and tuned.model.transform(blobs).first().prediction == 1


def test_repartition_is_deterministic_and_leaves_no_shuffle_in_plan(blobs):
    first_df, second_df = (
        training.repartition_deterministically(df.select("id"), ["id"])
        for df in (blobs, blobs.repartition(7))
    )
    assert first_df.collect() == second_df.collect()
    assert "Exchange" not in get_physical_plan(second_df)


def test_multiclass_skips_binary_classifiers_and_one_vs_rest_avoids_python_udfs(blobs):
    families = [
        classifiers.LINEAR_SVC,
        replace(classifiers.ONE_VS_REST, grid={"regParam": (0.1,)}),
    ]
    with training.training_set(blobs, ["id"], classes=3) as train_set:
        svc_result, ovr_result = compare_classifiers(
            train_set, blobs, families=families
        )
    assert svc_result.held_out is None and "two classes" in svc_result.skipped_because
    assert ovr_result.held_out.accuracy == 1

    predictions_df = ovr_result.tuned.model.transform(blobs).select("id", "prediction")
    expected_df = (
        OneVsRestModel(ovr_result.tuned.model.models)
        .transform(blobs)
        .select("id", "prediction")
    )
    assert predictions_df.collect() == expected_df.collect()
    assert "Python" not in get_physical_plan(predictions_df)


def test_large_training_sets_use_more_partitions_and_lower_fit_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        training.estimate_training_partitions(spark, 1000) == 2
        and training.estimate_fit_parallelism(spark, 1000) >= 100
    )
    assert training.estimate_training_partitions(spark, cores * 10**8) == 100 * cores
    assert training.estimate_fit_parallelism(spark, cores * 10**8) == 1


def test_partition_count_above_core_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert training.estimate_training_partitions(spark, cores * 10**6 + 1) == 2 * cores


def test_training_rejects_empty_input_and_too_many_classes(spark, blobs):
    with pytest.raises(ValueError, match="no rows"), training.training_set(
        blobs.limit(0), ["id"]
    ):
        pass
    with pytest.raises(ValueError, match="too many"):
        training.count_rows_by_class(spark.range(training.MAX_CLASSES + 1), "id")


def test_weighted_f1_matches_mllib(spark):
    pairs = (
        np.random.default_rng(8)
        .integers([0, 1], [3, 4], size=(80, 2))
        .astype(float)
        .tolist()
    )
    scored_df = create_local_dataframe(spark, pairs, "label double, prediction double")
    assert compute_confusion_matrix(scored_df).weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator().evaluate(scored_df)
    )
    assert compute_confusion_matrix(scored_df.limit(0)).accuracy is None


def test_auc_gives_half_credit_for_ties(spark, large_table_plans):
    rows = [
        ("a", 1, 3.0),
        ("a", 1, 2.0),
        ("a", 0, 2.0),
        ("a", 0, 1.0),
        ("a", 0, NAN),
        ("b", 1, 1.0),
        ("c", 2, 1.0),
    ]
    auc_df = compute_exact_auc(
        create_local_dataframe(spark, rows, "model string, label int, score double"),
        "label",
        "score",
        ["model"],
    )
    assert_same_rows(auc_df, [("a", 2, 2, 0.875), ("b", 1, 0, None), ("c", 0, 0, None)])


def test_regression_metrics_ignore_null_predictions(spark):
    rows = [
        ("a", 1.0, 2.0),
        ("a", 5.0, 4.0),
        ("a", 99.0, None),
        ("flat", 0.1, 0.1),
        ("flat", 0.1, 0.1),
    ]
    metrics_df = compute_regression_metrics(
        create_local_dataframe(spark, rows, "g string, y double, prediction double"),
        "y",
        by=["g"],
    )
    assert_same_rows(metrics_df, [("a", 2, 1.0, 0.75), ("flat", 2, 0.0, None)])


def test_last_matching_rule_takes_precedence_and_base_model_trains_only_on_unmatched_rows(
    spark, tmp_path
):
    rules = [
        Rule("x", "<", 10, 0),
        Rule("x", "<", 5, 1),
        Rule("absent", "=", 1, 9),
        Rule("x", "=", 20, 7),
    ]
    rows = [
        (3.0, 999.0),
        (7.0, -999.0),
        (None, 999.0),
        (10.0, 20.0),
        (15.0, 30.0),
        (35.0, 70.0),
    ]
    df = create_local_dataframe(spark, rows, "x double, label double")
    base_estimator = Pipeline(
        stages=[
            build_feature_pipeline(["x"], treat_skew=False, rescale=False),
            LinearRegression(),
        ]
    )
    RuleAugmentedEstimator(base_estimator, rules).fit(df).save(str(tmp_path / "model"))
    predictions_df = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(df)
        .select("rule_no", "prediction")
    )
    assert_same_rows(
        predictions_df,
        [(2, 1.0), (1, 0.0), (None, 40.0), (None, 20.0), (None, 30.0), (None, 70.0)],
    )


def test_rule_rejects_unsupported_operator():
    with pytest.raises(ValueError, match="!="):
        Rule("x", "!=", 1, 0)


@pytest.mark.parametrize("max_inline_groups", [256, 1])
def test_silhouette_matches_pairwise_reference(spark, max_inline_groups):
    rng = np.random.default_rng(9)
    labels = np.array([*rng.integers(0, 4, size=40), 4, 5, 5, 5, 6, 6, 6])
    points = np.vstack(
        [rng.normal(size=(41, 2)) + labels[:41, None], np.full((6, 2), 0.1)]
    )
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (num_other_members := (labels == label).sum() - 1) and label < 5:
            intra_dist = distances[i, labels == label].sum() / num_other_members
            inter_dist = min(
                distances[i, labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    expected = [
        (
            label,
            int((labels == label).sum()),
            scores[labels == label].mean(),
            scores.mean(),
        )
        for label in range(7)
    ]

    df = create_local_dataframe(
        spark, zip(labels.tolist(), *points.T.tolist()), "g int, x double, y double"
    )
    assert_same_rows(
        silhouette_by_group(df, "g", ["x", "y"], max_inline_groups), expected
    )


def test_silhouette_is_null_for_single_group(spark):
    df = create_local_dataframe(
        spark, [("a", 1.0), ("a", 2.0), (None, 3.0)], "g string, x double"
    )
    assert_same_rows(silhouette_by_group(df, "g", ["x"]), [("a", 2, None, None)])


def test_sweep_silhouette_peaks_at_true_cluster_count(blobs):
    results_by_k = sweep_cluster_count(blobs, ["id"], [2, 3, 4])
    assert max(results_by_k, key=lambda k: results_by_k[k].silhouette) == 3
    assert sorted(results_by_k[3].members.values()) == [50, 50, 50]


def test_identical_rows_form_one_cluster(spark):
    result = cluster_kmeans(
        make_examples(spark, np.full((5, 3), 2.5), [0] * 5), ["id"], k=3
    )
    assert (
        result.centres == [[2.5] * 3]
        and result.members[0] == 5
        and result.silhouette is None
    )


def test_saved_text_pipeline_transforms_unlabelled_titles(spark, tmp_path):
    titles_df = create_local_dataframe(
        spark,
        [("The U.S. and THEM", "b"), ("x", "e"), ("y", "e")],
        "title string, kind string",
    )
    build_text_pipeline("title", "kind", stop_words=["Them"]).fit(titles_df).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    assert model.transform(titles_df).select("tokens", "label").first() == (
        ["the", "us", "and"],
        1,
    )
    assert model.transform(titles_df.drop("kind")).first().words == [
        "the",
        "us",
        "and",
        "them",
    ]


def test_count_terms_avoids_shuffle(spark):
    rows = [(1, list("babcb")), (2, []), (3, None), (4, ["a"])]
    documents_df = create_local_dataframe(spark, rows, "id int, tokens array<string>")
    term_counts_df = count_terms(documents_df, ["id"])
    assert_same_rows(
        term_counts_df, [(1, "a", 1), (1, "b", 3), (1, "c", 1), (4, "a", 1)]
    )
    assert "Exchange" not in get_physical_plan(term_counts_df)


@pytest.fixture(scope="module")
def topics(spark):
    """Documents on two topics, with six common terms per topic and one unique term per document."""
    rng = np.random.default_rng(10)
    labels = (rng.random(400) < 0.4).astype(int).tolist()
    rows = [
        (
            doc_id,
            label,
            [
                f"{label}-{word}"
                for word in [f"rare{doc_id}", *rng.integers(0, 6, size=8)]
            ],
        )
        for doc_id, label in enumerate(labels)
    ]
    return create_local_dataframe(
        spark, rows, "id int, label int, tokens array<string>"
    )


def test_join_based_naive_bayes_matches_mllib(spark, topics, large_table_plans):
    rng = np.random.default_rng(11)
    vocabulary = [f"{label}-{word}" for label in (0, 1) for word in range(7)]
    mixed_topic_rows = [
        (doc_id, rng.choice(vocabulary, size=doc_id % 7).tolist())
        for doc_id in range(200)
    ]
    documents_df = create_local_dataframe(
        spark, mixed_topic_rows, "id int, tokens array<string>"
    )
    mllib_model = Pipeline(
        stages=[CountVectorizer(inputCol="tokens", outputCol="features"), NaiveBayes()]
    ).fit(topics)
    expected = (
        mllib_model.transform(documents_df)
        .select("id", col("prediction").cast("int"))
        .collect()
    )
    assert_same_rows(
        fit_term_naive_bayes(topics, "label").predict(documents_df), expected
    )


def test_word_vectors_cover_large_vocabulary_and_cluster_by_topic(
    spark, large_table_plans
):
    def make_topic_term(suffix):
        return concat_ws("-", col("id") % 2, suffix)

    common_terms = [
        make_topic_term(pmod(xxhash64("id", lit(position)), lit(6)))
        for position in range(3)
    ]
    rare_terms = make_topic_term(col("id") + 6), make_topic_term(-col("id") - 1)
    documents_df = spark.range(51_000).select(
        array(*common_terms, *rare_terms).alias("tokens")
    )
    terms, vectors, _ = zip(*fit_word_vectors(documents_df).table.rows.collect())
    topic_signs = {(term[0], vector[0] > 0) for term, vector in zip(terms, vectors)}
    assert len(terms) == 102_012 and np.abs(vectors)[:, 0].min() > 0.1
    assert topic_signs in ({("0", True), ("1", False)}, {("0", False), ("1", True)})


def test_word_vectors_span_top_eigenvectors_of_cooccurrence_matrix(spark):
    rng = np.random.default_rng(9)
    topic_words = rng.integers(0, 5, (800, 4)) + np.arange(800)[:, None] % 4 * 5
    texts = np.where(
        rng.random((800, 4)) < 0.8, topic_words, rng.integers(0, 20, (800, 4))
    )
    cooccurrences = sum(
        np.outer(tf, tf) - np.diag(tf)
        for tf in (np.bincount(text, minlength=20) for text in texts)
    )
    scale = cooccurrences.sum(axis=1, keepdims=True) ** -0.5
    top_eigenvectors = (
        scale * np.linalg.eigh(scale * cooccurrences * scale.T).eigenvectors[:, -4:-1]
    )

    documents_df = create_local_dataframe(
        spark,
        [([f"{word:02}" for word in text],) for text in texts],
        "tokens array<string>",
    )
    vectors = np.array(
        [
            row.vector
            for row in sorted(fit_word_vectors(documents_df).table.rows.collect())
        ]
    )
    assert (
        np.linalg.lstsq(top_eigenvectors, vectors)[1].sum() < 0.01 * (vectors**2).sum()
    )


@pytest.mark.parametrize(
    "texts, words", [([], 0), ([[], ["alone"], ["alone"], ["too"]], 2)]
)
def test_words_without_cooccurrences_get_zero_vectors(spark, texts, words):
    documents_df = create_local_dataframe(
        spark, [(text,) for text in texts], "tokens array<string>"
    )
    assert [
        row.vector
        for row in fit_word_vectors(documents_df, passes=2).table.rows.collect()
    ] == [[0, 0, 0]] * words


def test_document_embedding_is_mean_of_in_vocabulary_word_vectors(spark, topics):
    model = fit_word_vectors(topics)
    vectors = {row.term: np.array(row.vector) for row in model.table.rows.collect()}
    assert len(vectors) == 412

    tokens = ["0-1", "1-2", "1-2", "0-5"]
    documents_df = create_local_dataframe(
        spark,
        enumerate([tokens, ["new", *tokens[::-1]], []]),
        "id int, tokens array<string>",
    )
    forward_vec, reversed_vec, empty_vec = (
        row.vector for row in model.embed(documents_df).orderBy("id").collect()
    )
    assert (
        forward_vec
        == reversed_vec
        == pytest.approx(
            np.mean([vectors[token] for token in tokens], axis=0), abs=1e-8
        )
    )
    assert empty_vec == [0, 0, 0]


@pytest.fixture(scope="module")
def skewed_ratings(spark):
    """Synthetic ratings with skewed user and item IDs and duplicate user-item pairs."""
    rng = np.random.default_rng(14)
    users, items = (rng.zipf(1.3, (2, 4000)) % [[500], [200]]).tolist()
    rows = zip(users, (f"é{item}" for item in items), rng.integers(0, 6, 4000).tolist())
    return create_local_dataframe(spark, rows, "user long, item string, stars int")


def test_cross_validation_rejects_single_non_empty_fold(spark):
    with training.training_set(
        make_examples(spark, np.ones((1, 2)), [1]), ["id"]
    ) as train_set:
        with pytest.raises(ValueError, match="too few"):
            cross_validate(classifiers.RANDOM_FOREST, train_set)
