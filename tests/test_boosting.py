"""Tests that gradient-boosted trees trained jointly across all folds match MLlib's models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, xxhash64

from flintmill.concurrency import map_concurrently
from flintmill.ml import boosting, classifiers
from flintmill.ml.training import training_set
from flintmill.ml.tuning import cross_validate


def make_noisy_examples(spark, num_rows):
    """Generate synthetic rows with noisy labels and four features: signed, sparse, three-valued and constant."""
    uniform = [xxhash64("id", lit(seed)) / 2.0**63 for seed in range(4)]
    features = (
        uniform[0],
        greatest(uniform[1] - 0.2, lit(0.0)),
        F.round(uniform[2]),
        lit(0.5),
    )
    label = features[0] * features[2] + features[1] > uniform[3]
    return spark.range(num_rows).select(
        "id", array_to_vector(array(*features)).alias("features"), label.alias("label")
    )


def predict_probabilities(model, df):
    return (
        classifiers.score_binary(model, df).select("probability").toPandas().to_numpy()
    )


@pytest.mark.parametrize("rows", [3000, 24_000])
def test_each_fold_model_matches_mllib(spark, rows, monkeypatch, tmp_path):
    """Only the larger dataset uses sampling to compute split thresholds."""
    monkeypatch.setattr(boosting, "_CHAINED_ROUNDS", 2)
    examples = make_noisy_examples(spark, rows)
    estimator = GBTClassifier(maxIter=3, maxDepth=3, seed=5)
    with training_set(examples, ["id"], folds=2) as training:
        models = boosting.fit_boosted_folds(estimator, training)
        mllib_models = map_concurrently(
            spark, lambda fold: estimator.fit(training.without_fold(fold)), [None, 0, 1]
        )
    models[None].save(str(tmp_path / "model"))
    for model, expected in zip(
        [GBTClassificationModel.load(str(tmp_path / "model")), models[0], models[1]],
        mllib_models,
    ):
        assert np.allclose(
            predict_probabilities(model, examples),
            predict_probabilities(expected, examples),
            rtol=0,
            atol=1e-12,
        )
        assert model.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray(), abs=1e-9
        )


def test_single_class_input_produces_single_leaf_trees(spark):
    examples = make_noisy_examples(spark, 40).withColumn("label", lit(1))
    with training_set(examples, ["id"], folds=2) as training:
        model = boosting.fit_boosted_folds(
            GBTClassifier(maxIter=2, maxDepth=2), training
        )[None]
    assert (
        model.totalNumNodes == 2 and predict_probabilities(model, examples).min() > 0.5
    )


def test_tuning_on_large_input_uses_one_pass_per_tree_level_for_all_folds(
    spark, monkeypatch
):
    model_family = replace(classifiers.BOOSTED_TREES, grid={"maxIter": (1, 2)})
    reduce_calls = []
    original_reduce = boosting.RDD.treeReduce
    with training_set(make_noisy_examples(spark, 24_000), ["id"]) as training:
        expected = cross_validate(model_family, training)
        monkeypatch.setattr(classifiers, "_JOINT_BOOSTING_ROWS", 24_000)
        monkeypatch.setattr(
            GBTClassifier,
            "_fit",
            lambda *_: pytest.fail("A fold was fitted on its own."),
        )
        monkeypatch.setattr(
            boosting.RDD,
            "treeReduce",
            lambda *args: reduce_calls.append(1) or original_reduce(*args),
        )
        actual = cross_validate(model_family, training)
    assert (actual.setting, actual.trials) == (expected.setting, expected.trials)
    assert len(reduce_calls) == 2 * 5 + 1
