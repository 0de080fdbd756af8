"""Tests comparing truncated random forests with forests that MLlib trains to the same depth."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, lit, xxhash64

from flintmill.ml.classifiers import RANDOM_FOREST
from flintmill.ml.forests import upper_levels
from flintmill.ml.training import training_set
from flintmill.ml.tuning import cross_validate


def make_noisy_examples(spark, classes):
    """Generate synthetic rows whose label depends on three of five features plus noise."""
    *features, noise = [F.abs(xxhash64("id", lit(seed)) / 2.0**63) for seed in range(6)]
    label = floor((features[0] + features[1] * features[2] + noise) / 3 * classes)
    return spark.range(2000).select(
        "id", array_to_vector(array(*features)).alias("features"), label.alias("label")
    )


def predict_probabilities(model, df):
    return np.array(
        [row.probability.toArray() for row in model.transform(df).collect()]
    )


def test_truncated_forest_matches_forest_trained_to_same_depth(spark):
    examples_df = make_noisy_examples(spark, 4)
    with training_set(examples_df, ["id"], classes=4) as training:
        shallow, deep = (
            RANDOM_FOREST.fit(training, {"maxDepth": depth}) for depth in (4, 7)
        )
    truncated = upper_levels(deep, {"maxDepth": 4})
    assert (truncated.totalNumNodes, truncated.getMaxDepth(), deep.getMaxDepth()) == (
        shallow.totalNumNodes,
        4,
        7,
    )
    assert np.array_equal(
        predict_probabilities(truncated, examples_df),
        predict_probabilities(shallow, examples_df),
    )
    assert truncated.featureImportances.toArray() == pytest.approx(
        shallow.featureImportances.toArray(), abs=1e-12
    )
    assert upper_levels(deep, {"maxDepth": 7}) is deep
    assert upper_levels(deep, {"maxDepth": 8}) is None
    assert upper_levels(deep, {"maxDepth": 4, "maxBins": 8}) is None


def test_tuning_on_large_dataset_reuses_one_forest_for_all_depths(spark, monkeypatch):
    family = replace(RANDOM_FOREST, grid={"maxDepth": (1, 3)})
    fitted_depths = []
    original_fit = RandomForestClassifier._fit

    def spy_fit(estimator, df):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    with training_set(make_noisy_examples(spark, 2), ["id"], folds=2) as training:
        expected = cross_validate(family, training)
        monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
        tuned = cross_validate(family, replace(training, fold_sizes=[250_000, 250_000]))
    assert (tuned.setting, tuned.trials) == (expected.setting, expected.trials)
    assert fitted_depths == [3, 3, 3]
