"""Tests that results are reproducible after executor loss."""

import pytest

from flintmill.ml.classifiers import RANDOM_FOREST
from flintmill.ml.features import build_assembler_pipeline
from flintmill.plans.heart import classification as heart
from flintmill.plans.products import queries as products
from flintmill.sources.tables import load_table
from tests.support import simulate_executor_loss


def test_seeded_random_forest_is_reproducible_after_executor_loss(spark, awkward_dir):
    heart_df = load_table(spark, awkward_dir, "heart_records")
    with heart.prepare_full_dataset(
        heart_df, build_assembler_pipeline(heart.FEATURES)
    ).training() as train_set:
        model_before = RANDOM_FOREST.fit(train_set, {"maxDepth": 2})
        simulate_executor_loss(spark)
        model_after = RANDOM_FOREST.fit(train_set, {"maxDepth": 2})
    assert model_after.featureImportances == model_before.featureImportances
