"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flintmill.llm.main_text.decoding import BoostedTrees
from flintmill.llm.main_text.extraction import fit_extractor, generate_synthetic_pages


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset small enough for all-pairs document comparison."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def trees(spark: SparkSession) -> BoostedTrees:
    """Fit the default main-text extraction model on synthetic pages."""
    return fit_extractor(generate_synthetic_pages(spark))
