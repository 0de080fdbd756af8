"""Predict heart disease from 13 clinical exam measurements."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flintmill.concurrency import map_concurrently, run_concurrently
from flintmill.filesystem import join_path, require_path_absent
from flintmill.ml.classifiers import (
    ALL_FAMILIES,
    LOGISTIC,
    ClassifierFamily,
    score_binary,
)
from flintmill.ml.features import build_feature_pipeline
from flintmill.ml.metrics import compute_confusion_matrix
from flintmill.ml.selection import ChiSquareResult, rank_by_chi_square
from flintmill.ml.tabular import PreparedDataset, audit_input, prepare_dataset
from flintmill.operators.cleaning import all_finite
from flintmill.operators.sampling import TRAIN, get_test_rows, split_rows
from flintmill.sources.csv_files import scan_csv_by_header
from flintmill.sources.tables import create_local_dataframe
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

EXAM_SCHEMA = """
    exam_id bigint, age int, sex int, cp int, trestbps int, chol int, fbs int, restecg int, thalach int,
    exang int, oldpeak double, slope int, ca int, thal int, target int
"""
KEY_COLUMNS = ["exam_id"]
FEATURES = (
    "age sex cp trestbps chol fbs restecg thalach exang oldpeak slope ca thal".split()
)
CONTINUOUS_FEATURES = ("age", "trestbps", "chol", "thalach", "oldpeak")

TRAIN_FRACTION = 0.8
SPLIT_SEED = 0

_ACCURACY_FIELDS = (
    "used_rows bigint, test_rows bigint, correct_rows bigint, accuracy_pct double"
)


def read_exams(spark: SparkSession, path: str) -> DataFrame:
    """Read exams from CSV files with a header row."""
    return scan_csv_by_header(spark, path, EXAM_SCHEMA)


def is_valid_exam() -> Column:
    """Return a predicate matching exams with finite values for all features and a target of 0 or 1."""
    return all_finite(FEATURES) & col("target").isin(0, 1)


def prepare_split_dataset(
    exams: DataFrame, features: Sequence[str] = FEATURES, clip: bool = False
) -> PreparedDataset:
    """Split valid exams 80/20 into train and test sets, and apply a feature pipeline fitted on the training set."""
    split_df = split_rows(
        exams.where(is_valid_exam()), KEY_COLUMNS, TRAIN_FRACTION, SPLIT_SEED
    )
    return prepare_dataset(
        split_df, build_feature_pipeline(features, clip=clip), KEY_COLUMNS, "target"
    )


def prepare_full_dataset(exams: DataFrame, pipeline: Pipeline) -> PreparedDataset:
    """Prepare all valid exams as training data, for model inspection rather than holdout evaluation."""
    return prepare_dataset(
        exams.where(is_valid_exam()).withColumn("split", lit(TRAIN)),
        pipeline,
        KEY_COLUMNS,
        "target",
    )


def predict_disease(exams: DataFrame, family: ClassifierFamily) -> DataFrame:
    """Tune one classifier family and return all valid exams with ``probability`` and ``prediction`` columns."""
    dataset = prepare_split_dataset(exams)
    scored = score_binary(dataset.tune(family).model, dataset.rows).drop("features")
    test_metrics = compute_confusion_matrix(get_test_rows(scored), "target")
    logger.info(
        "Test rows per target %s and per prediction %s; %d mistakes.",
        dict(test_metrics.per_label),
        dict(test_metrics.per_prediction),
        test_metrics.mistakes,
    )
    return scored


def rank_features(exams: DataFrame) -> list[ChiSquareResult]:
    """Rank features by their chi-square statistic against the target, highest first."""
    return rank_by_chi_square(
        exams.where(is_valid_exam()), FEATURES, "target", CONTINUOUS_FEATURES
    )


def refit_on_best_features(exams: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the test accuracy of logistic regression tuned on the top k features, for each k in ``sizes``."""
    spark = exams.sparkSession
    ranking, used_rows = run_concurrently(
        spark, lambda: rank_features(exams), exams.where(is_valid_exam()).count
    )

    def refit(top_k: int) -> tuple:
        features = [result.feature for result in ranking[:top_k]]
        (evaluation,) = prepare_split_dataset(exams, features).compare([LOGISTIC])
        test_metrics = evaluation.held_out
        return (
            top_k,
            features,
            used_rows,
            test_metrics.rows,
            test_metrics.correct,
            test_metrics.accuracy_pct,
        )

    schema = f"top_k int, features array<string>, {_ACCURACY_FIELDS}"
    return create_local_dataframe(spark, map_concurrently(spark, refit, sizes), schema)


def run_classification_job(
    spark: SparkSession,
    exams_path: str,
    models_path: str,
    families: Sequence[ClassifierFamily] = ALL_FAMILIES,
) -> DataFrame:
    """Tune classifiers on exams from CSV, save the best model per family, and return each model's test accuracy."""
    require_path_absent(spark, models_path)
    exams = materialize(read_exams(spark, exams_path))
    # Clip scaled features so that test rows have no negative values, which naive Bayes cannot score.
    used_rows, dataset = run_concurrently(
        spark,
        lambda: audit_input(exams, is_valid_exam(), "target"),
        lambda: prepare_split_dataset(exams, clip=True),
    )
    rows = [
        (
            classifier,
            tuning_result.describe_setting(),
            used_rows,
            test_metrics.rows,
            test_metrics.correct,
            test_metrics.accuracy_pct,
        )
        for classifier, tuning_result, test_metrics, _ in dataset.compare(
            families, models_path=models_path
        )
    ]
    return create_local_dataframe(
        spark, rows, f"classifier string, best_setting string, {_ACCURACY_FIELDS}"
    )


def score_exams(exams: DataFrame, models_path: str, classifier: str) -> DataFrame:
    """Score raw exams with a model saved by the classification job, imputing missing values with the training mean."""
    model = PipelineModel.load(join_path(models_path, classifier))
    return model.transform(exams).select(*KEY_COLUMNS, col("prediction").cast("int"))
