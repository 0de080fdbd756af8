"""Train on labelled passengers and write a submission with predictions for the scoring set."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from flintmill.concurrency import map_concurrently
from flintmill.ml.classifiers import LOGISTIC, score_binary
from flintmill.ml.features import build_feature_pipeline
from flintmill.ml.tabular import prepare_dataset
from flintmill.operators.cleaning import all_finite
from flintmill.operators.sampling import TRAIN
from flintmill.plans.passengers.survival import (
    FEATURES,
    KEY_COLUMNS,
    RAW_FEATURES,
    derive_features,
    is_labelled,
)
from flintmill.sources.csv_files import FREE_TEXT_OPTIONS, scan_csv_by_header, write_csv
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

_REQUIRED_FIELDS = "passenger_id bigint, name string, pclass int, age double, sibsp int, parch int, fare double, embarked string"


def run_submission_job(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    submission_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Predict survival for every passenger in the scoring files and write ``PassengerId`` and ``Survived`` as CSV.

    Columns in both inputs are resolved by header name. The logistic regression is fitted on complete training rows.
    Features that are still missing in the scoring set are imputed with their training mean.
    """
    training, scoring = map_concurrently(
        spark,
        lambda source: materialize(
            derive_features(scan_csv_by_header(spark, *source, FREE_TEXT_OPTIONS))
        ),
        [
            (training_path, f"{_REQUIRED_FIELDS}, survived int"),
            (scoring_path, _REQUIRED_FIELDS),
        ],
    )
    complete_rows = training.where(is_labelled() & all_finite(FEATURES)).withColumn(
        "split", lit(TRAIN)
    )
    dataset = prepare_dataset(
        complete_rows,
        build_feature_pipeline(FEATURES, treat_skew=False, rescale=False),
        KEY_COLUMNS,
        "survived",
    )
    model = dataset.tune(replace(LOGISTIC, grid={"maxIter": (100,)})).model

    with_original_values = scoring.withColumn(
        "passenger", struct(*KEY_COLUMNS, "name", *RAW_FEATURES, "embarked")
    )
    scored = score_binary(model, dataset.preparation.transform(with_original_values))
    predictions = materialize(scored.select("passenger.*", "probability", "prediction"))
    write_csv(
        predictions.select(*KEY_COLUMNS, "prediction").toDF("PassengerId", "Survived"),
        submission_path,
        mode,
    )
    logger.info(
        "The submission answers all %d passengers.",
        validate_submission(scoring, submission_path),
    )
    return predictions


def validate_submission(passengers: DataFrame, submission_path: str) -> int:
    """Validate the written submission and return the passenger count.

    Raises ``ValueError`` unless it has exactly one prediction per passenger and no unexpected passenger IDs.
    """
    submission = scan_csv_by_header(
        passengers.sparkSession, submission_path, "passenger_id bigint, survived int"
    )
    combined = passengers.select(*KEY_COLUMNS, lit(True).alias("asked")).unionByName(
        submission, allowMissingColumns=True
    )
    is_valid = (
        (count("*") == 2) & (count("asked") == 1) & (count_if(is_labelled()) == 1)
    )
    total_count, invalid_count = (
        combined.groupBy(*KEY_COLUMNS)
        .agg(is_valid.alias("ok"))
        .agg(count("*"), count_if(~col("ok")))
        .first()
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} of {total_count} passengers do not have exactly one answer in {submission_path}."
        )
    return total_count
