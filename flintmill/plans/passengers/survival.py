"""Clean passenger records and predict survival."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, try_add, when

from flintmill.concurrency import run_concurrently
from flintmill.functions.numeric import to_indicator
from flintmill.functions.text import extract_title
from flintmill.ml.classifiers import (
    LOGISTIC,
    MODEL_SEED,
    RANDOM_FOREST,
    ClassifierFamily,
    score_binary,
)
from flintmill.ml.features import build_assembler_pipeline, build_feature_pipeline
from flintmill.ml.metrics import compute_exact_auc
from flintmill.ml.rules import Rule, RuleAugmentedEstimator, exclude_rule_matches
from flintmill.ml.tabular import PreparedDataset
from flintmill.ml.training import repartition_deterministically
from flintmill.operators.cleaning import all_finite, impute_by_group, recode_values
from flintmill.operators.profiling import null_counts
from flintmill.operators.sampling import get_test_rows, split_rows
from flintmill.sources.csv_files import FREE_TEXT_OPTIONS, scan_csv_by_header
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

PASSENGER_SCHEMA = """
    passenger_id bigint, survived int, pclass int, name string, sex string, age double, sibsp int, parch int,
    ticket string, fare double, cabin string, embarked string
"""
KEY_COLUMNS = ["passenger_id"]
RAW_FEATURES = ("pclass", "age", "sibsp", "parch", "fare")
FEATURES = (*RAW_FEATURES, "family_size", "alone")

# Canonical titles and the rare titles that are normalized to each.
TITLE_GROUPS = {
    "Miss": ("Mlle", "Mme", "Ms"),
    "Mr": ("Dr", "Major", "Capt", "Sir", "Don"),
    "Mrs": ("Lady", "Countess"),
    "Other": ("Jonkheer", "Col", "Rev"),
}
# Imputation defaults for a missing age (by title) or port of embarkation.
DEFAULT_AGE_BY_TITLE = {
    "Miss": 22.0,
    "Other": 45.0,
    "Master": 6.0,
    "Mr": 32.0,
    "Mrs": 33.0,
}
DEFAULT_PORT = "S"

# Rules that predict survival (1) or non-survival (0) without a model. Later rules take precedence.
SURVIVAL_RULES = (
    Rule("sex", "=", "female", 1),
    Rule("sibsp", ">", 3, 0),
    Rule("age", "<", 6, 1),
    Rule("fare", ">=", 200, 1),
    Rule("deck", "<=", 2, 0),
)


def is_labelled() -> Column:
    """Return a predicate for rows with a valid survival label (0 or 1)."""
    return col("survived").isin(0, 1)


def predict_baseline_by_sex() -> Column:
    """Return the baseline for model comparison: 1 for female passengers, otherwise 0."""
    return to_indicator(col("sex") == "female")


def add_titles(passengers: DataFrame) -> DataFrame:
    """Extract ``title`` from each name and normalize rare titles to canonical ones."""
    title_mapping = {
        rare_title: title
        for title, rare_titles in TITLE_GROUPS.items()
        for rare_title in rare_titles
    }
    return recode_values(
        passengers.withColumn("title", extract_title("name")), "title", title_mapping
    )


def derive_features(passengers: DataFrame) -> DataFrame:
    """Add the title and family features, and impute missing ages and ports."""
    imputed = impute_by_group(
        add_titles(passengers), "age", "title", DEFAULT_AGE_BY_TITLE
    ).fillna({"embarked": DEFAULT_PORT})
    family_size = try_add("sibsp", "parch")
    return imputed.withColumns(
        {"family_size": family_size, "alone": to_indicator(family_size == 0)}
    )


def predict_survival(passengers: DataFrame, seed: int = 0) -> DataFrame:
    """Train logistic regression and random forest models and return their predictions.

    The result has one row per model for each passenger with complete features.
    """
    complete_rows = derive_features(passengers).where(all_finite(FEATURES))
    assembled = (
        build_assembler_pipeline(FEATURES).fit(complete_rows).transform(complete_rows)
    )
    assembled = materialize(assembled.select(*KEY_COLUMNS, "survived", "features"))

    def fit_and_predict(family: ClassifierFamily, train_fraction: float) -> DataFrame:
        split_df = split_rows(assembled, KEY_COLUMNS, train_fraction, seed)
        split_df = split_df.withColumn(
            "split", when(is_labelled(), col("split")).otherwise("unlabelled")
        )
        dataset = PreparedDataset(
            split_df, KEY_COLUMNS, "survived", classes=2, feature_names=FEATURES
        )
        scored = score_binary(dataset.tune(family).model, split_df)
        return scored.select(
            *KEY_COLUMNS,
            lit(family.name).alias("model"),
            "split",
            "survived",
            "probability",
            "prediction"
        )

    logistic_predictions, forest_predictions = run_concurrently(
        passengers.sparkSession,
        lambda: fit_and_predict(replace(LOGISTIC, grid={}), train_fraction=0.8),
        lambda: fit_and_predict(RANDOM_FOREST, train_fraction=0.7),
    )
    return materialize(logistic_predictions.union(forest_predictions))


def compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Each model's number of test rows, its accuracy on them, and its area under the ROC curve."""
    test_rows = get_test_rows(predictions)
    accuracy = test_rows.groupBy("model").agg(
        count("*").alias("test_rows"),
        avg(to_indicator(col("prediction") == col("survived"))).alias("accuracy"),
    )
    return accuracy.join(
        compute_exact_auc(test_rows, "survived", "probability", ["model"]).select(
            "model", "auc"
        ),
        "model",
    )


def run_survival_job(
    spark: SparkSession, passengers_path: str, seed: int = 0
) -> DataFrame:
    """Read passengers from CSV, train both models, log their test metrics, and return their predictions."""
    passengers = materialize(
        scan_csv_by_header(spark, passengers_path, PASSENGER_SCHEMA, FREE_TEXT_OPTIONS)
    )
    predictions, nulls_by_column, dropped_count = run_concurrently(
        spark,
        lambda: predict_survival(passengers, seed),
        lambda: null_counts(passengers),
        derive_features(passengers).where(~all_finite(FEATURES).eqNullSafe(True)).count,
    )
    logger.info(
        "Nulls per column: %s; %d rows dropped for incomplete features.",
        nulls_by_column,
        dropped_count,
    )
    for metrics in compute_test_metrics(predictions).collect():
        logger.info(
            "%s: test accuracy %s, area under the ROC curve %s.",
            metrics.model,
            metrics.accuracy,
            metrics.auc,
        )
    return predictions


def build_gbt_estimator() -> Estimator:
    """Build a pipeline that imputes raw features with their training means and fits 50 gradient-boosted trees."""
    feature_pipeline = build_feature_pipeline(
        RAW_FEATURES, treat_skew=False, rescale=False
    )
    return Pipeline(
        stages=[
            feature_pipeline,
            GBTClassifier(labelCol="survived", maxIter=50, seed=MODEL_SEED),
        ]
    )


def predict_with_rules(
    passengers: DataFrame, rules: Sequence[Rule], base_estimator: Estimator
) -> DataFrame:
    """Predict with ``rules``, falling back to a model trained on the labelled rows that match no rule."""
    unmatched = exclude_rule_matches(passengers.where(is_labelled()), rules)
    model = RuleAugmentedEstimator(base_estimator, rules).fit(
        repartition_deterministically(unmatched, KEY_COLUMNS)
    )
    prediction_columns = [
        col(name).cast("int") for name in ("rule_result", "prediction")
    ]
    return model.transform(passengers).select(
        *KEY_COLUMNS, "rule_no", *prediction_columns
    )
