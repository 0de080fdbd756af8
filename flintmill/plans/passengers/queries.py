"""Queries over the ``passengers`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, isnull

from flintmill.functions.numeric import finite_or_null
from flintmill.ml.metrics import compute_confusion_matrix, compute_exact_auc
from flintmill.ml.rules import exclude_rule_matches
from flintmill.operators.profiling import describe_columns, null_profile
from flintmill.operators.relational import breakdown_counts
from flintmill.operators.sampling import split_rows
from flintmill.plans.passengers import survival
from flintmill.sources.tables import create_local_dataframe, load_table


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger with their title, imputed age and port, and family size features."""
    features = survival.derive_features(_load_passengers(spark, data_dir))
    base_columns = ["passenger_id", "survived", "pclass", "sex", "title"]
    return features.select(
        *base_columns,
        "age",
        "sibsp",
        "parch",
        "fare",
        "embarked",
        "family_size",
        "alone"
    )


def passenger_title_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recorded ages by title, to check the defaults used for age imputation."""
    return (
        survival.add_titles(_load_passengers(spark, data_dir))
        .groupBy("title")
        .agg(
            F.count("*").alias("passengers"),
            count_if(isnull("age")).alias("missing_ages"),
            avg(finite_or_null("age")).alias("mean_age"),
        )
    )


def passenger_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by sex, by survival, by sex and survival, and by class and survival."""
    breakdowns = {
        "sex": ["sex"],
        "pclass_survived": ["pclass", "survived"],
        "survived": ["survived"],
        "sex_survived": ["sex", "survived"],
    }
    return breakdown_counts(_load_passengers(spark, data_dir), breakdowns, "passengers")


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of the label and numeric features."""
    return describe_columns(
        _load_passengers(spark, data_dir), ["survived", *survival.RAW_FEATURES]
    )


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return null_profile(_load_passengers(spark, data_dir))


def passenger_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign passengers to a reproducible 80/20 train/test split."""
    return split_rows(
        _load_passengers(spark, data_dir).select("passenger_id", "survived"),
        survival.KEY_COLUMNS,
        0.8,
        seed,
    )


def passenger_unruled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers left after excluding matches of the hard-coded survival rules."""
    unmatched = exclude_rule_matches(
        _load_passengers(spark, data_dir), survival.SURVIVAL_RULES
    )
    return unmatched.select("passenger_id", "survived", "sex", "age", "sibsp", "fare")


def passenger_rule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival with the hard-coded rules, falling back to gradient-boosted trees."""
    passengers = _load_passengers(spark, data_dir)
    return survival.predict_with_rules(
        passengers, survival.SURVIVAL_RULES, survival.build_gbt_estimator()
    )


def passenger_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and area under the ROC curve of the logistic model and the random forest."""
    return survival.compute_test_metrics(
        survival.predict_survival(_load_passengers(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, error and weighted F1 for the baseline that predicts women survive."""
    labelled = _load_passengers(spark, data_dir).where(survival.is_labelled())
    matrix = compute_confusion_matrix(
        labelled.withColumn("prediction", survival.predict_baseline_by_sex()),
        "survived",
    )
    return create_local_dataframe(
        spark,
        [
            (*pair, count, matrix.accuracy, matrix.error, matrix.weighted_f1)
            for pair, count in matrix.counts.items()
        ],
        "label int, prediction int, passengers bigint, accuracy double, test_error double, weighted_f1 double",
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for fare and for sex as single-feature predictors of survival."""
    scores = _load_passengers(spark, data_dir).select(
        "survived", "fare", survival.predict_baseline_by_sex().alias("female")
    )
    # An all-null row keeps both scorers in the result for empty input, without affecting the metrics.
    padded = scores.union(
        create_local_dataframe(
            spark, [(None, None, None)], "survived int, fare double, female int"
        )
    )
    unpivoted = padded.unpivot("survived", ["fare", "female"], "scorer", "score")
    return compute_exact_auc(unpivoted, "survived", "score", ["scorer"])


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "passengers")
