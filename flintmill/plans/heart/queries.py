"""Queries over the ``heart_records`` table."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flintmill.concurrency import map_concurrently
from flintmill.ml import classifiers
from flintmill.ml.classifiers import ClassifierFamily, Hyperparameters
from flintmill.ml.features import build_assembler_pipeline, build_feature_pipeline
from flintmill.ml.inspection import feature_importances, get_model_coefficients
from flintmill.ml.tabular import PreparedDataset
from flintmill.operators.profiling import (
    column_quantiles,
    distribution_profile,
    null_profile,
)
from flintmill.operators.relational import breakdown_counts
from flintmill.operators.sampling import get_test_rows
from flintmill.plans.heart import classification
from flintmill.plans.heart.classification import FEATURES
from flintmill.sources.tables import create_local_dataframe, load_table
from flintmill.workspace import new_scratch_path


def heart_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls per column to show which missing values exclude exams from training."""
    return null_profile(_load_exams(spark, data_dir))


def heart_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's minimum and skewness to detect negative values and skew before training."""
    return distribution_profile(
        _load_exams(spark, data_dir), FEATURES
    ).withColumnRenamed("column_name", "feature")


def heart_tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's approximate 1st and 99th percentiles as outlier bounds."""
    percentiles = column_quantiles(
        _load_exams(spark, data_dir), FEATURES, {"p01": 0.01, "p99": 0.99}
    )
    return percentiles.withColumnRenamed("column_name", "feature")


def heart_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid exams with the label indexed, skewness corrected, and all features scaled to [0, 1]."""
    exams = _load_exams(spark, data_dir).where(classification.is_valid_exam())
    prepared = (
        build_feature_pipeline(FEATURES, label="target").fit(exams).transform(exams)
    )
    return prepared.select("exam_id", "target", col("label").cast("int"), *FEATURES)


def heart_chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their chi-square statistic against the target."""
    ranking = classification.rank_features(_load_exams(spark, data_dir))
    rows = [(*result, position) for position, result in enumerate(ranking, start=1)]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, statistic double, degrees_of_freedom int, position int",
    )


def heart_selected_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression accuracy on the top six features and on all features."""
    return classification.refit_on_best_features(
        _load_exams(spark, data_dir), sizes=(6, 99)
    )


def heart_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold confusion counts and F1 scores for each random forest depth, flagging the best depth."""
    dataset = classification.prepare_full_dataset(
        _load_exams(spark, data_dir), build_assembler_pipeline(FEATURES)
    )
    tuning_result = dataset.tune(classifiers.RANDOM_FOREST)
    rows = [
        (
            trial.setting["maxDepth"],
            fold_index,
            sum(matrix.rows for matrix in trial.folds),
            *(
                fold_metrics.count(label, prediction)
                for label, prediction in ((1, 1), (0, 1), (1, 0), (0, 0))
            ),
            fold_metrics.weighted_f1,
            trial.mean_f1,
            trial.setting == tuning_result.setting,
        )
        for trial in tuning_result.trials
        for fold_index, fold_metrics in enumerate(trial.folds)
    ]
    schema = """
        max_depth int, fold int, used_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint,
        weighted_f1 double, mean_f1 double, best boolean
    """
    return create_local_dataframe(spark, rows, schema)


def heart_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid exam's disease probability with tuned logistic regression."""
    return classification.predict_disease(
        _load_exams(spark, data_dir), classifiers.LOGISTIC
    )


def heart_boosted_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid exam's disease probability with tuned gradient-boosted trees."""
    return classification.predict_disease(
        _load_exams(spark, data_dir), classifiers.BOOSTED_TREES
    )


def heart_perceptron_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid exam's disease probability with a small multilayer perceptron."""
    return classification.predict_disease(
        _load_exams(spark, data_dir), classifiers.PERCEPTRON
    )


def heart_decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid exam's disease probability with a tuned decision tree, the most interpretable model."""
    return classification.predict_disease(
        _load_exams(spark, data_dir), classifiers.DECISION_TREE
    )


def heart_saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all exams, including incomplete and unlabeled ones, with a saved and reloaded logistic regression model."""
    exams = _load_exams(spark, data_dir)
    models_path = new_scratch_path(spark, "models")
    classification.prepare_split_dataset(exams).compare(
        [classifiers.LOGISTIC], models_path=models_path
    )
    return classification.score_exams(exams, models_path, classifiers.LOGISTIC.name)


def heart_prediction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test exams by target, by logistic regression prediction and by both, for error analysis."""
    breakdowns = {
        "target": ["target"],
        "prediction": ["prediction"],
        "target_prediction": ["target", "prediction"],
    }
    return breakdown_counts(
        get_test_rows(heart_logistic_predictions(spark, data_dir)), breakdowns, "exams"
    )


def heart_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercepts and coefficients of the linear classifiers, fitted on all valid exams."""
    models = _fit_each(
        classification.prepare_full_dataset(
            _load_exams(spark, data_dir), build_feature_pipeline(FEATURES)
        ),
        [
            (classifiers.LOGISTIC, {"maxIter": 20}),
            (classifiers.LINEAR_SVC, {"regParam": 0.01, "maxIter": 15}),
            (classifiers.ONE_VS_REST, {"regParam": 0.01}),
        ],
    )
    rows = []
    for family, model in models.items():
        coefficient_sets = get_model_coefficients(model, FEATURES)
        for class_index, coefficient_set in enumerate(coefficient_sets):
            name = f"{family}_{class_index}" if len(coefficient_sets) > 1 else family
            rows.append((name, "intercept", coefficient_set.intercept, None))
            rows += [
                (name, *term, position)
                for position, term in enumerate(
                    coefficient_set.coefficients.items(), start=1
                )
            ]
    return create_local_dataframe(
        spark, rows, "model string, term string, coefficient double, position int"
    )


def heart_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the three tree-based classifiers, fitted on all valid exams."""
    models = _fit_each(
        classification.prepare_full_dataset(
            _load_exams(spark, data_dir), build_assembler_pipeline(FEATURES)
        ),
        [
            (classifiers.DECISION_TREE, {}),
            (classifiers.RANDOM_FOREST, {"maxDepth": 5}),
            (classifiers.BOOSTED_TREES, {"maxIter": 15}),
        ],
    )
    rows = [
        (family, *importance, position)
        for family, model in models.items()
        for position, importance in enumerate(
            feature_importances(model, FEATURES).items(), start=1
        )
    ]
    return create_local_dataframe(
        spark, rows, "model string, feature string, importance double, position int"
    )


def _load_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "heart_records")


def _fit_each(
    examples: PreparedDataset,
    choices: Sequence[tuple[ClassifierFamily, Hyperparameters]],
) -> dict[str, Model]:
    with examples.training() as training_set:

        def fit(
            model_config: tuple[ClassifierFamily, Hyperparameters],
        ) -> tuple[str, Model]:
            family, params = model_config
            return family.name, family.fit(training_set, params)

        return dict(map_concurrently(examples.rows.sparkSession, fit, choices))
