"""Tests for passenger data cleaning, profiling and survival models."""

import logging
import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from flintmill.ml.rules import Rule
from flintmill.plans.passengers import queries, sql, submission, survival
from flintmill.sources.csv_files import write_csv
from flintmill.sources.tables import create_local_dataframe, load_table
from tests.baselines import logistic_accuracy
from tests.support import NAN, assert_same_rows, check_query, read_rows, sql_cases


@sql_cases(
    (queries.passenger_features, sql.DERIVED_FEATURES),
    (queries.passenger_title_ages, sql.TITLE_AGES),
    (queries.passenger_survival_counts, sql.SURVIVAL_COUNTS),
    (queries.passenger_describe, sql.SUMMARY_STATISTICS),
    (queries.passenger_null_profile, sql.NULL_PROFILE),
    (queries.passenger_unruled_rows, sql.ROWS_WITHOUT_RULE_MATCH),
    (queries.classification_metrics, sql.BASELINE_METRICS),
    (queries.area_under_roc, sql.ROC_AUC_SCORES),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_split_holds_out_about_20_percent_of_each_label(spark, sample_dir):
    rows = queries.passenger_split(spark, sample_dir).collect()
    test_counts = Counter(row.survived for row in rows if row.split == "test")
    for label, count in Counter(row.survived for row in rows).items():
        assert abs(test_counts[label] - count / 5) <= 2 * math.sqrt(count)


def test_both_models_approach_converged_logistic_baseline_accuracy(
    spark, sample_dir, tmp_path, caplog
):
    passengers_df = load_table(spark, sample_dir, "passengers")
    write_csv(passengers_df, str(tmp_path / "passengers"))
    with caplog.at_level(logging.INFO, "flintmill"):
        predictions_pdf = survival.run_survival_job(
            spark, str(tmp_path / "passengers")
        ).toPandas()
    assert all(
        phrase in caplog.text
        for phrase in ("rows dropped", "area under the ROC curve", "importances")
    )

    complete_pdf = (
        survival.derive_features(passengers_df)
        .select("passenger_id", *survival.FEATURES)
        .dropna()
        .toPandas()
    )
    assert predictions_pdf.groupby("model").size().to_dict() == {
        "logistic": len(complete_pdf),
        "random_forest": len(complete_pdf),
    }
    for _, model_pdf in predictions_pdf.merge(complete_pdf).groupby("model"):
        assert (
            (model_pdf["split"] == "unlabelled") == model_pdf["survived"].isna()
        ).all()
        train_mask, test_mask = (
            (model_pdf["split"] == split).to_numpy() for split in ("train", "test")
        )
        features = model_pdf[list(survival.FEATURES)].to_numpy(float)
        baseline_accuracy = logistic_accuracy(
            features, model_pdf["survived"].to_numpy(), train_mask, test_mask
        )
        assert (model_pdf["prediction"] == model_pdf["survived"])[
            test_mask
        ].mean() >= baseline_accuracy - 0.05


def test_rules_apply_before_imputation_and_all_passengers_get_predictions(
    spark, awkward_dir
):
    """The last rule would match a null age if imputation ran first."""
    rules = [*survival.SURVIVAL_RULES, Rule("age", ">", 20, 0)]
    base_estimator = survival.build_gbt_estimator()
    base_estimator.getStages()[-1].setMaxIter(2)
    predictions = sorted(
        survival.predict_with_rules(
            load_table(spark, awkward_dir, "passengers"), rules, base_estimator
        ).collect()
    )
    for row, passenger in zip(
        predictions, read_rows(awkward_dir, "passengers"), strict=True
    ):
        sibsp, age, fare = (
            NAN if passenger[name] is None else passenger[name]
            for name in ("sibsp", "age", "fare")
        )
        matches = {
            1: passenger["sex"] == "female",
            2: sibsp > 3,
            3: age < 6,
            4: fare >= 200,
            6: age > 20,
        }
        assert row.rule_no == max(
            (rule_no for rule_no, is_match in matches.items() if is_match), default=None
        )
        assert row.prediction in (
            (rules[row.rule_no - 1].result,) if row.rule_no else (0, 1)
        )


def test_rule_model_beats_majority_class_baseline_on_unmatched_rows(spark, sample_dir):
    labels_by_id = {
        row["passenger_id"]: row["survived"]
        for row in read_rows(sample_dir, "passengers")
    }
    rows = queries.passenger_rule_model(spark, sample_dir).collect()
    assert sorted(row.passenger_id for row in rows) == sorted(labels_by_id)
    assert all(row.prediction == row.rule_result for row in rows if row.rule_no)
    unmatched = [
        (row.prediction, labels_by_id[row.passenger_id])
        for row in rows
        if not row.rule_no
    ]
    assert sum(prediction == label for prediction, label in unmatched) > max(
        Counter(label for _, label in unmatched).values()
    )


def test_both_models_score_above_chance(spark, sample_dir):
    logistic, forest = sorted(
        queries.passenger_model_scores(spark, sample_dir).collect()
    )
    assert (logistic.model, forest.model) == (
        "logistic",
        "random_forest",
    ) and 0 < logistic.test_rows < forest.test_rows
    assert min(logistic.accuracy, forest.accuracy, logistic.auc, forest.auc) > 0.55


def test_submission_has_one_prediction_per_passenger_and_overwrites_existing_output(
    spark, awkward_dir, tmp_path
):
    training_path, scoring_path, output_path = (
        str(tmp_path / name) for name in ("training", "scoring", "submission")
    )
    passengers_df = load_table(spark, awkward_dir, "passengers")
    write_csv(passengers_df, training_path)
    write_csv(
        passengers_df.select(*reversed(passengers_df.drop("survived").columns)),
        scoring_path,
    )
    write_csv(
        create_local_dataframe(spark, [(-1, 1)], "PassengerId long, Survived int"),
        output_path,
    )
    with pytest.raises(ValueError, match="exactly one answer"):
        submission.validate_submission(passengers_df, output_path)

    predictions_df = submission.run_submission_job(
        spark, training_path, scoring_path, output_path, mode="overwrite"
    )
    features_df = predictions_df.drop("probability", "prediction")
    assert_same_rows(
        features_df,
        survival.derive_features(passengers_df).select(*features_df.columns).collect(),
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in predictions_df.collect()
    )


def test_holdout_metrics_exclude_training_rows(spark):
    rows = [
        ("test", 1, 0.9, 1),
        ("test", 1, 0.4, 0),
        ("test", 0, 0.6, 1),
        ("test", 0, 0.1, 0),
        ("train", 0, 1.0, 1),
    ]
    predictions_df = create_local_dataframe(
        spark, rows, "split string, survived int, probability double, prediction int"
    )
    assert survival.compute_test_metrics(
        predictions_df.withColumn("model", lit("m"))
    ).collect() == [("m", 4, 0.5, 0.75)]


def test_area_under_roc_returns_both_scorers_for_empty_input(
    spark, sample_dir, tmp_path
):
    load_table(spark, sample_dir, "passengers").limit(0).write.parquet(
        str(tmp_path / "passengers.parquet")
    )
    assert_same_rows(
        queries.area_under_roc(spark, str(tmp_path)),
        [("fare", 0, 0, None), ("female", 0, 0, None)],
    )
