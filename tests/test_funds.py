"""Tests for ranking, sampling and segmentation of fund records."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from flintmill.plans.funds import queries, ranking, segmentation, sql
from flintmill.plans.funds.records import HORIZONS, flatten_funds
from flintmill.sources.tables import create_local_dataframe, load_table
from tests.baselines import squared_distances, is_within_rank_error
from tests.support import (
    assert_matches_sql,
    check_query,
    get_physical_plan,
    read_rows,
    sql_cases,
)


@sql_cases(
    (queries.fund_flatten, sql.FLAT_FUNDS),
    (queries.fund_growth_score, sql.GROWTH_SCORES),
    (queries.fund_criterion_ranks, sql.CRITERION_RANKS),
    (queries.fund_top_ten, sql.TOP_TEN),
    (queries.fund_rank_changes, sql.RANK_CHANGES),
    (queries.fund_band_ranks, sql.BAND_RANKS),
    (queries.fund_credit_position, sql.CREDIT_POSITIONS),
    (queries.fund_category_counts, sql.CATEGORY_COUNTS),
    (queries.fund_label_indexes, sql.LABEL_INDEXES),
    (queries.fund_correlation_matrix, sql.CORRELATIONS),
    (queries.fund_category_silhouette, sql.CATEGORY_SILHOUETTES),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_ranks_match_sql_with_broadcast_disabled(spark, awkward_dir, large_table_plans):
    assert_matches_sql(
        queries.fund_criterion_ranks(spark, awkward_dir),
        sql.CRITERION_RANKS,
        awkward_dir,
    )


def test_ranking_avoids_shuffling_records_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(queries.fund_criterion_ranks(spark, sample_dir))
    assert "partitioning(" not in plan and "Python" not in plan
    assert "top_holdings" not in plan and "sortino" not in plan


def test_growth_scores_match_hand_computed_values(spark):
    schema = ", ".join(
        f"{prefix}_growth_{horizon} double"
        for prefix in ("fund", "cat")
        for horizon in HORIZONS
    )
    rows = [
        [0.0] * 10,
        [5, 4, 3, 2, 1, 0, 0, 0, 0, 0],
        [1, 2, 3, 4, 5, 9, 9, 9, 9, 9],
        [9, 7, 8, 8, 0, 8, 6, 9, 9, 0],
    ]
    funds_df = create_local_dataframe(spark, rows, schema)
    scores_df = funds_df.select(
        ranking.growth_score(), ranking.growth_score(ranking.ALIGNED_BENCHMARKS)
    )
    assert scores_df.collect() == [(10, 10), (1, 1), (14, 14), (7, 7)]


def test_credit_grades_are_pivoted_to_columns(spark, awkward_dir):
    grades = {
        "AA": "aa",
        "AA+": "aa_plus",
        "AAA": "aaa",
        "B.B": "b_b",
        "Cash / Other": "cash_other",
        "aaa": "aaa_2",
    }
    pivoted_df = queries.fund_credit_grade_columns(spark, awkward_dir)
    assert pivoted_df.columns[3:] == [
        f"credit_rating_{suffix}" for suffix in grades.values()
    ]
    for row, record in zip(
        sorted(pivoted_df.collect()),
        read_rows(awkward_dir, "fund_records"),
        strict=True,
    ):
        shares = dict(record["credit_rating"] or [])
        assert list(row[3:]) == [
            np.nan_to_num(shares.get(grade) or 0) for grade in grades
        ]


def test_null_profile_includes_nested_struct_fields(spark, awkward_dir):
    null_counts = {
        row.column_name: row.null_count
        for row in queries.fund_null_profile(spark, awkward_dir).collect()
    }
    betas = [
        (record["fund_risk"] or {}).get("beta")
        for record in read_rows(awkward_dir, "fund_records")
    ]
    assert (
        null_counts["fund_risk_beta"] == betas.count(None) and "name" not in null_counts
    )


def test_samples_ten_percent_per_run_date(spark, sample_dir):
    sampled_counts = Counter(
        row.run_date for row in queries.fund_sample(spark, sample_dir).collect()
    )
    for run_date, row_count in Counter(
        record["run_date"] for record in read_rows(sample_dir, "fund_records")
    ).items():
        assert abs(sampled_counts[run_date] - row_count / 10) <= 1.5 * math.sqrt(
            row_count
        )


def test_credit_bucket_boundaries_match_quartiles(spark, sample_dir):
    shares, buckets = zip(
        *sorted(
            row[1:]
            for row in queries.fund_credit_quartiles(spark, sample_dir).collect()
        )
    )
    assert list(buckets) == sorted(buckets)
    assert all(
        is_within_rank_error(shares[buckets.index(bucket)], shares, bucket / 4, 0.001)
        for bucket in (1, 2, 3)
    )


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return segmentation.build_fund_features(
        load_table(spark, sample_dir, "fund_records")
    )


@pytest.fixture(scope="module")
def points(features):
    return np.array(
        features.rows.orderBy("record_id").select(*features.names).collect(),
        dtype=float,
    )


def test_feature_order_is_measures_then_ranks_then_indexes(features):
    assert len(features.names) == 44
    assert features.names[:3] == ["rating", "asset_value", "expense_ratio"]
    assert features.names[27:39] == [*ranking.RANK_COLUMNS, "category_index"]


def test_funds_are_assigned_to_nearest_centroid(spark, sample_dir, points, tmp_path):
    assignments_df = segmentation.run_segmentation_job(
        load_table(spark, sample_dir, "fund_records"), str(tmp_path)
    )
    clusters = np.array(
        [row.cluster for row in assignments_df.orderBy("record_id").collect()]
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        np.mean(squared_distances(points, centroids).argmin(axis=1) == clusters) >= 0.97
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 3 * 44


def test_cluster_count_sweep_assigns_and_scores_every_record(spark, sample_dir, points):
    sweep = sorted(queries.fund_cluster_count_sweep(spark, sample_dir).collect())
    assert [row[:2] for row in sweep] == [
        (k, cluster) for k in range(2, 6) for cluster in range(k)
    ]
    k3_rows = [row for row in sweep if row.k == 3]
    clusters = squared_distances(
        points, np.array([row.centre for row in k3_rows])
    ).argmin(axis=1)
    assert [row.members for row in k3_rows] == np.bincount(clusters).tolist()

    membership = np.eye(3, dtype=bool)[clusters]
    mean_distances = (
        squared_distances(points, points)
        @ membership
        / (membership.sum(axis=0) - membership)
    )
    intra_dist = mean_distances[membership]
    inter_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
    assert k3_rows[0].silhouette == pytest.approx(
        np.mean((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))
    )


def test_rank_model_is_linear_and_generalizes_to_test_set(features, points):
    regression = segmentation.regress_total_rank(features)
    _, splits, ranks, predictions = map(
        np.array, zip(*sorted(regression.predictions.collect()))
    )
    inputs = np.delete(points, features.names.index("total_rank"), axis=1)
    assert predictions == pytest.approx(
        inputs @ regression.model.coefficients.toArray() + regression.model.intercept
    )
    assert (
        np.mean((ranks - predictions)[splits == "test"] ** 2)
        < 0.1 * ranks[splits == "test"].var()
    )


def test_flatten_funds_ignores_nested_field_order(spark, awkward_dir):
    funds_df = load_table(spark, awkward_dir, "fund_records")
    reversed_struct = struct(
        *[col("fund_growth")[horizon].alias(horizon) for horizon in reversed(HORIZONS)]
    )
    assert_matches_sql(
        flatten_funds(funds_df.withColumn("fund_growth", reversed_struct)),
        sql.FLAT_FUNDS,
        awkward_dir,
    )


def test_segmentation_and_rank_model_handle_infinite_values(spark, awkward_dir):
    centroids = queries.fund_segment_centres(spark, awkward_dir).toPandas()
    assert len(centroids) == 3 * 44 and np.isfinite(centroids["value"]).all()
    assert centroids.groupby("cluster")["members"].first().sum() == len(
        read_rows(awkward_dir, "fund_records")
    )

    coefficients = dict(queries.fund_rank_coefficients(spark, awkward_dir).collect())
    assert set(coefficients) == {"intercept", *centroids["feature"]} - {"total_rank"}
    assert np.isfinite(list(coefficients.values())).all()
