"""Tests for profiling, sampling, reshaping, set operations and upserts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from flintmill.operators import profiling, relational, reshaping, sampling
from flintmill.operators.correlation import correlation_matrix
from flintmill.operators.upsert import latest_updates, upsert_keyed
from flintmill.sources.tables import create_local_dataframe
from tests.support import INF, NAN, assert_same_rows


@pytest.mark.parametrize(
    "other", [[(1.0,)], [(1.0,), (2.001,)], [(1.0,), (None,)], [(1.0,), (2.0,), (2.0,)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1.0,), (2.0,)], other)


def test_exact_quantiles_match_nearest_rank_values(spark, large_table_plans):
    rng = random.Random(2)
    values = [rng.choice([0.0, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(700)]
    df = create_local_dataframe(
        spark,
        [(value, None) for value in [*values, None, NAN, INF]],
        "x double, empty double",
    )
    expected = [sorted(values)[rank - 1] for rank in (7, 49, 350, 693, 700)]
    assert profiling.exact_quantiles(
        df, ["x", "empty"], [0.01, 0.07, 0.5, 0.99, 1]
    ) == {"x": expected}


def test_summary_includes_columns_with_only_missing_values(spark):
    df = create_local_dataframe(
        spark, [(None, 0.1), (NAN, None)], "`no.values` double, one double"
    )
    summary_df = profiling.summarize_columns(df, df.columns)
    assert_same_rows(
        summary_df, [("no.values", 0, *[None] * 7), ("one", 1, 0.1, None, *[0.1] * 5)]
    )
    assert_same_rows(
        profiling.describe_columns(df.limit(0), ["one"]), [("one", 0, *[None] * 4)]
    )
    assert profiling.null_profile(df.limit(0)).collect() == []


def test_quantile_buckets_merge_duplicate_boundaries(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in [0.0] * 5 + [1.0, 2.0, 3.0]], "x double"
    )
    assert dict(profiling.quantile_buckets(df, "x").collect()) == {
        0.0: 1,
        1.0: 2,
        2.0: 2,
        3.0: 2,
    }


def test_correlation_is_numerically_stable_at_extreme_scales(spark):
    x, noise = np.random.default_rng(3).normal(size=(2, 50))
    columns = {
        "tiny": x * 1e-12,
        "offset": 1e7 + x + noise,
        "constant": np.full(50, 0.1),
        "infinite": [INF, *x[1:]],
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    correlations = {
        (a, b): value for a, b, value in correlation_matrix(df, df.columns).collect()
    }
    assert correlations["tiny", "offset"] == pytest.approx(
        np.corrcoef(x, columns["offset"])[0, 1], abs=1e-10
    )
    assert correlations["tiny", "tiny"] == 1
    assert sum(value is None for value in correlations.values()) == 12


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    def collect_sample(df):
        assigned_df = sampling.assign_folds(
            sampling.split_rows(df, ["id"], 0.8, seed=1), ["id"], 3, seed=1
        )
        return sorted(sampling.sample_rows(assigned_df, ["id"], 0.5, seed=1).collect())

    rows = collect_sample(spark.range(30_000, numPartitions=1))
    assert rows == collect_sample(
        spark.range(30_000).repartition(7).sortWithinPartitions(desc("id"))
    )
    for (split, _), count in Counter((row.split, row.fold) for row in rows).items():
        expected = 30_000 * 0.5 * (0.8 if split == "train" else 0.2) / 3
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        set(sampling.sample_rows(spark.range(2000), ["id"], 0.1, seed).collect())
        for seed in (1, 2)
    )
    assert len(first & second) < len(first) / 4


def test_split_requires_positive_weights(spark):
    with pytest.raises(ValueError, match="positive"):
        sampling.split_rows(spark.range(1), ["id"], 1.5, seed=0)


def test_structs_are_flattened_at_any_depth(spark):
    df = spark.sql(
        "SELECT named_struct('b.c', named_struct('1y', 1), 'list', array(2)) AS a, 3 AS d"
    )
    assert reshaping.flatten_nested(df).first().asDict() == {
        "a_b.c_1y": 1,
        "a_list": [2],
        "d": 3,
    }


def test_map_keys_get_unique_sanitized_field_names(spark):
    df = spark.sql(
        "SELECT map('AA', 1, 'aa', 2, 'AA+', 3, 'AA-', 4, 'Cash / Other', 5, '', 6) AS shares"
    )
    expected = {
        "": "blank",
        "AA": "aa",
        "AA+": "aa_plus",
        "AA-": "aa_minus",
        "Cash / Other": "cash_other",
        "aa": "aa_2",
    }
    assert reshaping.infer_map_fields(df, "shares") == expected
    with pytest.raises(ValueError, match="more than 5"):
        reshaping.infer_map_fields(df, "shares", limit=5)


def test_set_operations_deduplicate_and_are_null_safe(spark):
    left_df = create_local_dataframe(
        spark, [("dec",), ("dec",), ("sep",), ("sep",), (None,)], "month string"
    )
    right_df = create_local_dataframe(
        spark, [("dec",), ("may",), (None,)], "other string"
    )
    assert_same_rows(
        relational.intersect_distinct(left_df, right_df), [("dec",), (None,)]
    )
    assert_same_rows(relational.except_distinct(left_df, right_df), [("sep",)])


@pytest.mark.parametrize(
    "written, agree", [("ab", True), ("a", False), ("aa", False), ("ac", False)]
)
def test_reconciliation_compares_keys_and_row_counts(spark, written, agree):
    source_df, target_df = (
        create_local_dataframe(spark, [(key,) for key in keys], "key string")
        for keys in ("aab", written)
    )
    assert relational.reconcile_counts(source_df, target_df, "key").first() == (
        3,
        2,
        len(written),
        agree,
    )


def test_cached_dataframe_is_unpersisted_on_exception(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), relational.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_upsert_updates_matched_keeps_unmatched_and_inserts_new_rows(spark):
    target_df = create_local_dataframe(
        spark,
        [("a", "A", 1), ("b", "B", 2), ("c", "C", 3)],
        "key string, title string, stock int",
    )
    updates_df = create_local_dataframe(
        spark, [("a", 9), ("b", None), ("d", 4)], "key string, stock int"
    )
    expected = [("a", "A", 9), ("b", "B", None), ("c", "C", 3), ("d", None, 4)]
    upserted_df = upsert_keyed(target_df, updates_df, "key")
    assert_same_rows(upserted_df, expected)
    assert_same_rows(upsert_keyed(upserted_df, updates_df, "key"), expected)
    with pytest.raises(ValueError, match="colour"):
        upsert_keyed(target_df, updates_df.withColumn("colour", lit("red")), "key")


@pytest.mark.parametrize("newest_by", [(), ("version",)])
def test_upserting_merged_batches_matches_sequential_upserts(spark, newest_by):
    rng = random.Random(13)
    schema = "key int, stock int, version int"

    def make_batch():
        rows = [
            (key, rng.choice([None, *range(9)]), rng.choice([None, 1, 2]))
            for key in rng.sample(range(40), 25)
        ]
        return create_local_dataframe(spark, rows, schema)

    target_df, *batches = (make_batch() for _ in range(4))
    single_upsert_df = upsert_keyed(
        target_df, latest_updates(batches, "key", newest_by), "key", newest_by
    )
    for updates_df in batches:
        target_df = upsert_keyed(target_df, updates_df, "key", newest_by)
    assert_same_rows(single_upsert_df, target_df.collect())
