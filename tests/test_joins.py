"""Tests that join operators match standard join results and keep partitions balanced under key skew."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from flintmill.operators.joins import (
    count_joined_pairs,
    lookup_join,
    cross_join_distinct_values,
)
from flintmill.session import get_broadcast_threshold, sql_settings
from flintmill.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    "threshold, strategy", [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_is_broadcast_only_within_threshold(spark, threshold, strategy, how):
    facts_df = create_local_dataframe(
        spark, [("a", 1), ("a", 1), (None, 2), ("unknown", 3)], "key string, amount int"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", "A"), (None, "none"), ("unused", "U")], "key string, label string"
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
        assert strategy in get_physical_plan(joined_df)
        unmatched_rows = [("unknown", 3, None)] if how == "left" else []
        assert_same_rows(
            joined_df,
            [("a", 1, "A"), ("a", 1, "A"), (None, 2, "none"), *unmatched_rows],
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, large_table_plans, hot_key
):
    join_key = when(col("id") % 2 == 1, col("id")).otherwise(hot_key)
    facts_df = spark.range(24_000, numPartitions=8).select(join_key.alias("id"))
    joined_df = lookup_join(
        facts_df, spark.range(24_000).withColumn("double", 2 * col("id")), ["id"]
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("double"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == 2 * sum(range(1, 24_000, 2))
    assert sum(row_count for _, row_count, _ in partition_stats) == 24_000
    assert max(row_count for _, row_count, _ in partition_stats) < 24_000 / 5


def test_hot_key_joins_to_all_matching_lookup_rows(spark, large_table_plans):
    facts_df = spark.range(400, numPartitions=8).withColumn("key", least("id", lit(1)))
    lookup_df = create_local_dataframe(
        spark,
        [(0, "a", 1), (1, "b", 399), (1, "c", 399)],
        "key bigint, label string, facts bigint",
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], frequency="facts")
    assert joined_df.columns == ["id", "key", "label"]
    assert_same_rows(
        joined_df.groupBy("label").count(), [("a", 1), ("b", 399), ("c", 399)]
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    "setting, limit",
    [("10485760b", 10 << 20), ("2MB", 2 << 20), ("1g", 1 << 30), ("-1", -1)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, limit):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_count_joined_pairs_includes_duplicates(spark):
    left_df = create_local_dataframe(
        spark, [(1,), (1,), (1,), (2,), (None,), (9,)], "id int"
    )
    right_rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (None, "b"), (8, "c")]
    right_df = create_local_dataframe(spark, right_rows, "id int, kind string")
    assert_same_rows(
        count_joined_pairs(left_df, right_df, "id", ["kind"]), [("a", 7), (None, 3)]
    )


def test_tiled_cross_join_returns_each_combination_once(spark):
    items = [None, *map(str, range(11))]
    lengths = [None, 1, 2, 3, 4, 5]
    df = create_local_dataframe(
        spark, zip(items * 2, lengths * 4), "item string, length int"
    )
    joined_df = cross_join_distinct_values(df, "item", "length", strip_size=3)
    assert_same_rows(joined_df, product(items, lengths))
    assert "Cartesian" not in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)
