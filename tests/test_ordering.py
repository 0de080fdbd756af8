"""Tests for row numbers, running totals and dense ranks against pure-Python reference results."""

import random
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from flintmill.operators.indexing import index_strings, load_dictionary
from flintmill.operators.ordering import (
    dedupe_by_key,
    global_row_number,
    group_row_number,
    running_total,
    top_k,
    top_per_group,
)
from flintmill.operators.ranking import RankCriterion, add_dense_ranks
from flintmill.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "id int, team string, points int"


@pytest.fixture(scope="module")
def rows():
    """Skewed data in which one team has about half of the rows, so it spans several partitions."""
    rng = random.Random(1)
    teams = ["hot"] * 6 + [None, "", "a", "b", "y", "z"]
    return [(row_id, rng.choice(teams), rng.randint(-3, 9)) for row_id in range(600)]


def group_by_team(rows):
    return [
        [row for row in rows if row[1] == team] for team in {row[1] for row in rows}
    ]


def test_global_row_number(spark, rows, large_table_plans):
    numbered_df = global_row_number(
        create_local_dataframe(spark, rows, SCHEMA), [desc("points"), "id"], start=0
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        numbered_df, [(*row, row_num) for row_num, row in enumerate(sorted_rows)]
    )
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_group_row_number(spark, rows, large_table_plans):
    numbered_df = group_row_number(
        create_local_dataframe(spark, rows, SCHEMA), ["team"], [desc("id")]
    )
    expected = [
        (*row, row_num)
        for team in group_by_team(rows)
        for row_num, row in enumerate(team[::-1], start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_running_total(spark, rows, large_table_plans):
    expected = []
    for team in group_by_team(rows):
        totals = list(accumulate(points for _, _, points in team))
        expected += [(*row, total, totals[-1]) for row, total in zip(team, totals)]
    assert_same_rows(
        running_total(
            create_local_dataframe(spark, rows, SCHEMA), "points", ["team"], ["id"]
        ),
        expected,
    )


def test_row_number_and_running_total_handle_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert global_row_number(empty_df, ["id"]).collect() == []
    assert running_total(empty_df, "points", ["team"], ["id"]).collect() == []


def test_top_rows_are_limited_before_shuffle(spark, rows):
    df = create_local_dataframe(spark, rows, SCHEMA)
    top_df = top_per_group(df, ["team"], ["id"], 2)
    assert_same_rows(
        top_df,
        [
            (*row, rank)
            for team in group_by_team(rows)
            for rank, row in enumerate(team[:2], start=1)
        ],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_same_rows(
        dedupe_by_key(df, ["team"], [desc("id")]),
        [team[-1] for team in group_by_team(rows)],
    )
    assert_same_rows(top_k(df, ["id"], 2), [(*rows[0], 1), (*rows[1], 2)])


def reference_rank(value, values, descending):
    distinct_values = {other for other in values if other is not None}
    if value is None:
        return len(distinct_values) + 1
    return 1 + sum(
        other > value if descending else other < value for other in distinct_values
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example([])
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "b"]),
            st.sampled_from([None, 0, 2**53, 2**53 + 1, -7]),
            st.none() | st.sampled_from([0.0, -0.0]) | st.floats(allow_nan=False),
        ),
        min_size=30,
    )
)
def test_dense_ranks_match_reference(spark, rows):
    criteria = [
        RankCriterion("by_size", "size", descending=True),
        RankCriterion("by_cost", "cost"),
    ]
    ranked_df = add_dense_ranks(
        create_local_dataframe(spark, rows, "day string, size bigint, cost double"),
        criteria,
        ["day"],
    )
    expected = []
    for day, size, cost in rows:
        _, sizes, costs = zip(*(row for row in rows if row[0] == day))
        expected.append(
            (
                day,
                size,
                cost,
                reference_rank(size, sizes, True),
                reference_rank(cost, costs, False),
            )
        )
    assert_same_rows(ranked_df, expected)


def test_global_dense_rank_avoids_single_partition_shuffle(
    spark, rows, large_table_plans
):
    ranked_df = add_dense_ranks(
        create_local_dataframe(spark, rows, SCHEMA), [RankCriterion("rank", "points")]
    )
    assert_same_rows(ranked_df, [(*row, row[2] + 4) for row in rows])
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_string_indexes_are_ordered_by_frequency_and_round_trip(
    spark, large_table_plans
):
    df = create_local_dataframe(
        spark, [("b",), ("a",), ("c",), ("c",), (None,)], "tag string"
    )
    dictionary = index_strings(df, ["tag"])
    encoded_df = dictionary.encode(
        df.union(create_local_dataframe(spark, [("new",)], "tag string"))
    )
    decoded_df = dictionary.restore_labels(encoded_df, "tag", "tag_index", "restored")
    known_label_rows = [("c", 0, "c"), ("c", 0, "c"), ("a", 1, "a"), ("b", 2, "b")]
    assert_same_rows(
        decoded_df, [*known_label_rows, (None, None, None), ("new", None, None)]
    )


def test_saved_dictionary_preserves_encoding(spark, tmp_path):
    df = create_local_dataframe(
        spark, [("a", "y"), ("b", "y"), ("b", "x")], "tag string, shelf string"
    )
    index_strings(df, ["tag", "shelf"]).save(str(tmp_path / "dictionary"))
    loaded_dictionary = load_dictionary(spark, str(tmp_path / "dictionary"), ["shelf"])
    assert_same_rows(
        loaded_dictionary.encode(df.select("shelf")), [("y", 0), ("y", 0), ("x", 1)]
    )


def test_shuffle_count_is_independent_of_criteria_count_without_broadcast(
    spark, rows, large_table_plans
):
    def count_shuffles(num_criteria):
        ranked_df = add_dense_ranks(
            create_local_dataframe(spark, rows, SCHEMA),
            [RankCriterion(f"r{n}", "points") for n in range(num_criteria)],
        )
        return get_physical_plan(ranked_df).count(") Exchange")

    assert count_shuffles(8) == count_shuffles(2) <= 4
