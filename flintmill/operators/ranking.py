"""Dense ranking by multiple criteria over entire tables or very large groups."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    monotonically_increasing_id,
    when,
)

from flintmill.functions.columns import quoted
from flintmill.functions.numeric import first_match
from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import group_row_number
from flintmill.session import get_broadcast_threshold
from flintmill.workspace import MaterializedTable, materialize, materialize_table


@dataclass(frozen=True)
class RankCriterion:
    """A ranking by ``column``, written to the output column ``name``. Nulls rank last in either direction."""

    name: str
    column: str
    descending: bool = False


def add_dense_ranks(
    df: DataFrame, criteria: Sequence[RankCriterion], within: Sequence[str] = ()
) -> DataFrame:
    """Add a rank column per criterion, equivalent to ``dense_rank`` over a window partitioned by ``within``.

    Dense ranks depend only on distinct values, which are computed for all criteria in one pass, ranked in
    parallel and joined back. The input rows are never sorted. Criteria with too many distinct values to
    broadcast share a single join, so the input rows are shuffled at most once.

    ``df`` is read twice; materialize it first if it is expensive to compute.
    """
    rank_table = _rank_distinct_values(df, criteria, within)
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    ranked_df, shuffle_criteria = df, {}
    for i, criterion in enumerate(criteria):
        rank_lookup = rank_table.partition("criterion", i).select(
            *within,
            col(f"_value_{i}").alias(criterion.column),
            col("_rank").alias(criterion.name),
            "_rows",
        )
        if rank_lookup.size_bytes() <= broadcast_threshold:
            ranked_df = lookup_join(
                ranked_df, rank_lookup, [*within, criterion.column], frequency="_rows"
            )
        else:
            shuffle_criteria[i] = criterion
    if shuffle_criteria:
        ranked_df = _join_ranks(ranked_df, rank_table, shuffle_criteria, within)
    return ranked_df.select(
        *map(quoted, df.columns), *(criterion.name for criterion in criteria)
    )


def add_composite_rank(
    df: DataFrame,
    criteria: Sequence[RankCriterion],
    scores: Mapping[str, Column],
    within: Sequence[str] = (),
    output_col: str = "total_rank",
) -> DataFrame:
    """Add a dense rank per criterion, the given score columns, and the unweighted sum of all ranks and scores."""
    terms = [
        col(term) for term in (*(criterion.name for criterion in criteria), *scores)
    ]
    ranked_df = add_dense_ranks(df, criteria, within).withColumns(dict(scores))
    return ranked_df.withColumn(output_col, reduce(operator.add, terms))


def _join_ranks(
    df: DataFrame,
    rank_table: MaterializedTable,
    criteria: Mapping[int, RankCriterion],
    within: Sequence[str],
) -> DataFrame:
    """Unpivot to one narrow row per input row and criterion, look up the ranks, and pivot them back by row ID."""
    indexed_df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    criterion_id = col("criterion")
    value_cols = {
        f"_value_{i}": when(criterion_id == i, col(criterion.column))
        for i, criterion in criteria.items()
    }
    join_keys = ["criterion", *within, *value_cols]
    unpivoted_df = indexed_df.withColumn(
        "criterion", explode(lit(list(criteria)))
    ).withColumns(value_cols)
    rank_lookup = rank_table.where(criterion_id.isin(*criteria)).select(
        *join_keys, "_rank", "_rows"
    )
    ranks_by_row = lookup_join(
        unpivoted_df.select("_serial", *join_keys),
        rank_lookup,
        join_keys,
        frequency="_rows",
    ).groupBy("_serial")
    rank_exprs = [
        F.max(when(criterion_id == i, col("_rank"))).alias(criterion.name)
        for i, criterion in criteria.items()
    ]
    return indexed_df.join(ranks_by_row.agg(*rank_exprs), "_serial")


def _rank_distinct_values(
    df: DataFrame, criteria: Sequence[RankCriterion], within: Sequence[str]
) -> MaterializedTable:
    """Rank distinct values, using a separate column per criterion to preserve its data type and sort direction."""
    criteria_by_alias = {
        f"_value_{i}": criterion for i, criterion in enumerate(criteria)
    }
    criterion_id = first_match(
        [(grouping(alias) == 0, i) for i, alias in enumerate(criteria_by_alias)]
    )
    distinct_df = (
        df.select(
            *within,
            *[
                col(criterion.column).alias(alias)
                for alias, criterion in criteria_by_alias.items()
            ],
        )
        .groupingSets(
            [[*within, alias] for alias in criteria_by_alias],
            *within,
            *criteria_by_alias,
        )
        .agg(criterion_id.alias("criterion"), count("*").alias("_rows"))
    )
    order_by = [
        desc_nulls_last(alias) if criterion.descending else asc_nulls_last(alias)
        for alias, criterion in criteria_by_alias.items()
    ]
    return materialize_table(
        group_row_number(distinct_df, ["criterion", *within], order_by, "_rank"),
        partition_by="criterion",
    )
