"""Scalable helpers for common aggregations, set operations, reconciliation and caching."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
)
from pyspark.sql.types import NumericType

from flintmill.functions.numeric import map_values
from flintmill.operators.ordering import global_row_number
from flintmill.operators.reshaping import find_matching_columns


def group_count(
    df: DataFrame, keys: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def frequency_table(
    df: DataFrame, column: str, count_col: str = "rows", largest_first: bool = True
) -> DataFrame:
    """Return each value's count and its ``position`` when sorted by count. Ties are broken by value, nulls first."""
    count_order = desc(count_col) if largest_first else asc(count_col)
    return global_row_number(
        group_count(df, [column], count_col), [count_order, asc_nulls_first(column)]
    )


def breakdown_counts(
    df: DataFrame, breakdowns: Mapping[str, Sequence[str]], count_col: str = "rows"
) -> DataFrame:
    """Count rows for multiple named grouping sets in one pass. Columns outside a grouping set are null."""
    columns = list(
        dict.fromkeys(column for grouping in breakdowns.values() for column in grouping)
    )

    def compute_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping
        )

    names_by_id = {
        compute_grouping_id(grouping): breakdown
        for breakdown, grouping in breakdowns.items()
    }
    return (
        df.groupingSets([list(grouping) for grouping in breakdowns.values()], *columns)
        .agg(
            map_values(grouping_id(), names_by_id).alias("breakdown"),
            count("*").alias(count_col),
        )
        .select("breakdown", *columns, count_col)
    )


def group_max_all(
    df: DataFrame, keys: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Return each group's row count and the maximum of every numeric non-key column as ``max_<column>``."""
    numeric_cols = [
        column
        for column in find_matching_columns(df, NumericType)
        if column not in keys
    ]
    max_exprs = [F.max(column).alias(f"max_{column}") for column in numeric_cols]
    return df.groupBy(*keys).agg(count("*").alias(count_col), *max_exprs)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, matching columns by position."""
    return _filter_by_presence(left, right, col("_in_left") & col("_in_right"))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows in ``left`` that are not in ``right``, matching columns by position."""
    return _filter_by_presence(left, right, ~col("_in_right"))


def _filter_by_presence(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Filter distinct rows by which inputs contain them.

    A single aggregation deduplicates before the shuffle, whereas ``intersect`` and ``subtract`` join first.
    """
    tagged_df = left.withColumn("_left", lit(True)).union(
        right.withColumn("_left", lit(False))
    )
    presence_df = tagged_df.groupBy(*left.columns).agg(
        bool_or("_left").alias("_in_left"), bool_or(~col("_left")).alias("_in_right")
    )
    return presence_df.where(condition).select(*left.columns)


def reconcile_counts(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Check whether a load produced exactly one target row per source key.

    Returns a single row with columns ``source_rows``, ``source_keys``, ``target_rows`` and ``agree``.
    """
    tagged_df = source_df.select(key, lit(True).alias("_source")).union(
        target_df.select(key, lit(False))
    )
    key_counts_df = tagged_df.groupBy(key).agg(
        count_if("_source").alias("_read"), count_if(~col("_source")).alias("_written")
    )
    return key_counts_df.agg(
        coalesce(F.sum("_read"), lit(0)).alias("source_rows"),
        count_if(col("_read") > 0).alias("source_keys"),
        coalesce(F.sum("_written"), lit(0)).alias("target_rows"),
        (count_if((col("_read") == 0) | (col("_written") != 1)) == 0).alias("agree"),
    )


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist(level)
    finally:
        df.unpersist()
