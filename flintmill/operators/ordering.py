"""Distributed row numbering and running totals that avoid single-task sorts.

Spark processes each window partition in one task, which does not scale to a whole table or a very large group.
This module range-partitions and sorts the rows instead. Each partition is aggregated independently, so only one
subtotal per partition and group has to be combined. The sorted rows are materialized because range boundaries
are sampled and would change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from flintmill.functions.columns import ColumnOrName
from flintmill.operators.joins import null_safe_join
from flintmill.workspace import materialize


def global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Number all rows consecutively. Tie order is nondeterministic, so end ``order_by`` with a unique key."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_slice")]
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        "_slice", "_serial"
    )


def group_row_number(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Number rows consecutively within each group, regardless of group size."""
    sorted_df = _sort_into_partitions(df, [*within, *order_by])
    subtotal_keys = ["_slice", *within]
    subtotals_df = sorted_df.groupBy(*subtotal_keys).agg(
        count("*").alias("_subtotal"), F.min("_serial").alias("_first")
    )
    offsets_df = subtotals_df.select(
        *subtotal_keys,
        (_sum_preceding_subtotals(within) - col("_first") + start).alias("_shift"),
    )
    numbered_df = null_safe_join(sorted_df, offsets_df, subtotal_keys).withColumn(
        output_col, col("_serial") + col("_shift")
    )
    return numbered_df.drop("_slice", "_serial", "_shift")


def running_total(
    df: DataFrame,
    value_col: str,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` per group, and ``group_total``."""
    sorted_df = _sort_into_partitions(df, [*within, *order_by])
    subtotal_keys = ["_slice", *within]
    subtotals_df = sorted_df.groupBy(*subtotal_keys).agg(
        F.sum(value_col).alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        *subtotal_keys,
        _sum_preceding_subtotals(within).alias("_carried"),
        F.sum("_subtotal").over(Window.partitionBy(*within)).alias("group_total"),
    )
    window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = null_safe_join(
        sorted_df.withColumn("running_total", F.sum(value_col).over(window)),
        offsets_df,
        subtotal_keys,
    )
    totals_df = totals_df.withColumn(
        "running_total", col("running_total") + col("_carried")
    )
    return totals_df.drop("_slice", "_serial", "_carried")


def top_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1000, Spark limits each input partition to ``k`` rows per group before the shuffle, so a
    very large group does not end up in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= k)


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. At most ``k`` rows per partition are shuffled."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def _sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize rows, adding a partition ID (``_slice``) and consecutive IDs within it (``_serial``)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _sum_preceding_subtotals(within: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_subtotal").over(preceding_window), lit(0))
