"""Upsert records into a table with a unique key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from flintmill.operators.ordering import dedupe_by_key


def upsert_keyed(
    target: DataFrame, updates: DataFrame, key: str, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Insert new keys and update existing ones, overwriting only the columns present in ``updates``.

    The key must be unique on both sides, so the join cannot be skewed. Nulls in ``updates`` overwrite existing
    values. If ``version_columns`` is given, an update is ignored when the target row has a higher version,
    which makes late-arriving and replayed updates safe.
    """
    unknown_columns = [
        column for column in updates.columns if column not in target.columns
    ]
    if unknown_columns:
        raise ValueError(
            f"The updates hold columns that the table lacks: {unknown_columns}"
        )
    update_columns = [column for column in updates.columns if column != key]
    update = col("_update")
    should_update = update.isNotNull()
    if version_columns:
        should_update &= struct(
            *[update[column].alias(column) for column in version_columns]
        ) >= struct(*version_columns)

    def merge_column(column: str) -> Column:
        if column not in update_columns:
            return col(column)
        return when(should_update, update[column]).otherwise(col(column)).alias(column)

    packed_updates = updates.select(key, struct(*update_columns).alias("_update"))
    return target.join(packed_updates, key, "full_outer").select(
        *map(merge_column, target.columns)
    )


def latest_updates(
    batches: Sequence[DataFrame], key: str, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Combine batches into one that is equivalent to upserting them in order. All must have the same columns."""
    if len(batches) == 1:
        return batches[0]
    indexed_batches = [
        batch.withColumn("_batch", lit(index)) for index, batch in enumerate(batches)
    ]
    latest_first = [desc(column) for column in (*version_columns, "_batch")]
    return dedupe_by_key(
        reduce(DataFrame.unionByName, indexed_batches), [key], latest_first
    ).drop("_batch")
