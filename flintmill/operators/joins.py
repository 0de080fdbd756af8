"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
)

from flintmill.session import get_broadcast_threshold, get_shuffle_partitions
from flintmill.workspace import MaterializedTable, ensure_stored, materialize

# A key is salted when its row count exceeds the average rows per task divided by this factor.
_SPLITS_PER_TASK = 4


def lookup_join(
    fact_df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Enrich a fact table with the lookup's non-key columns using a null-safe join.

    The lookup is materialized to measure its size. If it fits the session's broadcast threshold, it is broadcast
    to avoid shuffling the fact table. Otherwise both sides are shuffled, with hot keys salted across tasks.

    ``frequency`` names a lookup column with precomputed fact row counts per key. It saves a scan of the fact
    table and is excluded from the output.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}.")
    lookup_table = ensure_stored(lookup)
    lookup_df = lookup_table.rows.drop(frequency) if frequency else lookup_table.rows
    if lookup_table.size_bytes() <= get_broadcast_threshold(fact_df.sparkSession):
        return null_safe_join(fact_df, broadcast(lookup_df), keys, how)
    counts_df = (
        lookup_table.rows.select(*keys, frequency)
        if frequency
        else fact_df.groupBy(*keys).count()
    )
    return _salted_join(
        fact_df,
        lookup_df,
        _find_hot_keys(counts_df.toDF(*keys, "_facts"), keys),
        keys,
        how,
    )


def _find_hot_keys(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need salting, with the number of salt values in ``_salts``.

    Each accounts for more than ``1 / num_splits`` of the fact rows, so there are always fewer than ``num_splits``.
    """
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(counts_df.sparkSession)
    row_fraction = try_divide("_facts", counts_df.agg(F.sum("_facts")).scalar())
    hot_keys_df = counts_df.withColumn(
        "_salts", ceil(row_fraction * num_splits).cast("int")
    ).where(col("_salts") > 1)
    return materialize(
        hot_keys_df.repartition(1).groupBy(*keys).agg(F.max("_salts").alias("_salts"))
    )


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = null_safe_join(df, broadcast(hot_keys_df), keys, "left").fillna(
            {"_salts": 1}
        )
        return joined_df.withColumn("_salt", salt).drop("_salts")

    # Salt by input partition ID, which distributes even identical rows and is stable across task retries.
    salted_fact_df = add_salt(fact_df, spark_partition_id() % col("_salts"))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), col("_salts") - 1))
    )
    return null_safe_join(
        salted_fact_df, replicated_lookup_df, [*keys, "_salt"], how
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality, keeping the left side's keys."""
    right_keys = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def count_joined_pairs(
    left: DataFrame, right: DataFrame, key: str, by: Sequence[str], name: str = "pairs"
) -> DataFrame:
    """Count the rows an inner join would produce, grouped by the right side's ``by`` columns.

    Both sides are pre-aggregated by join key and the counts multiplied, avoiding a many-to-many row explosion.
    """
    left_counts_df = left.groupBy(key).agg(F.count("*").alias("_left"))
    right_counts_df = right.groupBy(key, *by).agg(F.count("*").alias("_right"))
    pair_count = F.sum(col("_left") * col("_right"))
    return (
        left_counts_df.join(right_counts_df, key)
        .groupBy(*by)
        .agg(pair_count.alias(name))
    )


def cross_join_distinct_values(
    df: DataFrame, row_dim: str, column_dim: str, strip_size: int = 1024
) -> DataFrame:
    """Return the Cartesian product of two columns' distinct values, for use as a dense reporting grid.

    Each dimension is hashed into buckets of about ``strip_size`` values. The grid is built by an equi-join on
    the bucket pair, so neither dimension has to fit in a single task.
    """
    distinct_df = materialize(df.select(row_dim, column_dim).distinct())
    cardinalities = distinct_df.agg(
        approx_count_distinct(row_dim), approx_count_distinct(column_dim)
    ).first()
    num_buckets = {
        dim: count // strip_size + 1
        for dim, count in zip((row_dim, column_dim), cardinalities)
    }

    def bucket_and_replicate(dim: str, other_dim: str) -> DataFrame:
        bucket = pmod(F.hash(dim), lit(num_buckets[dim])).alias(f"_{dim}_strip")
        other_bucket = explode(sequence(lit(0), lit(num_buckets[other_dim] - 1))).alias(
            f"_{other_dim}_strip"
        )
        return distinct_df.select(dim).distinct().select(dim, bucket, other_bucket)

    join_keys = [f"_{row_dim}_strip", f"_{column_dim}_strip"]
    return (
        bucket_and_replicate(row_dim, column_dim)
        .join(bucket_and_replicate(column_dim, row_dim).hint("shuffle_hash"), join_keys)
        .select(row_dim, column_dim)
    )
