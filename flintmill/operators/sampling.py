"""Deterministic sampling, splitting and fold assignment based only on a row's key and a seed.

Spark's ``sample`` and ``randomSplit`` depend on row order within a partition, so a different file layout or a
recomputed shuffle changes which rows are selected. Hashing the key is reproducible and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, xxhash64

from flintmill.functions.numeric import first_match, map_values

TRAIN, TEST = "train", "test"

_FRACTION_BITS = 53


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each key with probability ``fraction``."""
    return df.where(_uniform_hash("sample", keys, seed) < fraction)


def sample_stratified(
    df: DataFrame,
    keys: Sequence[str],
    stratum_column: str,
    fractions: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Sample each key with its stratum's probability. Strata missing from ``fractions`` are dropped."""
    return df.where(
        _uniform_hash("sample", keys, seed) < map_values(stratum_column, fractions, 0.0)
    )


def split_name(keys: Sequence[str], weights: Mapping[str, float], seed: int) -> Column:
    """Return the name of each key's split, assigned with probability proportional to the split's weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("A split needs at least one part, and positive weights.")
    key_hash = _uniform_hash("split", keys, seed)
    total_weight = sum(weights.values())
    *names, last_name = weights
    return first_match(
        [
            (key_hash < cutoff / total_weight, name)
            for name, cutoff in zip(names, accumulate(weights.values()))
        ],
        last_name,
    )


def split_rows(
    df: DataFrame, keys: Sequence[str], train_fraction: float, seed: int
) -> DataFrame:
    """Add a ``split`` column: 'train' with probability ``train_fraction``, otherwise 'test'."""
    return df.withColumn(
        "split",
        split_name(keys, {TRAIN: train_fraction, TEST: 1 - train_fraction}, seed),
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.where(col("split") == TEST)


def assign_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``num_folds - 1``."""
    return df.withColumn(
        "fold", floor(_uniform_hash("fold", keys, seed) * num_folds).cast("int")
    )


def _uniform_hash(salt: str, keys: Sequence[str], seed: int) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values for the same seed."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )
