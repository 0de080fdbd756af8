"""Partition and cache training data for the many short passes of iterative model fitting."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from flintmill.operators.relational import cached, group_count
from flintmill.operators.sampling import assign_folds
from flintmill.workspace import checkpoint_dataframe

# Limit label cardinality, because models hold per-class state in a single process.
MAX_CLASSES = 1000

# Below this row count, task launch overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000


def estimate_training_partitions(
    spark: SparkSession, row_count: int, cost_per_row: int = 1
) -> int:
    """Estimate the partition count: one per core if there is enough work, and more if needed to fit in memory.

    ``cost_per_row`` is the per-row cost relative to a linear model. Above the core count, the result is rounded
    up to full task waves, because each iteration waits for its last task.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_wave = min(
        math.ceil(row_count * cost_per_row / _MIN_ROWS_PER_TASK), cores
    )
    return max(2, tasks_per_wave * math.ceil(row_count / _MAX_ROWS_PER_TASK / cores))


def estimate_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Estimate how many fits can run at once, based on how many copies of the data the cluster can cache.

    Small fits run concurrently and large ones sequentially.
    """
    return max(
        1, _MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism // row_count
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], cost_per_row: int = 1
) -> DataFrame:
    """Repartition and sort rows by key, so seeded fits do not depend on the input's partitioning or row order.

    The result is checkpointed. MLlib samples and redistributes rows by position, and Spark aborts such a stage
    after an executor loss if it reads directly from a shuffle.
    """
    num_partitions = estimate_training_partitions(
        df.sparkSession, count_training_rows(df), cost_per_row
    )
    return checkpoint_dataframe(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def count_training_rows(df: DataFrame) -> int:
    """Return the row count. Raises ``ValueError`` on empty input, where MLlib would fail with an obscure error."""
    row_count = df.count()
    if not row_count:
        raise ValueError("There are no rows to train on.")
    return row_count


def count_rows_by_class(df: DataFrame, label: str) -> dict[object, int]:
    """Return the row count per class in descending order.

    Raises ``ValueError`` if the input is empty or has more than ``MAX_CLASSES`` classes.
    """
    counts = (
        group_count(df, [label], "_rows")
        .orderBy(desc("_rows"), label)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if not counts:
        raise ValueError("There are no rows to train on.")
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} distinct values, too many for a class label."
        )
    return dict(counts)


@dataclass(frozen=True)
class TrainingSet:
    """A cached DataFrame of ``features``, ``label`` and ``fold``, with its feature count, class count and fold sizes.

    Each fit caches its own copy of the data, so it must hold the ``fit_slots`` semaphore while it runs.
    """

    rows: DataFrame
    features: int
    classes: int
    fold_sizes: Sequence[int]
    fit_slots: Semaphore

    def fold(self, fold_index: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.where(col("fold") == fold_index)

    def without_fold(self, fold_index: int | None) -> DataFrame:
        """Return the rows outside the given fold, or all rows if ``fold_index`` is None."""
        return (
            self.rows
            if fold_index is None
            else self.rows.where(col("fold") != fold_index)
        )


@contextmanager
def training_set(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    classes: int = 2,
    folds: int = 3,
    seed: int = 0,
    fit_slots: Semaphore | None = None,
) -> Iterator[TrainingSet]:
    """Yield a training set that stays cached while models are fitted. Labels must range from 0 to ``classes - 1``.

    Training sets used concurrently should share ``fit_slots``; otherwise each assumes it has the whole cluster.
    """
    # Declaring the class count in metadata saves each fit a pass, and stays correct for folds missing a class.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, classes)}}
    labelled_df = df.select(
        *keys,
        "features",
        col(label).cast("double").alias("label", metadata=label_metadata),
    )
    folds_df = assign_folds(
        repartition_deterministically(labelled_df, keys), keys, folds, seed
    )
    with cached(folds_df.select("features", "label", "fold")) as cached_df:
        counts_by_fold = dict(cached_df.groupBy("fold").count().collect())
        fold_sizes = [counts_by_fold.get(fold, 0) for fold in range(folds)]
        slots = fit_slots or Semaphore(
            estimate_fit_parallelism(df.sparkSession, sum(fold_sizes))
        )
        yield TrainingSet(
            cached_df, cached_df.first().features.size, classes, fold_sizes, slots
        )
