"""Materialize intermediate tables in the cluster's shared storage.

Results that are reused, or that must stay stable when tasks are retried after an executor loss, are written
as Parquet under ``spark.checkpoint.dir``. Unlike cached DataFrames, they survive executor failures, support
column pruning, and have a known size.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flintmill.filesystem import get_folder_size, join_path, create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.RLock()


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame and its backing folder, whose size can be checked without running a Spark job."""

    rows: DataFrame
    folder: str

    def size_bytes(self) -> int:
        """Return the size on disk, which Spark also uses to decide whether to broadcast a table."""
        return get_folder_size(self.rows.sparkSession, self.folder)

    def select(self, *columns: Column | str) -> MaterializedTable:
        """Select a subset of the columns, optionally aliased."""
        return MaterializedTable(self.rows.select(*columns), self.folder)

    def where(self, condition: Column) -> MaterializedTable:
        """Filter the rows. ``size_bytes`` still reports the unfiltered size as an upper bound."""
        return MaterializedTable(self.rows.where(condition), self.folder)

    def partition(self, column: str, value: int) -> MaterializedTable:
        """Return one partition of a table materialized with ``partition_by=column``."""
        partition_df = self.rows.where(col(column) == value).drop(column)
        return MaterializedTable(
            partition_df, join_path(self.folder, f"{column}={value}")
        )


def materialize_table(
    df: DataFrame, partition_by: str | None = None
) -> MaterializedTable:
    """Compute ``df`` once and store it as Parquet until the application ends."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.parquet(folder, partitionBy=partition_by)
    return MaterializedTable(spark.read.schema(df.schema).parquet(folder), folder)


def ensure_stored(table: DataFrame | MaterializedTable) -> MaterializedTable:
    """Materialize ``table`` unless it is already materialized."""
    return table if isinstance(table, MaterializedTable) else materialize_table(table)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return it with its lineage truncated."""
    return materialize_table(df).rows


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage while preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    with _run_folders_lock:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application ends."""
    run_key = (
        spark.sparkContext.applicationId,
        spark.conf.get(SHARED_FOLDER_SETTING, ""),
    )
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = create_temp_folder(
                spark, get_shared_root(spark), f"flintmill-{uuid.uuid4().hex}"
            )
    return join_path(_run_folders[run_key], f"{prefix}-{uuid.uuid4().hex}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared storage root. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
