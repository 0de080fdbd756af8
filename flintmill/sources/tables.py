"""Load Parquet tables and create small DataFrames from in-memory data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flintmill.filesystem import get_folder_size, join_path

# Each Parquet row group is read by one task. Below this many bytes per core, there are too few to use every core.
_ROW_GROUP_BYTES = 32 << 20


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Set ``spread`` before expensive per-row work such as parsing. It repartitions the table to the default
    parallelism only if both its size and its file count are too small to use every core.
    """
    path = join_path(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and get_folder_size(spark, path) < parallelism * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow so that reading it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
