"""Read plain UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a folder or glob pattern into a ``line`` column, one row per line, including blank lines.

    Lines are terminated by LF, CR or CRLF.
    """
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )
