"""Distributed dictionary encoding of strings as dense integer indexes.

MLlib's ``StringIndexer`` holds every distinct value in one process, which does not scale to high-cardinality
columns such as product and customer IDs. This module builds, stores and applies the dictionary as a Spark table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    lit,
    posexplode,
)

from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import group_row_number
from flintmill.workspace import MaterializedTable, materialize_table


@dataclass(frozen=True)
class StringDictionary:
    """The distinct values of each indexed column, with their row counts and indexes."""

    columns: tuple[str, ...]
    table: MaterializedTable

    def entries(self) -> DataFrame:
        """Return the dictionary with columns ``column_name``, ``value``, ``rows`` and ``index``."""
        column_name = lit(list(self.columns))[col("column_number")]
        return self.table.rows.select(
            column_name.alias("column_name"), "value", "rows", "index"
        )

    def encode(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        """Add a ``<column><suffix>`` index column for each indexed column. Unseen values map to null."""
        for column in self.columns:
            df = lookup_join(
                df,
                self._section(column, column, column + suffix),
                [column],
                frequency="_rows",
            )
        return df

    def restore_labels(
        self, df: DataFrame, column: str, index_col: str, output_col: str
    ) -> DataFrame:
        """Decode ``index_col`` to the original values of ``column`` and add them as ``output_col``."""
        return lookup_join(
            df,
            self._section(column, output_col, index_col),
            [index_col],
            frequency="_rows",
        )

    def save(self, path: str) -> None:
        """Write the entries to a new Parquet directory so later runs can reuse the same encoding."""
        self.entries().write.parquet(path)

    def _section(
        self, column: str, value_col: str, index_col: str
    ) -> MaterializedTable:
        return self.table.partition("column_number", self.columns.index(column)).select(
            col("value").alias(value_col),
            col("index").alias(index_col),
            col("rows").alias("_rows"),
        )


def index_strings(df: DataFrame, columns: Sequence[str]) -> StringDictionary:
    """Index each column's non-null values from 0 by descending frequency, breaking ties in code point order."""
    counts_df = (
        df.select(posexplode(array(*columns)).alias("column_number", "value"))
        .where(col("value").isNotNull())
        .groupBy("column_number", "value")
        .agg(count("*").alias("rows"))
    )
    indexed_df = group_row_number(
        counts_df, ["column_number"], [desc("rows"), "value"], "index", start=0
    )
    return StringDictionary(
        tuple(columns), materialize_table(indexed_df, partition_by="column_number")
    )


def load_dictionary(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> StringDictionary:
    """Load the entries for the given columns from a saved dictionary."""
    column_index = (
        array_position(lit(list(columns)), col("column_name")).cast("int") - 1
    )
    entries_df = spark.read.parquet(path).where(col("column_name").isin(*columns))
    indexed_df = entries_df.select(
        column_index.alias("column_number"), "value", "rows", "index"
    )
    return StringDictionary(
        tuple(columns), materialize_table(indexed_df, partition_by="column_number")
    )
