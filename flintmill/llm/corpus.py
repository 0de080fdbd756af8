"""Join operator results back to a corpus, regardless of its other columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flintmill.functions.columns import quoted
from flintmill.session import sql_settings
from flintmill.workspace import MaterializedTable, materialize_table

# Join key: the id and a hash of the text. The hash only needs to distinguish rows with the same id.
KEY_COLUMNS = ["row_id", "row_tag"]

ResultColumnBuilder = Callable[[Column], Mapping[str, Column]]

# These steps shuffle corpus-sized data, so shuffle file cleanup cannot wait for garbage collection.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class Corpus:
    """A DataFrame with id and text columns. ``also_keyed_by`` lists additional columns that a result depends on."""

    rows: DataFrame
    id_column: str
    text_column: str
    also_keyed_by: tuple[str, ...] = ()

    @property
    def id(self) -> Column:
        return col(quoted(self.id_column)).cast("long")

    @property
    def text(self) -> Column:
        return text_of(self.text_column)

    @property
    def key(self) -> list[Column]:
        """The expressions for ``KEY_COLUMNS``. A null id falls back to a text hash in the range [2^62, 2^63)."""
        fallback_id = shiftrightunsigned(xxhash64(self.text), 2) + (1 << 62)
        return [
            coalesce(self.id, fallback_id),
            F.hash(self.text, *map(quoted, self.also_keyed_by)),
        ]

    def keyed(self, **columns: Column) -> DataFrame:
        """Select only ``KEY_COLUMNS`` and the given columns, to avoid name collisions with temporary columns."""
        projection = {**dict(zip(KEY_COLUMNS, self.key)), **columns}
        return self.rows.select(
            *(column.alias(name) for name, column in projection.items())
        )

    def join(
        self, results_df: DataFrame, build_columns: ResultColumnBuilder
    ) -> DataFrame:
        """Left join ``results_df``, which must be unique on ``KEY_COLUMNS``, and add the result columns.

        ``build_columns`` receives the non-key columns of ``results_df`` as a struct, which is null for unmatched rows.
        """
        *join_keys, match_column = (
            make_unique_column_name(self.rows, name) for name in (*KEY_COLUMNS, "match")
        )
        packed_df = results_df.select(
            *KEY_COLUMNS, struct(*results_df.drop(*KEY_COLUMNS).columns)
        ).toDF(*join_keys, match_column)
        joined_df = self.rows.withColumns(dict(zip(join_keys, self.key))).join(
            packed_df, join_keys, "left"
        )
        return joined_df.withColumns(dict(build_columns(col(match_column)))).drop(
            *join_keys, match_column
        )


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def add_result_columns(
    df: DataFrame, value: Column, build_columns: ResultColumnBuilder
) -> DataFrame:
    """Add several columns derived from a single expensive expression."""
    temp_column = make_unique_column_name(df, "value")
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(build_columns(col(temp_column))))
        .drop(temp_column)
    )


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame) -> MaterializedTable:
    """Write a step's result to the shared directory and clean up its shuffle files."""
    with sql_settings(df.sparkSession, STEP_SETTINGS):
        return materialize_table(df)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per join key.

    The aggregate is materialized first because adaptive query execution (AQE) only splits skewed partitions
    when both sides of the join come directly from a shuffle.
    """
    return df.join(materialize(aggregate_df).rows, join_key, how)
