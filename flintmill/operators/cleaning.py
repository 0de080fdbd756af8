"""Impute, recode or drop missing and invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from flintmill.functions.columns import quoted
from flintmill.functions.numeric import map_values


def fill_missing_with_zero(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns (all by default), preserving data types."""
    return df.fillna(0, None if columns is None else list(columns))


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns contain finite numbers."""
    return expr(
        " AND ".join(
            f"abs(double({quoted(column)})) < double('inf')" for column in columns
        )
    )


def recode_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace values in ``column`` using ``mapping``, leaving unmapped values unchanged."""
    return df.withColumn(column, map_values(column, mapping, col(column)))


def impute_by_group(
    df: DataFrame, column: str, group_col: str, fill_values: Mapping
) -> DataFrame:
    """Fill nulls in ``column`` with a per-group value. Groups missing from ``fill_values`` keep their nulls."""
    return df.withColumn(column, coalesce(column, map_values(group_col, fill_values)))
