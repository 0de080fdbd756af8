"""Pairwise Pearson correlation between columns."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from flintmill.concurrency import run_concurrently
from flintmill.operators.profiling import collect_statistics
from flintmill.sources.tables import create_local_dataframe


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix in long format, with one row per ordered pair of columns.

    ``correlation`` is null if either column is constant or contains null or non-finite values. The remaining
    columns are min-max scaled first, because MLlib treats any column with very low variance as constant.
    """
    statistics = {"finite": count, "low": F.min, "high": F.max}
    row_count, profiles = run_concurrently(
        df.sparkSession, df.count, lambda: collect_statistics(df, columns, statistics)
    )
    scaled_cols = {
        column: (col(column) - min_value) / (max_value - min_value)
        for column, finite_count, min_value, max_value in profiles
        if finite_count == row_count > 0 and min_value < max_value
    }
    coefficients = {}
    if scaled_cols:
        vectors_df = df.select(
            array_to_vector(array(*scaled_cols.values())).alias("vector")
        )
        matrix = (
            Correlation.corr(vectors_df, "vector")
            .first()[0]
            .toArray()
            .clip(-1, 1)
            .tolist()
        )
        coefficients = {
            (a, b): value
            for a, row in zip(scaled_cols, matrix)
            for b, value in zip(scaled_cols, row)
        }
    pairs = [(a, b, coefficients.get((a, b))) for a in columns for b in columns]
    return create_local_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )
