"""Multi-column data profiling. Statistics are computed over each column's finite, non-null values."""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from flintmill.functions.columns import ColumnOrName, as_column, quoted
from flintmill.functions.numeric import finite_or_null, to_indicator
from flintmill.operators.ordering import running_total
from flintmill.sources.tables import create_local_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DEFAULT_RANK_ERROR = 0.0001

Statistic = Callable[[str], Column]

_UNPIVOTED_SCHEMA = "column_number int, value double"
_SUMMARY_STATISTICS = {
    "value_count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "minimum": F.min,
    "maximum": F.max,
}


def column_statistics(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Compute the named aggregates in a single pass, returning one row per ``column_name``.

    The columns are unpivoted and grouped, so the generated code stays small regardless of table width.
    """
    placeholder_df = create_local_dataframe(
        df.sparkSession, [(i, None) for i in range(len(columns))], _UNPIVOTED_SCHEMA
    )
    return (
        _unpivot_columns(df, columns)
        .union(placeholder_df)
        .groupBy("column_number")
        .agg(
            *[statistic("value").alias(name) for name, statistic in statistics.items()]
        )
        .select(
            lit(list(columns))[col("column_number")].alias("column_name"), *statistics
        )
    )


def collect_statistics(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, Statistic]
) -> list[Row]:
    """Collect the results of :func:`column_statistics` in the order of ``columns``."""
    stats_by_column = {
        row.column_name: row
        for row in column_statistics(df, columns, statistics).collect()
    }
    return [stats_by_column[column] for column in columns]


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into (``column_number``, ``value``) rows, replacing non-finite values with null."""
    casts_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (column_number, value)"
    )
    return unpivoted_df.withColumn("value", finite_or_null("value"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum as numbers rather than strings."""
    return column_statistics(df, columns, _SUMMARY_STATISTICS)


def summarize_columns(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Return summary statistics and approximate quartiles for each column."""
    summary_df = _with_quantiles(
        df, columns, _SUMMARY_STATISTICS, QUARTILES, rank_error
    )
    return summary_df.select(
        "column_name", "value_count", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute named approximate quantiles. Each is an observed value within ``rank_error * n`` of the exact rank."""
    return _with_quantiles(df, columns, {"value_count": count}, fractions, rank_error)


def _with_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic],
    fractions: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    quantile_agg = partial(
        _approx_quantiles, fractions=list(fractions.values()), rank_error=rank_error
    )
    profile_df = column_statistics(
        _repartition_for_sketches(df, columns),
        columns,
        {**statistics, "_quantiles": quantile_agg},
    )
    quantile_cols = {name: col("_quantiles")[i] for i, name in enumerate(fractions)}
    return profile_df.withColumns(quantile_cols).drop("_quantiles")


def _repartition_for_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition the selected columns to one partition per core, since one task merges all of a column's sketches.

    Unlike ``coalesce``, ``repartition`` preserves the parallelism of the upstream scan.
    """
    return df.select(*map(quoted, columns)).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )


def _approx_quantiles(value: str, fractions: list[float], rank_error: float) -> Column:
    # Double the requested accuracy to allow for the error introduced by merging sketches.
    return percentile_approx(value, fractions, math.ceil(2 / rank_error))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles for each non-empty column, using the 1-based nearest rank ``ceil(fraction * n)``.

    Quantiles are read from a cumulative histogram, so duplicate values are aggregated before the shuffle and no
    task holds an entire column.
    """
    if not columns:
        return {}
    histogram_df = (
        _unpivot_columns(df, columns).dropna().groupBy("column_number", "value").count()
    )
    cumulative_df = running_total(histogram_df, "count", ["column_number"], ["value"])

    def quantile_expr(fraction: float) -> Column:
        ratio = Fraction(fraction).limit_denominator(100_000)
        meets_rank = (
            col("running_total") * ratio.denominator
            >= col("group_total") * ratio.numerator
        )
        return F.min(when(meets_rank, col("value")))

    quantile_rows = (
        cumulative_df.groupBy("column_number")
        .agg(array(*map(quantile_expr, fractions)))
        .collect()
    )
    return {
        columns[column_index]: quantiles for column_index, quantiles in quantile_rows
    }


def bucket_number(column: ColumnOrName, cut_points: Sequence[float]) -> Column:
    """Return the bucket index: the number of distinct cut points less than or equal to the value."""
    value = as_column(column)
    return sum(
        (to_indicator(value >= cut) for cut in sorted(set(cut_points))),
        when(value.isNotNull(), 0),
    )


def quantile_buckets(
    df: DataFrame,
    column: str,
    num_buckets: int = 4,
    output_col: str = "bucket",
    rank_error: float = 0.001,
) -> DataFrame:
    """Add a 0-based bucket index using approximate equal-frequency binning. Ties may result in fewer buckets."""
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    (cut_points,) = (
        _repartition_for_sketches(df, [column])
        .agg(_approx_quantiles(column, fractions, rank_error))
        .first()
    )
    return df.withColumn(output_col, bucket_number(column, cut_points or []))


def skewness(value: str) -> Column:
    """Return the population skewness, or null for a constant column even if rounding makes its variance nonzero."""
    return when(F.min(value) < F.max(value), F.skewness(value))


def distribution_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, minimum and skewness, plus the overall minimum across columns."""
    profile_df = column_statistics(
        df, columns, {"value_count": count, "minimum": F.min, "skewness": skewness}
    )
    aggregated_df = profile_df.agg(
        collect_list(struct("*")).alias("one_per_column"),
        F.min("minimum").alias("least"),
    )
    return aggregated_df.select(
        inline("one_per_column"), col("least").alias("overall_minimum")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column containing nulls. NaN and '' do not count as null."""
    count_exprs = [
        struct(
            lit(column).alias("column_name"),
            count_if(isnull(quoted(column))).alias("null_count"),
        )
        for column in df.columns
    ]
    return (
        df.agg(count("*").alias("rows"), array(*count_exprs).alias("counts"))
        .select("rows", inline("counts"))
        .where(col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            (100.0 * col("null_count") / col("rows")).alias("null_percent"),
        )
    )


def null_counts(df: DataFrame) -> dict[str, int]:
    """Return the counts from :func:`null_profile` as a dictionary for job logging."""
    return {row.column_name: row.null_count for row in null_profile(df).collect()}
