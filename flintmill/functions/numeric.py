"""Numeric expressions for missing and non-finite values, string parsing, binning and indicators."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_extract, when

from flintmill.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(column: ColumnOrName) -> Column:
    """Check whether a value is finite, propagating nulls. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(column).cast("double")) < math.inf


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast to double, replacing non-finite values with null so aggregates ignore them."""
    return when(is_finite(column), as_column(column).cast("double"))


def finite_or_zero(column: ColumnOrName) -> Column:
    """Cast to double, replacing null and non-finite values with 0."""
    return finite_or_null(column).otherwise(0.0)


def zero_if_missing(column: ColumnOrName) -> Column:
    """Return the value as a double, replacing null, NaN and -0 with 0."""
    zero = lit(0.0)
    return nanvl(coalesce(as_column(column), zero), zero) + zero


def parse_integer(text: ColumnOrName, default: int | None = 0) -> Column:
    """Parse a bigint, ignoring surrounding whitespace. Invalid input like '--' or '3.5' returns ``default``."""
    return _parse_number(text, INTEGER_PATTERN, "bigint", default)


def parse_decimal(text: ColumnOrName, default: float | None = 0.0) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this returns ``default`` for 'NaN', 'inf' and '3d'."""
    return _parse_number(text, DECIMAL_PATTERN, "double", default)


def _parse_number(
    text: ColumnOrName, pattern: str, data_type: str, default: float | None
) -> Column:
    numeric_text = regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)
    return coalesce(numeric_text.try_cast(data_type), lit(default).cast(data_type))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def map_values(
    column: ColumnOrName, mapping: Mapping, default: object = None
) -> Column:
    """Look up values in a small mapping. Null and unmapped values return ``default``, a literal or a column."""
    value = as_column(column)
    return first_match(
        [(value == key, result) for key, result in mapping.items()], default
    )


def first_match(
    cases: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's result, or ``default``."""
    if not cases:
        return lit(default)
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


@dataclass(frozen=True)
class Band:
    """A scoring bin covering values up to ``upper`` that do not fall in a lower band."""

    score: int
    upper: float
    includes_upper: bool = True


def score_by_band(column: ColumnOrName, bands: Sequence[Band], default: int) -> Column:
    """Return the score of the value's band, or ``default`` for nulls and values above the highest band."""
    value = as_column(column)
    sorted_bands = sorted(bands, key=lambda band: (band.upper, band.includes_upper))
    return first_match(
        [
            (
                value <= band.upper if band.includes_upper else value < band.upper,
                band.score,
            )
            for band in sorted_bands
        ],
        default,
    )
