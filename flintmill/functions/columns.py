"""Helpers for referencing columns and reusing expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a name so Spark parses it as one identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or inside higher-order functions,
    which is expensive when the expression parses a whole document.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
