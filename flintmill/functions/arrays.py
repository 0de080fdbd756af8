"""Column expressions for arrays and numeric vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    expr,
    forall,
    lit,
    size,
    sqrt,
    transform,
    try_element_at,
    when,
)

from flintmill.functions.columns import ColumnOrName, as_column
from flintmill.functions.numeric import finite_or_zero, is_finite

_MAX_UNROLLED_TERMS = 64


def first_or_default(array: ColumnOrName, default: object = "") -> Column:
    """Return the first element, or ``default`` if the array is null or empty or that element is null."""
    return coalesce(try_element_at(array, lit(1)), lit(default))


def last_or_default(array: ColumnOrName, default: object = "") -> Column:
    """Return the last element, or ``default`` if the array is null or empty or that element is null."""
    return coalesce(try_element_at(array, lit(-1)), lit(default))


def is_vector(array: ColumnOrName, num_dims: int) -> Column:
    """Check whether the array consists of exactly ``num_dims`` finite numbers. Never returns null."""
    return coalesce((size(array) == num_dims) & forall(array, is_finite), lit(False))


def zero_non_finite(array: ColumnOrName) -> Column:
    """Replace NaN and infinite elements with 0. Only arrays containing such values are rebuilt."""
    all_finite = is_finite(array_min(array)) & is_finite(array_max(array))
    return when(all_finite, as_column(array)).otherwise(
        transform(array, finite_or_zero)
    )


def dot_product(left_col: str, right_col: str, num_dims: int) -> Column:
    """Compute the dot product of two vector columns in double precision."""
    return _sum_over_dimensions(
        f"double({left_col}[{{0}}]) * {right_col}[{{0}}]", num_dims
    )


def norm(vector_col: str, num_dims: int) -> Column:
    """Compute the Euclidean (L2) norm of a vector column."""
    return sqrt(dot_product(vector_col, vector_col, num_dims))


def squared_distance(left_col: str, right_col: str, num_dims: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    difference = f"(double({left_col}[{{0}}]) - {right_col}[{{0}}])"
    return _sum_over_dimensions(f"{difference} * {difference}", num_dims)


def mean_vector(vector_col: str, num_dims: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return expr(
        "array("
        + ", ".join(f"avg({vector_col}[{dim}])" for dim in range(num_dims))
        + ")"
    )


def _sum_over_dimensions(term_template: str, num_dims: int) -> Column:
    """Sum a term over all dimensions, unrolling short sums because higher-order functions lack codegen."""
    if num_dims > _MAX_UNROLLED_TERMS:
        return expr(
            f"aggregate(sequence(0, {num_dims - 1}), 0D, (_total, _axis) -> _total + {term_template.format('_axis')})"
        )
    return expr(" + ".join(term_template.format(dim) for dim in range(num_dims)))
