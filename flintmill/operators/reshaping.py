"""Flatten nested columns and select columns by type or name."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_keys, struct
from pyspark.sql.types import DataType, StructType

from flintmill.functions.columns import quoted

# A map with more distinct keys than this is better kept as a map, or exploded into rows.
MAX_MAP_COLUMNS = 2000


def flatten_nested(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into ``parent_child`` columns. Arrays and maps are left unchanged."""
    return df.selectExpr(
        *[
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in _iter_leaf_paths(df.schema)
        ]
    )


def _iter_leaf_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def map_to_struct(
    df: DataFrame, column: str, field_names: Mapping[str, str]
) -> DataFrame:
    """Convert a map column to a struct. ``field_names`` maps each key to extract to its struct field name."""
    values = [
        col(column)[key].alias(field_name) for key, field_name in field_names.items()
    ]
    return df.withColumn(column, struct(*values))


def infer_map_fields(
    df: DataFrame, column: str, limit: int = MAX_MAP_COLUMNS
) -> dict[str, str]:
    """Collect the distinct keys of a map column and assign each a unique, sanitized field name.

    Raises ``ValueError`` instead of truncating if there are more than ``limit`` keys.
    """
    keys_df = df.select(explode(map_keys(column)).alias("key")).distinct()
    keys = [row.key for row in keys_df.orderBy("key").limit(limit + 1).collect()]
    if len(keys) > limit:
        raise ValueError(
            f"{column} holds more than {limit} distinct keys; explode it into rows instead."
        )
    field_names: dict[str, str] = {}
    for key in keys:
        base_name = field_name = _sanitize_field_name(key)
        suffix = 1
        while field_name in field_names.values():
            suffix += 1
            field_name = f"{base_name}_{suffix}"
        field_names[key] = field_name
    return field_names


def _sanitize_field_name(key: str) -> str:
    """Convert a key to snake_case: 'AA+' -> 'aa_plus', 'BBB-' -> 'bbb_minus', 'Unrated / Others' -> 'unrated_others'."""
    normalized = key.lower().replace("+", " plus ") + (
        " minus" if key.endswith("-") else ""
    )
    return (
        "_".join("".join(c if c.isalnum() else " " for c in normalized).split())
        or "blank"
    )


def find_matching_columns(
    df: DataFrame, data_type: type[DataType] = DataType, substring: str = ""
) -> list[str]:
    """Return the names of columns of ``data_type`` (e.g. ``NumericType``) whose name contains ``substring``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and substring in field.name
    ]
