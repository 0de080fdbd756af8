"""Read and write JSON Lines files, plain or compressed."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    schema_of_variant,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from flintmill.functions.json_text import decode_json, is_json_object
from flintmill.functions.numeric import first_match
from flintmill.session import sql_settings
from flintmill.sources.text_files import scan_text
from flintmill.workspace import materialize

# Maps each inferred type to a regex of the variant types it accepts. The first type matching all values is used.
_LEAF_TYPES = {
    "bigint": "BIGINT",
    "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)",
    "boolean": "BOOLEAN",
    "array<string>": "ARRAY<(STRING|VOID)>",
}


def scan_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines, detecting gzip compression by file extension. Spark infers the schema if none is given."""
    return spark.read.json(path, schema=schema)


def scan_json_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly one row per non-blank line. Lines that are not a single valid JSON object yield all nulls."""
    return (
        _scan_non_blank_lines(spark, path)
        .select(decode_json("line", schema).alias("record"))
        .select("record.*")
    )


def scan_json_fields(
    spark: SparkSession, path: str, schema: str, source_names: Mapping[str, str]
) -> DataFrame:
    """Read only the columns in ``schema``. ``source_names`` maps renamed columns to their source field names."""
    target_schema = StructType.fromDDL(schema)
    if unknown_columns := source_names.keys() - set(target_schema.names):
        raise ValueError(
            f"Only {target_schema.names} can be renamed, not {sorted(unknown_columns)}."
        )
    source_schema = StructType(
        [
            StructField(source_names.get(field.name, field.name), field.dataType)
            for field in target_schema
        ]
    )
    return scan_json(spark, path, source_schema).toDF(*target_schema.names)


@dataclass(frozen=True)
class InferredJson:
    """An inferred nested ``schema`` and the flattened ``rows``, with one column per leaf field."""

    schema: StructType
    rows: DataFrame


def scan_json_inferred(
    spark: SparkSession, path: str, max_columns: int = 2000
) -> InferredJson:
    """Read all non-blank lines with a schema inferred from the full input, flattening nested names with underscores.

    Lines that are not a single valid JSON object are preserved in a trailing ``corrupt_line`` column. Raises
    ``ValueError`` if the field count exceeds ``max_columns``, which suggests that data values are used as keys.
    """
    lines = _scan_non_blank_lines(spark, path)
    leaves = sorted(
        _profile_leaves(lines, "line").select("keys", "data_type").take(max_columns + 1)
    )
    if len(leaves) > max_columns:
        raise ValueError(
            f"The lines at {path} have more than {max_columns} distinct fields."
        )
    schema = _build_nested_type(leaves)
    if not leaves:
        return InferredJson(
            schema,
            lines.select(
                when(~is_json_object("line"), col("line")).alias("corrupt_line")
            ),
        )
    # Keys may differ only by case, so select fields by position.
    records = lines.withColumn(
        "record", decode_json("line", schema).cast(_to_positional_schema(schema))
    )
    corrupt_line = when(isnull("record"), col("line")).alias("corrupt_line")
    return InferredJson(
        schema, records.select(*_flatten_struct(col("record"), schema), corrupt_line)
    )


def _scan_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    return scan_text(spark, path).where(col("line").rlike(r"\S"))


def _build_nested_type(leaves: Sequence[tuple[list[str], str]]) -> DataType:
    """Build a nested data type from sorted ``(key path, DDL type)`` pairs."""
    if leaves and not leaves[0][0]:
        return DataType.fromDDL(leaves[0][1])
    groups = groupby(leaves, key=lambda leaf: leaf[0][0])
    return StructType(
        [
            StructField(
                key, _build_nested_type([(keys[1:], dtype) for keys, dtype in group])
            )
            for key, group in groups
        ]
    )


def _to_positional_schema(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(str(index), _to_positional_schema(field.dataType))
            for index, field in enumerate(data_type)
        ]
    )


def _flatten_struct(
    record: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    for index, field in enumerate(schema):
        if isinstance(field.dataType, StructType):
            yield from _flatten_struct(
                record[str(index)], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            yield record[str(index)].alias(prefix + field.name)


def append_json(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Append rows to a JSON Lines dataset, preserving existing data."""
    df.write.mode("append").partitionBy(*partition_by).json(
        path, compression=compression
    )


def profile_json_paths(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return each leaf ``path`` in the valid JSON objects with its ``data_type`` and non-null count (``filled``).

    Lines are grouped by schema first, so after one pass over the input, the level-by-level traversal only
    processes one sample per schema. Paths are kept as rows rather than columns because they may differ only
    by case, and there may be too many to fit in a schema.
    """
    return _profile_leaves(lines, column).select(
        array_join("keys", ".").alias("path"), "data_type", "filled"
    )


def _profile_leaves(lines: DataFrame, column: str) -> DataFrame:
    is_object = col("kind").startswith("OBJECT")
    # Duplicate keys resolve to their last value, consistent with how the line is loaded.
    with sql_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        schema_samples = (
            lines.where(is_json_object(column))
            .groupBy(schema_of_variant(try_parse_json(column)))
            .agg(first(column).alias("example"), count("*").alias("lines"))
            .select(
                array().cast("array<string>").alias("keys"),
                try_parse_json("example").alias("value"),
                "lines",
            )
        )
        levels = [materialize(_explode_json_members(schema_samples))]
    while not levels[-1].where(is_object).isEmpty():
        levels.append(materialize(_explode_json_members(levels[-1].where(is_object))))

    is_not_null = col("kind") != "VOID"

    def all_types_match(pattern: str) -> Column:
        return bool_and(when(is_not_null, col("kind").rlike(f"^({pattern})$")))

    data_type = first_match(
        [(all_types_match(pattern), name) for name, pattern in _LEAF_TYPES.items()],
        "string",
    )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("keys")
        .agg(
            data_type.alias("data_type"),
            F.sum(when(is_not_null, col("lines")).otherwise(0)).alias("filled"),
            bool_or(is_object).alias("has_members"),
        )
        .where(~col("has_members"))
        .drop("has_members")
    )


def _explode_json_members(objects: DataFrame) -> DataFrame:
    members = objects.select(
        "keys", "lines", explode(col("value").cast("map<string,variant>"))
    )
    variant_type = coalesce(schema_of_variant("value"), lit("VOID"))
    return members.select(
        array_append("keys", col("key")).alias("keys"),
        "value",
        "lines",
        variant_type.alias("kind"),
    )
