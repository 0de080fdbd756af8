"""Read and write CSV with a header row, double-quoted fields, and embedded quotes escaped by doubling.

The file readers and writers take a path or URI, plus ``options`` that are passed to Spark. Object store options
are passed the same way; see :mod:`flintmill.sources.object_store`.
"""

import csv
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    from_csv,
    inline,
    posexplode,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructField, StructType

from flintmill.functions.columns import quoted
from flintmill.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN, first_match
from flintmill.operators.relational import group_count
from flintmill.sources.tables import create_local_dataframe

Options = Mapping[str, str] | None

DEFAULT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reader options for free text: a quoted field may span lines, and "" is an empty string rather than a null.
# Multiline files are not splittable, so large inputs should be spread across many files.
FREE_TEXT_OPTIONS = {"multiLine": "true", "nullValue": "\0null\0"}

_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line"}

# Candidate column types for schema inference, narrowest first, mapped to the value types each can hold.
_COMPATIBLE_TYPES = {
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "double"},
    "boolean": {"boolean"},
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Options = None,
) -> DataFrame:
    """Read all CSV files under ``path``, matching columns by position. Infer the schema if none is given."""
    if not schema:
        return scan_csv_inferred(spark, path, options).rows
    if not _is_multiline(options):
        return _build_reader(spark, options).schema(schema).csv(path)
    return _scan_by_layout(
        spark, path, schema, options, lambda reader, *_: reader.schema(schema).csv(path)
    )


def scan_csv_by_header(
    spark: SparkSession, path: str, schema: str, options: Options = None
) -> DataFrame:
    """Read all CSV files under ``path``, resolving columns by name from each file's header.

    Matching ignores case and non-alphanumeric characters, so 'PassengerId' matches ``passenger_id``. Extra columns
    are ignored. Raises ``ValueError`` if a required column is missing or duplicated in a header.
    """
    required_fields = {
        _normalize_column_name(field.name): field
        for field in StructType.fromDDL(schema)
    }

    def scan_layout(
        reader: DataFrameReader, header: str, sample_path: str
    ) -> DataFrame:
        separator = (options or {}).get("sep", ",")
        header_names = [
            _normalize_column_name(name)
            for name in next(csv.reader([header.strip()], delimiter=separator))
        ]
        if unresolved_columns := [
            field.name
            for name, field in required_fields.items()
            if header_names.count(name) != 1
        ]:
            raise ValueError(
                f"The header of {sample_path} must name each of these columns once: {', '.join(unresolved_columns)}."
            )
        fields = [
            required_fields.get(name, StructField(f"_ignored_{i}", StringType()))
            for i, name in enumerate(header_names)
        ]
        return reader.schema(StructType(fields)).csv(path)

    return _scan_by_layout(spark, path, schema, options, scan_layout)


def _scan_by_layout(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Options,
    scan_layout: Callable[[DataFrameReader, str, str], DataFrame],
) -> DataFrame:
    """Group files by header and line ending, scan each group, and union the results.

    ``scan_layout`` receives a reader, the header and a sample file path for each group. Multiline mode needs an
    explicit line separator, because auto-detection rewrites line endings inside fields.
    """
    lines = _build_reader(spark, options).text(path, lineSep="\n")
    first_block_lines = lines.where(
        (col("_metadata.file_block_start") == 0) & col("value").rlike(r"\S")
    )
    headers = first_block_lines.groupBy(col("_metadata.file_path").alias("file")).agg(
        first("value").alias("header")
    )
    layouts = sorted(headers.groupBy("header").agg(collect_list("file")).collect())

    empty_df = create_local_dataframe(spark, [], schema)
    layout_dfs = []
    for header, files in layouts:
        line_sep_options = (
            {"lineSep": "\r\n" if header.endswith("\r") else "\n"}
            if _is_multiline(options)
            else {}
        )
        df = scan_layout(
            _build_reader(spark, options).options(**line_sep_options), header, files[0]
        )
        layout_df = (
            df.where(col("_metadata.file_path").isin(files)) if len(layouts) > 1 else df
        )
        layout_dfs.append(layout_df.select(*map(quoted, empty_df.columns)))
    return reduce(DataFrame.union, layout_dfs) if layout_dfs else empty_df


def _is_multiline(options: Options) -> bool:
    return (options or {}).get("multiLine") == "true"


def _normalize_column_name(name: str) -> str:
    return "".join(filter(str.isalnum, name)).lower()


@dataclass(frozen=True)
class InferredScan:
    """CSV ``rows`` cast to their inferred types, and the ``row_count`` computed during inference."""

    rows: DataFrame
    row_count: int


def scan_csv_inferred(
    spark: SparkSession, path: str, options: Options = None
) -> InferredScan:
    """Read CSV files, casting each column to the first of int, bigint, double, boolean or string that fits all values.

    Spark's ``inferSchema`` is too permissive: it parses values like the platform name '3D' as numbers, and skips
    lines that repeat the header. An empty directory yields a DataFrame with no columns.
    """
    try:
        raw_df = _build_reader(spark, options).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return InferredScan(spark.range(0).select(), 0)
    cells = raw_df.select(posexplode(array("*")).alias("position", "value"))
    type_counts = group_count(
        cells.withColumn("kind", _infer_narrowest_type(col("value"))),
        ["position", "kind"],
    ).collect()

    def cast_to_inferred_type(position: int, name: str) -> Column:
        observed_types = {
            row.kind for row in type_counts if row.position == position and row.kind
        }
        inferred_type = next(
            (
                dtype
                for dtype, compatible in _COMPATIBLE_TYPES.items()
                if observed_types and observed_types <= compatible
            ),
            "string",
        )
        return col(quoted(name)).cast(inferred_type).alias(name)

    typed_df = raw_df.select(*starmap(cast_to_inferred_type, enumerate(raw_df.columns)))
    return InferredScan(
        typed_df, sum(row.rows for row in type_counts if row.position == 0)
    )


def _infer_narrowest_type(value: Column) -> Column:
    numeric_type = first_match(
        [(value.try_cast(dtype).isNotNull(), dtype) for dtype in ("int", "bigint")],
        "double",
    )
    cases = [
        (value.rlike(rf"\A{INTEGER_PATTERN}\z"), numeric_type),
        (value.rlike(rf"\A{DECIMAL_PATTERN}\z"), "double"),
        (value.rlike(r"\A(?i:true|false)\z"), "boolean"),
        (value.isNotNull(), "string"),
    ]
    return first_match(cases)


@dataclass(frozen=True)
class LenientScan:
    """Typed ``rows`` that match the schema, and the malformed lines that were ``rejected``."""

    rows: DataFrame
    rejected: DataFrame


def scan_csv_lenient(
    spark: SparkSession, path: str, schema: str, options: Options = None
) -> LenientScan:
    """Read CSV files, separating valid rows from lines with the wrong field count or a type mismatch."""
    parsed = (
        _build_reader(spark, options)
        .options(**_PERMISSIVE_OPTIONS)
        .schema(f"{schema}, _line string")
        .csv(path)
    )
    return _split_valid_and_rejected(parsed, struct("*"))


def parse_csv_lenient(
    lines: DataFrame, schema: str, column: str = "line"
) -> LenientScan:
    """Parse a column of CSV lines with the same validation as :func:`scan_csv_lenient`. Blank lines are skipped."""
    record = from_csv(
        column,
        f"{schema}, _line string",
        {**DEFAULT_CSV_OPTIONS, **_PERMISSIVE_OPTIONS},
    )
    return _split_valid_and_rejected(lines.where(trim(column) != ""), record)


def _split_valid_and_rejected(df: DataFrame, record: Column) -> LenientScan:
    """Split parsed records into valid rows and rejected lines.

    With column pruning, Spark validates only the fields a query uses, so the result of a plain filter would depend
    on the selected columns. Passing each record through an array function makes Spark validate every field, once.
    """

    def filter_records(malformed: bool) -> DataFrame:
        matching_records = F.filter(
            array(record), lambda parsed: parsed["_line"].isNotNull() == malformed
        )
        return df.select(inline(matching_records))

    return LenientScan(
        filter_records(False).drop("_line"),
        filter_records(True).select(col("_line").alias("line")),
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", options: Options = None
) -> None:
    """Write one CSV file per partition, each with a header. Leading and trailing whitespace is preserved."""
    df.write.mode(mode).options(**{**DEFAULT_CSV_OPTIONS, **(options or {})}).csv(path)


def write_csv_sharded(
    df: DataFrame,
    path: str,
    max_files: int,
    mode: str = "errorifexists",
    options: Options = None,
) -> None:
    """Write at most ``max_files`` evenly sized CSV files. Repartitioning preserves upstream parallelism."""
    write_csv(df.repartition(max_files), path, mode, options)


def _build_reader(spark: SparkSession, options: Options):
    return spark.read.options(
        **{**DEFAULT_CSV_OPTIONS, "recursiveFileLookup": "true", **(options or {})}
    )
