"""Shared assertions and helpers for tests."""

import contextlib
import io
import math
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from flintmill.sources.tables import create_local_dataframe

NAN, INF = math.nan, math.inf


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_landing_folder(data_dir: str, folder: str, parent: Path) -> str:
    """Write the files for one folder in ``landed_lines`` under ``parent`` and return the folder's path."""
    (parent / folder).mkdir()
    for row in sorted(
        read_rows(data_dir, "landed_lines"), key=lambda row: row["line_no"]
    ):
        if row["folder"] == folder:
            with (parent / folder / row["file_name"]).open(
                "a", encoding="utf-8"
            ) as file:
                print(row["line"], file=file)
    return str(parent / folder)


def sql_cases(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over pairs of ``query`` and reference SQL ``statement``."""
    return pytest.mark.parametrize(
        "query, statement", cases, ids=[query.__name__ for query, _ in cases]
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a column expression on each input value, supplied as column ``x``."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding differences."""
    rows_to_check = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (rows_to_check, expected)
    )
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if not _same(row, other)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0][0]} and {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` run in DuckDB on the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def check_query(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a query matches its reference SQL and uses no cross join, nested loop join or per-row Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, sql, data_dir)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)


def _same(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    if isinstance(value, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(value) == len(other) and all(map(_same, value, other))
    return value == other


def _sort_key(value: object) -> str:
    if isinstance(value, (list, tuple)):
        return "\0".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
