"""Run SQL queries against DataFrames or directly against files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flintmill.functions.columns import quoted


def sql_over_views(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the DataFrames as temporary views and run the query, binding ``parameters`` to ``:name`` markers.

    The views stay registered for the session, so later queries can use them.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))


def sql_on_files(
    spark: SparkSession,
    query: str,
    view: str,
    file_format: str,
    path: str,
    columns: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register the files at ``path`` as a temporary ``view`` and run the query without preloading the data.

    ``columns`` is a DDL column list, as in ``CREATE TABLE``. If omitted, the data source infers the schema;
    for CSV, the first line read determines the number of fields.
    """
    options = {**(options or {}), "path": path}
    options_sql = ", ".join(
        f"{_quote_sql_string(name)} = {_quote_sql_string(value)}"
        for name, value in options.items()
    )
    columns_sql = f"({columns})" if columns else ""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view)} {columns_sql} USING {quoted(file_format)} OPTIONS ({options_sql})"
    )
    return spark.sql(query)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
