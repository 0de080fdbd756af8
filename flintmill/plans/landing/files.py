"""Exploratory profiling and queries for directories of raw CSV and JSON files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from flintmill.concurrency import map_concurrently, run_concurrently
from flintmill.operators.joins import count_joined_pairs
from flintmill.operators.relational import group_count
from flintmill.sources.csv_files import DEFAULT_CSV_OPTIONS, scan_csv, scan_csv_inferred
from flintmill.sources.json_files import (
    profile_json_paths,
    scan_json_inferred,
    scan_json_strict,
)
from flintmill.sources.tables import create_local_dataframe
from flintmill.sources.text_files import scan_text
from flintmill.sources.views import sql_on_files

logger = logging.getLogger(__name__)

# Year is a string because unknown years are encoded as 'N/A'.
GAME_SCHEMA = """
    Rank int, Name string, Platform string, Year string, Genre string, Publisher string,
    NA_Sales double, EU_Sales double, JP_Sales double, Other_Sales double, Global_Sales double
"""
PLAY_SCHEMA = "EventID bigint, CustomerID bigint, TrackID bigint, Mobile boolean"
LISTENER_SCHEMA = "CustID bigint, Name string, Gender string"
PERSON_SCHEMA = "id bigint, name string, address struct<city: string, state: string>"


def describe_csv_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the columns, inferred types and row count of each named directory of CSV files."""

    def describe_folder(folder: str) -> list[tuple]:
        scan = scan_csv_inferred(spark, folders[folder])
        return [
            (folder, position, *column, scan.row_count)
            for position, column in enumerate(scan.rows.dtypes)
        ]

    columns = [
        column
        for folder_columns in map_concurrently(spark, describe_folder, folders)
        for column in folder_columns
    ]
    schema = "folder string, position int, column_name string, data_type string, row_count bigint"
    return create_local_dataframe(spark, columns, schema)


def describe_json_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the type and count of every leaf path, including rare ones, in JSON Lines files matching ``pattern``."""
    return profile_json_paths(scan_text(spark, pattern))


def load_json_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read JSON Lines with schema inference, returning one column per leaf path and one for malformed records."""
    scan = scan_json_inferred(spark, pattern)
    logger.info("Inferred schema: %s.", scan.schema.simpleString())
    return scan.rows


def query_raw_csv(
    spark: SparkSession,
    path: str,
    num_columns: int,
    query: str = "SELECT * FROM raw_lines",
) -> DataFrame:
    """Run SQL directly on CSV files. ``raw_lines`` has string columns ``c0``, ``c1``, ... and includes header rows."""
    schema = ", ".join(f"c{position} string" for position in range(num_columns))
    options = {**DEFAULT_CSV_OPTIONS, "header": "false", "recursiveFileLookup": "true"}
    return sql_on_files(spark, query, "raw_lines", "csv", path, schema, options)


def count_games_per_year(spark: SparkSession, games_path: str) -> DataFrame:
    """Count games per known release year, latest first."""
    games = scan_csv(spark, games_path, GAME_SCHEMA)
    logger.info("Read %d games with %d columns.", games.count(), len(games.columns))
    counts_by_year = group_count(
        games.withColumnRenamed("Year", "release_year"), ["release_year"], "games"
    )
    return counts_by_year.where(col("release_year") != "N/A").orderBy(
        desc("release_year")
    )


def count_plays_by_gender(
    spark: SparkSession, plays_path: str, listeners_path: str
) -> DataFrame:
    """Count plays by listener gender. Listeners are not deduplicated, so a play counts once per matching record."""
    plays = scan_csv(spark, plays_path, PLAY_SCHEMA).withColumnRenamed(
        "CustomerID", "listener"
    )
    listeners = scan_csv(spark, listeners_path, LISTENER_SCHEMA).toDF(
        "listener", "name", "gender"
    )
    logger.info(
        "Read %d plays and %d listeners.",
        *run_concurrently(spark, plays.count, listeners.count),
    )
    return count_joined_pairs(plays, listeners, "listener", by=["gender"], name="plays")


def load_people(spark: SparkSession, people_path: str) -> DataFrame:
    """Read people from JSON Lines and flatten the address struct into columns."""
    return scan_json_strict(
        spark, people_path, StructType.fromDDL(PERSON_SCHEMA)
    ).select("id", "name", "address.*")
