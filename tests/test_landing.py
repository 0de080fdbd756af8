"""Tests for jobs that read raw landing files, using synthetic lines from the edge-case tables."""

from flintmill.plans.landing import files
from tests.support import assert_same_rows, write_landing_folder


def test_games_are_counted_by_raw_year_string(spark, awkward_dir, tmp_path):
    year_counts_df = files.count_games_per_year(
        spark, write_landing_folder(awkward_dir, "games", tmp_path)
    )
    assert year_counts_df.collect() == [("2008", 2), (" 2008", 1)]


def test_plays_join_to_all_matching_listener_rows(spark, awkward_dir, tmp_path):
    plays_dir, listeners_dir = (
        write_landing_folder(awkward_dir, folder, tmp_path)
        for folder in ("plays", "listeners")
    )
    assert_same_rows(
        files.count_plays_by_gender(spark, plays_dir, listeners_dir),
        [("F", 4), ("f", 1), (None, 1)],
    )


def test_describe_csv_folders_infers_schemas(spark, awkward_dir, tmp_path):
    folders = {
        folder: write_landing_folder(awkward_dir, folder, tmp_path)
        for folder in ("plays", "listeners")
    }
    plays_schema = [
        ("EventID", "int"),
        ("CustomerID", "string"),
        ("TrackID", "string"),
        ("Mobile", "boolean"),
    ]
    listeners_schema = [(name, "string") for name in ("CustID", "Name", "Gender")]
    expected = [
        (folder, position, *column, 8)
        for folder, columns in (
            ("plays", plays_schema),
            ("listeners", listeners_schema),
        )
        for position, column in enumerate(columns)
    ]
    assert_same_rows(files.describe_csv_folders(spark, folders), expected)


def test_empty_folder_has_no_columns(spark, tmp_path):
    assert files.describe_csv_folders(spark, {"empty": str(tmp_path)}).collect() == []


def test_query_raw_csv_reads_columns_as_strings(spark, awkward_dir, tmp_path):
    query = "SELECT c1, c3, c7 FROM raw_lines WHERE c0 IN ('Rank', '1', '4')"
    result_df = files.query_raw_csv(
        spark, write_landing_folder(awkward_dir, "games", tmp_path), 11, query
    )
    headers = [("Name", "Year", "EU_Sales")] * 2
    assert_same_rows(
        result_df,
        [*headers, ('Kart, "Deluxe"', "2008", "0.50"), ("Shorter", None, None)],
    )


def test_load_people_keeps_fields_matching_schema(spark, awkward_dir, tmp_path):
    people_df = files.load_people(
        spark, write_landing_folder(awkward_dir, "people", tmp_path)
    )
    assert_same_rows(
        people_df, [(1, "Zé", "A", "B"), (None, "", "C", None), *[(None,) * 4] * 5]
    )


def test_describe_json_files_reports_every_field_path(spark, awkward_dir, tmp_path):
    paths_df = files.describe_json_files(
        spark, write_landing_folder(awkward_dir, "people", tmp_path) + "/*.json"
    )
    expected = {
        "id": ("string", 3),
        "ID": ("bigint", 1),
        "name": ("string", 2),
        "Name": ("string", 1),
        "address.city": ("string", 2),
        "address.state": ("string", 1),
        "address.geo.lat": ("bigint", 2),
        "address.geo.deep.er": ("boolean", 1),
        "tags": ("array<string>", 2),
        "score": ("double", 2),
        "remark": ("string", 0),
        "active": ("boolean", 1),
        "big": ("double", 1),
    }
    assert {
        path: (data_type, non_null_count)
        for path, data_type, non_null_count in paths_df.collect()
    } == expected
