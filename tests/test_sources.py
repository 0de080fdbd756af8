"""Tests for file, database and table sources. Malformed records and credentials are synthetic test data."""

import datetime
import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, sha2
from pyspark.sql.types import StructType

from flintmill import workspace
from flintmill.filesystem import create_temp_folder
from flintmill.sources import csv_files, json_files
from flintmill.sources.keyed_table import KeyedTable
from flintmill.sources.object_store import ObjectStore
from flintmill.sources.reports import write_csv_reports
from flintmill.sources.tables import create_local_dataframe, load_table
from flintmill.sources.views import sql_on_files, sql_over_views
from tests.support import assert_same_rows


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@example(
    [None, "", " ", '"', '""', "\r\n", "a\rb", "\\", '\\"', "#x", "null", ",", "\0"]
)
@given(st.lists(st.none() | st.text(' ,"\\\r\n\ta#é'), min_size=30))
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    schema = "first string, id int, last string"
    path = workspace.new_scratch_path(spark, "csv")
    csv_files.write_csv(create_local_dataframe(spark, rows, schema), path)
    assert_same_rows(
        csv_files.scan_csv(spark, path, schema, csv_files.FREE_TEXT_OPTIONS), rows
    )


def test_csv_scan_handles_mixed_line_endings_and_boms_across_files(spark, tmp_path):
    lines = ["id,note,kind", '1,"a\r\nb\nc",b', '2,,"x\r"', "3,plain,"]
    for index, (bom, line_ending) in enumerate(product(["", "\ufeff"], ["\n", "\r\n"])):
        (tmp_path / f"part {index}.csv").write_bytes(
            (bom + line_ending.join([*lines, ""])).encode()
        )
    for scan in (csv_files.scan_csv, csv_files.scan_csv_by_header):
        df = scan(
            spark,
            str(tmp_path),
            "id int, note string, kind string",
            csv_files.FREE_TEXT_OPTIONS,
        )
        assert_same_rows(
            df, [(1, "a\r\nb\nc", "b"), (2, None, "x\r"), (3, "plain", None)] * 4
        )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("exam_id,age\n1,63\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'Age,"other, unused",ExamId\r\n41,x,2\r\n')
    )
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        csv_files.scan_csv_by_header(spark, str(tmp_path), "exam_id int, age int"),
        [(1, 63), (2, 41)],
    )
    (tmp_path / "c.csv").write_text("exam_id,sex\n3,1\n")
    with pytest.raises(ValueError, match=r"c\.csv .* age"):
        csv_files.scan_csv_by_header(spark, str(tmp_path), "exam_id int, age int")


def test_json_schema_inference_handles_sparse_fields_duplicate_keys_and_corrupt_records(
    spark, tmp_path
):
    lines = [
        '{"id":1,"a":{"b.c":1}}',
        '{"id":"x","id":2,"ID":true,"rare":["r"]}',
        "",
        '{"a":{"b.c":2.5}}',
        '{"id":',
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    df = json_files.scan_json_inferred(spark, str(tmp_path)).rows
    assert df.columns == ["ID", "a_b.c", "id", "rare", "corrupt_line"]
    expected = [
        (None, 1.0, 1, None, None),
        (True, None, 2, ["r"], None),
        (None, 2.5, None, None, None),
    ]
    assert_same_rows(df, [*expected, (None, None, None, None, '{"id":')])
    with pytest.raises(ValueError, match="more than 3"):
        json_files.scan_json_inferred(spark, str(tmp_path), max_columns=3)


def test_json_fields_are_selected_by_source_name(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(b'{"userID":"07 ","stars":5,"x":1}\n{"stars":4.5}\n')
    )
    df = json_files.scan_json_fields(
        spark, str(tmp_path), "user string, stars float", {"user": "userID"}
    )
    assert df.columns == ["user", "stars"] and df.collect() == [("07 ", 5), (None, 4.5)]


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    malformed_lines = ["id,price", "2,$5", "2.5,1", "3", "4,1,1"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,price", "1,2.5", "", ",", *malformed_lines])
    )
    scan = csv_files.scan_csv_lenient(spark, str(tmp_path), "id int, price double")
    assert_same_rows(scan.rows, [(1, 2.5), (None, None)])
    assert scan.rows.count() == len(scan.rows.select("id").collect()) == 2
    assert_same_rows(scan.rejected, [(line,) for line in malformed_lines])


def test_inferred_types_fit_every_value(spark, tmp_path):
    header = "\ufeffsmall,big,huge,flag,empty,platform,a.b"
    lines = [header, "1,3000000000,1,TRUE,,3D,N/A", f"-2,1,{'9' * 30},false,,64,1"]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    expected_types = {
        "small": "int",
        "big": "bigint",
        "huge": "double",
        "flag": "boolean",
    }
    expected_types |= dict.fromkeys(["empty", "platform", "a.b"], "string")
    assert dict(csv_files.scan_csv(spark, str(tmp_path)).dtypes) == expected_types


def test_sharded_csv_write_replaces_target_only_in_overwrite_mode(spark, tmp_path):
    target = tmp_path / "export"
    csv_files.write_csv_sharded(spark.range(5), target.as_uri(), 2)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv_sharded(spark.range(100), target.as_uri(), 3)
    csv_files.write_csv_sharded(spark.range(100), target.as_uri(), 3, mode="overwrite")
    assert len(list(target.glob("*.csv"))) == 3
    assert_same_rows(
        csv_files.scan_csv(spark, target.as_uri(), "id int"),
        [(row_id,) for row_id in range(100)],
    )


def test_json_append_preserves_existing_records(spark, tmp_path):
    for day in (1, 1, 2):
        json_files.append_json(
            spark.range(2).withColumn("day", lit(day)), str(tmp_path), ["day"], "gzip"
        )
    assert_same_rows(
        json_files.scan_json(spark, str(tmp_path)),
        [(0, 1), (1, 1)] * 2 + [(0, 2), (1, 2)],
    )
    assert gzip.decompress(next(tmp_path.glob("day=2/*.gz")).read_bytes()).startswith(
        b'{"id":'
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_reports_are_sorted_and_rerun_overwrites_only_its_dates(
    spark, tmp_path, large_table_plans, single_file
):
    def write_reports(days, values, mode):
        rows = [
            (datetime.date(2025, 3, day), value) for day in days for value in values
        ]
        df = create_local_dataframe(spark, rows, "run_date date, value int")
        write_csv_reports(
            df, str(tmp_path), "r", ["value"], ["value"], single_file, mode
        )

    def read_report(folder):
        lines_per_file = [
            file.read_text().split()
            for file in sorted((tmp_path / folder).glob("*.csv"))
        ]
        assert {lines[0] for lines in lines_per_file} == {"value"} and (
            len(lines_per_file) == 1
        ) == single_file
        return [int(line) for lines in lines_per_file for line in lines[1:]]

    write_reports([1, 2], range(99, -1, -1), "errorifexists")
    write_reports([2], range(50), "overwrite")
    assert read_report("r-01-03-2025") == list(range(100))
    assert read_report("r-02-03-2025") == list(range(50))


def test_object_store_options_do_not_affect_other_file_systems(spark, awkward_dir):
    customers = ObjectStore("store.example").scan_parquet(
        spark, Path(awkward_dir, "customer.parquet").as_uri()
    )
    assert_same_rows(customers, load_table(spark, awkward_dir, "customer").collect())


def test_sql_over_views_and_files(spark, tmp_path):
    views = {"evens": spark.range(0, 10, 2), "triples": spark.range(0, 10, 3)}
    query = "SELECT id FROM evens JOIN triples USING (id) WHERE id > :least"
    joined_df = sql_over_views(spark, views, query, {"least": 0})
    assert joined_df.collect() == [(6,)]

    folder = tmp_path / "it's here"
    folder.mkdir()
    (folder / "a.csv").write_text("name,year\nKart,2008\n")
    assert_same_rows(
        sql_on_files(spark, "SELECT _c1 FROM raw", "raw", "csv", str(folder)),
        [("year",), ("2008",)],
    )


def test_keyed_table_merges_compacts_and_ignores_failed_writes(spark, tmp_path):
    schema = StructType.fromDDL("key string, title string, stock int, version int")
    table = KeyedTable(
        spark, str(tmp_path), schema, "key", newest_by=("version",), max_change_sets=2
    )

    def upsert(*rows):
        table.upsert(
            create_local_dataframe(spark, rows, "key string, stock int, version int")
        )

    assert table.read().collect() == []
    table.replace(
        create_local_dataframe(
            spark, [("a", "A"), ("b", "B")], "key string, title string"
        )
    )
    initial_df = table.read()
    upsert(("a", 5, 2), ("c", 1, 1))
    upsert(("a", 4, 1), ("c", 2, 2))
    upsert(("b", 7, 1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(raise_error("lost").cast("string").alias("key"))
        )
    assert_same_rows(
        table.read(), [("a", "A", 5, 2), ("b", "B", 7, 1), ("c", None, 2, 2)]
    )
    assert_same_rows(initial_df, [("a", "A", None, None), ("b", "B", None, None)])
    assert len(list(tmp_path.glob("snapshot-*/_SUCCESS"))) == 2

    table.replace(create_local_dataframe(spark, [("z",)], "key string"))
    assert_same_rows(table.read(), [("z", None, None, None)])


def test_many_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, title string, stock int"),
        "id",
    )
    table.replace(
        spark.range(20_000).withColumn("title", sha2(col("id").cast("string"), 256))
    )
    for i in range(50):
        table.upsert(create_local_dataframe(spark, [(i % 20, i)], "id long, stock int"))
    assert len(list(tmp_path.glob("snapshot-*"))) == 1
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= table.max_change_sets
    )
    assert_same_rows(
        table.read().dropna().select("id", "stock"),
        [(i % 20, i) for i in range(30, 50)],
    )


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    materialized = workspace.materialize_table(spark.range(10))
    assert Path(materialized.folder).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert materialized.size_bytes() > 0 and materialized.rows.count() == 10


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path.parent), tmp_path.name)
