"""Tests for the command-line interface."""

import csv
import datetime
import inspect
import json
import re
import shlex
import tempfile
from pathlib import Path

import pytest

from flintmill import cli
from flintmill.cli.batch_jobs import BATCH_JOBS
from flintmill.cli.stream_jobs import STREAM_JOBS
from flintmill.plans.documents import sql as documents_sql
from flintmill.plans.funds import sql as funds_sql
from flintmill.plans.travel import sql as travel_sql
from flintmill.plans.travel.feeds import read_ingested
from flintmill.sources.json_files import append_json
from flintmill.sources.tables import load_table
from tests.support import assert_matches_sql


def test_cli_arguments_override_config_file(tmp_path):
    config = tmp_path / "export.json"
    config.write_text(
        json.dumps(
            {
                "landing": "in",
                "target": "out",
                "overwrite": True,
                "store-option": {"a.b": "c=d"},
            }
        )
    )
    args = cli.parse_arguments(
        ["export-auctions", "--target", "elsewhere", "--config", str(config)]
    )
    assert (args.landing, args.target, args.mode) == ("in", "elsewhere", "overwrite")
    assert args.store_option == [("a.b", "c=d")]


def test_missing_required_path_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["rank-funds", "--records", "in"])
    assert "--reports" in capsys.readouterr().err


def test_extract_funds_reads_paths_from_config_file(spark, awkward_dir, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in ("records", "damage")}
    paths["pages"] = f"{awkward_dir}/fund_pages.parquet"
    (tmp_path / "paths.json").write_text(json.dumps(paths))
    cli.main(
        [
            "extract-funds",
            "--config",
            str(tmp_path / "paths.json"),
            "--run-date",
            "2025-03-02",
        ]
    )
    assert [partition.name for partition in tmp_path.glob("records/run_date=*")] == [
        "run_date=2025-03-02"
    ]


def test_rank_funds_writes_single_report_file_for_run_date(
    spark, awkward_dir, tmp_path
):
    records_dir, reports_dir, result_dir = (
        tmp_path / name for name in ("records", "reports", "result")
    )
    append_json(
        load_table(spark, awkward_dir, "fund_records"), str(records_dir), ["run_date"]
    )
    run_date = datetime.date(2025, 3, 2)
    command = f"rank-funds --records {records_dir} --reports {reports_dir} --run-date {run_date} --single-file --result {result_dir}"
    cli.main(command.split())

    ranked = spark.read.parquet(str(result_dir)).drop("page_id", "row_no")
    assert_matches_sql(
        ranked,
        f"SELECT * FROM ({funds_sql.TOTAL_RANKS}) WHERE run_date = '{run_date}'",
        awkward_dir,
    )
    (report_path,) = reports_dir.glob("*/*.csv")
    assert report_path.parent.name == "mf-02-03-2025"
    with report_path.open(encoding="utf-8", newline="") as file:
        header, *csv_rows = csv.reader(file)
    sorted_rows = ranked.orderBy("total_rank", "record_id").collect()
    assert csv_rows == [[str(row[column]) for column in header] for row in sorted_rows]
    assert header == ["name", "rating", "total_rank"]


def test_query_command_runs_named_query_on_table_directory(
    spark, awkward_dir, tmp_path
):
    cli.main(
        f"query --name word_count --tables {awkward_dir} --result {tmp_path}/words".split()
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/words"), documents_sql.WORD_COUNTS, awkward_dir
    )


def run_job(spark, tmp_path, command):
    """Run a batch job and return its ``--result`` output as a DataFrame."""
    result_dir = tempfile.mkdtemp(dir=tmp_path) + "/result"
    cli.main([*shlex.split(command), "--result", result_dir])
    return spark.read.parquet(result_dir)


@pytest.mark.parametrize(
    "job", [*BATCH_JOBS.jobs, *STREAM_JOBS.jobs], ids=lambda job: job.name
)
def test_job_declares_all_options_it_reads(job):
    required_options = [
        option for option in job.options if option.settings.get("required")
    ]
    argv = [
        f"--{option.name}={option.settings.get('choices', ['1'])[0]}"
        for option in required_options
    ]
    args = cli.parse_arguments([job.name, *argv])
    assert (
        set(re.findall(r"args\.(\w+)", inspect.getsource(job.run))) <= vars(args).keys()
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("fetch-product --catalog {0} --asin P1", "no catalogue"),
        ("classify-exams --exams {0}/unread --models {0}", "exists already"),
        ("count-games --games {0}/unread --result {0}", "exists already"),
        ("count-games --games {0}/missing", "PATH_NOT_FOUND"),
    ],
)
def test_job_fails_fast_on_invalid_path(spark, tmp_path, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(command.format(tmp_path).split())


def test_sql_runs_over_named_views(spark, awkward_dir, tmp_path):
    command = f"sql --view bids={awkward_dir}/auction_bids.parquet --query 'SELECT item FROM bids WHERE auctionid = 5'"
    assert run_job(spark, tmp_path, command).collect() == [("no price",)]


def test_travel_entries_are_published_to_topic_and_ingested_into_files(
    spark, awkward_dir, tmp_path
):
    load_table(spark, awkward_dir, "travel_feeds").write.parquet(
        f"{tmp_path}/responses"
    )
    topic_arg = f"--topic {tmp_path}/topic"
    cli.main(
        f"publish-travel --responses {tmp_path}/responses {topic_arg} --checkpoint {tmp_path}/published".split()
    )
    cli.main(
        f"ingest-travel {topic_arg} --entries {tmp_path}/entries --checkpoint {tmp_path}/ingested".split()
    )
    entries = read_ingested(spark, f"{tmp_path}/entries").drop("msg_offset")
    assert_matches_sql(
        entries,
        f"SELECT pid, address, timefrom, timeto FROM ({travel_sql.ENTRIES})",
        awkward_dir,
    )
