"""Tests for auction bid reports and the export job."""

import logging
import math
import statistics

import pytest
from pyspark.sql.functions import col

from flintmill.plans.auctions import bids, queries, sql
from flintmill.sources.csv_files import write_csv
from flintmill.sources.object_store import ObjectStore
from flintmill.sources.tables import load_table
from tests.baselines import is_within_rank_error
from tests.support import (
    assert_matches_sql,
    check_query,
    write_landing_folder,
    get_physical_plan,
    read_rows,
    sql_cases,
)


@sql_cases(
    (queries.adhoc_sql_over_views, queries.BIDDING_BY_AUCTION_LENGTH),
    (queries.auction_overview, sql.OVERVIEW),
    (queries.auction_bid_counts, sql.BID_COUNTS),
    (queries.auction_price_filter, sql.EXPENSIVE_BIDS),
    (queries.auction_item_maxima, sql.ITEM_MAXIMA),
    (queries.item_duration_pairs, sql.ITEM_DURATION_GRID),
    (queries.auction_bids_union, sql.ALL_BIDS),
    (queries.auction_rejected_lines, sql.REJECTED_LINES),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_summary_statistics_use_only_finite_values(spark, data_dir):
    rows = read_rows(data_dir, "auction_bids")
    for column, count, *stats in queries.auction_summary(spark, data_dir).collect():
        values = [
            row[column]
            for row in rows
            if row[column] is not None and math.isfinite(row[column])
        ]
        assert count == len(values)
        if not values:
            assert stats == [None] * 7
            continue
        mean, stddev, minimum, *quartiles, maximum = stats
        assert (mean, stddev) == pytest.approx(
            (statistics.fmean(values), statistics.stdev(values)), abs=1e-9
        )
        assert (minimum, maximum) == (min(values), max(values))
        assert all(
            is_within_rank_error(value, values, i / 4, 1e-4)
            for i, value in enumerate(quartiles, start=1)
        )


def test_column_filter_allows_predicate_pushdown_and_column_pruning(spark, sample_dir):
    expensive_bids = bids.filter_and_flag_bids(
        load_table(spark, sample_dir, "auction_bids"), col("price") > 100, "177.5"
    )
    assert_matches_sql(expensive_bids, sql.EXPENSIVE_BIDS, sample_dir)
    assert "GreaterThan(price,100.0)" in get_physical_plan(
        expensive_bids
    ) and "bidder" not in get_physical_plan(expensive_bids)


def test_report_job_reads_edge_case_item_names_from_csv(spark, awkward_dir, tmp_path):
    write_csv(load_table(spark, awkward_dir, "auction_bids"), str(tmp_path / "bids"))
    report = bids.run_report_job(spark, str(tmp_path / "bids"))
    assert_matches_sql(
        report, f"WITH bids AS (FROM auction_bids) {bids.HIGHEST_PRICES}", awkward_dir
    )


def test_export_job_writes_valid_rows_and_skips_malformed_lines(
    spark, awkward_dir, tmp_path, caplog
):
    landing_dir = write_landing_folder(awkward_dir, "auctions", tmp_path)
    target_dir = tmp_path / "export"
    with caplog.at_level(logging.INFO, "flintmill"):
        options = ObjectStore("store.example").options()
        exported = bids.run_export_job(
            spark, landing_dir, target_dir.as_uri(), options, max_files=2
        )
    assert_matches_sql(exported, sql.LANDED_BIDS, awkward_dir)
    assert (
        len(list(target_dir.glob("*.csv"))) <= 2 and "7 malformed lines" in caplog.text
    )
