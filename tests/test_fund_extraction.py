"""Tests comparing extraction from stored fund pages with a reference HTML parser."""

from collections import Counter

import pytest

from flintmill.plans.funds import extraction, queries
from flintmill.plans.funds.pages import credit_section
from flintmill.sources.tables import load_table
from tests import fund_pages
from tests.support import assert_same_rows, evaluate, get_physical_plan, read_rows


@pytest.fixture
def pages(data_dir):
    return read_rows(data_dir, "fund_pages")


def test_listing_rows(spark, data_dir, pages):
    assert_same_rows(
        queries.fund_listing_rows(spark, data_dir), fund_pages.parse_listings(pages)
    )


@pytest.mark.parametrize(
    "query, read, width",
    [
        (queries.fund_page_attributes, fund_pages.read_attributes, 4),
        (queries.fund_page_returns, fund_pages.read_returns, 10),
        (queries.fund_page_risk_measures, fund_pages.read_risk_measures, 12),
    ],
)
def test_detail_sections(spark, data_dir, pages, query, read, width):
    sections = [
        (page["page_id"], *read(page["body"]))
        for page in fund_pages.get_fetched_pages(pages, "detail")
    ]
    assert {state for _, state, _ in sections} >= {"ok", "missing"}
    expected = [
        (page_id, state, *(values or [None] * width))
        for page_id, state, values in sections
    ]
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, kind, read",
    [
        (queries.fund_page_holdings, "detail", fund_pages.read_holdings),
        (queries.fund_credit_mix, "credit", fund_pages.read_credit_mix),
    ],
)
def test_list_sections(spark, data_dir, pages, query, kind, read):
    expected = [
        (page["page_id"], *read(page["body"]))
        for page in fund_pages.get_fetched_pages(pages, kind)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_records_round_trip_through_json_files(spark, data_dir, pages):
    assert_same_rows(
        queries.fund_extraction_job(spark, data_dir), fund_pages.parse_records(pages)
    )


def test_unfetched_pages_are_listed_without_duplicates(spark, data_dir, pages):
    unfetched = set()
    for _, _, run_date, *_, detail_url, fund_id in fund_pages.parse_listings(pages):
        unfetched |= {(run_date, "detail", detail_url), (run_date, "credit", fund_id)}
    unfetched -= {
        (page["run_date"], "detail", page["url"])
        for page in fund_pages.get_fetched_pages(pages, "detail")
    }
    unfetched -= {
        (page["run_date"], "credit", page["url"].split("/")[-1])
        for page in fund_pages.get_fetched_pages(pages, "credit")
    }
    expected = [page for page in unfetched if None not in page]
    assert expected
    assert_same_rows(queries.fund_unfetched_pages(spark, data_dir), expected)


def test_daily_runs_append_records_and_parse_errors(
    spark, awkward_dir, tmp_path, large_table_plans
):
    records_path = str(tmp_path / "records")
    errors_path = str(tmp_path / "damage")
    daily_counts = Counter(
        record[2]
        for record in fund_pages.parse_records(read_rows(awkward_dir, "fund_pages"))
    )
    for run_date, fund_count in daily_counts.items():
        pages_df = load_table(spark, awkward_dir, "fund_pages")
        assert (
            extraction.run_extraction_job(
                pages_df, records_path, errors_path, run_date
            ).count()
            == fund_count
        )
    assert spark.read.text(records_path).count() == daily_counts.total()

    expected_df = queries.fund_damaged_sections(spark, awkward_dir)
    assert_same_rows(
        spark.read.json(errors_path).select(*expected_df.columns), expected_df.collect()
    )
    assert {row.section for row in expected_df.where("page_id = 8").collect()} == set(
        extraction.DETAIL_SECTIONS
    )


def test_extracted_funds_are_ranked_per_run_date(spark, awkward_dir):
    ranked_rows = queries.fund_pages_to_ranking(spark, awkward_dir).collect()
    listings = fund_pages.parse_listings(read_rows(awkward_dir, "fund_pages"))
    assert sorted(row[:2] for row in ranked_rows) == [fund[:2] for fund in listings]
    ranks = {(row.run_date.day, row.row_no): row.total_rank for row in ranked_rows}
    # Day 2 has only listing data: the fund ranks third on cost and first on the other seven criteria.
    assert ranks[2, 1] == ranks[2, 2] == 3 + 7 + 3 + 10
    # On day 1 it also ranks second on alpha, and its returns beat two benchmarks with a trend score of one.
    assert ranks[1, 1] == 3 + 2 + 6 + 3 + 7


def test_page_parsing_pushes_down_filters_and_avoids_shuffles_and_udfs(
    spark, sample_dir
):
    pages_df = load_table(spark, sample_dir, "fund_pages")
    plan = get_physical_plan(
        extraction.parse_pages(pages_df, extraction.DETAIL_SECTIONS)
    )
    assert "EqualTo(kind,detail), EqualTo(status,200)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_each_listing_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(queries.fund_listing_rows(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_credit_mix_tolerates_duplicate_json_keys_in_series(spark):
    """Use synthetic chart responses."""
    series = [
        '[{"data":[60,40]},{"name":"a","name":"b"}]',
        '[{"data":[1],"data":[60,40]}]',
    ]
    bodies = [
        f'{{"categories":["AAA","AA"],"series":{series_json}}}'
        for series_json in series
    ]
    assert (
        evaluate(spark, credit_section("x"), bodies)
        == [("ok", {"AAA": 60, "AA": 40})] * 2
    )
