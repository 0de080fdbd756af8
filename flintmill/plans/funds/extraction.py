"""Extract nested fund records from stored listing, detail and credit pages, without fetching any pages.

Pages are parsed in the scan stage, so only the extracted values are shuffled, never the page bodies.
"""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from flintmill.concurrency import run_concurrently
from flintmill.functions.html import strip_non_rendered_markup
from flintmill.functions.urls import get_last_segment, get_path_segment, resolve_link
from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import dedupe_by_key
from flintmill.operators.relational import except_distinct
from flintmill.plans.funds import pages as layout
from flintmill.plans.funds.records import RECORD_SCHEMA
from flintmill.sources.json_files import append_json, scan_json
from flintmill.workspace import MaterializedTable, materialize, materialize_table

logger = logging.getLogger(__name__)

LISTING = "listing"
DETAIL = "detail"
CREDIT = "credit"

# Maps each extractable part to the page kind that contains it and the function that parses it from the body.
PART_PARSERS = {
    "funds": (LISTING, layout.listed_funds),
    "attributes": (DETAIL, layout.attributes_section),
    "returns": (DETAIL, layout.returns_section),
    "risk_measures": (DETAIL, layout.risk_section),
    "holdings": (DETAIL, layout.holdings_section),
    "credit": (CREDIT, layout.credit_section),
}
DETAIL_SECTIONS = tuple(
    part for part, (kind, _) in PART_PARSERS.items() if kind == DETAIL
)
SECTIONS = (*DETAIL_SECTIONS, "credit")
LISTING_COLUMNS = (
    "name",
    "link",
    "rating",
    "category",
    "category_code",
    "asset_value",
    "expense_ratio",
)
ATTRIBUTES = ("fund_house", "risk", "risk_grade", "return_grade")

_PAGE_COLUMNS = ("page_id", "run_date", "url")


def parse_pages(
    pages: DataFrame, parts: Sequence[str] = tuple(PART_PARSERS)
) -> DataFrame:
    """Parse ``parts`` into one column each, returning a row per successful fetch of a relevant page kind.

    A part is null for other page kinds, so all parts can be parsed in a single scan.
    """
    parsers = {part: PART_PARSERS[part] for part in parts}
    fetched = _filter_successful_fetches(
        pages, sorted({kind for kind, _ in parsers.values()})
    )
    cleaned = fetched.withColumn(
        "body",
        when(_is_page_kind(DETAIL), strip_non_rendered_markup("body")).otherwise(
            col("body")
        ),
    )
    return cleaned.select(
        *_PAGE_COLUMNS,
        "kind",
        *[
            when(_is_page_kind(kind), parser("body")).alias(part)
            for part, (kind, parser) in parsers.items()
        ],
    )


def extract_listing_rows(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per fund from each day's latest parseable fetch of each listing."""
    # Drop nulls with explode: a filter would be pushed below the projection and parse each page again.
    valid_listings = parsed_pages.select(
        *_PAGE_COLUMNS, explode(array_compact(array("funds"))).alias("funds")
    )
    latest_listings = _get_latest_fetches(valid_listings, "url")
    return latest_listings.select(*_PAGE_COLUMNS, inline("funds")).select(
        "page_id",
        "row_no",
        "run_date",
        *LISTING_COLUMNS,
        resolve_link("url", "link").alias("detail_url"),
        get_path_segment("link", 2).alias("fund_id"),
    )


def assemble_records(parsed_pages: DataFrame) -> DataFrame:
    """Join each listed fund to its latest detail and credit pages for the run date.

    A missing or malformed page or section leaves only its own fields null or empty.
    """

    def materialize_latest_fetches(
        kind: str, join_key: str, *sections: str
    ) -> MaterializedTable:
        fetches = parsed_pages.where(_is_page_kind(kind)).select(
            "page_id", "run_date", _page_join_key().alias(join_key), *sections
        )
        return materialize_table(_get_latest_fetches(fetches, join_key).drop("page_id"))

    details, credit = run_concurrently(
        parsed_pages.sparkSession,
        lambda: materialize_latest_fetches(DETAIL, "detail_url", *DETAIL_SECTIONS),
        lambda: materialize_latest_fetches(CREDIT, "fund_id", "credit"),
    )
    funds = lookup_join(
        extract_listing_rows(parsed_pages), credit, ["run_date", "fund_id"]
    )
    funds = lookup_join(funds, details, ["run_date", "detail_url"])
    states = array(*[f"{section}.state" for section in SECTIONS])
    return funds.select(
        "page_id",
        "row_no",
        "run_date",
        *LISTING_COLUMNS,
        *[
            coalesce(f"attributes.content.{name}", lit("")).alias(name)
            for name in ATTRIBUTES
        ],
        col("returns.content.fund").alias("fund_growth"),
        col("returns.content.category").alias("cat_growth"),
        coalesce("credit.content", create_map()).alias("credit_rating"),
        coalesce("holdings.content", array()).alias("top_holdings"),
        col("risk_measures.content.fund").alias("fund_risk"),
        col("risk_measures.content.category").alias("category_risk"),
        coalesce(array_contains(states, layout.DAMAGED), lit(False)).alias("damaged"),
    )


def find_malformed_sections(parsed_pages: DataFrame) -> DataFrame:
    """Return each malformed ``section`` with its page, so that the page can be refetched."""
    states = [
        struct(lit(section).alias("section"), col(f"{section}.state"))
        for section in SECTIONS
    ]
    return (
        parsed_pages.select(*_PAGE_COLUMNS, inline(array(*states)))
        .where(col("state") == layout.DAMAGED)
        .drop("state")
    )


def find_unfetched_pages(pages: DataFrame) -> DataFrame:
    """Return the pages referenced by a day's listings that have no successful fetch on that day.

    ``address`` is the URL of a detail page, or the fund id of a credit page.
    """

    def build_page_key(kind: str, key_column: str) -> Column:
        return struct(lit(kind).alias("kind"), col(key_column).alias("address"))

    listing_rows = extract_listing_rows(parse_pages(pages, ["funds"]))
    expected_pages = listing_rows.select(
        "run_date",
        inline(
            array(
                build_page_key(DETAIL, "detail_url"), build_page_key(CREDIT, "fund_id")
            )
        ),
    )
    fetched_pages = _filter_successful_fetches(pages, [DETAIL, CREDIT]).select(
        "run_date", "kind", _page_join_key()
    )
    return except_distinct(expected_pages.dropna(), fetched_pages)


def run_extraction_job(
    pages: DataFrame,
    records_path: str,
    malformed_sections_path: str,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Append the records and a report of malformed sections to two JSON Lines datasets partitioned by run date.

    Returns the records read back from storage, including those from earlier appends.
    """
    spark = pages.sparkSession
    date_filter = col("run_date") == run_date if run_date else lit(True)
    logger.info("Fund extraction started for %s.", run_date or "all dates")
    parsed_pages = materialize(parse_pages(pages.where(date_filter)))
    run_concurrently(
        spark,
        lambda: append_json(assemble_records(parsed_pages), records_path, ["run_date"]),
        lambda: append_json(
            find_malformed_sections(parsed_pages), malformed_sections_path, ["run_date"]
        ),
    )
    logger.info(
        "Fund extraction finished; damaged sections are listed in %s.",
        malformed_sections_path,
    )
    return scan_json(spark, records_path, RECORD_SCHEMA).where(date_filter)


def _filter_successful_fetches(pages: DataFrame, kinds: list[str]) -> DataFrame:
    return pages.where(
        col("kind").isin(kinds) & (col("status") == 200) & col("body").isNotNull()
    )


def _page_join_key() -> Column:
    """Return the key that joins a page to a listed fund: the fund id for a credit page, otherwise the URL."""
    return when(_is_page_kind(CREDIT), get_last_segment("url")).otherwise(col("url"))


def _is_page_kind(kind: str) -> Column:
    return col("kind") == kind


def _get_latest_fetches(fetches: DataFrame, key_column: str) -> DataFrame:
    return dedupe_by_key(fetches, ["run_date", key_column], [desc("page_id")])
