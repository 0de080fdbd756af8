"""Queries over the ``auction_bids`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last

from flintmill.operators.joins import cross_join_distinct_values
from flintmill.operators.ordering import global_row_number
from flintmill.operators.profiling import summarize_columns
from flintmill.operators.relational import group_count, group_max_all
from flintmill.plans.auctions.bids import (
    BID_SCHEMA,
    summarize_bids,
    filter_and_flag_bids,
)
from flintmill.sources.csv_files import LenientScan, parse_csv_lenient
from flintmill.sources.tables import load_table
from flintmill.sources.views import sql_over_views

BIDDING_BY_AUCTION_LENGTH = """
    SELECT daystolive, count(*) AS bids, count(DISTINCT auctionid) AS auctions, max(price) AS highest_price
    FROM auction_bids
    GROUP BY daystolive
"""


def adhoc_sql_over_views(
    spark: SparkSession, data_dir: str, query: str = BIDDING_BY_AUCTION_LENGTH
) -> DataFrame:
    """Run SQL against the ``auction_bids`` view. The default query summarizes bids by auction duration."""
    return sql_over_views(spark, {"auction_bids": _load_bids(spark, data_dir)}, query)


def auction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid table's row, column and distinct counts, and the sum and mean of the bids."""
    return summarize_bids(_load_bids(spark, data_dir))


def auction_bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids by auction and bid amount."""
    return group_count(_load_bids(spark, data_dir), ["auctionid", "bid"], "bids")


def auction_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bids from auctions that closed above 100, with derived price columns."""
    return filter_and_flag_bids(
        _load_bids(spark, data_dir), "price > 100", target_price="177.5"
    )


def auction_item_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid count and the maximum of each numeric column per item, ranked by descending maximum price."""
    maxima = group_max_all(_load_bids(spark, data_dir), ["item"], "bids")
    return global_row_number(
        maxima, [desc_nulls_last("max_price"), asc_nulls_first("item")]
    )


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each measure, including approximate quartiles."""
    measures = ["bid", "bidtime", "bidderrate", "openbid", "price", "daystolive"]
    return summarize_columns(_load_bids(spark, data_dir), measures)


def item_duration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join distinct items and auction durations to build a complete report grid."""
    return cross_join_distinct_values(_load_bids(spark, data_dir), "item", "daystolive")


def auction_bids_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bids with valid newly landed bids, without deduplicating."""
    return _load_bids(spark, data_dir).union(_parse_landed_bids(spark, data_dir).rows)


def auction_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed lines that do not match the bid schema, with occurrence counts, for correction upstream."""
    return group_count(
        _parse_landed_bids(spark, data_dir).rejected, ["line"], "occurrences"
    )


def _load_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "auction_bids")


def _parse_landed_bids(spark: SparkSession, data_dir: str) -> LenientScan:
    is_bid_line = (col("folder") == "auctions") & (col("line_no") > 1)
    return parse_csv_lenient(
        load_table(spark, data_dir, "landed_lines").where(is_bid_line), BID_SCHEMA
    )
