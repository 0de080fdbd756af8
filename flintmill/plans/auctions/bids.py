"""Jobs that process auction bids from CSV files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from flintmill.concurrency import run_concurrently
from flintmill.functions.numeric import finite_or_null, is_finite
from flintmill.sources.csv_files import (
    FREE_TEXT_OPTIONS,
    Options,
    scan_csv,
    scan_csv_lenient,
    write_csv_sharded,
)
from flintmill.sources.views import sql_over_views

logger = logging.getLogger(__name__)

BID_SCHEMA = """
    auctionid bigint, bid double, bidtime double, bidder string, bidderrate int,
    openbid double, price double, item string, daystolive int
"""

HIGHEST_PRICES = """
    SELECT auctionid, item, max(price) AS price, concat('Auction ID- ', auctionid) AS label
    FROM bids
    GROUP BY item, auctionid
"""


def summarize_bids(bids: DataFrame) -> DataFrame:
    """Return row and column counts, exact distinct auction and bidder counts, and the sum and mean of finite bids."""
    bidder_count = count_distinct("bidder")
    return bids.agg(
        count("*").alias("row_count"),
        lit(len(bids.columns)).alias("column_count"),
        count_distinct("auctionid").alias("auctions"),
        bidder_count.alias("bidders"),
        (bidder_count + (count("*") > count("bidder")).cast("int")).alias(
            "bidders_with_null"
        ),
        F.sum(finite_or_null("bid")).alias("bid_sum"),
        avg(finite_or_null("bid")).alias("bid_mean"),
    )


def filter_and_flag_bids(
    bids: DataFrame, condition: Column | str, target_price: str
) -> DataFrame:
    """Filter to bids with a finite price that match ``condition`` (a SQL string or Column), and add price flags."""
    price = col("price")
    return (
        bids.where(is_finite(price))
        .where(condition)
        .select(
            "auctionid",
            "bid",
            "item",
            "price",
            (price * 2).alias("double_price"),
            (price > 150).alias("over_150"),
            (price == lit(target_price).cast("double")).alias("at_target"),
        )
    )


def run_report_job(spark: SparkSession, bids_path: str) -> DataFrame:
    """Load bids from CSV, log bid and auction counts, and return the highest price per item and auction."""
    bids = scan_csv(spark, bids_path, BID_SCHEMA, FREE_TEXT_OPTIONS)
    logger.info(
        "Loaded %d bids in %d auctions.",
        *bids.agg(count("*"), count_distinct("auctionid")).first()
    )
    return sql_over_views(spark, {"bids": bids}, HIGHEST_PRICES)


def run_export_job(
    spark: SparkSession,
    landing_path: str,
    target_uri: str,
    storage_options: Options = None,
    max_files: int = 20,
    mode: str = "errorifexists",
) -> DataFrame:
    """Export valid rows from the landing CSV files to ``target_uri``, then read back and return the export.

    ``storage_options`` holds the endpoint and credentials, as built by ``ObjectStore.options``.
    ``mode="overwrite"`` replaces an existing export.
    """
    parsed = scan_csv_lenient(spark, landing_path, BID_SCHEMA)
    _, rejected_count = run_concurrently(
        spark,
        lambda: write_csv_sharded(
            parsed.rows, target_uri, max_files, mode, storage_options
        ),
        parsed.rejected.count,
    )
    logger.info(
        "Exported the bids to %s; %d malformed lines dropped.",
        target_uri,
        rejected_count,
    )
    return scan_csv(spark, target_uri, BID_SCHEMA, storage_options)
