"""Rank each day's funds on ten criteria. A lower ``total_rank`` is better.

Missing numeric values are ranked as 0, so a fund with no expense ratio ranks first on cost.
"""

import datetime
import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from flintmill.filesystem import require_path_absent
from flintmill.functions.numeric import Band, score_by_band, to_indicator, map_values
from flintmill.operators.ordering import top_per_group
from flintmill.operators.ranking import (
    RankCriterion,
    add_composite_rank,
    add_dense_ranks,
)
from flintmill.plans.funds.records import (
    HORIZONS,
    RECORD_ID_COLUMNS,
    RECORD_SCHEMA,
    flatten_funds,
)
from flintmill.sources.json_files import scan_json
from flintmill.sources.reports import get_report_path, write_csv_reports
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)

CRITERIA = (
    RankCriterion("credit_rating_rank", "credit_rating_aaa", descending=True),
    RankCriterion("asset_value_rank", "asset_value", descending=True),
    RankCriterion("sharpe_rank", "fund_risk_sharpe", descending=True),
    RankCriterion("alpha_rank", "fund_risk_alpha", descending=True),
    RankCriterion("mean_rank", "fund_risk_mean", descending=True),
    RankCriterion("expense_ratio_rank", "expense_ratio"),
    RankCriterion("beta_rank", "fund_risk_beta"),
    RankCriterion("std_dev_rank", "fund_risk_std_dev"),
)
RANK_COLUMNS = (
    *(criterion.name for criterion in CRITERIA),
    "risk_rank",
    "growth_score",
    "total_rank",
)
REPORT_PREFIX = "mf"
REPORT_COLUMNS = ("name", "rating", "total_rank")

# Scoring bands for the expense ratio and the AA share, both in percent. Values above the last band score 4.
EXPENSE_BANDS = (Band(1, 0.5), Band(2, 1.0), Band(3, 1.5))
CREDIT_BANDS = (Band(6, 50.0), Band(5, 80.0, includes_upper=False))

_FUND_RETURN_COLUMNS = tuple(f"fund_growth_{horizon}" for horizon in HORIZONS)

# Benchmarks for the fund's 1, 3, 5, 7 and 10 year returns. The ranking uses the offset list by definition.
OFFSET_BENCHMARKS = (
    "fund_growth_10y",
    "cat_growth_1y",
    "cat_growth_3y",
    "cat_growth_5y",
    "cat_growth_7y",
)
ALIGNED_BENCHMARKS = tuple(f"cat_growth_{horizon}" for horizon in HORIZONS)

# The columns that a fund's total rank depends on.
RANKING_INPUT_COLUMNS = (
    "run_date",
    *(criterion.column for criterion in CRITERIA),
    "risk",
    *_FUND_RETURN_COLUMNS,
    *OFFSET_BENCHMARKS[1:],
)


def count_outperforming_returns(
    benchmarks: Sequence[str] = OFFSET_BENCHMARKS,
) -> Column:
    """Count how many of the fund's five returns exceed their benchmarks."""
    return sum(
        to_indicator(col(fund_return) > col(benchmark))
        for fund_return, benchmark in zip(_FUND_RETURN_COLUMNS, benchmarks, strict=True)
    )


def growth_trend() -> Column:
    """Score the trend from -4 to 4: +1 for each return above that of the next longer horizon, -1 for each below."""
    horizon_pairs = pairwise(map(col, _FUND_RETURN_COLUMNS))
    return sum(
        to_indicator(shorter > longer) - to_indicator(shorter < longer)
        for shorter, longer in horizon_pairs
    )


def growth_score(benchmarks: Sequence[str] = OFFSET_BENCHMARKS) -> Column:
    """Compute a penalty from 1 to 14 that decreases with each outperformed benchmark and with a rising trend."""
    return 10 - count_outperforming_returns(benchmarks) - growth_trend()


def rank_funds(funds: DataFrame) -> DataFrame:
    """Add the ten rank components and their sum, ``total_rank``, to flattened funds."""
    scores = {
        "risk_rank": map_values("risk", {"Low": 1}, default=3),
        "growth_score": growth_score(),
    }
    return add_composite_rank(funds, CRITERIA, scores, within=["run_date"])


def get_top_funds(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` funds by star rating, then by total rank."""
    return top_per_group(
        ranked, ["run_date"], [desc("rating"), "total_rank", "record_id"], k
    )


def compute_rank_changes(ranked: DataFrame) -> DataFrame:
    """Compute each fund's daily total rank and its ``change`` since the previous date on which it was listed.

    Funds are keyed by ``link`` and deduplicated to one row per day, keeping the best (lowest) rank.
    """
    daily_ranks = ranked.groupBy("link", "run_date").agg(
        F.min("total_rank").alias("total_rank")
    )
    fund_window = Window.partitionBy("link").orderBy("run_date")
    return daily_ranks.withColumns(
        {
            "previous_date": lag("run_date").over(fund_window),
            "change": col("total_rank") - lag("total_rank").over(fund_window),
        }
    )


def rank_within_bands(funds: DataFrame) -> DataFrame:
    """Add the expense and credit bands, and ``band_rank``: the dense rank by AAA share per day and credit band."""
    banded = funds.withColumns(
        {
            "expense_band": score_by_band("expense_ratio", EXPENSE_BANDS, default=4),
            "credit_band": score_by_band("credit_rating_aa", CREDIT_BANDS, default=4),
        }
    )
    aaa_criterion = RankCriterion("band_rank", "credit_rating_aaa", descending=True)
    return add_dense_ranks(banded, [aaa_criterion], within=["run_date", "credit_band"])


def run_ranking_job(
    spark: SparkSession,
    records_path: str,
    reports_path: str,
    run_date: datetime.date | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Rank the JSON records for one or all run dates, and write a CSV report to ``mf-DD-MM-YYYY`` for each date.

    ``records_path`` contains one ``run_date=YYYY-MM-DD`` partition per day. Returns the report rows with their
    identifiers.
    """
    logger.info("Fund ranking started for %s.", run_date or "all dates")
    records = scan_json(spark, records_path, RECORD_SCHEMA)
    if run_date:
        if mode == "errorifexists":
            require_path_absent(
                spark, get_report_path(reports_path, REPORT_PREFIX, run_date)
            )
        records = records.where(col("run_date") == run_date)
    # Ranking scans its input twice, and materializing the few required columns is far cheaper than reparsing JSON.
    funds = materialize(
        flatten_funds(records).select(
            *RECORD_ID_COLUMNS, "name", "rating", *RANKING_INPUT_COLUMNS
        )
    )
    ranked = rank_funds(funds).select(*RECORD_ID_COLUMNS, "run_date", *REPORT_COLUMNS)
    sort_columns = ["total_rank", *RECORD_ID_COLUMNS]
    report_rows = write_csv_reports(
        ranked,
        reports_path,
        REPORT_PREFIX,
        REPORT_COLUMNS,
        sort_columns,
        single_file,
        mode,
    )
    logger.info("Fund ranking finished.")
    return report_rows
