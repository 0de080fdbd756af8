"""Write sorted CSV reports, one folder per run date."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flintmill.concurrency import map_concurrently
from flintmill.filesystem import join_path
from flintmill.sources.csv_files import write_csv
from flintmill.workspace import materialize_table

logger = logging.getLogger(__name__)


def get_report_path(root: str, prefix: str, run_date: datetime.date) -> str:
    """Return the report's output path for ``run_date``."""
    return join_path(root, f"{prefix}-{run_date:%d-%m-%Y}")


def write_csv_reports(
    df: DataFrame,
    root: str,
    prefix: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    single_file: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write each ``run_date``'s rows to ``<root>/<prefix>-DD-MM-YYYY`` and return the materialized DataFrame.

    Each report is sorted and written in parallel; read its files in name order to preserve the sort.
    ``single_file`` coalesces it to one partition, which is only suitable for small, human-readable reports.
    With ``mode="overwrite"``, a rerun replaces only the folders for the dates in ``df``.
    """
    partitioned_df = materialize_table(df, partition_by="run_date").rows.select(
        *df.columns
    )

    def write_daily_report(run_date: datetime.date) -> None:
        report = (
            partitioned_df.where(col("run_date") == run_date)
            .orderBy(*order_by)
            .select(*columns)
        )
        folder = get_report_path(root, prefix, run_date)
        write_csv(report.coalesce(1) if single_file else report, folder, mode)
        logger.info("Wrote the report %s.", folder)

    run_dates = [
        row.run_date for row in partitioned_df.select("run_date").distinct().collect()
    ]
    if not run_dates:
        logger.warning("There are no rows to report; nothing was written to %s.", root)
    map_concurrently(df.sparkSession, write_daily_report, run_dates)
    return partitioned_df
