"""Run a job from the command line.

Any option can also be set in a JSON file passed to --config, keyed by its name without the leading dashes.
Command-line options take precedence.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flintmill.cli.batch_jobs import BATCH_JOBS
from flintmill.cli.options import Job
from flintmill.cli.stream_jobs import STREAM_JOBS
from flintmill.filesystem import require_path_absent
from flintmill.session import build_session

_MAX_DISPLAY_ROWS = 50
_JOBS = (*BATCH_JOBS.jobs, *STREAM_JOBS.jobs)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = _JOBS) -> None:
    """Run the selected job, then write or show its result, or wait for its streaming query to terminate."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flintmill").setLevel(logging.INFO)
    try:
        _run_job(build_session(f"flintmill {args.job}", args.master), args)
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"flintmill {args.job}: {error}") from error


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_path = getattr(args, "result", None)
    if result_path:
        require_path_absent(spark, result_path)
    result = args.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Sequence[Job] = _JOBS
) -> argparse.Namespace:
    """Parse the command line and the optional config file. Command-line options take precedence."""
    config_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    config_parser.add_argument("--config")
    known_args, cli_args = config_parser.parse_known_args(argv)
    config_args = _load_config_options(known_args.config) if known_args.config else []
    return _build_parser(jobs).parse_args([*cli_args[:1], *config_args, *cli_args[1:]])


def _load_config_options(path: str) -> list[str]:
    options = []
    for name, value in json.loads(Path(path).read_text(encoding="utf-8")).items():
        if isinstance(value, dict):
            options += [f"--{name}={key}={entry}" for key, entry in value.items()]
        elif value is True:
            options.append(f"--{name}")
        elif value is not False and value is not None:
            options.append(f"--{name}={value}")
    return options


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("flintmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.name, help=job.run.__doc__, description=job.run.__doc__
        )
        subparser.set_defaults(run=job.run)
        for option in job.options:
            subparser.add_argument(f"--{option.name}", **option.settings)
    return parser
