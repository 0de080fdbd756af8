"""Declare command-line jobs and their options."""

import datetime
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

JobRunner = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery]


class Option(NamedTuple):
    """An option's name, without leading dashes, and its ``add_argument`` keyword arguments."""

    name: str
    settings: Mapping[str, object]


class Job(NamedTuple):
    """A subcommand. The docstring of ``run`` is used as its help text."""

    name: str
    run: JobRunner
    options: tuple[Option, ...]


class JobGroup:
    """A registry of jobs that share common options."""

    def __init__(self, *common_options: Option) -> None:
        self.jobs: list[Job] = []
        self._common = (
            *common_options,
            optional_option("config", "JSON file of further options"),
            optional_option(
                "master", "Spark master; by default the one given to spark-submit"
            ),
        )

    def job(self, *options: Option) -> Callable[[JobRunner], JobRunner]:
        """Register the decorated function as a subcommand, replacing underscores in its name with dashes."""

        def register(runner: JobRunner) -> JobRunner:
            self.jobs.append(
                Job(
                    runner.__name__.replace("_", "-"), runner, (*options, *self._common)
                )
            )
            return runner

        return register


def required_option(name: str, help_text: str, **settings: object) -> Option:
    """Define a required option."""
    return optional_option(name, help_text, required=True, **settings)


def optional_option(name: str, help_text: str, **settings: object) -> Option:
    """Define an option that may be omitted."""
    return Option(name, {"help": help_text, **settings})


def flag_option(name: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return optional_option(name, help_text, action="store_true")


def key_value_option(name: str, help_text: str) -> Option:
    """Define a repeatable NAME=VALUE option."""
    return optional_option(
        name, help_text, type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )


def overwrite_option(help_text: str) -> Option:
    """Define a flag that sets the write ``mode`` to overwrite. Without it, existing output is an error."""
    return optional_option(
        "overwrite",
        help_text,
        dest="mode",
        action="store_const",
        const="overwrite",
        default="errorifexists",
    )


def result() -> Option:
    """Define the option for a batch job's result path."""
    return optional_option(
        "result",
        "new folder for the whole result as Parquet; by default some rows are shown",
    )


def run_date() -> Option:
    """Define the option that restricts a job to a single run date."""
    return optional_option(
        "run-date", "YYYY-MM-DD; by default all dates", type=datetime.date.fromisoformat
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
