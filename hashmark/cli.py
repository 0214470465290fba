"""Command-line interface: ``hashmark JOB --input FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hashmark.jobs import (
    audits,
    evaluation,
    forecasts,
    games,
    loading,
    plays,
    reports,
    stored_frame,
)
from hashmark.runtime import FIRST_SEASON_KEY, LAST_SEASON_KEY, build_session
from hashmark.streaming import games as game_streams
from hashmark.streaming import play_files as file_streams
from hashmark.streaming import plays as play_streams
from hashmark.streaming.running import Pace

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    forecasts,
    stored_frame,
    games,
    plays,
    evaluation,
    reports,
    audits,
    loading,
)
_JOB_MODULES = (*_BATCH_MODULES, play_streams, game_streams, file_streams)


def find_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="hashmark",
        description="Football features, ratings and forecasts on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder with the sources"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--seasons", type=int, nargs=2, default=(), metavar=("FIRST", "LAST")
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then either show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    spark_conf = dict(
        zip((FIRST_SEASON_KEY, LAST_SEASON_KEY), map(str, options.pop("seasons")))
    )
    result = job(build_session(job.__name__, spark_conf), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "output_dir":
        required = default is parameter.empty
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=required,
            help="folder for the stored tables",
        )
    elif isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for input this often, as in '1 minute'",
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
