"""Run a job by name. Required parameters are positional arguments, and optional parameters are flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from chainring.jobs import get_all_jobs
from chainring.session import build_session, configure_shuffle_partitions
from chainring.sources.commits import publish


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from the job's signature and docstring."""
    parser = argparse.ArgumentParser(prog="chainring", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        type_hints = typing.get_type_hints(function)
        for parameter in _get_job_parameters(function):
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as Parquet instead of showing its start",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to all ride jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chainring").setLevel(logging.INFO)
    spark = build_session()
    # Every job takes its main input as the first parameter after the session.
    configure_shuffle_partitions(spark, options[_get_job_parameters(function)[0].name])
    result_df = function(spark, **options)
    if output_path:
        publish(result_df, output_path)
    else:
        result_df.show(truncate=40)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: typing.Any
) -> None:
    arg_type = (typing.get_args(type_hint) or [type_hint])[0]
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        nargs = "*" if typing.get_origin(type_hint) is Sequence else None
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help=help_text,
        )
