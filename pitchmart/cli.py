"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from pitchmart.catalog import JOB_MODULES, jobs
from pitchmart.session import build_session
from pitchmart.storage.tables import replace_table
from pitchmart.streaming.runner import Pace


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job in `modules`, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="pitchmart", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, list(inspect.signature(job).parameters.values())[1:])
        subparser.add_argument(
            "--save", metavar="PATH", help="store the job's result as a table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def run(spark: SparkSession, options: Mapping) -> None:
    """Run the job selected by the parsed options."""
    kwargs = dict(options)
    job, save_path, show_rows = (kwargs.pop(name) for name in ("job", "save", "show"))
    if "pace" in inspect.signature(job).parameters:
        kwargs["pace"] = Pace(
            **{field.name: kwargs.pop(field.name) for field in dataclasses.fields(Pace)}
        )
    result = job(spark, **kwargs)
    if save_path:
        result = replace_table(result, save_path)
    if show_rows:
        result.show(show_rows, truncate=False)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run the job named on the command line in a session with the recommended settings."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("pitchmart").setLevel(logging.INFO)
    run(build_session(), options)


def _add_parameters(
    parser: argparse.ArgumentParser, parameters: Sequence[inspect.Parameter]
) -> None:
    for parameter in parameters:
        default = parameter.default
        if default is inspect.Parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, Pace):
            _add_parameters(parser, list(inspect.signature(Pace).parameters.values()))
        else:
            is_multi_value = isinstance(default, tuple)
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=default,
                type=(
                    str
                    if default is None
                    else type(default[0] if is_multi_value else default)
                ),
                nargs="+" if is_multi_value else None,
                help="default: %(default)s",
            )
