"""CLI entry point: ``python -m tablewright <job> [options]``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence

from tablewright.jobs import Job, get_all_jobs
from tablewright.session import create_session


def _add_options(parser: argparse.ArgumentParser, function: Job) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        arg_type = (
            typing.get_args(hints[name])[0]
            if isinstance(hints[name], types.UnionType)
            else hints[name]
        )
        parse_kwargs = {Sequence: {"nargs": "+"}, Mapping: {"type": json.loads}}.get(
            typing.get_origin(arg_type), {"type": arg_type}
        )
        if arg_type is bool:
            parse_kwargs = {"action": argparse.BooleanOptionalAction}
        if parameter.default is parameter.empty:
            default_kwargs = {"required": True}
        else:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}", **parse_kwargs, **default_kwargs
        )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run a data preparation or modelling job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in jobs.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, function)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master URL and cluster configuration come from ``spark-submit``."""
    jobs = get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    result = jobs[job_name](create_session(job_name), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()


if __name__ == "__main__":
    main(sys.argv[1:])
