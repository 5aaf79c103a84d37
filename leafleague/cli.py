"""Command-line interface. Each job is a subcommand whose keyword parameters become options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import types
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from leafleague import streaming
from leafleague.functions.seasons import Period
from leafleague.plans import (
    archive,
    estimates,
    leagues,
    market,
    models,
    quality,
    reports,
    warehouse,
)
from leafleague.plans.reports.closing import ReconciliationError
from leafleague.plans.reports.publishing import ReportValidationError
from leafleague.session import build_session
from leafleague.sources.tables import SchemaError, Source

Job = Callable[..., DataFrame | None]

_PACKAGES = (
    reports,
    warehouse,
    archive,
    leagues,
    market,
    quality,
    streaming,
    estimates,
    models,
)
JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}

_HELP = {
    "output": "folder that keeps what the job publishes",
    "strict": "fail a report on an unreadable year or a season without trade",
    "from_week": "first sale week; sales 1 to 13 are weeks 53 to 65",
    "to_week": "last sale week",
    "cutoff": "kilograms from which an entrant is ranked",
    "files_per_batch": "most input files in one batch",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run a job and return the exit code: 0 on success, or 1 if its input fails validation."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    show_rows = options.pop("show")
    save_path = options.pop("save")
    path_overrides = dict(options.pop("table"))
    source = Source(options.pop("data"), options.pop("format"), paths=path_overrides)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leafleague").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    if "from_week" in options:
        fields = dataclasses.fields(Period)
        options["period"] = Period(
            **{field.name: options.pop(field.name) for field in fields}
        )
    try:
        result_df = job(spark, source, **options)
    except (ReconciliationError, ReportValidationError, SchemaError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(show_rows, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "leafleague", description="Tea auction analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, job)
        _add_common_options(subparser)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("options of every job").add_argument
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    add("--data", required=True, help="folder or catalog database of the input tables")
    add(
        "--format",
        default="parquet",
        help="a Spark file format, or 'table' for a catalog",
    )
    add(
        "--table",
        metavar=("NAME", "PATH"),
        help="an input table that is kept elsewhere",
        **pair_kwargs,
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead",
    )
    add("--master", help="Spark master, unless spark-submit names one")
    add("--conf", metavar=("KEY", "VALUE"), help="a Spark setting", **pair_kwargs)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, name, hints[name], parameter.default)
        elif parameter.kind is parameter.VAR_KEYWORD:
            (shared_options,) = get_args(hints[name])
            for option, hint in get_type_hints(shared_options).items():
                _add_option(parser, option, hint, None)


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if hint is Period:
        for field in dataclasses.fields(Period):
            _add_option(parser, field.name, int, field.default)
    elif hint is bool:
        parser.add_argument(flag, action="store_true", help=_HELP.get(name))
    else:
        required = default is inspect.Parameter.empty
        default_help = "" if required or default is None else " (default: %(default)s)"
        parser.add_argument(
            flag,
            type=(
                get_args(hint)[0]
                if get_origin(hint) in (Sequence, types.UnionType)
                else hint
            ),
            nargs="+" if get_origin(hint) is Sequence else None,
            required=required,
            default=default,
            help=_HELP.get(name, "") + default_help,
        )
