"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from almanac.jobs import Job, discover_jobs
from almanac.session import build_session, get_local_settings
from almanac.sinks.folders import write_if_absent
from almanac.sources import files
from almanac.sources.catalog import MissingTableError
from almanac.sources.scratch import temporary_tables


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source",
        help="a catalog database, or a folder with one <table>.parquet per table",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the whole result as Parquet in this new folder",
    )
    common.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print if not saving (default: 20)",
    )
    common.add_argument(
        "--local",
        metavar="CORES",
        type=int,
        help="run on this machine, with settings to suit",
    )

    parser = argparse.ArgumentParser(
        prog="almanac", description="Run a job on Spark, and print or save its result."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        options = _get_job_options(job)
        for option, settings in options.items():
            command.add_argument(
                f"--{option.replace('_', '-')}", help="default: %(default)s", **settings
            )
        command.set_defaults(job=job, options=list(options))
    return parser


def _get_job_options(job: Job) -> dict[str, dict[str, Any]]:
    """Return argparse settings for the job's keyword-only parameters that are strings, numbers or sequences of them."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        origin = get_origin(parameter.annotation)
        arg_type = (
            get_args(parameter.annotation)[0]
            if origin in (Sequence, UnionType)
            else parameter.annotation
        )
        if parameter.kind is parameter.KEYWORD_ONLY and arg_type in (str, int, float):
            nargs = "+" if origin is Sequence else None
            options[name] = {
                "type": arg_type,
                "nargs": nargs,
                "default": parameter.default,
            }
    return options


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and print or save its result."""
    if args.save and files.exists(spark, args.save):
        raise FileExistsError(f"{args.save} exists already; name a new folder.")
    options = {name: getattr(args, name) for name in args.options}
    with temporary_tables():
        result_df = args.job(spark, args.source, **options)
        if args.save:
            write_if_absent(result_df, args.save)
        else:
            result_df.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs``, which defaults to the country, prize and rating jobs."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("almanac").setLevel(logging.INFO)
    with build_session(get_local_settings(args.local) if args.local else None) as spark:
        try:
            run(spark, args)
        except (MissingTableError, FileExistsError) as error:
            sys.exit(f"almanac: {error}")
