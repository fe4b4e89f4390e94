"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from tillstone import streaming
from tillstone.plans import (
    catalog,
    clickstream,
    eventlog,
    export,
    loadtest,
    publishing,
    search,
    shop,
    telemetry,
    upkeep,
    warehouse,
)
from tillstone.runtime.session import build_session, tune_shuffle_partitions

JOB_MODULES = (
    export,
    shop,
    warehouse,
    eventlog,
    clickstream,
    publishing,
    telemetry,
    catalog,
    search,
    streaming,
    loadtest,
    upkeep,
)
JOBS: dict[str, Callable] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job specified on the command line, and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save_to")
    num_rows = options.pop("show")
    spark = build_session()
    tune_shuffle_partitions(spark, options.get("data_dir") or options["output"])
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillstone", description="Spark jobs for the data of an online shop."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for a job parameter. `X | None` maps to type X, and `Sequence[X]` accepts multiple values."""
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    is_required = parameter.default is parameter.empty
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=parameter.default,
        help=None if is_required else "default: %(default)s",
    )
