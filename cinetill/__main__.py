"""Run one job from the command line: ``python -m cinetill <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from cinetill.jobs import all_jobs
from cinetill.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_HELP = {
    "data_dir": "a store, or a folder of <table>.parquet",
    "out_dir": "the store to publish to; default: a new folder under spark.checkpoint.dir",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="cinetill", description="Run a film shop job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(all_jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--report-dir", help="save the job's report here instead of showing it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or save its report."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    report_dir = options.pop("report_dir")
    report = job(build_session(), **options)
    if report_dir:
        report.write.parquet(report_dir)
    else:
        report.show(truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    if get_origin(arg_type) is UnionType:
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    is_sequence = get_origin(arg_type) is Sequence
    converter: Callable[[str], Any] | None = _ARG_PARSERS.get(
        get_args(arg_type)[0] if is_sequence else arg_type
    )
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=_HELP.get(parameter.name))
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif converter:
        parser.add_argument(
            option,
            type=converter,
            nargs="*" if is_sequence else None,
            default=parameter.default,
            help=_HELP.get(parameter.name, "default: %(default)s"),
        )


if __name__ == "__main__":
    main()
