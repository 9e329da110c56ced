"""Command-line interface: ``python -m themeloom JOB DATA_DIR [options]``.

Each job's parameters are exposed as options of its subcommand.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from themeloom.jobs import JOBS
from themeloom.runtime import session_builder


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(value_type) is Mapping:
        kwargs = {"type": json.loads}
    elif typing.get_origin(parameter.annotation) is Sequence:
        kwargs = {"type": value_type, "nargs": "+"}
    else:
        kwargs = {"type": value_type}
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "output":
        # Required because a local session's default output directory is deleted on exit.
        parser.add_argument(flag, required=True, help="the folder to save to", **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "themeloom", description="Find the themes in free-text answers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder that holds the input")
        command.add_argument(
            "--result", help="a new folder for the result; else its head is shown"
        )
        command.add_argument(
            "--quiet", action="store_true", help="do not log reports and examples"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, log its reports, and show or save its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("themeloom").setLevel(
        "WARNING" if arguments.pop("quiet") else "INFO"
    )
    result_df = jobs[name](
        session_builder(f"themeloom {name}").getOrCreate(), **arguments
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=80)
