"""Command-line interface: one subcommand per text job and query, with options derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Literal, get_args, get_origin

from reelkin.catalog import QUERIES
from reelkin.plans.batch import jobs, runs
from reelkin.session import build_session
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import scratch_scope

TEXT_JOBS = (
    jobs.run_history_job,
    jobs.run_cooccurrence_job,
    jobs.run_scoring_job,
    jobs.run_listing_job,
    runs.run_model_build,
    runs.run_all_jobs,
    runs.run_for_requests,
    runs.run_resumably,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Item-based film recommendations on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*TEXT_JOBS, *QUERIES):
        _add_command(subparsers, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables on exit."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    result_path = options.pop("result", None)
    spark = build_session(dict(options.pop("conf")))
    if result_path:
        require_paths_absent(spark, result_path)
    with scratch_scope(spark):
        result = function(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        elif function in QUERIES:
            result.show(truncate=60)


def _add_command(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        function.__name__, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            argument_options = _get_argument_options(parameter.annotation)
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **argument_options,
            )
    if function in QUERIES:
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of previewing it",
        )


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is datetime:
        return {"type": _instant}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    return {"type": str if annotation == str | None else annotation}


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
