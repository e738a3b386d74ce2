"""Command-line interface. Each plan is exposed as a subcommand, with arguments derived from its signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans import (
    ad_hoc,
    audience,
    business,
    channels,
    experiments,
    features,
    file_reports,
    impact,
    journeys,
    lifecycle,
    live,
    logs,
    monitoring,
    neighbourhoods,
    profiles,
    quality,
    snapshots,
    training,
    weekly_report,
)
from tallyworks.session import build_session
from tallyworks.sources.publishing import write_table
from tallyworks.streaming.send_rollup import backfill_send_rollup

_PLAN_MODULES = (
    channels,
    audience,
    impact,
    lifecycle,
    quality,
    business,
    journeys,
    snapshots,
    monitoring,
    profiles,
    experiments,
    features,
    training,
    neighbourhoods,
    logs,
    file_reports,
    live,
    ad_hoc,
)
_PLAN_FUNCTIONS = [
    weekly_report.weekly_channel_report,
    *(
        function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ),
    backfill_send_rollup,
]
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    plan.__name__.replace("_", "-"): plan for plan in _PLAN_FUNCTIONS
}
# These commands exit with 1 if any row matches the condition, so a scheduler can use them as quality gates.
_FAILURE_CONDITIONS = {
    quality.rate_bounds_check: "status = 'fail'",
    logs.query_log_audit: "failed",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a check failed, or 2 for invalid input."""
    options = vars(_build_parser().parse_args(argv))
    plan = COMMANDS[options["command"]]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        kwargs = _build_call_kwargs(plan, options)
        result_df = plan(
            spark or build_session(f"tallyworks {options['command']}"), **kwargs
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if options["save"]:
        result_df = write_table(result_df, options["save"])
    if options["show"]:
        display_df = (
            result_df.orderBy(*options["order_by"])
            if options["order_by"]
            else result_df
        )
        display_df.show(options["show"], truncate=60)
    return int(
        plan in _FAILURE_CONDITIONS
        and not result_df.filter(_FAILURE_CONDITIONS[plan]).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in COMMANDS.items():
        description = inspect.getdoc(plan).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, plan)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--order-by", metavar="COLUMN", nargs="+", help="sort the printed rows"
        )
    return parser


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options, flattening dataclass fields."""
    for parameter in _get_cli_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_parameters(parser, parameter.annotation)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, **_get_argparse_kwargs(parameter.annotation)
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            argparse_kwargs = _get_argparse_kwargs(parameter.annotation)
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(get_args(annotation)[0])
    if origin in (tuple, Sequence):
        return {"nargs": "+"} | _get_argparse_kwargs(get_args(annotation)[0])
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _build_call_kwargs(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        cls = parameter.annotation
        is_dataclass = dataclasses.is_dataclass(cls)
        kwargs[parameter.name] = (
            cls(**_build_call_kwargs(cls, options))
            if is_dataclass
            else options[parameter.name]
        )
    return kwargs
