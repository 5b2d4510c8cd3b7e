"""Command-line interface: ``tidemart run <job>`` and ``tidemart start <service>``.

Each command's arguments and help text are generated from its function's signature and docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession

from tidemart.catalog import get_jobs, get_services
from tidemart.session import build_session
from tidemart.streaming.runner import running

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemart").setLevel(logging.INFO)
    action = options.pop("action")
    function = options.pop("function")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    action(
        build_session(f"tidemart {function.__name__}", spark_conf), function, **options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemart", description="A shop's real-time warehouse on PySpark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of stored tables"
    )
    for command in _add_commands(run_parser, get_jobs(), _run):
        command.add_argument(
            "--save",
            help="a new folder for the result, in place of showing its first rows",
        )
    _add_commands(
        subparsers.add_parser("start", help="start a streaming service"),
        get_services(),
        _start,
    )
    return parser


def _run(spark: SparkSession, job: Callable, save: str | None, **options) -> None:
    result_df = job(spark, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)


def _start(spark: SparkSession, start: Callable, **options) -> None:
    """Start a service, wait for any of its queries to terminate or fail, then stop the rest."""
    spark.streams.resetTerminated()
    queries = start(spark, **options)
    with running(*(queries if isinstance(queries, list) else [queries])):
        spark.streams.awaitAnyTermination()


def _add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable], action: Callable
) -> list[argparse.ArgumentParser]:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(action=action, function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(command, parameter)
    return list(subparsers.choices.values())


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for ``parameter``. Strings pass through; numbers, booleans and lists are parsed as JSON."""
    types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else [parameter.annotation]
    )
    converter = str if str in types else json.loads
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, type=converter)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = json.dumps(parameter.default, ensure_ascii=False)
        command.add_argument(
            flag, type=converter, default=parameter.default, help=f"default: {default}"
        )
