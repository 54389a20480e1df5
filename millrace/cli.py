"""Run streaming jobs, batch jobs and queries over keyed event logs."""

import argparse
import inspect
import logging
import signal
import sys
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace import commands
from millrace.catalog import all_queries
from millrace.errors import MillraceError, NotReady
from millrace.session import get_session
from millrace.sources.logs import open_log
from millrace.streaming.runner import AVAILABLE_NOW, Job

EXIT_FAILED = 1
EXIT_NOT_READY = 3
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat, str | None: str}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command and return its exit code. For custom commands, pass a parser built with ``add_subcommand``."""
    arguments = vars((parser or _build_parser()).parse_args(argv))
    handler, output_path, num_rows = (
        arguments.pop(name, None) for name in ("run", "save", "rows")
    )
    if handler is None:
        for name, query in all_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        result = handler(get_session(), **arguments)
    except MillraceError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return EXIT_NOT_READY if isinstance(error, NotReady) else EXIT_FAILED
    if isinstance(result, list):
        _await_jobs(result)
    elif output_path:
        result.write.parquet(output_path)
    elif num_rows:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, function in commands.TOP_LEVEL.items():
        add_subcommand(subparsers, function, name)

    def add_group(
        name: str, summary: str, functions: list[Callable]
    ) -> list[argparse.ArgumentParser]:
        group = subparsers.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        return [add_subcommand(group, function) for function in functions]

    add_group("batch", "Run one batch job.", commands.BATCH_JOBS)
    add_group(
        "model",
        "Apply a saved model; with --train, learn and save it first.",
        commands.MODELS,
    )
    for command in add_group(
        "stream", "Run one streaming job.", commands.STREAMING_JOBS
    ):
        command.set_defaults(run=partial(_stream, command.get_default("run")))
        command.add_argument(
            "--source-option", action="append", default=[], metavar="KEY=VALUE"
        )
        trigger_group = command.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--every",
            type=float,
            metavar="SECONDS",
            help="time between the starts of batches",
        )
        trigger_group.add_argument(
            "--catch-up", action="store_true", help="process what has arrived, then end"
        )
    return parser


def add_subcommand(
    group, function: Callable, name: str | None = None
) -> argparse.ArgumentParser:
    """Add a subcommand exposing the function's required parameters and optional ones of supported types."""
    name = name or function.__name__.removeprefix("start_").replace("_", "-")
    command = group.add_parser(
        name, help=_docstring_summary(function), description=inspect.getdoc(function)
    )
    command.set_defaults(run=function)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            command.add_argument(
                option, type=_OPTION_TYPES.get(parameter.annotation, str), required=True
            )
        elif parameter.annotation is bool:
            command.add_argument(option, action="store_true")
        elif parameter.annotation in _OPTION_TYPES:
            command.add_argument(
                option,
                type=_OPTION_TYPES[parameter.annotation],
                default=parameter.default,
            )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write all rows as Parquet to this new folder",
        )
        command.add_argument(
            "--rows", type=int, default=50, help="how many rows to print otherwise"
        )
    return command


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _stream(
    start: Callable[..., Job],
    spark: SparkSession,
    source: str,
    source_option: list[str],
    every: float | None,
    catch_up: bool,
    **arguments,
) -> list[Job]:
    if catch_up or every is not None:
        arguments["every"] = AVAILABLE_NOW if catch_up else timedelta(seconds=every)
    options = dict(option.split("=", 1) for option in source_option)
    return [start(spark, source=open_log(spark, source, options), **arguments)]


def _await_jobs(jobs: list[Job]) -> None:
    """Block until all jobs finish, any job fails, or SIGINT or SIGTERM requests a graceful shutdown."""
    received_signals = []
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(
                signum, lambda sig, _: received_signals.append(sig)
            )
            stack.callback(signal.signal, signum, previous_handler)
        queries = [stack.enter_context(job).query for job in jobs]
        while (
            not received_signals
            and any(q.isActive for q in queries)
            and not any(q.exception() for q in queries)
        ):
            time.sleep(0.2)
    for job in jobs:
        job.wait()
