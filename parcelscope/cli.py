"""Run an analysis, job or stream on a data directory: python -m parcelscope NAME DATA_DIR."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from parcelscope import queries
from parcelscope.jobs import (
    cleaning,
    history,
    impact,
    load,
    marts,
    merge,
    nightly,
    refresh,
    reports,
    sections,
)
from parcelscope.session import build_session, local_session
from parcelscope.sources import clustered, export, feeds, scan_files, views
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import InputError
from parcelscope.streaming import attempt_feed, packages, routes, stations
from parcelscope.streaming.runner import TriggerConfig

_COMMAND_MODULES = (
    queries,
    *(feeds, scan_files, export, clustered, views),
    *(
        load,
        merge,
        refresh,
        history,
        cleaning,
        impact,
        marts,
        reports,
        sections,
        nightly,
    ),
    *(attempt_feed, stations, packages, routes),
)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in _COMMAND_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name, data_dir, num_rows, memory_gb = map(
        options.pop, ("command", "data_dir", "rows", "local")
    )
    function = discover_commands()[name]
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    # Jobs that accept `output_dir` write their own output; other results are saved by the CLI.
    result_dir = (
        None
        if "output_dir" in _parameter_names(function)
        else options.pop("output_dir")
    )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelscope").setLevel(logging.INFO)
    spark = local_session(os.cpu_count(), memory_gb) if memory_gb else build_session()
    try:
        result = function(spark, data_dir, **options)
        if result_dir:
            result = OutputFolder(spark, result_dir, data_dir).save(name, result)
    except InputError as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="NAME", required=True)
    for name, function in discover_commands().items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, _parameter_names(function))
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, param_names: Sequence[str]
) -> None:
    """Add the common options, plus command-specific options based on `param_names`."""
    add_argument = subparser.add_argument
    add_argument("data_dir", help="the folder that holds the tables and feeds")
    add_argument("--output", dest="output_dir", help="the folder to save results in")
    add_argument("--rows", type=int, default=20, help="how many rows to print")
    add_argument(
        "--local",
        type=int,
        metavar="GB",
        help="run on this machine alone, in so much memory",
    )
    if "sections" in param_names:
        section_names = list(sections.SECTIONS)
        add_argument(
            "--sections",
            nargs="+",
            choices=section_names,
            default=section_names,
            help="run only these sections",
        )
    if "statement" in param_names:
        add_argument(
            "--sql",
            dest="statement",
            default=argparse.SUPPRESS,
            help="the Spark SQL to run",
        )
    if "buckets" in param_names:
        add_argument(
            "--buckets",
            type=int,
            help="how many buckets to store packages and attempts in",
        )
    if "pace" in param_names:
        add_argument(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
        add_argument(
            "--interval", help="keep running, with a batch so often, such as '1 minute'"
        )


def _parameter_names(function: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(function).parameters)
