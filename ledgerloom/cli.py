"""Command-line interface with one subcommand per catalog entry and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import warnings
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerloom.catalog import commands
from ledgerloom.functions.dates import as_date
from ledgerloom.jobs.exports import ExportFailed
from ledgerloom.scope import Scope
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.streaming.stream import LandingConfig

_MAX_DISPLAY_ROWS = 50


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_DATE_OPTION = {"type": as_date, "metavar": "YYYY-MM-DD"}
_LIST_OPTION = {"nargs": "+"}
_JSON_OPTION = {"type": json.loads, "metavar": "JSON"}

# argparse settings that cannot be inferred from a parameter's default value.
_OPTIONS = {
    "source": {"help": "the folder of tables"},
    "output_dir": {"help": "where to publish; the source folder makes the result live"},
    "folder": {"help": "where a stream's input files land"},
    "users": _LIST_OPTION,
    "emails": _LIST_OPTION,
    "merchants": _LIST_OPTION,
    "json_dirs": _LIST_OPTION,
    "memories": {**_LIST_OPTION, "type": int},
    "start_date": _DATE_OPTION,
    "end_date": _DATE_OPTION,
    "limit": {"type": int},
    "parameters": _JSON_OPTION,
    "prefixes": _JSON_OPTION,
    "database": {
        "type": _load_database_config,
        "help": 'a JSON file with "url" and "properties"',
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. ``--run-time`` defaults to the current time."""
    parser = argparse.ArgumentParser(prog="ledgerloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands().items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of showing it"
        )
        for param_name, default in _get_parameter_defaults(function).items():
            if isinstance(default, Scope | LandingConfig):
                for field in fields(default):
                    _add_option(subparser, field.name, getattr(default, field.name))
            else:
                _add_option(subparser, param_name, default)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and save its result as Parquet or show its first rows.

    If an export fails, the command still runs to completion and then exits with status 1.
    """
    args = vars(build_parser().parse_args(argv))
    function = commands()[args["command"]]
    kwargs = {}
    for param_name, default in _get_parameter_defaults(function).items():
        if isinstance(default, Scope | LandingConfig):
            kwargs[param_name] = replace(
                default, **{f.name: args[f.name] for f in fields(default)}
            )
        else:
            kwargs[param_name] = args[param_name]

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    with warnings.catch_warnings(
        record=True, action="always", category=ExportFailed
    ) as caught:
        result = function(spark or build_session(args["command"]), **kwargs)
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    for warning in caught:
        warnings.showwarning(
            warning.message, warning.category, warning.filename, warning.lineno
        )
    if any(warning.category is ExportFailed for warning in caught):
        raise SystemExit(1)


def _get_parameter_defaults(function) -> dict[str, object]:
    _, *parameters = inspect.signature(function).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if default is inspect.Parameter.empty:
        settings = {"required": True}
    elif isinstance(default, bool):
        settings = {"default": default, "action": argparse.BooleanOptionalAction}
    elif isinstance(default, datetime):
        now = datetime.now(UTC).replace(microsecond=0)
        settings = {
            "default": now if name == "run_time" else default,
            "type": datetime.fromisoformat,
        }
    elif isinstance(default, int | float):
        settings = {"default": default, "type": type(default)}
    else:
        settings = {"default": default}
    parser.add_argument(
        f"--{name.replace('_', '-')}", **{**settings, **_OPTIONS.get(name, {})}
    )
