"""Command-line interface. Run with `python -m cartlake COMMAND` or through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from cartlake import commands, gold
from cartlake.jobs import (
    audits,
    baskets,
    customers,
    history,
    layers,
    live,
    loads,
    marts,
    models,
    sales,
)
from cartlake.session import build_session
from cartlake.settings import Settings
from cartlake.sources.lake import Lake
from cartlake.tables import ALL_TABLES, TABLES_BY_NAME

JOBS = {
    name: job
    for module in (
        loads,
        layers,
        marts,
        history,
        audits,
        sales,
        customers,
        baskets,
        live,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
_OPTIONS = [setting for setting in fields(Settings) if setting.metadata]


def run_job(
    lake: Lake,
    name: str,
    data_dir: str,
    parameters: Sequence[tuple],
    output: str | None,
) -> DataFrame | None:
    """Run a built-in job on a shop export, using scratch storage unless --root is set."""
    job, kwargs = JOBS[name], dict(parameters)
    if lake.settings.root and "lake" in inspect.signature(job).parameters:
        kwargs["lake"] = lake.with_settings(trigger=None)
    result_df = job(lake.spark, data_dir, **kwargs)
    return result_df.write.parquet(output) if output else result_df


def _choice_parser(choices: Mapping) -> Callable:
    def parse_choice(name: str):
        if name not in choices:
            raise argparse.ArgumentTypeError(
                f"{name!r} is not one of {', '.join(choices)}"
            )
        return choices[name]

    return parse_choice


def _parse_json_or_text(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def _key_value_parser(
    parse_name: Callable = str, parse_value: Callable = str
) -> Callable:
    def parse_pair(text: str) -> tuple:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
        return parse_name(name), parse_value(value)

    return parse_pair


def _argument(*names: str, **options) -> tuple:
    return names, options


_parse_table = _choice_parser(TABLES_BY_NAME)
_TABLES_ARG = _argument(
    "tables", nargs="*", type=_parse_table, default=ALL_TABLES, help="default: all five"
)
_SCHEMA_ARG = _argument(
    "--schema", default="source", help="database schema of the tables"
)
_INCLUDE_DELETED_ARG = _argument(
    "--include-deleted", action="store_true", help="count soft-deleted rows too"
)
_KEY_VALUE_OPTIONS = {
    "action": "append",
    "type": _key_value_parser(str, _parse_json_or_text),
    "default": [],
    "metavar": "NAME=VALUE",
    "help": "read as JSON if it is JSON, else as text",
}

COMMANDS = {
    "init": [commands.init],
    "load-csv": [
        commands.load_csv,
        _argument(
            "files",
            nargs="+",
            type=_key_value_parser(_parse_table),
            metavar="TABLE=PATH",
        ),
        _argument(
            "--quarantine", action="store_true", help="load all but the bad records"
        ),
    ],
    "reload-database": [commands.reload_database, _TABLES_ARG, _SCHEMA_ARG],
    "snapshot": [
        commands.snapshot,
        _TABLES_ARG,
        _SCHEMA_ARG,
        _argument(
            "--taken-at",
            help="ISO instant at which the rows were current; default: now",
        ),
    ],
    "load-silver": [commands.load_silver, _TABLES_ARG, _SCHEMA_ARG],
    "route": [commands.route, _TABLES_ARG],
    "bronze": [commands.run_bronze, _TABLES_ARG],
    "silver": [commands.run_silver, _TABLES_ARG],
    "gold": [
        commands.run_gold,
        _argument(
            "marts",
            nargs="*",
            type=_choice_parser(gold.MARTS_BY_NAME),
            default=gold.ALL_MARTS,
        ),
        _INCLUDE_DELETED_ARG,
    ],
    "refresh": [commands.refresh, _INCLUDE_DELETED_ARG],
    "live": [
        commands.run_live,
        _argument("names", nargs="+", choices=commands.LIVE_TABLES),
    ],
    "report": [
        commands.report,
        _argument(
            "names",
            nargs="+",
            choices=[*commands.SILVER_REPORTS, *commands.BRONZE_REPORTS],
        ),
    ],
    "add-columns": [
        commands.add_columns,
        _argument("table", type=_parse_table),
        _argument("columns", nargs="+", type=_key_value_parser(), metavar="NAME=TYPE"),
    ],
    "compact": [commands.compact, _TABLES_ARG, _argument("--keep-from", required=True)],
    "restore-silver": [commands.restore_silver, _TABLES_ARG],
    "fold": [commands.fold],
    "purge": [
        commands.purge,
        _TABLES_ARG,
        _argument("--before", required=True, help="ISO instant"),
    ],
    "resync": [
        commands.resync,
        _TABLES_ARG,
        _SCHEMA_ARG,
        _argument(
            "--taken-at",
            required=True,
            help="ISO instant at which the rows were current",
        ),
    ],
    "erase": [
        commands.erase,
        _argument("requests", help="Parquet table with a user_id column"),
    ],
    "unused-folders": [
        commands.unused_folders,
        _argument(
            "--keep-versions",
            type=int,
            default=100,
            help="versions left to open readers",
        ),
    ],
    "top-products": [
        commands.top_products,
        _argument(
            "--limit",
            type=int,
            choices=range(1, gold.MAX_TOP_PRODUCTS + 1),
            default=gold.DEFAULT_TOP_PRODUCTS,
            metavar=f"1..{gold.MAX_TOP_PRODUCTS}",
        ),
        _argument("--department", help="exact name; default: all"),
    ],
    "sql": [
        commands.sql,
        _argument("text"),
        _argument("--value", dest="values", **_KEY_VALUE_OPTIONS),
    ],
    "job": [
        run_job,
        _argument("name", choices=JOBS, metavar="NAME"),
        _argument("data_dir"),
        _argument("--set", dest="parameters", **_KEY_VALUE_OPTIONS),
        _argument(
            "--output", help="new folder to write the result to, instead of printing it"
        ),
    ],
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for names, options in arguments:
            subparser.add_argument(*names, **options)
        settings = subparser.add_argument_group(
            "settings (also CARTLAKE_<NAME> in the environment)"
        )
        for setting in _OPTIONS:
            settings.add_argument(
                f"--{setting.name.replace('_', '-')}",
                type=setting.metadata["parse"],
                help=setting.metadata["description"],
            )
    job_help = (
        f"  {name}\n      {_get_docstring_summary(job)}" for name, job in JOBS.items()
    )
    subparsers.choices["job"].epilog = "\n".join(["jobs:", *job_help])
    return parser


def _print_rows(rows: DataFrame | Iterable[dict] | None) -> None:
    """Print rows as JSON Lines. DataFrames are fetched one partition at a time."""
    if isinstance(rows, DataFrame):
        json_df = rows.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        )
        for (line,) in json_df.toLocalIterator():
            print(line)
    else:
        for row in rows or []:
            print(json.dumps(row))


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    settings = Settings.from_env(
        **{option.name: arguments.pop(option.name) for option in _OPTIONS}
    )
    name = arguments.pop("command")
    logging.basicConfig()
    logging.getLogger("cartlake").setLevel(logging.INFO)
    lake = Lake(build_session(f"cartlake {name}", settings.session_options()), settings)
    try:
        _print_rows(COMMANDS[name][0](lake, **arguments))
    except commands.LoadRejectedError as error:
        _print_rows(error.reports)
        return 1
    return 0
