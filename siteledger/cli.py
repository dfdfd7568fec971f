"""CLI that runs any query, job, stream or model as ``siteledger <name> <input folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from siteledger.ledger import load_tables
from siteledger.models import demand, fair_price, order_outcomes, punctuality, segments
from siteledger.operators import queries
from siteledger.plans import (
    adhoc,
    analysis,
    checks,
    close,
    export,
    order_book,
    payables,
    refresh,
    report,
    rollups,
    store,
)
from siteledger.session import build_session
from siteledger.sources.tables import write_table
from siteledger.streaming import orders, quotes, stock

JOB_MODULES = (
    refresh,
    store,
    analysis,
    report,
    export,
    close,
    order_book,
    rollups,
    adhoc,
)
AUDIT_JOB_MODULES = (checks, payables)
STREAM_MODULES = (orders, quotes, stock)
MODEL_MODULES = (order_outcomes, fair_price, demand, segments, punctuality)
MODULES = (*JOB_MODULES, *AUDIT_JOB_MODULES, *STREAM_MODULES, *MODEL_MODULES, queries)

# Maps a parameter's type annotation to the function that parses its CLI option.
ARG_CONVERTERS = {
    "date": date.fromisoformat,
    "int": int,
    "int | None": int,
    "float": float,
    "Decimal": Decimal,
    "Collection[int]": lambda text: [int(item) for item in text.split(",")],
    "Mapping[str, Any]": json.loads,
    "str": str,
    "str | None": str,
}


def discover_commands(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions with signature ``(spark, input_dir, ...) -> DataFrame``, by name."""
    commands = {}
    for module in modules:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                signature = inspect.signature(member)
                has_command_params = list(signature.parameters)[:2] == [
                    "spark",
                    "input_dir",
                ]
                if has_command_params and signature.return_annotation == "DataFrame":
                    commands[name] = member
    return commands


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "siteledger", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command_fn in discover_commands(modules).items():
        description = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=command_fn)
        subparser.add_argument(
            "input_dir", help="a folder of input tables, or a built store"
        )
        subparser.add_argument(
            "--from-store",
            action="store_true",
            help="refuse a folder without a complete store",
        )
        for parameter in list(inspect.signature(command_fn).parameters.values())[2:]:
            if parameter.annotation in ARG_CONVERTERS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=ARG_CONVERTERS[parameter.annotation],
                    default=parameter.default,
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="also store the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    command_fn, output_path, num_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("siteledger").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    if options.pop("from_store"):
        load_tables(spark, options["input_dir"])
    result = command_fn(spark, **options)
    if output_path:
        result = write_table(result, output_path)
    result.show(num_rows, truncate=40)
