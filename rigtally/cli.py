"""Run the jobs, streams and named queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from rigtally.forecasting import regional
from rigtally.jobs import (
    deliveries,
    forecasts,
    incremental,
    ledger_features,
    ledger_merge,
    operations,
    reconciliation,
    refresh,
    reports,
    review,
)
from rigtally.jobs.results import JobResult
from rigtally.plans.catalog import QUERIES
from rigtally.presets import DateRange
from rigtally.schemas import RAW_TABLES, Table
from rigtally.session import build_session
from rigtally.sources.datasets import CSV, PARQUET, CommitLog, publish
from rigtally.sources.filesystem import list_names
from rigtally.sources.tables import SchemaError
from rigtally.streaming import live
from rigtally.streaming.runner import TriggerConfig

STREAMS = {
    "activities": live.stream_activities,
    "facts": live.stream_facts,
    "ticket-revenue": live.stream_ticket_revenue,
    "reconciliation": live.stream_reconciliation,
    "open-items": live.stream_open_items,
}


def run_query(
    spark: SparkSession,
    query: str,
    input_dir: str,
    save_to: str | None,
    file_format: str,
) -> JobResult:
    """Run a named query; use 'list' to see the available queries."""
    result = QUERIES[query](spark, input_dir)
    if save_to:
        result = publish(result, save_to, query, file_format)
    return JobResult(result)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_dir: str,
    output_dir: str,
    interval: str | None,
) -> None:
    """Run a streaming query that updates a stored table from incoming Parquet files."""
    STREAMS[stream](
        spark, input_dir, output_dir, TriggerConfig(interval=interval)
    ).awaitTermination()


def show_stored(spark: SparkSession, output_dir: str) -> None:
    """Show which directories hold the current data and which can be deleted."""
    for name in list_names(spark, output_dir):
        for folder, state in (
            CommitLog(spark, f"{output_dir}/{name}").folder_states().items()
        ):
            print(f"{state:12}{folder}")


COMMANDS: dict[str, Callable[..., JobResult | None]] = {
    "activities": operations.build_activities,
    "facts": operations.build_facts,
    "panel": operations.build_panel,
    "reconcile": reconciliation.build_reconciliation,
    "unmatched": reconciliation.export_unmatched,
    "review": review.review_geounits,
    "revenue-matrix": reports.build_revenue_matrix,
    "ledger-features": ledger_features.build_ledger_features,
    "ledger-model": ledger_features.fit_ledger_model,
    "refresh": refresh.full_refresh,
    "load": deliveries.load_feed,
    "trace-activities": deliveries.trace_activities,
    "exports-to-facts": deliveries.exports_to_facts,
    "export": deliveries.export_table,
    "merge": incremental.merge_delivery,
    "merge-ledger": ledger_merge.merge_ledger_files,
    "backtest": forecasts.backtest_geounits,
    "tune": forecasts.tune_forecast,
    "score": forecasts.score_facts,
    "profile": reports.profile_file,
    "stream": run_stream,
    "query": run_query,
    "stored": show_stored,
}


def _get_raw_table(name: str) -> Table:
    tables = {table.name: table for table in RAW_TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_MONTH_RANGE_OPTIONS = {
    "type": DateRange.of_months,
    "metavar": "FIRST..LAST",
    "help": "like 2023-01..2023-12",
}

# Each command accepts only the arguments that match its function's parameters.
ARGUMENTS = {
    "query": ("query", {"choices": QUERIES, "metavar": "NAME"}),
    "stream": ("stream", {"choices": STREAMS}),
    "table": (
        "table",
        {"type": _get_raw_table, "help": "tickets, journal, ledger or capacity"},
    ),
    "location": ("location", {"help": "a .csv or Parquet file or folder"}),
    "input_dir": ("--input", {"required": True, "help": "folder of the input tables"}),
    "files_dir": ("--files", {"required": True, "help": "folder of journal CSV files"}),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder of the stored datasets"},
    ),
    "facts_dir": (
        "--facts",
        {"required": True, "help": "output folder of the facts job"},
    ),
    "model_dir": ("--models", {"required": True, "help": "folder of the saved models"}),
    "delivery": (
        "--delivery",
        {"required": True, "help": "a name that no other delivery has"},
    ),
    "save_to": (
        "--output",
        {"default": None, "help": "folder to store the whole result in"},
    ),
    "file_format": ("--format", {"choices": (CSV, PARQUET), "default": CSV}),
    "edition": (
        "--edition",
        {"default": "1", "help": "a new name rebuilds finished stages too"},
    ),
    "target": ("--target", {"choices": regional.SETTINGS, "default": regional.REVENUE}),
    "interval": (
        "--interval",
        {"default": None, "help": "keep looking, like every '5 minutes'"},
    ),
    "geounits": ("--geounits", {"nargs": "+", "metavar": "CODE"}),
    "months": ("--months", _MONTH_RANGE_OPTIONS),
    "spot_geounit": (
        "--spot-geounit",
        {"metavar": "CODE", "help": "geounit of the spot check"},
    ),
    "spot_month": (
        "--spot-month",
        {"type": _parse_month, "help": "its fiscal month, like 2022-11"},
    ),
    "train": ("--train", _MONTH_RANGE_OPTIONS),
    "test": ("--test", _MONTH_RANGE_OPTIONS),
    "time_format": ("--time-format", {"help": "of CSV input, like 'MM/dd/yyyy HH:mm'"}),
    "date_format": ("--date-format", {"help": "of CSV input, like MM/dd/yyyy"}),
    "multi_line": (
        "--multi-line",
        {"action": "store_true", "help": "CSV text has line breaks"},
    ),
}

# Dataclass parameters, and the CLI arguments that override fields of their default value.
ARGUMENT_GROUPS = {
    "csv": ("time_format", "date_format", "multi_line"),
    "split": ("train", "test"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rigtally").setLevel(logging.INFO)
    num_rows = args.pop("rows")
    try:
        args = _group_arguments(COMMANDS[command], args)
    except ValueError as error:
        parser.error(str(error))
    try:
        result = COMMANDS[command](build_session(), **args)
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.table.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rigtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=function.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(function).parameters
        for argument in [
            arg for param in parameters for arg in ARGUMENT_GROUPS.get(param, [param])
        ]:
            if argument in ARGUMENTS:
                flag, options = ARGUMENTS[argument]
                destination = {} if flag == argument else {"dest": argument}
                subparser.add_argument(flag, **options, **destination)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def _group_arguments(function: Callable, args: dict[str, object]) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    kwargs = {name: value for name, value in args.items() if name in parameters}
    for name in ARGUMENT_GROUPS.keys() & parameters:
        overrides = {
            field: args[field] for field in ARGUMENT_GROUPS[name] if field in args
        }
        kwargs[name] = replace(parameters[name].default, **overrides)
    return kwargs


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
