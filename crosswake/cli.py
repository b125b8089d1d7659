"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from crosswake.domain import DEAD, GOLDEN, KINDS, PUMPING, SLOT
from crosswake.models import forecast, pump_odds, rhythms
from crosswake.operators.state import Mode
from crosswake.periods import Days, complete_labels
from crosswake.plans import (
    adhoc,
    daily,
    export,
    ingest,
    publish,
    rebuild,
    recovery,
    weekly,
)
from crosswake.plans.collections import export_collections
from crosswake.plans.ingested import load_ingested
from crosswake.plans.migrate import migrate_history
from crosswake.plans.screener import run_screener
from crosswake.queries.catalog import discover_queries
from crosswake.session import build_session
from crosswake.sources import tables
from crosswake.sources.collections import read_collection
from crosswake.sources.database import Database
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming import alerts, late_trades, schedule, screener, trades
from crosswake.streaming import daily as live_daily
from crosswake.streaming import weekly as live_weekly
from crosswake.streaming.runtime import await_all

STREAMS = (
    *("schedule", "screener", "daily", "state", "weekly", "publish"),
    *("bars", "pump-alerts", "busy-coins"),
)


def screen(inputs: Inputs, warehouse: Warehouse) -> None:
    """Detect signals in the trades and write them to the three raw tables."""
    run_screener(inputs.ticks(), warehouse)


def load_day(
    inputs: Inputs, warehouse: Warehouse, interval_start: datetime, mode: Mode
) -> None:
    """Load one scheduler interval into the daily tables and refresh the snapshots."""
    daily.run_daily(inputs, warehouse, interval_start, mode=mode)


def load_documents(
    warehouse: Warehouse, kind: str, path: str, first_day: date | None, last_day: date
) -> None:
    """Load a JSON export of a camelCase document collection into its daily table."""
    raw_df = read_collection(warehouse.spark, kind, path)
    daily.load_days({kind: raw_df}, warehouse, Days(first_day, last_day))


def roll_up_week(warehouse: Warehouse, interval_start: datetime) -> None:
    """Aggregate one scheduler interval's week into the four weekly tables."""
    weekly.run_weekly(warehouse, interval_start)


def publish_week(
    warehouse: Warehouse, interval_start: datetime, catch_up: bool
) -> None:
    """Publish one scheduler interval's weekly records as headers, details and marts."""
    publish.run_publish(
        weekly.read_weekly_records(warehouse), warehouse, interval_start, catch_up
    )


def publish_from_days(
    warehouse: Warehouse, first_day: date | None, last_day: date
) -> None:
    """Publish complete weeks in a range from the daily tables, for weeks too dense to roll up."""
    publish.publish_from_days(warehouse, complete_labels(first_day, last_day))


def export_weeks(warehouse: Warehouse, first_day: date | None, last_day: date) -> None:
    """Export headers, details and marts for a range of week labels to the session's database."""
    database = Database.of_session(warehouse.spark)
    labels = Days(first_day, last_day)
    export.export_records(weekly.read_weekly_records(warehouse), database, labels)
    for mart in (tables.TIME_MART, tables.DAY_MART):
        export.export_mart(mart, warehouse.read(mart), database, labels)


def export_documents(warehouse: Warehouse) -> None:
    """Export the daily, snapshot and weekly tables as JSON Lines, under collections/."""
    export_collections(warehouse)


def migrate(inputs: Inputs, warehouse: Warehouse, last_day: date) -> None:
    """Merge legacy published tables, legacy weekly records and raw signals into both marts."""
    migrate_history(inputs, warehouse, last_day)


def build_all(
    inputs: Inputs, warehouse: Warehouse, last_day: date, from_ticks: bool, mode: Mode
) -> None:
    """Build all tables through the given day, from recorded signals or from trades."""
    build_fn = rebuild.from_ticks if from_ticks else rebuild.from_signals
    build_fn(inputs, warehouse, last_day, mode=mode)


def backfill(
    inputs: Inputs, warehouse: Warehouse, first_day: date | None, last_day: date
) -> None:
    """Rebuild a date range and the complete weeks within it."""
    rebuild.backfill(inputs.raw(), warehouse, first_day, last_day)


def resume(
    inputs: Inputs, warehouse: Warehouse, first_due: date, last_day: date
) -> None:
    """Run the daily loads that have no successful run in the scheduler's log."""
    run_log_df = inputs.read(tables.LOAD_RUNS)
    recovery.resume_loads(inputs.raw(), run_log_df, warehouse, first_due, last_day)


def repair(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date | None,
    last_day: date,
    drop_withdrawn: bool,
) -> None:
    """Rebuild the days and weeks that are missing late-arriving signals."""
    raw = inputs.raw()
    recovery.repair_late_signals(
        raw, warehouse, last_day, first_day, drop_withdrawn=drop_withdrawn
    )


def repair_trades(warehouse: Warehouse, save_to: str | None) -> None:
    """Merge late trades skipped by the streaming screener and list the changed signals."""
    _write_or_show(late_trades.repair_late_trades(warehouse), save_to)


def fold_late_signals(warehouse: Warehouse, publish_all: bool) -> None:
    """Merge late signals skipped by the streaming rollup and refresh already published weeks."""
    live_weekly.merge_late_signals(warehouse, publish_all)


def ingest_lines(inputs: Inputs, warehouse: Warehouse) -> None:
    """Parse the JSON signal lines, upsert valid records and quarantine invalid ones."""
    ingest.ingest_lines(inputs.read(tables.SIGNAL_LINES), warehouse)


def load_lines(warehouse: Warehouse) -> None:
    """Load the ingested documents into the daily tables, weekly tables and marts."""
    load_ingested(warehouse)


def check_quality(inputs: Inputs, warehouse: Warehouse, save_to: str | None) -> None:
    """Quarantine raw rows that the loads would drop and report them by arrival date."""
    _write_or_show(ingest.check_quality(inputs.raw_rows(), warehouse), save_to)


def compact_weeks(inputs: Inputs, warehouse: Warehouse) -> None:
    """Deduplicate the weekly records, keeping the latest version of each."""
    weekly.compact_records(inputs.read(tables.WEEK_RECORDS), warehouse)


def go_live(
    inputs: Inputs, warehouse: Warehouse, switch: datetime, every_minutes: float | None
) -> None:
    """Backfill signals received before the cutover time and stream the rest into the marts."""
    await_all(
        schedule.backfill_and_start_streams(
            inputs, warehouse, switch, _interval(every_minutes)
        )
    )


def stream(
    inputs: Inputs,
    warehouse: Warehouse,
    job: str,
    every_minutes: float | None,
    lateness: float,
) -> None:
    """Run a streaming job on a trigger interval, or once over the available files."""
    interval = _interval(every_minutes)
    allowed_lateness = timedelta(minutes=lateness)
    if job == "daily":
        raw = {kind: inputs.stream(tables.raw(kind)) for kind in KINDS}
        await_all(
            live_daily.append_daily(raw[kind], kind, warehouse, interval)
            for kind in KINDS
        )
        return
    ticks = partial(inputs.stream, tables.TRADE_TICKS)
    signals = inputs.signal_stream
    start_query, read_source = {
        "state": (live_daily.track_coin_state, partial(signals, GOLDEN, DEAD, PUMPING)),
        "weekly": (live_weekly.roll_up_closed_weeks, signals),
        "publish": (
            live_weekly.publish_newest_records,
            partial(inputs.stream, tables.WEEK_RECORDS),
        ),
        "bars": (trades.maintain_price_bars, ticks),
        "screener": (partial(screener.screen_live, lateness=allowed_lateness), ticks),
        "schedule": (
            partial(schedule.run_from_trades, lateness=allowed_lateness),
            ticks,
        ),
        "pump-alerts": (
            alerts.alert_on_pumps_after_golden,
            partial(signals, GOLDEN, PUMPING),
        ),
        "busy-coins": (alerts.flag_busy_coins, signals),
    }[job]
    await_all([start_query(read_source(), warehouse, interval)])


def sql(
    warehouse: Warehouse,
    text: str,
    parameters: dict,
    over: str,
    first_only: bool,
    save_to: str | None,
) -> None:
    """Run Spark SQL against the published, daily or database tables."""
    if over == "database":
        views = export.database_views(Database.of_session(warehouse.spark))
    else:
        views = (adhoc.daily_views if over == "daily" else adhoc.published_views)(
            warehouse
        )
    _write_or_show(
        adhoc.run_sql(warehouse.spark, views, text, parameters, first_only), save_to
    )


def train(inputs: Inputs, warehouse: Warehouse, model: str, last_day: date) -> None:
    """Train a model on signals through the given day, save it and its results, and show a report."""
    signals_df = inputs.signals()
    next_day = last_day + timedelta(days=1)
    if model == "pump-odds":
        pump_odds.train_and_score(
            signals_df, warehouse, datetime.combine(next_day, time.min)
        )
        report_table = pump_odds.QUALITY_TABLE
    elif model == "forecast":
        forecast.train_and_forecast(signals_df, warehouse, next_day)
        report_table = forecast.ERRORS_TABLE
    else:
        train_df = signals_df.filter(
            Days.through(last_day).has_time(signals_df.created_time)
        )
        warehouse.replace(
            rhythms.CLUSTERS_TABLE, rhythms.cluster_coins(train_df, warehouse)
        )
        report_table = rhythms.CENTRES_TABLE
    warehouse.read(report_table).show()


def query(inputs: Inputs, name: str, parameters: dict, save_to: str | None) -> None:
    """Run a named query over the input tables."""
    query_fn = discover_queries()[name]
    type_hints = get_type_hints(query_fn)
    kwargs = {
        key: (
            type_hints[key].fromisoformat(value)
            if type_hints.get(key) in (date, datetime)
            else value
        )
        for key, value in parameters.items()
    }
    _write_or_show(query_fn(inputs.spark, inputs.folder, **kwargs), save_to)


def list_queries() -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn)}")


def _interval(minutes: float | None) -> timedelta | None:
    return timedelta(minutes=minutes) if minutes else None


def _write_or_show(df: DataFrame, save_to: str | None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(truncate=False)


COMMANDS = (
    screen,
    load_day,
    load_documents,
    roll_up_week,
    publish_week,
    publish_from_days,
    export_weeks,
    export_documents,
    migrate,
    build_all,
    backfill,
    resume,
    repair,
    repair_trades,
    fold_late_signals,
    ingest_lines,
    load_lines,
    check_quality,
    compact_weeks,
    go_live,
    stream,
    train,
    sql,
    query,
    list_queries,
)


def _add_argument(parser: argparse.ArgumentParser, parameter: str) -> None:
    """Add the CLI argument for the named command parameter."""
    date_options = {"type": date.fromisoformat, "metavar": "DATE"}
    folder_options = {"required": True, "metavar": "FOLDER"}
    positional = {
        "job": {"choices": STREAMS},
        "kind": {"choices": KINDS},
        "model": {"choices": ("pump-odds", "forecast", "rhythms")},
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "see list-queries",
        },
        "path": {"help": "JSON Lines file or folder"},
        "text": {"help": "SQL text, with parameters written as :name"},
    }
    optional = {
        "inputs": {**folder_options, "help": "where the input tables are"},
        "warehouse": {**folder_options, "help": "where the output tables are"},
        "interval_start": {
            "type": datetime.fromisoformat,
            "required": True,
            "metavar": "UTC_TIME",
        },
        "first_day": {**date_options, "help": "default: all history"},
        "first_due": {
            **date_options,
            "required": True,
            "help": "the first day that should be loaded",
        },
        "last_day": {**date_options, "required": True},
        "mode": {"type": Mode, "choices": list(Mode), "default": Mode.LITERAL},
        "catch_up": {"action": "store_true", "help": "publish all earlier labels too"},
        "from_ticks": {
            "action": "store_true",
            "help": "detect the signals in the trades",
        },
        "every_minutes": {
            "type": float,
            "nargs": "?",
            "const": SLOT / timedelta(minutes=1),
            "help": "keep running at this interval; without a value, every 10 minutes",
        },
        "lateness": {
            "type": float,
            "default": 0,
            "metavar": "MINUTES",
            "help": "how long the screener keeps a bar open for trades that land out of order",
        },
        "switch": {
            "type": datetime.fromisoformat,
            "required": True,
            "metavar": "LOCAL_TIME",
        },
        "drop_withdrawn": {
            "action": "store_true",
            "help": "also drop what the raw tables lost",
        },
        "publish_all": {
            "action": "store_true",
            "help": "also weeks that were never published",
        },
        "over": {"choices": ("published", "daily", "database"), "default": "published"},
        "input_format": {
            "default": "parquet",
            "help": "a Spark file format, such as json or csv",
        },
        "input_options": {
            "type": json.loads,
            "default": {},
            "metavar": "JSON",
            "help": "by name",
        },
        "parameters": {
            "type": json.loads,
            "default": {},
            "metavar": "JSON",
            "help": "by name",
        },
        "first_only": {"action": "store_true", "help": "return only the first row"},
        "save_to": {
            "metavar": "FOLDER",
            "help": "write all rows here instead of showing a few",
        },
    }
    if parameter in positional:
        parser.add_argument(parameter, **positional[parameter])
    else:
        parser.add_argument(f"--{parameter.replace('_', '-')}", **optional[parameter])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in `COMMANDS` and an argument per parameter."""
    parser = argparse.ArgumentParser(prog="crosswake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            _add_argument(subparser, parameter)
            # Named queries accept only an input folder, not reader options.
            if parameter == "inputs" and command is not query:
                _add_argument(subparser, "input_format")
                _add_argument(subparser, "input_options")
    return parser


def main(
    argv: Sequence[str] | None = None,
    session: Callable[[], SparkSession] = build_session,
) -> None:
    """Run one command. Spark is started only if the command reads or writes tables."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosswake").setLevel(logging.INFO)
    command = args.pop("command")
    reader_args = [
        args.pop(key) for key in ("input_format", "input_options") if key in args
    ]
    if "inputs" in args:
        args["inputs"] = Inputs(session(), args["inputs"], *reader_args)
    if "warehouse" in args:
        args["warehouse"] = Warehouse(session(), args["warehouse"])
    command(**args)
