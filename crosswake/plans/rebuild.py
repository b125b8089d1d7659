"""Rebuild and backfill jobs. Each stage processes all of its periods in a single pass."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, count, size

from crosswake.domain import COIN
from crosswake.functions.keys import translate_type
from crosswake.operators.detectors import DEFAULT_RULES, ScreenerRules
from crosswake.operators.frames import union_with_label
from crosswake.operators.state import Mode
from crosswake.periods import Days, complete_labels, local_now
from crosswake.plans import daily, publish, screener, weekly
from crosswake.session import run_concurrently
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse


def from_signals(
    inputs: Inputs,
    warehouse: Warehouse,
    last_day: date,
    loaded_at: datetime | None = None,
    mode: Mode = Mode.LITERAL,
) -> None:
    """Build every daily, snapshot, weekly, header, detail and mart table through `last_day`."""
    _build_all(inputs.raw(), warehouse, last_day, loaded_at or local_now(), mode)


def from_ticks(
    inputs: Inputs,
    warehouse: Warehouse,
    last_day: date,
    loaded_at: datetime | None = None,
    mode: Mode = Mode.LITERAL,
    rules: ScreenerRules = DEFAULT_RULES,
) -> None:
    """Build every table from trades, using the screener's output instead of recorded signals."""
    screener.run_screener(inputs.ticks(), warehouse, rules)
    _build_all(
        screener.read_raw_tables(warehouse),
        warehouse,
        last_day,
        loaded_at or local_now(),
        mode,
    )


def _build_all(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    last_day: date,
    loaded_at: datetime,
    mode: Mode,
) -> None:
    labels = complete_labels(None, last_day)
    daily.load_days(raw, warehouse, Days.through(last_day))
    downstream_jobs = [
        partial(daily.refresh_snapshots, warehouse, last_day, loaded_at, mode),
        partial(weekly.roll_up_weeks, warehouse, labels, loaded_at),
        partial(publish.publish_from_days, warehouse, labels),
    ]
    run_concurrently(warehouse.spark, downstream_jobs)


def backfill(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    first_day: date | None,
    last_day: date,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the daily partitions in a date range and the weeks fully contained in it."""
    daily.load_days(raw, warehouse, Days(first_day, last_day))
    weekly.roll_up_weeks(
        warehouse, complete_labels(first_day, last_day), loaded_at or local_now()
    )


def summarise_stored_signals(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Return signal counts and time ranges per period, type and coin to validate a backfill."""
    keys = ["std_dt", "signal_type", *COIN]
    daily_summary = (
        daily.read_daily_signals(warehouse, days=Days(first_day, last_day))
        .groupBy(*keys)
        .agg(
            count("*").alias("signal_count"),
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
        )
    )
    weekly_summary = (
        weekly.read_weekly_records(
            warehouse, labels=complete_labels(first_day, last_day)
        )
        .withColumn("signal_type", translate_type("week_table", "signal_type"))
        .select(
            *keys,
            size("signal_time_list").cast("long").alias("signal_count"),
            array_min("signal_time_list").alias("first_time"),
            array_max("signal_time_list").alias("last_time"),
        )
    )
    return union_with_label({"day": daily_summary, "week": weekly_summary}, "grain")
