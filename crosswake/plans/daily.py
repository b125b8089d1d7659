"""Daily jobs: load raw signals by day, then refresh the four coin-state snapshots."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from crosswake.domain import (
    COIN,
    DEAD,
    GOLDEN,
    KINDS,
    PUMPING,
    TYPE_NAMES,
    get_feed_kinds,
)
from crosswake.functions.clock import DAY
from crosswake.operators import state
from crosswake.operators.daily import build_daily_rows
from crosswake.operators.frames import union_with_label
from crosswake.operators.signals import union_kinds, to_typed_signals
from crosswake.operators.state import Mode
from crosswake.periods import ALL_DAYS, Days, day_of_interval, local_now
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import COIN_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse

SNAPSHOT_LOG = Table(
    "snapshot_log",
    {
        "run_dt": "date",
        "snapshot": "string",
        "std_dt": "date",
        **COIN_COLUMNS,
        "cross_time": TIME,
        "pumping_time": TIME,
    },
    ("run_dt",),
)


def run_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    interval_start: datetime,
    loaded_at: datetime | None = None,
    mode: Mode = Mode.LITERAL,
) -> date:
    """Load the day for a scheduler interval (UTC), refresh the snapshots, and return that date."""
    day = day_of_interval(interval_start)
    load_days(inputs.raw(), warehouse, Days.one(day))
    refresh_snapshots(warehouse, day, loaded_at or local_now(), mode)
    return day


def run_days(
    raw_by_kind: Mapping[str, DataFrame],
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    loaded_at: datetime | None = None,
    mode: Mode = Mode.LITERAL,
) -> None:
    """Backfill a date range one day at a time, logging the snapshot contents after each day.

    Days must run sequentially because an empty result can carry the previous snapshot forward.
    The first run also loads all earlier days, since their signals affect the state. A restart
    resumes after the last logged day.
    """
    resume_date = max(
        (day + DAY for day in warehouse.periods(SNAPSHOT_LOG)), default=None
    )
    start_date = max(start_date, resume_date or start_date)
    if start_date <= end_date:
        load_days(raw_by_kind, warehouse, Days(resume_date, end_date))
    for day in (start_date + DAY * n for n in range((end_date - start_date).days + 1)):
        refresh_snapshots(warehouse, day, loaded_at or local_now(), mode)
        snapshots = {
            t.name.removeprefix("day_"): warehouse.read(t) for t in tables.SNAPSHOTS
        }
        log_entries = union_with_label(snapshots, "snapshot").withColumns(
            {
                "run_dt": lit(day),
                "cross_time": coalesce("dead_cross_time", "golden_cross_time"),
                "pumping_time": coalesce("last_pumping_time", "pumping_time"),
            }
        )
        log_entries = log_entries.select(*SNAPSHOT_LOG.columns)
        warehouse.replace_partitions(SNAPSHOT_LOG, log_entries, rebalance=False)


def load_days(
    raw_by_kind: Mapping[str, DataFrame], warehouse: Warehouse, days: Days
) -> None:
    """Overwrite the `days` partitions of each given kind's daily table, in one pass per table."""
    write = partial(warehouse.replace_partitions, rebalance=not days.is_single)
    writes = [
        partial(write, tables.daily(k), build_daily_rows(df, days))
        for k, df in raw_by_kind.items()
    ]
    run_concurrently(warehouse.spark, writes)


def list_stored_days(warehouse: Warehouse) -> set[date]:
    """Return the partition dates present in any daily table."""
    return {day for kind in KINDS for day in warehouse.periods(tables.daily(kind))}


def read_daily_rows(
    warehouse: Warehouse, kinds: Iterable[str] = KINDS, days: Days = ALL_DAYS
) -> DataFrame:
    """Read and union the daily tables."""
    return union_kinds(
        {kind: warehouse.read(tables.daily(kind), days) for kind in kinds}
    )


def read_daily_signals(
    warehouse: Warehouse, *signal_types: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read signals of the given types (all four by default) from the daily tables."""
    signal_types = signal_types or TYPE_NAMES
    return to_typed_signals(
        read_daily_rows(warehouse, get_feed_kinds(signal_types), days), signal_types
    )


def refresh_snapshots(
    warehouse: Warehouse, day: date, loaded_at: datetime, mode: Mode = Mode.LITERAL
) -> None:
    """Overwrite all four snapshots with the state at the end of `day`."""
    refresh_cross_snapshots(warehouse, day, loaded_at, mode)
    refresh_pump_snapshots(warehouse, day, loaded_at, mode)


def refresh_cross_snapshots(
    warehouse: Warehouse, day: date, loaded_at: datetime, mode: Mode = Mode.LITERAL
) -> DataFrame:
    """Rebuild both cross snapshots from the stored daily crosses and return the latest crosses."""
    history = read_daily_signals(warehouse, GOLDEN, DEAD, days=Days.through(day))
    crosses = materialize(state.get_latest_times(history, GOLDEN, DEAD))
    write_snapshots(
        warehouse,
        build_cross_snapshots(crosses, mode),
        day,
        loaded_at,
        mode == Mode.LITERAL,
    )
    return crosses


def refresh_pump_snapshots(
    warehouse: Warehouse, day: date, loaded_at: datetime, mode: Mode = Mode.LITERAL
) -> None:
    """Rebuild both pump snapshots from the stored golden snapshot and daily pumps."""
    golden_snapshot = state.golden_as_of(warehouse.read(tables.YET_GOLDEN_CROSS), day)
    history = read_daily_signals(warehouse, PUMPING, days=Days.through(day))
    golden_with_pump = materialize(
        state.with_latest_pump(golden_snapshot, history, mode)
    )
    write_snapshots(
        warehouse,
        build_pump_snapshots(golden_with_pump, mode),
        day,
        loaded_at,
        mode == Mode.LITERAL,
    )


def build_cross_snapshots(crosses: DataFrame, mode: Mode) -> dict[Table, DataFrame]:
    """Build both cross snapshots, keyed by table and sorted by ascending cross time."""
    dead_cross_snapshot = state.not_yet_golden_cross(crosses, mode)
    golden_snapshot = state.yet_golden_cross(crosses, mode)
    return {
        tables.NOT_YET_GOLDEN_CROSS: dead_cross_snapshot.orderBy(
            "dead_cross_time", *COIN
        ),
        tables.YET_GOLDEN_CROSS: golden_snapshot.orderBy("golden_cross_time", *COIN),
    }


def build_pump_snapshots(
    golden_with_pump: DataFrame, mode: Mode
) -> dict[Table, DataFrame]:
    """Build both pump snapshots, keyed by table."""
    return {
        tables.PUMPING_NOT_YET: state.pumping_not_yet(golden_with_pump, mode),
        tables.PUMPING_YET: state.pumping_yet(golden_with_pump),
    }


def write_snapshots(
    warehouse: Warehouse,
    snapshots: Mapping[Table, DataFrame],
    day: date,
    loaded_at: datetime,
    keep_if_empty: bool,
) -> None:
    """Overwrite the snapshot tables. An empty result clears its table unless `keep_if_empty`."""
    writes = [
        partial(
            warehouse.replace,
            table,
            state.with_load_metadata(df, day, loaded_at),
            keep_if_empty,
        )
        for table, df in snapshots.items()
    ]
    run_concurrently(warehouse.spark, writes)
