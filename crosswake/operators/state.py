"""Coin state snapshots, derived from each coin's latest golden cross, dead cross and pump.

Coins are classified into four snapshots under one of two rule modes:

==================== =================================== ==============================
snapshot             literal                             corrected
==================== =================================== ==============================
not_yet_golden_cross dead cross after golden cross       latest cross is dead
yet_golden_cross     same as not_yet_golden_cross        latest cross is golden
pumping_yet          of those, pumped after the cross    same condition as literal
pumping_not_yet      of those, last pumped before the    of those, last pumped before
                     cross but within the pump horizon   the cross, or never
==================== =================================== ==============================

Literal mode is the default because existing reports depend on it; corrected mode matches the
snapshot names. In both modes comparisons are strict, so equal timestamps match neither side.
"""

from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING
from crosswake.functions.calendar import date_of
from crosswake.functions.clock import timestamp_literal
from crosswake.operators.frames import join_null_safe
from crosswake.operators.signals import time_if_type
from crosswake.periods import Days
from crosswake.sources.scratch import materialize

LATEST_TIME_COLUMNS = {
    GOLDEN: "golden_cross_time",
    DEAD: "dead_cross_time",
    PUMPING: "pumping_time",
}


class Mode(StrEnum):
    """The rule set used to assign coins to snapshots."""

    LITERAL = "literal"
    CORRECTED = "corrected"


def get_latest_times(
    signals: DataFrame, *signal_types: str, by: tuple[str, ...] = COIN
) -> DataFrame:
    """Return each coin's latest timestamps, one column per signal type. Supports streaming."""
    latest_times = [
        F.max(time_if_type(name)).alias(LATEST_TIME_COLUMNS[name])
        for name in signal_types
    ]
    return signals.groupBy(*by).agg(*latest_times)


def _is_later(time_col: str, other_col: str, mode: Mode) -> Column:
    is_later = col(time_col) > col(other_col)
    if Mode(mode) is Mode.LITERAL:
        return is_later
    return col(time_col).isNotNull() & (col(other_col).isNull() | is_later)


def in_dead_cross_snapshot(mode: Mode) -> Column:
    """Return whether a coin belongs in the dead-cross snapshot."""
    return _is_later("dead_cross_time", "golden_cross_time", mode)


def in_golden_snapshot(mode: Mode) -> Column:
    """Return whether a coin is in the golden snapshot. Literal mode reuses the dead-cross rule."""
    if Mode(mode) is Mode.LITERAL:
        return in_dead_cross_snapshot(mode)
    return _is_later("golden_cross_time", "dead_cross_time", mode)


def has_pumped() -> Column:
    """Return whether a coin's latest pump came after its golden cross."""
    return col("pumping_time") > col("golden_cross_time")


def is_awaiting_pump(mode: Mode) -> Column:
    """Return whether a coin has not pumped since its golden cross."""
    return _is_later("golden_cross_time", "pumping_time", mode)


def pump_snapshot_name(mode: Mode, horizon: Column) -> Column:
    """Return the name of a coin's pump snapshot, or null. Only literal mode uses `horizon`."""
    awaiting_pump = is_awaiting_pump(mode)
    if Mode(mode) is Mode.LITERAL:
        awaiting_pump &= date_of("pumping_time") >= horizon
    snapshot_name = when(has_pumped(), "pumping_yet").when(
        awaiting_pump, "pumping_not_yet"
    )
    return when(in_golden_snapshot(mode), snapshot_name)


def golden_as_of(snapshot: DataFrame, day: date) -> DataFrame:
    """Return each coin's latest golden cross from snapshot rows dated on or before `day`."""
    snapshot_as_of = snapshot.filter(Days.through(day).has_date(col("std_dt")))
    return snapshot_as_of.groupBy(*COIN).agg(
        F.max("golden_cross_time").alias("golden_cross_time")
    )


def get_earliest_golden_cross(golden_snapshot: DataFrame) -> DataFrame:
    """Return a single row with the earliest cross time in the golden snapshot."""
    return golden_snapshot.agg(F.min("golden_cross_time").alias("earliest_golden_time"))


def pump_horizon(golden_snapshot: DataFrame) -> Column:
    """Return the date of the earliest golden cross. Literal mode ignores pumps before it."""
    return date_of(get_earliest_golden_cross(golden_snapshot).scalar())


def filter_eligible_pumps(
    daily_pumps: DataFrame, golden_snapshot: DataFrame, mode: Mode
) -> DataFrame:
    """Return the daily pump rows that are eligible for the pump snapshots."""
    if Mode(mode) is Mode.CORRECTED:
        return daily_pumps
    return daily_pumps.filter(col("std_dt") >= pump_horizon(golden_snapshot))


def with_latest_pump(
    golden_snapshot: DataFrame, daily_pumps: DataFrame, mode: Mode
) -> DataFrame:
    """Add each coin's latest eligible pump time to the golden snapshot, or null if it has none."""
    latest_pumps = get_latest_times(
        filter_eligible_pumps(daily_pumps, golden_snapshot, mode), PUMPING
    )
    return join_null_safe(golden_snapshot, latest_pumps, COIN, "left")


def with_snapshot_names(latest_times: DataFrame, mode: Mode) -> DataFrame:
    """Add snapshot membership columns based on each coin's latest cross and pump times."""
    horizon = pump_horizon(latest_times.filter(in_golden_snapshot(mode)))
    in_cross_snapshots = coalesce(
        in_dead_cross_snapshot(mode) | in_golden_snapshot(mode), lit(False)
    )
    return latest_times.withColumns(
        {
            "in_cross_snapshots": in_cross_snapshots,
            "pump_snapshot": pump_snapshot_name(mode, horizon),
        }
    )


def not_yet_golden_cross(crosses: DataFrame, mode: Mode) -> DataFrame:
    """Build the dead-cross snapshot from each coin's latest crosses."""
    return crosses.filter(in_dead_cross_snapshot(mode)).select(*COIN, "dead_cross_time")


def yet_golden_cross(crosses: DataFrame, mode: Mode) -> DataFrame:
    """Build the golden snapshot from each coin's latest crosses."""
    return crosses.filter(in_golden_snapshot(mode)).select(*COIN, "golden_cross_time")


def pumping_not_yet(golden_with_pump: DataFrame, mode: Mode) -> DataFrame:
    """Build the snapshot of coins awaiting a pump from the output of `with_latest_pump`."""
    return golden_with_pump.filter(is_awaiting_pump(mode)).select(
        *COIN, "golden_cross_time", col("pumping_time").alias("last_pumping_time")
    )


def pumping_yet(golden_with_pump: DataFrame) -> DataFrame:
    """Build the snapshot of coins that have pumped from the output of `with_latest_pump`."""
    return golden_with_pump.filter(has_pumped()).select(
        *COIN, "golden_cross_time", "pumping_time"
    )


def with_load_metadata(df: DataFrame, day: date, loaded_at: datetime) -> DataFrame:
    """Prepend the snapshot date as `std_dt` and append the load timestamp as `created_time`."""
    return df.select(
        lit(day).alias("std_dt"),
        "*",
        timestamp_literal(loaded_at).alias("created_time"),
    )


def get_latest_times_by_day(
    signals: DataFrame, *signal_types: str, since: date | None = None
) -> DataFrame:
    """Return each coin's latest signal times as of the end of each day on which it has a signal.

    Days before `since` are clamped to it. Signals are pre-aggregated to one row per coin and day
    so that high-volume coins do not skew the window.
    """
    signal_date = date_of("created_time")
    dated_signals = signals.withColumn(
        "std_dt", greatest(signal_date, lit(since)) if since else signal_date
    )
    cumulative_window = (
        Window.partitionBy(*COIN)
        .orderBy("std_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    time_cols = [LATEST_TIME_COLUMNS[name] for name in signal_types]
    daily_latest = get_latest_times(dated_signals, *signal_types, by=(*COIN, "std_dt"))
    return daily_latest.withColumns(
        {name: F.max(name).over(cumulative_window) for name in time_cols}
    )


def state_history(
    signals: DataFrame, start_date: date, end_date: date, mode: Mode = Mode.LITERAL
) -> DataFrame:
    """Recompute all four snapshots independently for each day in a range, in a single scan."""
    days = Days(start_date, end_date)
    signal_history = signals.filter(
        Days.through(days.last).has_time(col("created_time"))
    )
    next_change_date = lead("std_dt").over(Window.partitionBy(*COIN).orderBy("std_dt"))
    state_intervals = materialize(
        get_latest_times_by_day(signal_history, GOLDEN, DEAD, PUMPING, since=days.first)
        .withColumn("until", coalesce(date_sub(next_change_date, 1), lit(end_date)))
        .filter(in_dead_cross_snapshot(mode) | in_golden_snapshot(mode))
    )
    daily_state = state_intervals.withColumn(
        "std_dt", explode(sequence("std_dt", "until"))
    )
    if Mode(mode) is Mode.LITERAL:
        horizons = daily_state.groupBy("std_dt").agg(
            date_of(F.min("golden_cross_time")).alias("horizon")
        )
        # Safe to broadcast: at most one row per day, regardless of the number of signals or coins.
        daily_state = daily_state.join(broadcast(horizons), "std_dt")

    def build_entry(
        snapshot_name: Column, cross_time_col: str, pumping_time: Column
    ) -> Column:
        return struct(
            snapshot_name.alias("snapshot"),
            col(cross_time_col).alias("cross_time"),
            pumping_time.alias("pumping_time"),
        )

    null_time = lit(None).cast("timestamp_ntz")
    pump_snapshot = pump_snapshot_name(mode, col("horizon"))
    entries = array(
        build_entry(
            when(in_dead_cross_snapshot(mode), "not_yet_golden_cross"),
            "dead_cross_time",
            null_time,
        ),
        build_entry(
            when(in_golden_snapshot(mode), "yet_golden_cross"),
            "golden_cross_time",
            null_time,
        ),
        build_entry(pump_snapshot, "golden_cross_time", col("pumping_time")),
    )
    return (
        daily_state.select("std_dt", *COIN, inline(entries))
        .filter(col("snapshot").isNotNull())
        .select("snapshot", "std_dt", *COIN, "cross_time", "pumping_time")
    )
