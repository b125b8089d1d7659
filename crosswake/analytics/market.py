"""Coin state transitions and market-wide indicators."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING
from crosswake.functions.clock import DAY, period_number, period_start
from crosswake.operators import state
from crosswake.operators.frames import build_date_spine, union_all
from crosswake.operators.state import Mode
from crosswake.periods import Days


def _daily_state_changes(daily_times: DataFrame, golden_state: Column) -> DataFrame:
    """Return the days on which a coin's end-of-day state differs from the previous day's."""
    day_window = Window.partitionBy(*COIN).orderBy("std_dt")
    new_state = (
        when(state.in_golden_snapshot(Mode.CORRECTED), golden_state)
        .when(state.in_dead_cross_snapshot(Mode.CORRECTED), "dead")
        .otherwise("none")
    )
    return (
        daily_times.withColumn("new_state", new_state)
        .withColumn("old_state", lag("new_state", 1, "none").over(day_window))
        .filter("new_state <> old_state")
        .withColumn("days_in_old", datediff("std_dt", lag("std_dt").over(day_window)))
        .select("std_dt", *COIN, "old_state", "new_state", "days_in_old")
    )


def state_changes(signals: DataFrame) -> DataFrame:
    """Return each coin's transitions between the none, dead, waiting (golden) and pumped states."""
    golden_state = when(state.has_pumped(), "pumped").otherwise("waiting")
    return _daily_state_changes(
        state.get_latest_times_by_day(signals, GOLDEN, DEAD, PUMPING), golden_state
    )


def compute_market_breadth(
    crosses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the coins in golden cross and dead cross states for each day in the date range.

    Uses a running sum of state transitions to avoid generating daily rows for inactive coins.
    """
    baseline_date = start_date - DAY
    history = crosses.filter(Days.through(end_date).has_time(col("created_time")))
    changes = _daily_state_changes(
        state.get_latest_times_by_day(history, GOLDEN, DEAD, since=baseline_date),
        lit("golden"),
    )
    deltas = changes.select(
        "std_dt", expr("stack(2, new_state, 1, old_state, -1) AS (state, step)")
    )
    date_spine = build_date_spine(crosses.sparkSession, start_date, end_date).select(
        "std_dt", expr("stack(2, 'golden', 0, 'dead', 0) AS (state, step)")
    )

    def get_state_value(state_name: str, column: str) -> Column:
        return F.max(when(col("state") == state_name, col(column)))

    golden_count = get_state_value("golden", "coins")
    dead_count = get_state_value("dead", "coins")
    return (
        union_all([deltas, date_spine])
        .groupBy("state", "std_dt")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("entered"))
        .withColumn(
            "coins", F.sum("net").over(Window.partitionBy("state").orderBy("std_dt"))
        )
        .filter(col("std_dt") >= start_date)
        .groupBy("std_dt")
        .agg(
            golden_count.alias("golden_coins"),
            dead_count.alias("dead_coins"),
            get_state_value("golden", "entered").alias("turned_golden"),
            try_divide(golden_count, golden_count + dead_count).alias("golden_share"),
        )
    )


def find_market_wide_pumps(
    pumps: DataFrame, min_coins: int = 5, factor: int = 3, lookback_slots: int = 144
) -> DataFrame:
    """Find slots where the number of pumping coins is at least `factor` times the trailing mean."""
    counts_per_slot = (
        pumps.filter("coin_code IS NOT NULL")
        .groupBy(period_number("created_time").alias("slot"))
        .agg(
            count_distinct("coin_code").alias("coin_count"),
            count("*").alias("signal_count"),
        )
    )
    # Replicate each slot into the next block so every window partition has its full lookback.
    slot_block = floor(col("slot") / lookback_slots)
    lookback_window = (
        Window.partitionBy("block").orderBy("slot").rangeBetween(-lookback_slots, -1)
    )
    coin_count = col("coin_count")
    lookback_total = zeroifnull("earlier")
    return (
        counts_per_slot.withColumn("block", explode(array(slot_block, slot_block + 1)))
        .withColumn("earlier", F.sum(coin_count).over(lookback_window))
        .filter(col("block") == slot_block)
        .filter(
            (coin_count >= min_coins)
            & (coin_count * lookback_slots >= lookback_total * factor)
        )
        .select(
            period_start("slot").alias("slot_start"),
            coin_count,
            "signal_count",
            (lookback_total / lookback_slots).alias("usual_count"),
        )
    )
