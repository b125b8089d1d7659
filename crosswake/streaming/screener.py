"""Streaming screener that stores bars as they close and appends their signals to the raw tables.

The screener tracks its own watermark (`clock`): the latest trade time minus the allowed lateness.
A bar closes when the watermark reaches its end time. Trades for closed bars are written to
`LATE_TRADES` and merged later by `late_trades.repair_late_trades`.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from crosswake.domain import COIN, KINDS
from crosswake.functions.calendar import date_of
from crosswake.functions.clock import interval_literal, timestamp_literal
from crosswake.operators import bars
from crosswake.operators.detectors import (
    DEFAULT_RULES,
    ScreenerRules,
    detect_all_signals,
)
from crosswake.operators.signals import select_signals_for_kind
from crosswake.periods import Days
from crosswake.plans.screener import to_signal_documents
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import DAY_PARTITION_COLUMNS, TIME, TRADE_TICKS, Table
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming.runtime import define_ledger_table, record, start
from crosswake.streaming.trades import BAR_COLUMNS, TradeLedger

STREAM_NAME = "screener"

ON_TIME_TRADES = TradeLedger("screener")
LATE_TRADES = define_ledger_table("screener_late_trades", TRADE_TICKS.columns)
CLOSED_BARS = Table(
    "screener_bars", {**BAR_COLUMNS, "std_dt": "date"}, DAY_PARTITION_COLUMNS
)
# Even and odd batches store state separately, so a retried batch can still read its input state.
CLOCKS = Table(
    "screener_clocks", {"batch_id": "bigint", "clock": TIME, "turn": "int"}, ("turn",)
)


@dataclass(frozen=True)
class Progress:
    """The screener's watermark after a given batch."""

    batch_id: int = -1
    clock: datetime = datetime.min

    def closed_before(self, rules: ScreenerRules) -> datetime:
        return self.clock - (self.clock - datetime.min) % rules.bar_length


def define_recent_bars_table(batch_id: int) -> Table:
    """Define the table of each coin's latest bars after a batch, covering the rules' lookback."""
    return Table(f"screener_recent_bars_{batch_id % 2}", BAR_COLUMNS)


def read_progress(warehouse: Warehouse) -> Progress:
    """Return the progress of the last completed batch."""
    watermarks = warehouse.read(CLOCKS).select("batch_id", col("clock").cast("string"))
    latest = max(watermarks.collect(), default=None)
    return (
        Progress(latest.batch_id, datetime.fromisoformat(latest.clock))
        if latest
        else Progress()
    )


def screen_live(
    ticks: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    rules: ScreenerRules = DEFAULT_RULES,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Screen trades as they arrive. The warehouse can then serve as input to the daily load."""
    process_batch = partial(
        screen_batch, warehouse=warehouse, rules=rules, lateness=lateness
    )
    return start(ticks, process_batch, warehouse, STREAM_NAME, every)


def screen_batch(
    batch: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    rules: ScreenerRules,
    lateness: timedelta,
) -> Progress:
    """Process one batch of trades, skipping it if it has already completed."""
    previous = read_progress(warehouse)
    if previous.batch_id == batch_id:
        return previous
    ticks = bars.filter_valid_ticks(batch)
    watermark = greatest(
        F.max("tick_time") - interval_literal(lateness),
        timestamp_literal(previous.clock),
    )
    current = Progress(
        batch_id, datetime.fromisoformat(ticks.agg(watermark.cast("string")).first()[0])
    )
    is_late = col("tick_time") < timestamp_literal(previous.closed_before(rules))
    store_late_trades(ticks.filter(is_late), warehouse, batch_id)
    process_on_time_trades(ticks.filter(~is_late), warehouse, previous, current, rules)
    return current


def store_late_trades(ticks: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Store trades for already closed bars so that a later repair can merge them."""
    record(
        warehouse,
        LATE_TRADES,
        ticks.withColumn("std_dt", date_of("tick_time")),
        batch_id,
    )


def process_on_time_trades(
    ticks: DataFrame,
    warehouse: Warehouse,
    previous: Progress,
    current: Progress,
    rules: ScreenerRules = DEFAULT_RULES,
) -> None:
    """Record on-time trades, then write bars closed between the two watermarks and their signals."""
    batch_id = current.batch_id
    start_time = previous.closed_before(rules)
    end_time = current.closed_before(rules)
    ON_TIME_TRADES.count(ticks, warehouse, batch_id, rules.bar_length)
    is_closing = (col("bar_time") >= timestamp_literal(start_time)) & (
        col("bar_time") < timestamp_literal(end_time)
    )
    stored_days = warehouse.periods(ON_TIME_TRADES.parts)
    days = Days.among(
        day for day in stored_days if start_time.date() <= day <= end_time.date()
    )
    partial_bars = warehouse.read(ON_TIME_TRADES.parts, days).filter(is_closing)
    # Range-partition by time so the merged bars can be written by day without another shuffle.
    merged_bars = bars.merge_partial_bars(
        partial_bars.repartitionByRange("bar_time", *COIN)
    )
    closing_bars = materialize(merged_bars.select(*bars.bar_columns()))

    history = warehouse.read(define_recent_bars_table(previous.batch_id)).unionByName(
        closing_bars
    )
    documents = materialize(
        to_signal_documents(detect_all_signals(history, rules).filter(is_closing))
    )
    signals_by_table = {
        tables.raw(kind): select_signals_for_kind(documents, kind) for kind in KINDS
    }
    writes = [
        partial(warehouse.append_batch, *pair, batch_id)
        for pair in signals_by_table.items()
    ]
    dated_bars = closing_bars.withColumn("std_dt", date_of("bar_time"))
    writes.append(
        partial(
            warehouse.append_batch, CLOSED_BARS, dated_bars, batch_id, rebalance=False
        )
    )
    run_concurrently(
        warehouse.spark,
        [*writes, partial(remember, history, warehouse, batch_id, rules)],
    )

    values = (
        lit(batch_id).cast("long"),
        timestamp_literal(current.clock),
        lit(batch_id % 2),
    )
    entry = (
        warehouse.spark.range(1, numPartitions=1).select(*values).toDF(*CLOCKS.columns)
    )
    warehouse.replace_partitions(CLOCKS, entry, rebalance=False)


def remember(
    history: DataFrame, warehouse: Warehouse, batch_id: int, rules: ScreenerRules
) -> None:
    """Save each coin's most recent bars as the state for the next batch."""
    recency_rank = row_number().over(
        Window.partitionBy(*COIN).orderBy(desc("bar_time"))
    )
    recent_bars = history.withColumn("age", recency_rank).filter(
        col("age") <= rules.memory
    )
    warehouse.replace(
        define_recent_bars_table(batch_id), recent_bars.select(*BAR_COLUMNS)
    )
