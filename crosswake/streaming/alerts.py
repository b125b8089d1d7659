"""Streaming alert tables that remain correct when signals arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosswake.analytics import sequences
from crosswake.domain import COIN, GOLDEN, PUMPING
from crosswake.functions.clock import HOUR, period_start
from crosswake.operators.signals import is_type
from crosswake.sources.tables import COIN_COLUMNS, TIME
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming.runtime import (
    HOUR_COLUMN,
    HourPartitions,
    define_hourly_table,
    define_ledger_table,
    record,
    start,
    with_hour_partitions,
)

_COUNT_COLUMNS = {"signal_count": "bigint", "pump_count": "bigint"}
_SIGNAL_COLUMNS = {
    "signal_type": "string",
    "doc_id": "string",
    **COIN_COLUMNS,
    "created_time": TIME,
}

PUMP_ALERTS = define_hourly_table(
    "golden_pump_alerts",
    {
        "doc_id": "string",
        **COIN_COLUMNS,
        "golden_cross_time": TIME,
        "pumping_time": TIME,
    },
)
ALERT_SIGNALS = define_ledger_table(
    "golden_pump_signals", {**_SIGNAL_COLUMNS, **HOUR_COLUMN}
)
BUSY_WINDOWS = define_hourly_table(
    "busy_windows", {**COIN_COLUMNS, "window_start": TIME, **_COUNT_COLUMNS}
)
SLOT_COUNTS = define_ledger_table(
    "busy_slot_counts",
    {**COIN_COLUMNS, "slot": "bigint", **_COUNT_COLUMNS, **HOUR_COLUMN},
)


def alert_on_pumps_after_golden(
    signals: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    span: timedelta = sequences.ALERT_SPAN,
) -> StreamingQuery:
    """Maintain one alert for each pump that occurs within `span` after a golden cross.

    A cross that arrives after its pump creates or updates that pump's alert.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        record(
            warehouse,
            ALERT_SIGNALS,
            with_hour_partitions(batch, "created_time"),
            batch_id,
        )
        hours = HourPartitions.of(batch, "created_time", span)
        signals_in_range = hours.widened(-span).read(warehouse, ALERT_SIGNALS)
        alerts = sequences.pumps_after_golden(signals_in_range, span)
        hours.replace(warehouse, PUMP_ALERTS, alerts, "pumping_time")

    input_signals = signals.filter(is_type(GOLDEN, PUMPING)).select(*_SIGNAL_COLUMNS)
    return start(input_signals, process_batch, warehouse, PUMP_ALERTS.name, every)


def flag_busy_coins(
    signals: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    length: timedelta = HOUR,
    min_signals: int = 5,
) -> StreamingQuery:
    """Maintain a table of sliding windows in which a coin has at least `min_signals` signals."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = with_hour_partitions(
            sequences.slot_counts(batch), period_start("slot")
        )
        record(warehouse, SLOT_COUNTS, counts, batch_id)
        hours = HourPartitions.of(batch, "created_time", -length)
        counts_in_range = hours.widened(length).read(warehouse, SLOT_COUNTS)
        windows = sequences.find_busy_windows(counts_in_range, length, min_signals)
        hours.replace(warehouse, BUSY_WINDOWS, windows, "window_start")

    input_signals = signals.select("signal_type", *COIN, "created_time")
    return start(input_signals, process_batch, warehouse, BUSY_WINDOWS.name, every)
