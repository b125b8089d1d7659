"""Streaming versions of the daily jobs: the daily tables and the four snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, pmod
from pyspark.sql.streaming import StreamingQuery

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING
from crosswake.functions.calendar import date_of
from crosswake.operators import state
from crosswake.operators.daily import build_daily_rows
from crosswake.operators.frames import distinct_days, join_null_safe
from crosswake.operators.state import LATEST_TIME_COLUMNS, Mode
from crosswake.periods import Days, local_now
from crosswake.plans import daily
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import COIN_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming.runtime import start

STATE_BUCKETS = 16
COIN_TIMES = Table(
    "coin_times",
    {
        **COIN_COLUMNS,
        **dict.fromkeys(LATEST_TIME_COLUMNS.values(), TIME),
        "bucket": "int",
    },
    ("bucket",),
)


def append_daily(
    raw: DataFrame, kind: str, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Append each raw row to its daily table exactly once, regardless of how late it arrives.

    Batch loads and repairs write to the same table. Rows they have already stored with the same
    `received_time` are skipped.
    """
    table = tables.daily(kind)
    dedup_keys = [name for name in tables.raw(kind).required if name != "doc_id"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.periods(table):
            existing = warehouse.read(
                table, Days.among(distinct_days(batch)), streamed=False
            )
            batch = join_null_safe(
                batch, existing.select(*dedup_keys).distinct(), dedup_keys, "anti"
            )
        warehouse.append_batch(table, batch, batch_id)

    return start(build_daily_rows(raw), process_batch, warehouse, table.name, every)


def track_coin_state(
    signals: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    mode: Mode = Mode.LITERAL,
) -> StreamingQuery:
    """Track each coin's latest crosses and pump, and refresh the snapshots after every batch.

    The state holds three timestamps per coin and never expires, because a cross stays relevant
    regardless of age. Each batch idempotently rewrites only the buckets containing its coins.
    Unlike the daily job, the stream clears snapshots that become empty; otherwise the results
    would depend on batch boundaries.
    """
    time_columns = LATEST_TIME_COLUMNS.values()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = state.get_latest_times(
            batch, GOLDEN, DEAD, PUMPING, by=(*COIN, "bucket")
        )
        buckets = [bucket for (bucket,) in batch.select("bucket").distinct().collect()]
        if not buckets:
            return
        existing = warehouse.read(COIN_TIMES).filter(col("bucket").isin(buckets))
        grouped = existing.unionByName(updates).groupBy(*COIN, "bucket")
        warehouse.replace_partitions(
            COIN_TIMES, grouped.agg(*(F.max(c).alias(c) for c in time_columns))
        )

        coins = materialize(get_coin_state(warehouse, mode))
        day = coins.agg(date_of(F.max(greatest(*time_columns)))).first()[0]
        pump_coins = coins.filter("pump_snapshot IS NOT NULL")
        snapshots = daily.build_cross_snapshots(
            coins, mode
        ) | daily.build_pump_snapshots(pump_coins, mode)
        daily.write_snapshots(
            warehouse, snapshots, day, local_now(), keep_if_empty=False
        )

    bucket = pmod(F.hash(*COIN), STATE_BUCKETS).alias("bucket")
    tracked_signals = signals.filter(col("signal_type").isin(*LATEST_TIME_COLUMNS))
    bucketed_signals = tracked_signals.select(
        "signal_type", *COIN, "created_time", bucket
    )
    return start(bucketed_signals, process_batch, warehouse, COIN_TIMES.name, every)


def get_coin_state(warehouse: Warehouse, mode: Mode = Mode.LITERAL) -> DataFrame:
    """Return each tracked coin's latest cross and pump times and the snapshots it belongs to."""
    return state.with_snapshot_names(warehouse.read(COIN_TIMES).drop("bucket"), mode)
