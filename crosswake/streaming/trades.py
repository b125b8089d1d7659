"""Streaming price bars, built incrementally from the partial bars of each batch of trades."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crosswake.domain import SLOT
from crosswake.operators import bars
from crosswake.session import run_concurrently
from crosswake.sources.tables import COIN_COLUMNS, PRICE, TIME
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

_TRADE = f"struct<tick_time:{TIME},tick_id:bigint,price:{PRICE}>"
_BAR_KEY = {**COIN_COLUMNS, "bar_time": TIME}
_BAR_TOTALS = {"volume": bars.VOLUME_TYPE, "tick_count": "bigint"}

BAR_COLUMNS = {
    **_BAR_KEY,
    **dict.fromkeys(("open_price", "high_price", "low_price", "close_price"), PRICE),
    **_BAR_TOTALS,
}
PRICE_BARS = define_hourly_table("price_bars", BAR_COLUMNS)


class TradeLedger:
    """Ledger tables holding one stream's processed trade IDs and partial bars."""

    def __init__(self, name: str) -> None:
        self.ids = define_ledger_table(
            f"{name}_tick_ids", {"tick_id": "bigint", **HOUR_COLUMN}
        )
        self.parts = define_ledger_table(
            f"{name}_parts",
            {
                **_BAR_KEY,
                **dict.fromkeys(("first_trade", "last_trade"), _TRADE),
                **dict.fromkeys(("high_price", "low_price"), PRICE),
                **_BAR_TOTALS,
                "turnover": "double",
                **HOUR_COLUMN,
            },
        )

    def count(
        self,
        ticks: DataFrame,
        warehouse: Warehouse,
        batch_id: int,
        length: timedelta = SLOT,
    ) -> HourPartitions:
        """Record valid `ticks`, deduplicated against earlier batches, and return their hours.

        A redelivered trade keeps its original timestamp, so only IDs in those hours are checked.
        """
        hours = HourPartitions.of(ticks, "tick_time")
        seen_ids = hours.read(warehouse, self.ids).filter(col("batch_id") < batch_id)
        new_trades = ticks.join(
            seen_ids.select("tick_id").distinct(), "tick_id", "anti"
        )
        partial_bars = with_hour_partitions(
            bars.build_partial_bars_by_day(new_trades, length), "bar_time"
        )
        writes = [
            partial(
                record,
                warehouse,
                self.ids,
                with_hour_partitions(ticks, "tick_time"),
                batch_id,
            ),
            partial(
                record, warehouse, self.parts, partial_bars, batch_id, rebalance=False
            ),
        ]
        run_concurrently(warehouse.spark, writes)
        return hours


BAR_TRADES = TradeLedger("price_bar")


def maintain_price_bars(
    ticks: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `PRICE_BARS` up to date with all trades, handling duplicates and any lateness."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hours = BAR_TRADES.count(batch, warehouse, batch_id)
        merged_bars = bars.merge_partial_bars(hours.read(warehouse, BAR_TRADES.parts))
        hours.replace(
            warehouse, PRICE_BARS, merged_bars.select(*bars.bar_columns()), "bar_time"
        )

    return start(
        bars.filter_valid_ticks(ticks), process_batch, warehouse, PRICE_BARS.name, every
    )
