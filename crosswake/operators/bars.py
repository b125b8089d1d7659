"""Aggregate trades into open, high, low, close and volume (OHLCV) bars."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
)

from crosswake.domain import COIN, SLOT
from crosswake.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    floor_time,
    period_number,
    period_start,
)
from crosswake.operators.frames import repartition_by_keys
from crosswake.sources.tables import TRADE_TICKS

GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}
VOLUME_TYPE = "decimal(28,8)"

# A bar's trades are salted across up to this many tasks, in blocks of 2**8 consecutive ids.
SALTS = 1024
_RUN_BITS = 8
# When partitioning by day across all coins, an id block is large enough to fill an output file.
_DAY_RUN_BITS = 17

# The sort keys come before the price, so that structs of these fields compare in trade order.
_TRADE = ("tick_time", "tick_id", "price")


def is_valid_tick() -> Column:
    """Check that a tick has a timestamp, a positive price and a positive volume."""
    return col("tick_time").isNotNull() & (col("price") > 0) & (col("volume") > 0)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the valid ticks without deduplicating them."""
    return ticks.filter(is_valid_tick()).select(*TRADE_TICKS.columns)


def _assign_periods(ticks: DataFrame, length: timedelta) -> DataFrame:
    return filter_valid_ticks(ticks).withColumn(
        "period", period_number("tick_time", length)
    )


def build_partial_bars(ticks: DataFrame, length: timedelta = SLOT) -> DataFrame:
    """Build bars that retain their first and last trade, so that they can be merged with others.

    Trades are shuffled once, by coin, period and a salt shared by a block of ids. This co-locates
    duplicates and splits a skewed bar, which must span many blocks, while a small bar with
    neighbouring ids stays in one partition. The partial bars, at most `SALTS` per coin and period,
    are then repartitioned by coin, so windows over a coin's bars need no further shuffle.
    """
    salted_ticks = _assign_periods(ticks, length).withColumn("salt", _salt(_RUN_BITS))
    return merge_partial_bars(_condense(salted_ticks, length).repartition(*COIN))


def build_partial_bars_by_day(ticks: DataFrame, length: timedelta = SLOT) -> DataFrame:
    """Build unmerged partial bars that can be written by day without repartitioning.

    The only shuffle is by day and a large block of ids. It co-locates duplicates, splits a skewed
    day or bar, and yields one row per bar and salt. Applying `merge_partial_bars` gives the same
    result as `build_partial_bars`.
    """
    salt = period_number("tick_time", DAY) * SALTS + _salt(_DAY_RUN_BITS)
    return _condense(
        repartition_by_keys(
            _assign_periods(ticks, length).withColumn("salt", salt), "salt"
        ),
        length,
    )


def _salt(run_bits: int) -> Column:
    return pmod(F.hash(shiftright("tick_id", run_bits)), SALTS)


def _condense(deliveries: DataFrame, length: timedelta) -> DataFrame:
    keys = ["period", *COIN, "salt"]
    trade_window = Window.partitionBy(*keys).orderBy("tick_time", "tick_id")
    is_duplicate = lag("tick_id").over(trade_window).eqNullSafe(col("tick_id"))

    def select_trade(agg_fn: Callable[[str, str], Column]) -> Column:
        return struct(*(agg_fn(name, "nth").alias(name) for name in _TRADE))

    return (
        deliveries.withColumns(
            {"nth": row_number().over(trade_window), "is_copy": is_duplicate}
        )
        .filter("NOT is_copy")
        .groupBy(*keys)
        .agg(
            select_trade(min_by).alias("first_trade"),
            select_trade(max_by).alias("last_trade"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("tick_count"),
            F.sum(col("price").cast("double") * col("volume")).alias("turnover"),
        )
        .withColumn("bar_time", period_start("period", length))
        .drop("period", "salt")
    )


def merge_partial_bars(partial_bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial bars by coin, `bar_time` and any `extra_keys`."""
    return partial_bars.groupBy("bar_time", *COIN, *extra_keys).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("turnover").alias("turnover"),
    )


def bar_columns() -> list[Column | str]:
    """Return the columns that project a partial bar to the final bar schema."""
    return [
        *COIN,
        "bar_time",
        col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last_trade.price").alias("close_price"),
        "volume",
        "tick_count",
    ]


def price_bars(ticks: DataFrame, length: timedelta = SLOT) -> DataFrame:
    """Return one bar per coin and clock-aligned period with at least one trade."""
    return build_partial_bars(ticks, length).select(*bar_columns())


def closing_prices(ticks: DataFrame, length: timedelta = SLOT) -> DataFrame:
    """Return each bar's closing price. Duplicates cannot change it, so trades need no shuffle."""
    return (
        _assign_periods(ticks, length)
        .groupBy("period", *COIN)
        .agg(F.max(struct(*_TRADE))["price"].alias("close_price"))
        .select(*COIN, period_start("period", length).alias("bar_time"), "close_price")
    )


def multi_period_bars(ticks: DataFrame) -> DataFrame:
    """Return hourly, daily and weekly bars with VWAP, all rolled up from hourly partial bars."""
    periods = [
        struct(lit(grain).alias("grain"), floor_time("hour", length).alias("bar_time"))
        for grain, length in GRAINS.items()
    ]
    hourly_bars = build_partial_bars(ticks, HOUR).withColumnRenamed("bar_time", "hour")
    return merge_partial_bars(
        hourly_bars.select("*", inline(array(*periods))), "grain"
    ).select("grain", *bar_columns(), (col("turnover") / col("volume")).alias("vwap"))
