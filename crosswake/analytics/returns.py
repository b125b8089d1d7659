"""Price returns after signals. Coins are keyed by `coin_code` only, so renames have no effect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    max_by,
    posexplode,
    when,
)

from crosswake.analytics.sequences import build_regimes
from crosswake.domain import GOLDEN
from crosswake.functions.clock import DAY, HOUR, interval_literal
from crosswake.operators.bars import filter_valid_ticks
from crosswake.operators.timeline import join_as_of
from crosswake.sources.scratch import materialize


def add_as_of_prices(
    df: DataFrame, ticks: DataFrame, as_of_times: Mapping[str, Column]
) -> DataFrame:
    """Add a column with the coin's last trade price at or before each time in `as_of_times`.

    Rows in `df` must be distinct. All timestamps are resolved in a single as-of join.
    """
    lookups = df.select(
        "*", posexplode(array(*as_of_times.values())).alias("nth", "tick_time")
    )
    price_aggs = {"last_price": max_by("price", "tick_id")}
    trades = filter_valid_ticks(ticks).filter("coin_code IS NOT NULL")
    price_columns = [
        F.max(when(col("nth") == i, col("last_price"))).alias(name)
        for i, name in enumerate(as_of_times)
    ]
    joined = join_as_of(lookups, trades, ["coin_code"], "tick_time", price_aggs)
    return joined.groupBy(*df.columns).agg(*price_columns)


def _price_ratio(price_col: str, base_col: str) -> Column:
    return col(price_col).cast("double") / col(base_col)


def forward_returns(signals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the price at each signal, with 1-hour and 24-hour forward prices and price ratios."""
    signal_time = col("created_time")
    as_of_times = {
        "price_at": signal_time,
        "price_1h": signal_time + interval_literal(HOUR),
        "price_24h": signal_time + interval_literal(DAY),
    }
    valid_signals = signals.filter("coin_code IS NOT NULL").select(
        "signal_type", "doc_id", "coin_code", signal_time
    )
    return add_as_of_prices(valid_signals, ticks, as_of_times).withColumns(
        {
            "ratio_1h": _price_ratio("price_1h", "price_at"),
            "ratio_24h": _price_ratio("price_24h", "price_at"),
        }
    )


def summarize_round_trips(crosses: DataFrame, ticks: DataFrame) -> DataFrame:
    """Backtest buying at each golden cross and selling at the next dead cross, per coin."""
    round_trips = materialize(
        build_regimes(
            crosses.filter("coin_code IS NOT NULL"), ["coin_code"], with_counts=False
        )
        .filter((col("cross_type") == GOLDEN) & col("end_time").isNotNull())
        .drop("cross_type")
    )
    ratio = _price_ratio("closing", "opening")
    return (
        add_as_of_prices(
            round_trips,
            ticks,
            {"opening": col("start_time"), "closing": col("end_time")},
        )
        .filter("opening IS NOT NULL")
        .groupBy("coin_code")
        .agg(
            count("*").alias("trip_count"),
            count_if(col("closing") > col("opening")).alias("win_count"),
            F.min(ratio).alias("worst_ratio"),
            exp(avg(log(ratio))).alias("mean_ratio"),
        )
    )
