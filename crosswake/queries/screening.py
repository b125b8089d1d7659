"""Queries for price bars and signal detection."""

from pyspark.sql import DataFrame, SparkSession

from crosswake.domain import COIN
from crosswake.operators import bars, detectors
from crosswake.operators.signals import union_kinds, to_typed_signals
from crosswake.plans import screener
from crosswake.queries import fragments as sql
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse


def _read_closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    return bars.closing_prices(Inputs(spark, folder).ticks())


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into ten-minute OHLCV bars per coin."""
    return bars.price_bars(Inputs(spark, folder).ticks())


PRICE_BARS_SQL = f"SELECT * FROM {sql.BARS}"


def multi_period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into hourly, daily and weekly bars with VWAP."""
    return bars.multi_period_bars(Inputs(spark, folder).ticks())


MULTI_PERIOD_BARS_SQL = f"""
SELECT grain, {sql.COIN}, date_trunc(grain, tick_time) AS bar_time, {sql.BAR_AGGREGATES},
       sum(price::DOUBLE * ticks.volume) / sum(ticks.volume) AS vwap
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {sql.TICKS}) AS ticks
GROUP BY ALL
"""


def detect_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Detect golden and dead crosses of the 5-bar and 20-bar moving averages of the close."""
    return detectors.detect_crosses(_read_closing_prices(spark, folder))


DETECT_CROSS_SQL = f"""
SELECT {sql.COIN}, created_time, cross_type, close_price,
       short_sum::DOUBLE / 5 AS short_mean, long_sum::DOUBLE / 20 AS long_mean
FROM {sql.FLAGGED_BARS} WHERE cross_type IS NOT NULL
"""


def detect_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bars with at least twice the mean volume of the coin's previous 20 bars."""
    return detectors.detect_volume_spikes(price_bars(spark, folder))


DETECT_VOLUME_SQL = f"""
SELECT {sql.COIN}, created_time, volume, earlier_volume::DOUBLE / 20 AS mean_volume,
       volume / mean_volume AS volume_ratio
FROM {sql.FLAGGED_BARS} WHERE is_spike
"""


def detect_pumping(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bars that close at least 5 percent above the coin's previous close."""
    return detectors.detect_pumps(_read_closing_prices(spark, folder))


DETECT_PUMPING_SQL = f"""
SELECT {sql.COIN}, created_time, previous_close, close_price,
       close_price::DOUBLE / previous_close - 1 AS rise
FROM {sql.FLAGGED_BARS} WHERE is_pump
"""


def screener_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the screener over all trades and return the signals written to the raw tables."""
    warehouse = Warehouse.temporary(spark, "screener")
    screener.run_screener(Inputs(spark, folder).ticks(), warehouse)
    stored_signals = to_typed_signals(union_kinds(screener.read_raw_tables(warehouse)))
    return stored_signals.select("signal_type", "signal_code", *COIN, "created_time")


SCREENER_RUN_SQL = f"""
SELECT signal_type, {sql.hashed_id(f"signal_type, created_time, {sql.COIN}")} AS signal_code,
       {sql.COIN}, created_time
FROM {sql.SCREENED_SIGNALS}
"""


def detect_ema_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Detect golden and dead crosses of EMAs computed over each coin's full history."""
    return detectors.detect_ema_crosses(_read_closing_prices(spark, folder))


DETECT_EMA_CROSS_SQL = f"""
WITH histories AS (
    SELECT {sql.COIN}, bar_time, list(close_price::DOUBLE) OVER bars AS closes
    FROM {sql.BARS} WINDOW bars AS (PARTITION BY {sql.COIN} ORDER BY bar_time)
), smoothed AS (
    SELECT {sql.COIN}, bar_time, len(closes) AS n,
           list_reduce(closes, lambda ema, price: ema + (price - ema) * 2 / 6) AS short_ema,
           list_reduce(closes, lambda ema, price: ema + (price - ema) * 2 / 21) AS long_ema,
           if(abs(short_ema - long_ema) <= long_ema / 1e6, 0, short_ema - long_ema) AS diff
    FROM histories
)
SELECT {sql.COIN}, bar_time + INTERVAL 10 MINUTE AS created_time, {sql.CROSS_TYPE} AS cross_type,
       short_ema, long_ema
FROM smoothed WINDOW bars AS (PARTITION BY {sql.COIN} ORDER BY bar_time)
QUALIFY n > 20 AND cross_type IS NOT NULL
"""


def cross_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest nine moving-average window pairs, counting golden crosses followed by a gain."""
    return detectors.sweep_cross_parameters(_read_closing_prices(spark, folder))


CROSS_PARAMETER_SWEEP_SQL = f"""
WITH tried AS (
    SELECT *, unnest([20, 40, 60]) AS long_bars
    FROM (SELECT *, unnest([3, 5, 10]) AS short_bars FROM {sql.BARS})
), compared AS (
    SELECT *, row_number() OVER bars AS n, lead(close_price, 6) OVER bars > close_price AS rose,
           long_bars * sum(close_price) OVER (bars ROWS short_bars - 1 PRECEDING)
           - short_bars * sum(close_price) OVER (bars ROWS long_bars - 1 PRECEDING) AS diff
    FROM tried WINDOW bars AS (PARTITION BY short_bars, long_bars, {sql.COIN} ORDER BY bar_time)
), crossed AS (
    SELECT *, {sql.CROSS_TYPE} AS cross_type
    FROM compared WINDOW bars AS (PARTITION BY short_bars, long_bars, {sql.COIN} ORDER BY bar_time)
    QUALIFY n > long_bars AND cross_type IS NOT NULL
)
SELECT short_bars, long_bars, {sql.COIN},
       count(*) FILTER (cross_type = 'goldencross') AS golden_count,
       count(*) FILTER (cross_type = 'deadcross') AS dead_count,
       count(*) FILTER (cross_type = 'goldencross' AND rose) AS hit_count
FROM crossed GROUP BY ALL
"""
