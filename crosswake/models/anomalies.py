"""Detect days on which a coin's trading and signal activity deviates sharply from its baseline.

The baseline is the median over a coin's active days, and the spread is their median absolute
deviation (MAD); both are robust to outliers. Coins are keyed by `coin_code` alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    median,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from crosswake.domain import PUMPING
from crosswake.functions.calendar import date_of
from crosswake.operators.bars import is_valid_tick
from crosswake.operators.signals import is_type

# Converts a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826

# Minimum spread per pump indicator: log turnover, log price range and square root of the pump
# signal count. The floor keeps a coin with no variance from being flagged for a small change.
LEAST_SPREADS = {"turnover": 0.5, "swing": 0.02, "pumps": 0.5}

PUMP_THRESHOLD = 3.0
FAULT_THRESHOLD = 4.0


def aggregate_coin_days(ticks: DataFrame, signals: DataFrame) -> DataFrame:
    """Aggregate trades and signals into one row per coin and day that has either."""
    price = when(is_valid_tick(), col("price").cast("double"))
    daily_trades = (
        ticks.filter("coin_code IS NOT NULL AND tick_time IS NOT NULL")
        .groupBy("tick_id", "coin_code", "tick_time", "price", "volume")
        .count()
        .groupBy("coin_code", date_of("tick_time").alias("std_dt"))
        .agg(
            F.sum("count").alias("delivery_count"),
            count(price).alias("trade_count"),
            log(F.sum(price * col("volume"))).alias("turnover"),
            log(F.max(price) / F.min(price)).alias("swing"),
        )
    )
    daily_signals = (
        signals.filter("coin_code IS NOT NULL")
        .groupBy("coin_code", date_of("created_time").alias("std_dt"))
        .agg(
            count("*").alias("signal_count"),
            count_if(is_type(PUMPING)).alias("pump_count"),
            count_if(date_of("received_time") > date_of("created_time")).alias(
                "late_count"
            ),
        )
    )
    count_columns = [
        "delivery_count",
        "trade_count",
        "signal_count",
        "pump_count",
        "late_count",
    ]
    coin_days = daily_trades.join(
        daily_signals, ["coin_code", "std_dt"], "full"
    ).fillna(0, count_columns)
    return coin_days.withColumn("pumps", sqrt("pump_count"))


def _coin_median(value: Column) -> Column:
    """Return the per-coin median of `value`. Expects one row per coin and day."""
    return median(value).over(Window.partitionBy("coin_code"))


def _fault_z_score(fault_count: Column, total: Column) -> Column:
    """Return the z-score of a fault count against that expected at the coin's median rate."""
    expected = total * _coin_median(try_divide(fault_count, total))
    return (fault_count - expected) / sqrt(expected + 1)


def detect_anomalous_days(
    ticks: DataFrame, signals: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return the anomalous days of coins with enough history, each with a `reason` and `score`.

    `organised_pump` requires two of three indicators to be far above baseline: turnover, price
    range and pump signals. `feed_fault` means far more invalid or duplicate trades, or far more
    late signals, than usual. A day can have one row for each reason.
    """
    delivery_count = col("delivery_count")
    fault_score = greatest(
        _fault_z_score(delivery_count - col("trade_count"), delivery_count),
        _fault_z_score(col("late_count"), col("signal_count")),
    )
    deviations = {
        metric: col(metric) - _coin_median(col(metric)) for metric in LEAST_SPREADS
    }
    z_scores = {
        metric: col(metric)
        / greatest(_coin_median(F.abs(metric)) * MAD_TO_SIGMA, lit(min_spread))
        for metric, min_spread in LEAST_SPREADS.items()
    }
    second_highest_score = sort_array(array(*LEAST_SPREADS), asc=False)[1]

    def build_anomaly(reason: str, score: Column, threshold: float) -> Column:
        flagged_score = when(score >= threshold, score)
        return struct(lit(reason).alias("reason"), flagged_score.alias("score"))

    anomalies = array(
        build_anomaly("organised_pump", second_highest_score, PUMP_THRESHOLD),
        build_anomaly("feed_fault", col("fault"), FAULT_THRESHOLD),
    )
    active_days = count("*").over(Window.partitionBy("coin_code"))
    return (
        aggregate_coin_days(ticks, signals)
        .withColumns({**deviations, "fault": fault_score, "active_days": active_days})
        .filter(col("active_days") >= min_days)
        .withColumns(z_scores)
        .select(
            "coin_code",
            "std_dt",
            inline(anomalies),
            *(
                "delivery_count",
                "trade_count",
                "signal_count",
                "pump_count",
                "late_count",
            ),
            *(col(metric).alias(f"{metric}_score") for metric in LEAST_SPREADS),
        )
        .filter("score IS NOT NULL")
    )
