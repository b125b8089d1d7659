"""Approximate aggregations using mergeable sketches of bounded size."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from crosswake.domain import COIN
from crosswake.functions.calendar import date_of, week_label
from crosswake.functions.clock import micros_between

# 2 ** 14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
COIN_SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)

# The maximum rank error of a quantile is the row count divided by this value.
QUANTILE_ACCURACY = 2000


def daily_coin_sketches(signals: DataFrame) -> DataFrame:
    """Compute the signal count and a HyperLogLog sketch of distinct coins per type and day."""
    # xxhash64 skips nulls, so add null flags to distinguish keys that differ only in null position.
    coin_hash = xxhash64(*COIN, *(col(name).isNull() for name in COIN))
    return signals.groupBy("signal_type", date_of("created_time").alias("std_dt")).agg(
        count("*").alias("signal_count"),
        hll_sketch_agg(coin_hash, COIN_SKETCH_BITS).alias("coins"),
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the result independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_active_coins(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct coin counts using only the daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("day_coins", _distinct_estimate(col("coins")))
        .withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy("signal_type", date_add("std_dt", "age").alias("std_dt"))
        .agg(
            *(
                F.max(when(is_current_day, col(c))).alias(c)
                for c in ("signal_count", "day_coins")
            ),
            _distinct_estimate(hll_union_agg("coins")).alias("week_coins"),
        )
        .filter("signal_count IS NOT NULL")
    )


def _percentiles(value: Column, unit: str) -> list[Column]:
    """Build percentile aggregates named like `p50_<unit>`. Spark computes their sketch once."""
    estimates = percentile_approx(
        value, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{p}_{unit}") for i, p in enumerate(PERCENTILES)]


def arrival_delay_percentiles(raw_rows: DataFrame) -> DataFrame:
    """Estimate ingestion latency percentiles in microseconds per kind and day."""
    delay = col("delay")
    return (
        raw_rows.filter("created_time IS NOT NULL")
        .withColumn("delay", micros_between("created_time", "received_time"))
        .groupBy("kind", date_of("created_time").alias("std_dt"))
        .agg(
            count("*").alias("row_count"),
            F.max(delay).alias("max_us"),
            *_percentiles(delay, "us"),
        )
    )


def bar_volume_percentiles(bars: DataFrame) -> DataFrame:
    """Estimate bar volume percentiles per coin."""
    volume = col("volume").cast("double")
    return bars.groupBy(*COIN).agg(
        count("*").alias("bar_count"), *_percentiles(volume, "volume")
    )


def find_heavy_hitters(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all coins with at least `min_share` of a week's tick rows, and none below half that.

    The frequent-items sketch is sized to keep the error below one tenth of `min_share`.
    """
    top_k = call_function(
        "approx_top_k",
        col("coin_code"),
        lit(ceil(2 / min_share)),
        lit(ceil(40 / min_share)),
    )
    return (
        ticks.filter("tick_time IS NOT NULL AND coin_code IS NOT NULL")
        .groupBy(week_label("tick_time").alias("std_dt"))
        .agg(count("*").alias("week_rows"), top_k.alias("leaders"))
        .select(
            "std_dt",
            "week_rows",
            inline("leaders").alias("coin_code", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("week_rows") * (0.75 * min_share))
        .select("std_dt", "coin_code", "week_rows", "estimated_rows")
    )
