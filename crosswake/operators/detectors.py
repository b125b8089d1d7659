"""Detect signals by applying the screener rules to price bars.

Each rule uses a window partitioned by coin. A coin has at most one bar per slot, so partition
size depends on the time range rather than the trade count. Moving averages are compared exactly,
as cross-multiplied decimal sums, so rounding errors cannot trigger a cross on a flat price.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING, SLOT, VOL
from crosswake.functions.clock import interval_literal
from crosswake.operators.smoothing import with_exponential_means

# EMAs within this tolerance, relative to the long EMA, are treated as equal.
EMA_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ScreenerRules:
    """Window lengths and thresholds for signal detection."""

    bar_length: timedelta = SLOT
    short_bars: int = 5
    long_bars: int = 20
    volume_bars: int = 20
    volume_factor: Decimal = Decimal(2)
    pump_rise: Decimal = Decimal("0.05")

    def __post_init__(self) -> None:
        if not 0 < self.short_bars < self.long_bars:
            raise ValueError("short_bars must be positive and less than long_bars")
        if min(self.volume_bars, self.volume_factor, self.pump_rise) <= 0:
            raise ValueError(
                "volume_bars, volume_factor and pump_rise must be positive"
            )

    @property
    def memory(self) -> int:
        """The longest lookback of any rule, in bars."""
        return max(self.long_bars, self.volume_bars)


DEFAULT_RULES = ScreenerRules()


def _coin_window() -> WindowSpec:
    return Window.partitionBy(*COIN).orderBy("bar_time")


def _bar_end(rules: ScreenerRules) -> Column:
    return (col("bar_time") + interval_literal(rules.bar_length)).alias("created_time")


def _with_running_total(bars: DataFrame, column: str) -> DataFrame:
    """Add inclusive and exclusive running totals, used to derive moving sums of any length.

    The cast leaves precision headroom. At maximum precision, Spark would reduce the decimal
    scale in subsequent arithmetic.
    """
    cumulative_window = _coin_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scale = bars.schema[column].dataType.scale
    total = F.sum(column).over(cumulative_window).cast(f"decimal(30,{scale})")
    return bars.withColumn(f"_through_{column}", total).withColumn(
        f"_before_{column}", col(f"_through_{column}") - col(column)
    )


def _moving_sum(column: str, num_bars: int) -> Column:
    """Sum the last `num_bars` bars, including the current one; null until the window is full."""
    return col(f"_through_{column}") - lag(f"_before_{column}", num_bars - 1).over(
        _coin_window()
    )


def _sign(value: Column) -> Column:
    return when(value > 0, 1).when(value < 0, -1).when(value == 0, 0)


def _trend_sign(short_bars: int, long_bars: int) -> Column:
    """Return the sign of the short moving average minus the long moving average."""
    return _sign(
        col(f"_sum_{short_bars}") * long_bars - col(f"_sum_{long_bars}") * short_bars
    )


def _with_close_sums(bars: DataFrame, lengths: Sequence[int]) -> DataFrame:
    sums = {f"_sum_{length}": _moving_sum("close_price", length) for length in lengths}
    return _with_running_total(bars, "close_price").withColumns(sums)


def _mean_close(num_bars: int) -> Column:
    return col(f"_sum_{num_bars}").cast("double") / num_bars


def _cross_type(trend_column: str) -> Column:
    previous = lag(trend_column).over(_coin_window())
    current = col(trend_column)
    return when((previous <= 0) & (current > 0), GOLDEN).when(
        (previous >= 0) & (current < 0), DEAD
    )


def _meets_ratio_threshold(value: Column, factor: Fraction, baseline: Column) -> Column:
    return value * factor.denominator >= baseline * factor.numerator


def _flag_crosses(bars: DataFrame, rules: ScreenerRules) -> DataFrame:
    lengths = (rules.short_bars, rules.long_bars)
    return (
        _with_close_sums(bars, lengths)
        .withColumn("_trend", _trend_sign(*lengths))
        .withColumn("cross_type", _cross_type("_trend"))
    )


def _flag_volume_spikes(bars: DataFrame, rules: ScreenerRules) -> DataFrame:
    prior_total = col("_before_volume")
    factor = Fraction(str(rules.volume_factor)) / rules.volume_bars
    return (
        _with_running_total(bars, "volume")
        .withColumn(
            "_earlier",
            prior_total - lag(prior_total, rules.volume_bars).over(_coin_window()),
        )
        .withColumn(
            "_is_spike", _meets_ratio_threshold(col("volume"), factor, col("_earlier"))
        )
    )


def _flag_pumps(bars: DataFrame, rules: ScreenerRules) -> DataFrame:
    factor = 1 + Fraction(str(rules.pump_rise))
    return bars.withColumn(
        "previous_close", lag("close_price").over(_coin_window())
    ).withColumn(
        "_is_pump",
        _meets_ratio_threshold(col("close_price"), factor, col("previous_close")),
    )


def detect_crosses(bars: DataFrame, rules: ScreenerRules = DEFAULT_RULES) -> DataFrame:
    """Return bars where the short moving average of the close crosses the long one."""
    return (
        _flag_crosses(bars, rules)
        .filter(col("cross_type").isNotNull())
        .select(
            *COIN,
            _bar_end(rules),
            "cross_type",
            "close_price",
            _mean_close(rules.short_bars).alias("short_mean"),
            _mean_close(rules.long_bars).alias("long_mean"),
        )
    )


def detect_volume_spikes(
    bars: DataFrame, rules: ScreenerRules = DEFAULT_RULES
) -> DataFrame:
    """Return bars with at least `volume_factor` times the mean volume of the preceding bars."""
    mean_volume = col("_earlier").cast("double") / rules.volume_bars
    return (
        _flag_volume_spikes(bars, rules)
        .filter("_is_spike")
        .select(
            *COIN,
            _bar_end(rules),
            "volume",
            mean_volume.alias("mean_volume"),
            (col("volume") / mean_volume).alias("volume_ratio"),
        )
    )


def detect_pumps(bars: DataFrame, rules: ScreenerRules = DEFAULT_RULES) -> DataFrame:
    """Return bars that close at least `pump_rise` above the coin's previous close."""
    rise = col("close_price").cast("double") / col("previous_close") - 1
    return (
        _flag_pumps(bars, rules)
        .filter("_is_pump")
        .select(
            *COIN, _bar_end(rules), "previous_close", "close_price", rise.alias("rise")
        )
    )


def detect_all_signals(
    bars: DataFrame, rules: ScreenerRules = DEFAULT_RULES
) -> DataFrame:
    """Detect all four signal types with a single shuffle and sort, preserving the bar columns."""
    flagged_bars = _flag_crosses(
        _flag_volume_spikes(_flag_pumps(bars, rules), rules), rules
    )
    signal_types = array(
        when(col("_is_spike"), VOL), when(col("_is_pump"), PUMPING), "cross_type"
    )
    return flagged_bars.select(
        explode(signal_types).alias("signal_type"), _bar_end(rules), *bars.columns
    ).filter(col("signal_type").isNotNull())


def detect_ema_crosses(
    bars: DataFrame, rules: ScreenerRules = DEFAULT_RULES
) -> DataFrame:
    """Detect EMA crosses after a warm-up period of `long_bars` bars per coin."""
    spans = {"short_ema": rules.short_bars, "long_ema": rules.long_bars}
    ema_diff = col("short_ema") - col("long_ema")
    trend = when(F.abs(ema_diff) <= col("long_ema") * EMA_TOLERANCE, 0).otherwise(
        _sign(ema_diff)
    )
    return (
        with_exponential_means(bars, COIN, "bar_time", "close_price", spans)
        .withColumn("_trend", when(col("position") >= rules.long_bars, trend))
        .withColumn("cross_type", _cross_type("_trend"))
        .filter(col("cross_type").isNotNull())
        .select(*COIN, _bar_end(rules), "cross_type", *spans)
    )


def sweep_cross_parameters(
    bars: DataFrame,
    short_lengths: Sequence[int] = (3, 5, 10),
    long_lengths: Sequence[int] = (20, 40, 60),
    horizon_bars: int = 6,
) -> DataFrame:
    """Count golden crosses, dead crosses and hits for each coin and pair of window lengths.

    A hit is a golden cross with a higher close `horizon_bars` bars later. All pairs are computed
    as columns over the same sorted bars, so a larger grid needs no additional shuffle.
    """
    grid = {
        f"_cross_{short}_{long}": (short, long)
        for short, long in product(short_lengths, long_lengths)
    }
    future_close = lead("close_price", horizon_bars).over(_coin_window())
    cross_structs = [
        struct(
            lit(short).alias("short_bars"),
            lit(long).alias("long_bars"),
            col(c).alias("cross"),
        )
        for c, (short, long) in grid.items()
    ]
    is_golden = col("cross") == GOLDEN
    return (
        _with_close_sums(bars, [*short_lengths, *long_lengths])
        .withColumns(
            {column: _trend_sign(*lengths) for column, lengths in grid.items()}
        )
        .select(
            *COIN,
            (future_close > col("close_price")).alias("rose"),
            *(_cross_type(column).alias(column) for column in grid),
        )
        .select(*COIN, "rose", inline(array(*cross_structs)))
        .filter(col("cross").isNotNull())
        .groupBy("short_bars", "long_bars", *COIN)
        .agg(
            count_if(is_golden).alias("golden_count"),
            count_if(~is_golden).alias("dead_count"),
            count_if(is_golden & col("rose")).alias("hit_count"),
        )
    )
