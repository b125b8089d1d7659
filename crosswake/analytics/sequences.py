"""Per-coin signal sequence analysis, including sessions, regimes and funnels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lit,
    sequence,
    size,
    when,
)

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING, SLOT, TYPE_NAMES, VOL
from crosswake.functions.calendar import date_of, week_label
from crosswake.functions.clock import (
    HOUR,
    interval_literal,
    micros_between,
    period_number,
    period_start,
)
from crosswake.functions.keys import coin_is_complete
from crosswake.operators.frames import union_all
from crosswake.operators.signals import is_type, time_if_type
from crosswake.operators.timeline import (
    join_as_of,
    find_value_runs,
    estimate_task_count,
    with_trailing_event_stats,
)

BURST_GAP = timedelta(minutes=30)
ALERT_SPAN = timedelta(hours=6)


def sessionize_signals(signals: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Group each coin's signals into sessions separated by more than `gap` of inactivity.

    Signals in the same tumbling window of length `gap` always share a session, so they are
    pre-aggregated. The window functions then process one row per period, even for hot keys.
    """
    type_names = sorted(TYPE_NAMES)
    session_aggs = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("signal_count").alias("signal_count"),
        *(F.max(name).alias(name) for name in type_names),
    ]
    events = signals.withColumns(
        {
            "start_time": col("created_time"),
            "end_time": col("created_time"),
            "signal_count": lit(1),
            **{name: is_type(name) for name in type_names},
        }
    )
    period_window = Window.partitionBy(*COIN).orderBy("period")
    is_new_session = col("start_time") > lag("end_time").over(
        period_window
    ) + interval_literal(gap)
    signal_types = array_compact(array(*(when(col(name), name) for name in type_names)))
    return (
        events.groupBy(*COIN, period_number("created_time", gap).alias("period"))
        .agg(*session_aggs)
        .withColumn("opens_burst", is_new_session)
        .withColumn("burst", count_if("opens_burst").over(period_window))
        .groupBy(*COIN, "burst")
        .agg(*session_aggs)
        .select(
            *COIN,
            "start_time",
            "end_time",
            "signal_count",
            signal_types.alias("signal_types"),
        )
    )


def first_pump_after_golden(signals: DataFrame) -> DataFrame:
    """For each golden cross, find the next dead cross and the first pump strictly between them."""
    golden_crosses = signals.filter(is_type(GOLDEN)).select(
        "doc_id", *COIN, "created_time"
    )
    next_event_aggs = {
        "next_dead_time": F.max(time_if_type(DEAD)),
        "next_pump": F.max(time_if_type(PUMPING)),
    }
    events = signals.filter(is_type(DEAD, PUMPING))
    is_before_dead_cross = col("next_dead_time").isNull() | (
        col("next_pump") < col("next_dead_time")
    )
    first_pump = when(is_before_dead_cross, col("next_pump"))
    wait_ms = call_function(
        "div", micros_between("created_time", first_pump), lit(1000)
    )
    return join_as_of(
        golden_crosses,
        events,
        COIN,
        "created_time",
        next_event_aggs,
        ahead=True,
        inclusive=False,
    ).select(
        "doc_id",
        *COIN,
        col("created_time").alias("golden_cross_time"),
        "next_dead_time",
        first_pump.alias("first_pump_time"),
        wait_ms.alias("wait_ms"),
    )


def pumps_after_golden(
    signals: DataFrame, lookback: timedelta = ALERT_SPAN
) -> DataFrame:
    """Return pumps at most `lookback` after a golden cross, matched to the latest such cross."""
    pumps = signals.filter(is_type(PUMPING)).select("doc_id", *COIN, "created_time")
    cross_aggs = {"golden_cross_time": F.max(time_if_type(GOLDEN))}
    return (
        join_as_of(
            pumps,
            signals.filter(is_type(GOLDEN)),
            COIN,
            "created_time",
            cross_aggs,
            inclusive=False,
        )
        .filter(
            col("created_time") <= col("golden_cross_time") + interval_literal(lookback)
        )
        .select(
            "doc_id",
            *COIN,
            "golden_cross_time",
            col("created_time").alias("pumping_time"),
        )
    )


def build_regimes(
    signals: DataFrame, keys: Sequence[str] = COIN, with_counts: bool = True
) -> DataFrame:
    """Build alternating golden cross and dead cross regimes.

    A timestamp with both cross types leaves the regime unchanged.
    """
    has_golden = F.max(is_type(GOLDEN))
    has_dead = F.max(is_type(DEAD))
    count_columns = {"pump_count": PUMPING, "vol_count": VOL} if with_counts else {}
    per_timestamp = signals.groupBy(*keys, "created_time").agg(
        when(has_golden != has_dead, has_golden).alias("golden"),
        *(
            count_if(is_type(signal_type)).alias(name)
            for name, signal_type in count_columns.items()
        ),
    )
    cross_type = when(col("golden"), GOLDEN).otherwise(DEAD).alias("cross_type")
    regimes = find_value_runs(
        per_timestamp,
        keys,
        "created_time",
        "golden",
        list(count_columns),
        estimate_task_count(signals),
    )
    return regimes.select(*keys, cross_type, "start_time", "end_time", *count_columns)


def volume_before_pumps(signals: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """For each pump, summarize the coin's volume signals in the preceding `lookback` window."""
    pumps = signals.filter(is_type(PUMPING)).select("doc_id", *COIN, "created_time")
    return with_trailing_event_stats(
        pumps, signals.filter(is_type(VOL)), COIN, "created_time", lookback
    ).select(
        "doc_id",
        *COIN,
        col("created_time").alias("pumping_time"),
        col("event_count").alias("vol_count"),
        col("first_event").alias("first_vol_time"),
        col("last_event").alias("last_vol_time"),
    )


def build_weekly_funnel(signals: DataFrame) -> DataFrame:
    """Compute the funnel stage reached per coin and week: volume signal, golden cross, pump."""
    valid_signals = signals.filter(coin_is_complete())
    with_volume = (
        valid_signals.filter(is_type(VOL))
        .groupBy(week_label("created_time").alias("std_dt"), *COIN)
        .agg(F.min("created_time").alias("vol_time"))
    )
    with_golden = _join_funnel_step(
        with_volume,
        "vol_time",
        valid_signals.filter(is_type(GOLDEN)),
        "golden_cross_time",
    )
    with_pump = _join_funnel_step(
        with_golden,
        "golden_cross_time",
        valid_signals.filter(is_type(PUMPING)),
        "pumping_time",
    )
    step_times = array("vol_time", "golden_cross_time", "pumping_time")
    return with_pump.withColumn("stage", size(array_compact(step_times)))


def _join_funnel_step(
    funnel: DataFrame, prev_time_col: str, signals: DataFrame, output_col: str
) -> DataFrame:
    """Add the time of the coin's first signal after `prev_time_col` in the same week.

    The join key includes the day to reduce skew by spreading a hot coin's week across tasks.
    """
    remaining_days = sequence(date_of(prev_time_col), date_sub("std_dt", 1))
    candidates = (
        funnel.withColumn("day", explode(remaining_days))
        .join(signals.withColumn("day", date_of("created_time")), [*COIN, "day"])
        .filter(col("created_time") > col(prev_time_col))
        .select(*funnel.columns, "created_time")
    )
    combined = union_all([funnel, candidates])
    return combined.groupBy(*funnel.columns).agg(
        F.min("created_time").alias(output_col)
    )


def slot_counts(signals: DataFrame) -> DataFrame:
    """Count signals and pumps per coin and slot. Counts are additive across batches."""
    return signals.groupBy(*COIN, period_number("created_time").alias("slot")).agg(
        count("*").alias("signal_count"), count_if(is_type(PUMPING)).alias("pump_count")
    )


def find_busy_windows(
    counts: DataFrame, length: timedelta = HOUR, min_signals: int = 5
) -> DataFrame:
    """Find sliding windows in which a coin has at least `min_signals` signals.

    `counts` is the output of `slot_counts`. Windows slide by one slot.
    """
    start_slots = sequence(col("slot") - (length // SLOT - 1), col("slot"))
    return (
        counts.withColumn("window_start", explode(start_slots))
        .groupBy(*COIN, "window_start")
        .agg(*(F.sum(name).alias(name) for name in ("signal_count", "pump_count")))
        .filter(col("signal_count") >= min_signals)
        .withColumn("window_start", period_start("window_start"))
    )
