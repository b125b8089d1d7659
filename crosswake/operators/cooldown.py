"""Throttle events to at most one alert per cooldown period, measured from the last alert.

Whether an event raises an alert depends on every earlier alert, so a window function cannot express
it. Normal-sized keys are folded in time order. Hot keys too large for one task use pointer jumping
with joins instead: each timestamp points to the first one at least a full cooldown later, and the
stride doubles on each iteration. Both strategies are exact and return the same rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crosswake.functions.clock import HOUR, interval_literal
from crosswake.operators.frames import union_all
from crosswake.operators.timeline import WindowLookup, with_window_lookups, join_as_of
from crosswake.sources.scratch import materialize

# Maximum number of events per key to collect into an array (8 MB of timestamps).
FOLD_LIMIT = 1_000_000


def cooldown_alerts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown: timedelta = HOUR,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return one row per alert, with `alert_time`, `alert_no` and the `signal_count` it covers."""
    if cooldown <= timedelta(0):
        raise ValueError("the pause must be positive")
    keyed_events = events.select(struct(*keys).alias("key"), col(time_col).alias("at"))
    hot_keys = materialize(
        keyed_events.groupBy("key").count().filter(col("count") > fold_limit)
    )
    if hot_keys.isEmpty():
        alerts = _alerts_by_fold(keyed_events, cooldown)
    else:
        alerts = _alerts_by_fold(
            keyed_events.join(hot_keys, "key", "anti"), cooldown
        ).unionByName(
            _alerts_by_pointer_jumping(
                keyed_events.join(hot_keys, "key", "semi"), cooldown
            )
        )
    # A key has at most one alert per cooldown, so the time range bounds the size of this window.
    alert_no = (
        row_number().over(Window.partitionBy("key").orderBy("alert_time")).cast("long")
    )
    return alerts.select(
        "key.*", "alert_time", alert_no.alias("alert_no"), "signal_count"
    )


def _alerts_by_fold(keyed_events: DataFrame, cooldown: timedelta) -> DataFrame:
    times = col("times")
    alert_indices = col("places")

    def append_if_due(acc: Column, event_idx: Column) -> Column:
        is_due = times[event_idx] >= times[element_at(acc, -1)] + interval_literal(
            cooldown
        )
        return when(is_due, concat(acc, array(event_idx))).otherwise(acc)

    def build_alert(event_idx: Column, position: Column) -> Column:
        end_idx = coalesce(get(alert_indices, position + 1), size(times))
        signal_count = (end_idx - event_idx).cast("long")
        return struct(
            times[event_idx].alias("alert_time"), signal_count.alias("signal_count")
        )

    event_indices = sequence(lit(0), size(times) - 1)
    return (
        keyed_events.groupBy("key")
        .agg(sort_array(collect_list("at")).alias("times"))
        .withColumn("places", aggregate(event_indices, array(lit(0)), append_if_due))
        .select("key", inline(transform(alert_indices, build_alert)))
    )


def _alerts_by_pointer_jumping(
    keyed_events: DataFrame, cooldown: timedelta
) -> DataFrame:
    event_times = materialize(
        keyed_events.groupBy("key", "at").agg(count("*").alias("signal_count"))
    )
    target_times = event_times.select("key", "at", col("at").alias("instant"))

    # An event after a gap of a full cooldown always raises an alert, regardless of earlier alerts.
    is_after_gap = coalesce(
        col("at") >= col("before") + interval_literal(cooldown), lit(True)
    )
    alerts = materialize(
        with_window_lookups(
            event_times, ["key"], ["at"], {"before": WindowLookup("at")}
        )
        .filter(is_after_gap)
        .select("key", "at")
    )
    cooldown_ends = event_times.select(
        "key",
        col("at").alias("source"),
        (col("at") + interval_literal(cooldown)).alias("at"),
    )
    pointers = materialize(
        join_as_of(
            cooldown_ends,
            target_times,
            ["key"],
            "at",
            {"target": F.max("instant")},
            ahead=True,
        )
        .filter(col("target").isNotNull())
        .join(alerts.withColumnRenamed("at", "target"), ["key", "target"], "anti")
        .select("key", col("source").alias("at"), "target")
    )
    while not pointers.isEmpty():
        new_alerts = _select_pointer_targets(
            pointers.join(alerts, ["key", "at"], "semi")
        )
        alerts = materialize(union_all([alerts, new_alerts]))
        pointers = materialize(_double_pointer_stride(pointers, alerts))

    alert_times = alerts.withColumn("sent", col("at"))
    return (
        join_as_of(
            event_times, alert_times, ["key"], "at", {"alert_time": F.max("sent")}
        )
        .groupBy("key", "alert_time")
        .agg(F.sum("signal_count").alias("signal_count"))
    )


def _select_pointer_targets(pointers: DataFrame) -> DataFrame:
    return pointers.select("key", col("target").alias("at"))


def _double_pointer_stride(pointers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Double each pointer's stride, pruning unreachable timestamps as they cannot become alerts."""
    candidates = union_all([alerts, _select_pointer_targets(pointers)]).distinct()
    next_hops = pointers.select(
        "key", col("at").alias("target"), col("target").alias("next")
    )
    return (
        pointers.join(candidates, ["key", "at"], "semi")
        .join(next_hops, ["key", "target"])
        .select("key", "at", col("next").alias("target"))
    )
