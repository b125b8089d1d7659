"""Skew-resistant window lookups and as-of joins over keyed time series.

A window partitioned only by coin would send all rows of a hot key to a single task. These operators
first aggregate to one row per key and timestamp, then split each key's timeline into fixed-length
segments. A window over per-segment summaries computes the value carried into each segment, and a
second window computes the result within segments. Key comparisons are null-safe throughout.

Rows are counted up front so that the partition count of the summaries and both windows scales with
the input. Repeated keys compress heavily in a shuffle, so partitions that Spark sized by shuffle
bytes would each sort millions of rows, as would any fixed number of partitions at sufficient scale.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crosswake.functions.clock import WEEK, interval_literal, period_number
from crosswake.operators.frames import join_null_safe, get_shuffle_partitions, union_all
from crosswake.sources.scratch import materialize

# Target number of rows sorted per task; about 50 MB with names of typical length.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class WindowLookup:
    """A lookup over the rows strictly before the current row, or strictly after it if `ahead`.

    Evaluates to the nearest non-null value of `column`, or its sum if `total`. The result is null
    if there are no such rows.
    """

    column: str
    ahead: bool = False
    total: bool = False

    def summary(self, position: Column) -> Column:
        """Return the aggregate that a segment carries over to the adjacent segment."""
        if self.total:
            return F.sum(self.column)
        agg_fn = min_by if self.ahead else max_by
        return agg_fn(self.column, when(col(self.column).isNotNull(), position))

    def over(
        self, value: str, partition: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = desc_nulls_first if self.ahead else asc_nulls_first
        window = (
            Window.partitionBy(*partition)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.total else last(value, ignorenulls=True)).over(
            window
        )


def estimate_task_count(rows: DataFrame) -> int:
    """Count `rows` and return the tasks needed, at least the session's shuffle partition count."""
    return max(math.ceil(rows.count() / ROWS_PER_TASK), get_shuffle_partitions(rows))


def _segment_length(tasks: int) -> timedelta:
    """Return a segment length that spreads one week of a single key across all tasks.

    The minimum is one minute. Segments shorter than necessary would only add summary rows.
    """
    minute = timedelta(minutes=1)
    return minute * max(WEEK // minute // tasks, 1)


def _in_segments(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    tasks: int,
    length: timedelta | None = None,
) -> DataFrame:
    """Add `_segment` and repartition by it and the keys, unless the column already exists."""
    if "_segment" in rows.columns:
        return rows
    segment_id = period_number(time, length or _segment_length(tasks))
    return rows.withColumn("_segment", segment_id).repartition(tasks, "_segment", *keys)


def count_instants(
    rows: DataFrame, keys: Sequence[str], time: str, name: str, tasks: int
) -> DataFrame:
    """Return distinct rows with their occurrence count as `name`, segmented for `find_value_runs`.

    Most rows are unique, so a plain aggregation would hold whole input partitions in memory.
    Duplicates are pre-aggregated per input partition so that they cannot overload a single task.
    """
    group_cols = [*rows.columns, "_source"]
    partitioned_df = rows.withColumn("_source", spark_partition_id()).repartition(
        tasks, *group_cols
    )
    return (
        _in_segments(
            partitioned_df.groupBy(*group_cols).agg(F.count("*").alias(name)),
            keys,
            time,
            tasks,
        )
        .groupBy("_segment", *rows.columns)
        .agg(F.sum(name).alias(name))
    )


def with_window_lookups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookups: Mapping[str, WindowLookup],
    wanted: str | None = None,
    segment: timedelta | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add one column per entry of `lookups`.

    `order` is a non-null time column followed by tie breakers, and must be unique within a key.
    If `wanted` names a boolean column, only the rows where it is true are returned.
    If `rows` is expensive to count, pass the `estimate_task_count` of its source as `tasks`.
    """
    time = order[0]
    tasks = tasks or estimate_task_count(rows)
    rows = _in_segments(rows, keys, time, tasks, segment)
    sort_key = struct(*order) if len(order) > 1 else col(time)
    is_output_row = col(wanted) if wanted else col(time).isNotNull()

    summaries = rows.groupBy(*keys, "_segment").agg(
        F.max(is_output_row).alias("_needed"),
        *(lookup.summary(sort_key).alias(name) for name, lookup in lookups.items()),
    )
    carryover_df = (
        (summaries.repartition(tasks, *keys) if keys else summaries)
        .withColumns(
            {
                name: lookup.over(name, keys, ["_segment"])
                for name, lookup in lookups.items()
            }
        )
        .filter("_needed")
        .drop("_needed")
    )
    # Carryover rows have a null time, so they sort first in their segment in both directions.
    values_df = rows.withColumns(
        {name: col(lookup.column) for name, lookup in lookups.items()}
    )
    partition_cols = ["_segment", *keys]
    return (
        union_all([values_df, carryover_df])
        .repartition(tasks, *partition_cols)
        .withColumns(
            {
                name: lookup.over(name, partition_cols, order)
                for name, lookup in lookups.items()
            }
        )
        .filter(is_output_row)
        .drop("_segment")
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    ahead: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Join each probe to the latest non-null `values` of its key's events, or the next if `ahead`.

    Both DataFrames must contain `keys` and a non-null `time`. Each value is an aggregate over the
    events sharing a timestamp. Events at the probe's timestamp match only if `inclusive`.
    """
    results = _compute_probe_lookups(probes, events, keys, time, values, ahead=ahead)
    if inclusive:
        results = results.withColumns(
            {name: coalesce(f"_own_{name}", name) for name in values}
        )
    return _join_lookup_results(
        probes, results.select(*keys, time, *values), [time, *keys]
    )


def join_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Like `join_as_of`, but sum each amount over all events at or before the probe's timestamp."""
    results = _compute_probe_lookups(probes, events, keys, time, amounts, total=True)
    totals = [
        (zeroifnull(name) + zeroifnull(f"_own_{name}")).alias(name) for name in amounts
    ]
    return _join_lookup_results(
        probes, results.select(*keys, time, *totals), [time, *keys]
    )


def _join_lookup_results(
    probes: DataFrame, results: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join lookup results to the probes using a sort-merge join.

    Results grow with the probes, so they are never broadcast, regardless of Spark's size estimate.
    """
    return join_null_safe(probes, results.hint("merge"), join_keys, "left")


def _compute_probe_lookups(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    ahead: bool = False,
    total: bool = False,
) -> DataFrame:
    """Return one row of lookup results per probe key and timestamp.

    `_own_<name>` holds the aggregate of the events at that exact timestamp.
    """
    probe_markers = probes.select(*keys, time, lit(True).alias("_asked"))
    rows = union_all([events, probe_markers])
    instants = rows.groupBy(*keys, time).agg(
        F.max("_asked").alias("_asked"),
        *(value.alias(f"_own_{name}") for name, value in values.items()),
    )
    lookups = {name: WindowLookup(f"_own_{name}", ahead, total) for name in values}
    return with_window_lookups(
        instants,
        keys,
        [time],
        lookups,
        wanted="_asked",
        tasks=estimate_task_count(rows),
    )


def with_trailing_event_stats(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
) -> DataFrame:
    """Add `event_count`, `first_event` and `last_event` over [time - span, time) to each probe.

    With fixed periods of length `span`, that range is the tail of the previous period plus the
    head of the current one. Each event is therefore emitted twice, when it enters the range and
    one span later when it leaves, which avoids a range join between probes and events.
    """
    timestamp = col(time)
    event_markers = array(
        struct(timestamp.alias(time), lit("enters").alias("_mark")),
        struct(
            (timestamp + interval_literal(span)).alias(time),
            lit("leaves").alias("_mark"),
        ),
    )
    probe_markers = probes.select(*keys, time, lit("asks").alias("_mark"))
    instants = (
        union_all([events.select(*keys, inline(event_markers)), probe_markers])
        .groupBy(*keys, time)
        .agg(
            *(
                count_if(col("_mark") == m).alias(m)
                for m in ("enters", "leaves", "asks")
            )
        )
        .withColumn("_period", period_number(time, span))
    )
    period_window = Window.partitionBy("_period", *keys)
    head = period_window.orderBy(timestamp).rowsBetween(Window.unboundedPreceding, -1)
    tail = period_window.orderBy(timestamp.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head_event_time = when(col("enters") > 0, timestamp)
    tail_event_time = when(col("leaves") > 0, timestamp - interval_literal(span))
    count = coalesce(F.sum("enters").over(head), lit(0)) + F.sum("leaves").over(tail)
    results = instants.select(
        *keys,
        time,
        "asks",
        count.alias("event_count"),
        coalesce(
            F.min(tail_event_time).over(tail), F.min(head_event_time).over(head)
        ).alias("first_event"),
        coalesce(
            F.max(head_event_time).over(head), F.max(tail_event_time).over(tail)
        ).alias("last_event"),
    )
    return _join_lookup_results(
        probes, results.filter("asks > 0").drop("asks"), [time, *keys]
    )


def find_value_runs(
    instants: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    weights: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same `value` within a key.

    `instants` has one row per key, time and value; a row with a null value continues the current
    run. The result has `run_number`, `start_time`, `end_time` (the next run's start, or null)
    and each weight summed over the run. See `with_window_lookups` for `tasks`.
    """
    order = [time, value]
    following_sums = {
        f"_later_{name}": WindowLookup(name, ahead=True, total=True) for name in weights
    }
    annotated_df = with_window_lookups(
        instants,
        keys,
        order,
        {"_previous": WindowLookup(value), **following_sums},
        tasks=tasks,
    )

    # Each run start holds a suffix sum of the weight; subtract the next run's to get the run total.
    is_run_start = col(value).isNotNull() & ~col(value).eqNullSafe(col("_previous"))
    suffix_sums = [
        (col(name) + zeroifnull(f"_later_{name}")).alias(name) for name in weights
    ]
    run_starts = materialize(
        annotated_df.filter(is_run_start).select(
            *keys, *order, *suffix_sums, lit(1).alias("_one")
        )
    )
    lookups = {
        "_earlier_runs": WindowLookup("_one", total=True),
        "end_time": WindowLookup(time, ahead=True),
        **{f"_next_{name}": WindowLookup(name, ahead=True) for name in weights},
    }
    return with_window_lookups(run_starts, keys, order, lookups).select(
        *keys,
        value,
        (zeroifnull("_earlier_runs") + 1).alias("run_number"),
        col(time).alias("start_time"),
        "end_time",
        *((col(name) - zeroifnull(f"_next_{name}")).alias(name) for name in weights),
    )
