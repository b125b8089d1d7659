"""Merge late-arriving trades into the streaming screener's bars and signals."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, when

from crosswake.domain import COIN, KINDS
from crosswake.functions.calendar import date_of
from crosswake.functions.clock import interval_literal, floor_time, timestamp_literal
from crosswake.operators import bars, sieve
from crosswake.operators.detectors import (
    DEFAULT_RULES,
    ScreenerRules,
    detect_all_signals,
)
from crosswake.operators.frames import (
    distinct_days,
    join_null_safe,
    repartition_by_keys,
    union_with_label,
    union_all,
)
from crosswake.operators.signals import select_signals_for_kind
from crosswake.periods import Days
from crosswake.plans.screener import to_signal_documents
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming import screener
from crosswake.streaming.runtime import HourPartitions
from crosswake.streaming.screener import CLOSED_BARS, LATE_TRADES, ON_TIME_TRADES

REPAIRS = Table("screener_repairs", {"through_batch_id": "bigint"})

_BAR = [*COIN, "bar_time"]
# Bar columns used by the rules, keyed by their column prefix in the change report.
_REPORTED = {"close": "close_price", "volume": "volume"}


def repair_late_trades(
    warehouse: Warehouse, rules: ScreenerRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute bars that have new late trades and return the added or withdrawn signals.

    To avoid double counting, each bar is rebuilt from its on-time partial bars and all its late
    trades, never from the stored bar. Run this between screener batches.
    """
    progress = screener.read_progress(warehouse)
    (last_repaired_id,) = warehouse.read(REPAIRS).agg(F.max("through_batch_id")).first()
    is_new = col("batch_id").between(
        0 if last_repaired_id is None else last_repaired_id + 1, progress.batch_id
    )
    new_late_trades = warehouse.read(LATE_TRADES).filter(is_new)
    revised = materialize(_recompute_bars(new_late_trades, warehouse, rules))

    is_closed = col("bar_time") < timestamp_literal(progress.closed_before(rules))
    stored = warehouse.read(CLOSED_BARS).filter(is_closed).drop("std_dt")
    versions = _join_bar_versions(sieve.candidates(stored, revised, COIN), revised)
    changes = materialize(_diff_signals(versions, rules))
    days = Days.among(
        distinct_days(revised.select(date_of("bar_time").alias("std_dt")))
    )
    if not days.only:
        return changes

    run_concurrently(
        warehouse.spark,
        [partial(_apply_signal_changes, changes, warehouse, kind) for kind in KINDS],
    )
    recent_bars = _merge_revised_bars(
        warehouse.read(screener.define_recent_bars_table(progress.batch_id)), revised
    )
    screener.remember(materialize(recent_bars), warehouse, progress.batch_id, rules)
    # Overwrite the bars last, so that a retry after an earlier failure finds the same changes.
    merged_bars = _merge_revised_bars(
        warehouse.read(CLOSED_BARS, days).drop("std_dt"), revised
    )
    dated_bars = merged_bars.withColumn("std_dt", date_of("bar_time"))
    warehouse.replace_partitions(CLOSED_BARS, dated_bars, rebalance=False)
    repair_marker = warehouse.spark.range(
        progress.batch_id, progress.batch_id + 1
    ).toDF(*REPAIRS.columns)
    warehouse.append(REPAIRS, repair_marker)
    return changes


def _recompute_bars(
    new_late_trades: DataFrame, warehouse: Warehouse, rules: ScreenerRules
) -> DataFrame:
    """Rebuild the bars affected by `new_late_trades`, ignoring redelivered on-time trades."""
    affected_keys = new_late_trades.select(
        *COIN, floor_time("tick_time", rules.bar_length).alias("bar_time")
    )
    hours = HourPartitions.of(affected_keys, "bar_time", rules.bar_length)
    late_trades = warehouse.read(LATE_TRADES, hours.days)
    on_time_ids = sieve.candidates(
        hours.read(warehouse, ON_TIME_TRADES.ids), late_trades, ["tick_id"]
    )
    late_only_trades = late_trades.join(
        on_time_ids.select("tick_id").distinct(), "tick_id", "anti"
    )
    late_partial_bars = bars.build_partial_bars(late_only_trades, rules.bar_length)
    partial_bars = union_all(
        [hours.read(warehouse, ON_TIME_TRADES.parts), late_partial_bars]
    )
    return bars.merge_partial_bars(
        sieve.filter_matching_keys(partial_bars, affected_keys, _BAR)
    ).select(*bars.bar_columns())


def _merge_revised_bars(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Upsert the revised bars into the stored bars.

    Most bars keep their file layout; only those that may change are range-partitioned by time.
    """
    candidates = sieve.candidates(stored, revised, _BAR)
    upserted = join_null_safe(
        candidates, revised.select(*_BAR), _BAR, "anti"
    ).unionByName(revised)
    unaffected = sieve.filter_non_candidates(stored, revised, _BAR)
    return unaffected.unionByName(upserted.repartitionByRange("bar_time", *COIN))


def _join_bar_versions(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Return one row per bar with before and after values. New bars have null before values."""
    versions = union_with_label({"stored": stored, "revised": revised}, "version")
    coin_window = Window.partitionBy(*COIN).orderBy("bar_time", desc("version"))
    is_stored = col("version") == "stored"
    is_replacement = lag("bar_time").over(coin_window) == col("bar_time")
    is_replaced = lead("bar_time").over(coin_window).eqNullSafe(col("bar_time"))
    value_columns = []
    for prefix, column in _REPORTED.items():
        before = when(is_stored, col(column)).when(
            is_replacement, lag(column).over(coin_window)
        )
        value_columns += [
            before.alias(f"{prefix}_before"),
            col(column).alias(f"{prefix}_after"),
        ]
    return (
        repartition_by_keys(versions, *COIN)
        .select(*_BAR, *value_columns, is_replaced.alias("is_replaced"))
        .filter("NOT is_replaced")
        .drop("is_replaced")
    )


def _diff_signals(versions: DataFrame, rules: ScreenerRules) -> DataFrame:
    """Return the added and withdrawn signals, each with its bar's before and after values."""

    def detect_signals(version: str) -> DataFrame:
        version_columns = {
            column: col(f"{prefix}_{version}") for prefix, column in _REPORTED.items()
        }
        return detect_all_signals(
            versions.withColumns(version_columns).filter("close_price IS NOT NULL"),
            rules,
        )

    value_columns = [name for name in versions.columns if name not in _BAR]
    return (
        union_with_label(
            {"withdrawn": detect_signals("before"), "added": detect_signals("after")},
            "action",
        )
        .groupBy("signal_type", *COIN, "created_time", *value_columns)
        .agg(F.min("action").alias("action"), count("*").alias("versions"))
        .filter("versions = 1")
        .select("signal_type", *COIN, "created_time", "action", *value_columns)
    )


def _apply_signal_changes(changes: DataFrame, warehouse: Warehouse, kind: str) -> None:
    """Rewrite a raw table's day partitions that have signal changes. Relies on stable signal IDs."""

    def to_documents(df: DataFrame) -> DataFrame:
        return select_signals_for_kind(
            to_signal_documents(df.withColumnRenamed("close_after", "close_price")),
            kind,
        )

    table = tables.raw(kind)
    changed = to_documents(changes)
    days = Days.among(distinct_days(changed, tables.RAW_PARTITION_COLUMN))
    unchanged = warehouse.read_with_extras(table, days).join(changed, "doc_id", "anti")
    merged = union_all([unchanged, to_documents(changes.filter("action = 'added'"))])
    warehouse.rebuilding(days).replace_partitions(table, merged)
