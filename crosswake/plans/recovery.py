"""Recovery jobs for missed loads and late-arriving signals."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, size, zeroifnull

from crosswake.domain import COIN, KINDS, get_signal_types_by
from crosswake.functions.calendar import date_of, to_local
from crosswake.functions.keys import translate_type
from crosswake.operators.daily import build_daily_rows
from crosswake.operators.frames import build_date_spine, find_mismatched_days
from crosswake.operators.signals import union_kinds, to_typed_signals
from crosswake.operators.weekly import assign_week_labels
from crosswake.periods import (
    Days,
    complete_labels,
    days_of_weeks,
    label_of_day,
    local_now,
)
from crosswake.plans import daily, publish, weekly
from crosswake.session import run_concurrently
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import TIME_MART, Table
from crosswake.sources.warehouse import Warehouse

LOAD_LOG = Table(
    "load_log",
    {
        "kind": "string",
        "std_dt": "date",
        "earlier_attempts": "bigint",
        "rows_loaded": "bigint",
    },
    ("kind",),
)

_LOAD_KEY = ["kind", "std_dt"]

# Daily tables do not retain the source id, so raw rows are matched on this composite key.
_ROW_KEY = [
    *_LOAD_KEY,
    "signal_code",
    *COIN,
    "cross_type",
    "created_time",
    "received_time",
]


def _collect_days_by_kind(df: DataFrame) -> dict[str, set[date]]:
    """Collect the distinct dates per kind. The driver receives at most three rows per date."""
    days_by_kind = defaultdict(set)
    for kind, day in df.select(*_LOAD_KEY).distinct().collect():
        days_by_kind[kind].add(day)
    return days_by_kind


def _load_days_by_kind(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    days_by_kind: Mapping[str, set[date]],
    clear_empty: bool = False,
) -> None:
    def load_kind(kind: str) -> None:
        days = Days.among(days_by_kind[kind])
        target = warehouse.rebuilding(days) if clear_empty else warehouse
        daily.load_days({kind: raw[kind]}, target, days)

    run_concurrently(
        warehouse.spark, [partial(load_kind, kind) for kind in days_by_kind]
    )


def find_pending_loads(
    load_runs: DataFrame, warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Return the expected loads not yet completed by the scheduler or by `resume_loads`."""
    expected_loads = build_date_spine(warehouse.spark, first_day, last_day).withColumn(
        "kind", explode(lit(list(KINDS)))
    )
    attempts = load_runs.groupBy(
        "kind", date_of(to_local("interval_start")).alias("std_dt")
    ).agg(
        count("*").alias("attempts"),
        count_if(col("run_state") == "success").alias("successes"),
    )
    return (
        expected_loads.join(warehouse.read(LOAD_LOG), _LOAD_KEY, "anti")
        .join(attempts, _LOAD_KEY, "left")
        .filter(zeroifnull("successes") == 0)
        .select(*_LOAD_KEY, zeroifnull("attempts").alias("earlier_attempts"))
    )


def resume_loads(
    raw: Mapping[str, DataFrame],
    load_runs: DataFrame,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Run the pending loads and return their new log entries.

    A load is logged only after its partition is written. If the job fails in between, the next
    run repeats the load, which is idempotent because it overwrites the partition.
    """
    pending = materialize(find_pending_loads(load_runs, warehouse, first_day, last_day))
    missing_days = _collect_days_by_kind(pending)
    _load_days_by_kind(raw, warehouse, missing_days)

    loaded_days = Days.among(set().union(*missing_days.values()))
    row_counts = (
        daily.read_daily_rows(warehouse, days=loaded_days).groupBy(*_LOAD_KEY).count()
    )
    log_entries = materialize(
        pending.join(row_counts, _LOAD_KEY, "left").select(
            *pending.columns, zeroifnull("count").alias("rows_loaded")
        )
    )
    warehouse.append(LOAD_LOG, log_entries)
    return log_entries


def _read_mismatched_days(
    raw: Mapping[str, DataFrame], warehouse: Warehouse, days: Days
) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows and stored daily rows for the days whose summaries differ."""

    def read_expected_and_actual(days: Days) -> tuple[DataFrame, DataFrame]:
        expected = union_kinds(
            {kind: build_daily_rows(df, days) for kind, df in raw.items()}
        )
        actual = daily.read_daily_rows(warehouse, raw, days)
        return expected.select(*_ROW_KEY), actual.select(*_ROW_KEY)

    return read_expected_and_actual(
        Days.among(find_mismatched_days(*read_expected_and_actual(days), _ROW_KEY))
    )


class RepairResult(NamedTuple):
    """The weekly records that gained late signals, and the mart rows whose counts changed."""

    records: DataFrame
    mart_changes: DataFrame


def repair_late_signals(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    last_day: date,
    first_day: date | None = None,
    loaded_at: datetime | None = None,
    published: Days | None = None,
    drop_withdrawn: bool = False,
) -> RepairResult:
    """Rewrite the daily partitions that are missing raw rows, and their completed weeks.

    A row that was delivered twice but stored once also counts as missing. Affected weeks in
    `published` (by default, those in the time mart) are republished. Daily partitions are written
    last: a late row counts as missing until its partition is rewritten, so a rerun after a partial
    failure still detects all stale data.

    With `drop_withdrawn`, signals no longer in the raw tables are also deleted from all these
    tables, as is required after trades are corrected. This needs `first_day`, because expired raw
    rows are indistinguishable from withdrawn ones.
    """
    if drop_withdrawn and first_day is None:
        raise ValueError("dropping withdrawn signals needs a first day")
    completed_weeks = complete_labels(None, last_day)
    loaded_at = loaded_at or local_now()
    published = published or Days.among(warehouse.periods(TIME_MART))
    expected, actual = _read_mismatched_days(raw, warehouse, Days(first_day, last_day))
    missing_rows = materialize(expected.exceptAll(actual))
    if drop_withdrawn:
        stale_days = _collect_days_by_kind(
            missing_rows.union(actual.exceptAll(expected))
        )
        # Roll up every kind first, since republishing clears types that have no weekly records.
        rollup_days = dict.fromkeys(
            KINDS if stale_days else (), set().union(*stale_days.values())
        )
    else:
        stale_days = rollup_days = _collect_days_by_kind(missing_rows)

    def get_target_warehouse(labels: Days) -> Warehouse:
        return warehouse.rebuilding(labels) if drop_withdrawn else warehouse

    def rebuild_weeks(kind: str) -> frozenset[date]:
        labels = Days.among(
            label
            for label in map(label_of_day, rollup_days[kind])
            if label in completed_weeks
        )
        signals = to_typed_signals(
            union_kinds({kind: build_daily_rows(raw[kind], days_of_weeks(labels))})
        )
        type_names = [
            type_spec.signal_type for type_spec in get_signal_types_by("kind", [kind])
        ]
        weekly.write_weeks(
            assign_week_labels(signals, labels),
            get_target_warehouse(labels),
            labels,
            loaded_at,
            type_names,
        )
        return labels.only

    rebuilt_weeks = run_concurrently(
        warehouse.spark, [partial(rebuild_weeks, kind) for kind in rollup_days]
    )
    stale_weeks = Days.among(
        label for label in set().union(*rebuilt_weeks) if label in published
    )
    repaired_records = weekly.read_weekly_records(warehouse, labels=stale_weeks)
    mart_changes = publish.republish(
        repaired_records, get_target_warehouse(stale_weeks), stale_weeks
    )
    _load_days_by_kind(raw, warehouse, stale_days, clear_empty=drop_withdrawn)
    return RepairResult(
        _records_with_late_signals(missing_rows, warehouse, completed_weeks),
        mart_changes,
    )


def _records_with_late_signals(
    missing_rows: DataFrame, warehouse: Warehouse, labels: Days
) -> DataFrame:
    keys = ["signal_type", "std_dt", *COIN]
    late_counts = (
        assign_week_labels(to_typed_signals(missing_rows), labels)
        .groupBy(*keys)
        .count()
    )
    return (
        weekly.read_weekly_records(warehouse, labels=labels)
        .withColumn("signal_type", translate_type("week_table", "signal_type"))
        .join(late_counts, keys)
        .select(
            *keys,
            (size("signal_time_list") - col("count")).alias("count_before"),
            col("count").alias("late_count"),
            "signal_time_list",
        )
    )
