"""Weekly jobs that roll up daily signals into four nested tables and compact those tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosswake.domain import SIGNAL_TYPES, TYPE_NAMES, SignalType, get_signal_types_by
from crosswake.operators import weekly
from crosswake.operators.frames import join_null_safe, union_with_label
from crosswake.operators.signals import is_type
from crosswake.periods import (
    ALL_DAYS,
    Days,
    days_of_label,
    days_of_weeks,
    label_of_interval,
    local_now,
)
from crosswake.plans.daily import list_stored_days, read_daily_signals
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import DAY_PARTITION_COLUMNS, Table
from crosswake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_COPY_COUNT_COLUMNS = {"copies": "bigint"}

# Compacted records whose `week_table` matches none of the four weekly tables.
UNMATCHED_RECORDS = Table(
    "week_stray_records",
    tables.WEEK_RECORDS.columns,
    DAY_PARTITION_COLUMNS,
    _COPY_COUNT_COLUMNS,
)
REPLACED_IDS = Table(
    "week_replaced_ids",
    {
        "week_table": "string",
        "std_dt": "date",
        "doc_id": "string",
        "replaced_by": "string",
    },
    DAY_PARTITION_COLUMNS,
)


def run_weekly(
    warehouse: Warehouse, interval_start: datetime, loaded_at: datetime | None = None
) -> date:
    """Roll up the week of one scheduler interval (UTC) and return its label."""
    label = label_of_interval(interval_start)
    days = days_of_label(label)
    if days.last not in list_stored_days(warehouse):
        logger.warning(
            "no daily table holds %s; if its load is still due, run again", days.last
        )
    labelled_signals = weekly.assign_single_label(
        read_daily_signals(warehouse, days=days), label
    )
    write_weeks(labelled_signals, warehouse, Days.one(label), loaded_at or local_now())
    return label


def roll_up_weeks(
    warehouse: Warehouse,
    labels: Days,
    loaded_at: datetime,
    signal_types: Sequence[str] = TYPE_NAMES,
) -> None:
    """Rebuild the given weeks from the stored daily tables, in one pass per signal type."""
    signals = read_daily_signals(warehouse, *signal_types, days=days_of_weeks(labels))
    write_weeks(
        weekly.assign_week_labels(signals, labels),
        warehouse,
        labels,
        loaded_at,
        signal_types,
    )


def write_weeks(
    labelled_signals: DataFrame,
    warehouse: Warehouse,
    labels: Days,
    loaded_at: datetime,
    signal_types: Sequence[str] = TYPE_NAMES,
) -> None:
    """Aggregate the signals and overwrite the `labels` partitions of each type's weekly table."""

    def write_table(type_spec: SignalType) -> None:
        records = weekly.build_weekly_records(
            labelled_signals.filter(is_type(type_spec.signal_type)), loaded_at
        )
        warehouse.replace_partitions(
            tables.weekly(type_spec),
            records.drop("week_table"),
            rebalance=not labels.is_single,
        )

    type_specs = get_signal_types_by("signal_type", signal_types)
    run_concurrently(
        warehouse.spark, [partial(write_table, type_spec) for type_spec in type_specs]
    )


def read_weekly_records(
    warehouse: Warehouse,
    signal_types: Sequence[str] = TYPE_NAMES,
    labels: Days = ALL_DAYS,
) -> DataFrame:
    """Read and union the weekly tables, tagging each row with its `week_table`."""
    type_specs = get_signal_types_by("signal_type", signal_types)
    records_by_table = {
        t.week_table: warehouse.read(tables.weekly(t), labels) for t in type_specs
    }
    return union_with_label(records_by_table, "week_table")


def compact_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the weekly partitions present in `records` with the latest record per coin.

    `records` may be read from the weekly tables themselves. `REPLACED_IDS` maps each dropped id to
    its replacement. It is written first so that a failure cannot leave a dropped id unrecorded.
    """
    latest_records = materialize(weekly.get_latest_records(records))
    retained_ids = latest_records.filter("copies > 1").select(
        *weekly.RECORD_KEY, col("doc_id").alias("replaced_by")
    )
    replaced_records = (
        join_null_safe(records, retained_ids, weekly.RECORD_KEY)
        .filter(col("doc_id") != col("replaced_by"))
        .join(warehouse.read(REPLACED_IDS), ["doc_id", "replaced_by"], "anti")
    )
    warehouse.append(REPLACED_IDS, replaced_records.select(*REPLACED_IDS.columns))

    table_name = col("week_table")
    records_by_table = {
        table: latest_records.filter(table_name == table.name).drop("week_table")
        for table in map(tables.weekly, SIGNAL_TYPES)
    }
    records_by_table[UNMATCHED_RECORDS] = latest_records.filter(
        ~table_name.isin([table.name for table in records_by_table])
    )
    writes = [
        partial(warehouse.replace_partitions, *pair)
        for pair in records_by_table.items()
    ]
    run_concurrently(warehouse.spark, writes)


def read_compacted_records(warehouse: Warehouse) -> DataFrame:
    """Read the output of `compact_records`, with each record's copy count before deduplication."""
    tables_with_counts = [
        replace(tables.weekly(type_spec), optional=_COPY_COUNT_COLUMNS)
        for type_spec in SIGNAL_TYPES
    ]
    matched_records = union_with_label(
        {table.name: warehouse.read(table) for table in tables_with_counts},
        "week_table",
    )
    return matched_records.unionByName(warehouse.read(UNMATCHED_RECORDS))
