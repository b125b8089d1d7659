"""Streaming versions of the weekly jobs: the rollup and the time mart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from crosswake.functions.calendar import week_label, week_monday
from crosswake.functions.clock import interval_literal
from crosswake.operators import marts
from crosswake.operators.frames import distinct_days, join_null_safe, union_all
from crosswake.operators.weekly import (
    RECORD_KEY,
    assign_week_labels,
    get_latest_records,
)
from crosswake.periods import Days, days_of_weeks, label_of_day, local_now
from crosswake.plans.daily import list_stored_days, read_daily_signals
from crosswake.plans.publish import publish
from crosswake.plans.weekly import read_weekly_records, write_weeks
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import COIN_COLUMNS, TIME
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming.runtime import (
    get_last_completed_date,
    define_ledger_table,
    define_progress_table,
    mark_completed,
    record,
    start,
)

# Grace period between the midnight that ends a week and the time the week closes.
CLOSING_DELAY = timedelta(minutes=5)

_SIGNAL_COLUMNS = {
    "signal_type": "string",
    **COIN_COLUMNS,
    "created_time": TIME,
    "received_time": TIME,
}
ON_TIME_SIGNALS = define_ledger_table("week_timely_signals", _SIGNAL_COLUMNS)
LATE_SIGNALS = define_ledger_table(
    "week_late_signals", {"doc_id": "string", **_SIGNAL_COLUMNS}
)
MERGED_BATCHES = define_ledger_table("week_folded_batches", {"signal_count": "bigint"})
WEEK_CLOSE_PROGRESS = define_progress_table("week_closings")
ARRIVED_RECORDS = define_ledger_table(
    "week_arrived_records", tables.WEEK_RECORDS.columns
)


def last_closed_week_at_arrival() -> Column:
    """Return the label of the latest closed week as of a signal's `received_time`."""
    return week_monday(col("received_time") - interval_literal(CLOSING_DELAY))


def roll_up_closed_weeks(
    signals: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    publishing: bool = False,
) -> StreamingQuery:
    """Roll up and optionally publish each week once a signal is received after the week closes.

    Signals received after their own week closed go to `LATE_SIGNALS`. On-time signals are buffered
    in a ledger because Spark's state store would rewrite a busy coin's growing list on every batch.
    """
    label = col("std_dt")
    is_late = label <= last_closed_week_at_arrival()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        record(warehouse, LATE_SIGNALS, batch.filter(is_late), batch_id)
        affected_weeks = record(
            warehouse, ON_TIME_SIGNALS, batch.filter(~is_late), batch_id
        )
        last_emitted = get_last_completed_date(warehouse, WEEK_CLOSE_PROGRESS)
        last_closed = max(
            last_emitted,
            batch.agg(F.max(last_closed_week_at_arrival())).first()[0] or last_emitted,
        )

        known_weeks = {
            *warehouse.periods(ON_TIME_SIGNALS),
            *map(label_of_day, list_stored_days(warehouse)),
        }
        closing_weeks = [
            week for week in known_weeks if last_emitted < week <= last_closed
        ]
        # Recompute an emitted week if a file with on-time signals for it arrived out of order.
        due_weeks = Days.among(
            [
                *closing_weeks,
                *(week for week in affected_weeks.only if week <= last_emitted),
            ]
        )
        if due_weeks.only:
            late_signals = warehouse.read(
                LATE_SIGNALS, Days.among(closing_weeks)
            ).select("std_dt", *_SIGNAL_COLUMNS)
            week_signals = _read_week_signals(warehouse, due_weeks).exceptAll(
                late_signals
            )
            write_weeks(materialize(week_signals), warehouse, due_weeks, local_now())
            if publishing:
                publish(
                    read_weekly_records(warehouse, labels=due_weeks),
                    warehouse,
                    due_weeks,
                )
        if last_closed > last_emitted:
            mark_completed(warehouse, WEEK_CLOSE_PROGRESS, last_closed)

    labelled = signals.withColumn("std_dt", week_label("created_time"))
    return start(
        labelled.drop("signal_code"), process_batch, warehouse, "weekly_rollup", every
    )


def merge_late_signals(warehouse: Warehouse, publishing: bool = False) -> Days:
    """Rebuild the weeks that have unmerged late signals and return their labels.

    Previously published weeks are republished. If `publishing` is True, all rebuilt weeks are
    published.
    """
    batches = warehouse.read(LATE_SIGNALS).groupBy(*LATE_SIGNALS.partition_by)
    batches = batches.agg(count("*").alias("signal_count"))
    pending = batches.join(
        warehouse.read(MERGED_BATCHES), list(LATE_SIGNALS.partition_by), "anti"
    )
    pending = materialize(pending)
    labels = Days.among(distinct_days(pending))
    if labels.only:
        write_weeks(
            materialize(_read_week_signals(warehouse, labels)),
            warehouse,
            labels,
            local_now(),
        )
        publishable_weeks = (
            labels.only if publishing else warehouse.periods(tables.TIME_MART)
        )
        if (
            stale_weeks := Days.among(labels.only.intersection(publishable_weeks))
        ).only:
            publish(
                read_weekly_records(warehouse, labels=stale_weeks),
                warehouse,
                stale_weeks,
            )
        warehouse.replace_partitions(MERGED_BATCHES, pending)
    return labels


def _read_week_signals(warehouse: Warehouse, labels: Days) -> DataFrame:
    """Read the given weeks' signals from the daily tables, plus any found only in the ledgers."""
    loaded = assign_week_labels(
        read_daily_signals(warehouse, days=days_of_weeks(labels)), labels
    )
    streamed = union_all(
        warehouse.read(table, labels) for table in (ON_TIME_SIGNALS, LATE_SIGNALS)
    )
    loaded, streamed = (
        df.select("std_dt", *_SIGNAL_COLUMNS) for df in (loaded, streamed)
    )
    return loaded.union(streamed.exceptAll(loaded))


def publish_newest_records(
    records: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest record for each type, week label and coin into the time mart.

    Rows for other coins are preserved regardless of which job wrote them, and only the affected
    partitions are rewritten.
    """
    mart = tables.TIME_MART

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        labels = record(warehouse, ARRIVED_RECORDS, batch, batch_id)
        versions = [
            warehouse.read(ARRIVED_RECORDS, labels),
            read_weekly_records(warehouse, labels=labels),
        ]
        keys = batch.select(*RECORD_KEY).distinct()
        latest = get_latest_records(
            join_null_safe(union_all(versions), keys, RECORD_KEY, "semi")
        )
        upsert_keys = marts.select_record_keys(keys)
        partitions = upsert_keys.select(*mart.partition_by).distinct()
        existing = warehouse.read(mart, labels).join(
            partitions, list(mart.partition_by), "semi"
        )
        unchanged = join_null_safe(existing, upsert_keys, marts.MART_KEY, "anti")
        warehouse.replace_partitions(
            mart, marts.time_mart_from_records(latest).unionByName(unchanged)
        )

    return start(records, process_batch, warehouse, "week_publish", every)
