"""Shared streaming utilities: query startup and ledger tables for arbitrarily late data.

A watermark bounds Spark's state by dropping late rows. These streams must not drop data, so they do
not use Spark's state store. Instead, they write each batch to a *ledger*, a table partitioned by
day and batch ID, and recompute only the affected periods from it. A retried batch overwrites its
own ledger partitions and recomputes the same periods, so a restart never loses or duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from crosswake.functions.calendar import date_of
from crosswake.functions.clock import (
    HOUR,
    ORIGIN,
    interval_literal,
    timestamp_literal,
    period_number,
)
from crosswake.operators.frames import (
    build_date_spine,
    get_shuffle_partitions,
    repartition_by_keys,
)
from crosswake.periods import Days, local_now
from crosswake.sources import files
from crosswake.sources.tables import DAY_PARTITION_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse

# Index of a row's clock hour. Ledgers include it so that scans can skip files for other hours.
HOUR_COLUMN = {"hour_number": "bigint"}


def start(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` with each micro-batch and its ID.

    `every` is the trigger interval; if None, the query processes the available data and stops. An
    interval of one slot (ten minutes) matches the screener's cadence. The checkpoint is stored in
    the warehouse to keep it together with the output tables.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(process_cached_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", warehouse.progress_path(name)).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def define_ledger_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a ledger table with `columns`, partitioned by day and batch ID."""
    return Table(
        name,
        {**columns, "std_dt": "date", "batch_id": "bigint"},
        ("std_dt", "batch_id"),
    )


def record(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    batch_id: int,
    rebalance: bool = True,
) -> Days:
    """Write a batch to a ledger, overwriting any earlier attempt, and return its partition dates."""
    entries = rows.withColumn("batch_id", lit(batch_id)).select(*table.columns)
    warehouse.replace_partitions(table, entries, rebalance=rebalance)
    batch_paths = files.glob_paths(
        warehouse.spark, warehouse.path(table), f"*/batch_id={batch_id}"
    )
    return Days.among(
        date.fromisoformat(path.split("/")[0].split("=")[1]) for path in batch_paths
    )


def define_progress_table(name: str) -> Table:
    """Define a table that tracks the days or week labels through which a step has completed."""
    return Table(name, {"std_dt": "date", "reached_time": TIME}, DAY_PARTITION_COLUMNS)


def get_last_completed_date(warehouse: Warehouse, progress_table: Table) -> date:
    """Return the latest completed date, or `date.min` if there is none."""
    return max(warehouse.periods(progress_table), default=date.min)


def mark_completed(warehouse: Warehouse, progress_table: Table, day: date) -> None:
    entry = build_date_spine(warehouse.spark, day, day).withColumn(
        "reached_time", timestamp_literal(local_now())
    )
    warehouse.replace_partitions(progress_table, entry, rebalance=False)


def define_hourly_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a table that is partitioned and rebuilt by day and hour."""
    return Table(
        name, {**columns, "std_dt": "date", **HOUR_COLUMN}, ("std_dt", *HOUR_COLUMN)
    )


def with_hour_partitions(rows: DataFrame, time_column: Column | str) -> DataFrame:
    """Add the day and hour partition columns, derived from `time_column`."""
    return rows.withColumns(
        {
            "std_dt": date_of(time_column),
            "hour_number": period_number(time_column, HOUR),
        }
    )


@dataclass(frozen=True)
class HourPartitions:
    """The clock hours affected by a batch. The set grows with the time range, not the row count."""

    numbers: frozenset[int]

    @classmethod
    def of(
        cls, rows: DataFrame, time_column: str, span: timedelta = timedelta(0)
    ) -> HourPartitions:
        """Collect the hours from each row's time to that time plus `span`, which may be negative."""
        bounds = col(time_column), col(time_column) + interval_literal(span)
        hours = rows.select(
            explode(sequence(*(period_number(bound, HOUR) for bound in bounds)))
        )
        return cls(frozenset(number for (number,) in hours.distinct().collect()))

    def widened(self, span: timedelta) -> HourPartitions:
        """Return these hours extended by `span`: forward if positive, backward if negative."""
        step = 1 if span > timedelta(0) else -1
        offsets = range(ceil(abs(span) / HOUR) + 1)
        return HourPartitions(
            frozenset(number + step * n for number in self.numbers for n in offsets)
        )

    @property
    def days(self) -> Days:
        return Days.among(ORIGIN + HOUR * number for number in self.numbers)

    def read(self, warehouse: Warehouse, table: Table) -> DataFrame:
        return warehouse.read(table, self.days).filter(self._has_row())

    def replace(
        self, warehouse: Warehouse, table: Table, rows: DataFrame, time_column: str
    ) -> None:
        """Overwrite the partitions for these hours with `rows`.

        Rows for other hours are dropped because they were computed from incomplete input.
        """
        rows = with_hour_partitions(rows, time_column).filter(self._has_row())
        is_catch_up = len(self.numbers) > get_shuffle_partitions(rows)
        rows = repartition_by_keys(rows, *HOUR_COLUMN) if is_catch_up else rows
        warehouse.replace_partitions(table, rows, rebalance=not is_catch_up)

    def _has_row(self) -> Column:
        return expr(
            f"hour_number IN ({', '.join(map(str, sorted(self.numbers))) or 'NULL'})"
        )
