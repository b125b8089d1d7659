"""Publish weekly records to twelve header and detail tables, then build the two marts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crosswake.domain import (
    SIGNAL_TYPES,
    TABLE_HEADERS,
    SignalType,
    get_signal_types_by,
)
from crosswake.operators import marts
from crosswake.operators.frames import broadcast_if_small, union_with_label
from crosswake.operators.weekly import (
    LIST_COLUMNS,
    assign_week_labels,
    build_partial_records,
)
from crosswake.periods import ALL_DAYS, Days, days_of_weeks, label_of_interval
from crosswake.plans.daily import read_daily_signals
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import PUBLISHED_COIN_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableFamily:
    """Four published tables that share a schema, and their transform from weekly records.

    A detail table has one row per `element` of one of the record's array columns.
    """

    table: Callable[[SignalType], Table]
    rows: Callable[[DataFrame], DataFrame]
    element: str | None = None


@dataclass(frozen=True)
class MartSpec:
    """A mart table, its source detail tables, and its transform from headers and details."""

    table: Table
    details: TableFamily
    rows: Callable[[DataFrame, DataFrame], DataFrame]


HEADERS = TableFamily(tables.header, marts.headers)
TIME_DETAILS = TableFamily(tables.time_detail, marts.time_details, "signal_time")
DAY_DETAILS = TableFamily(tables.day_detail, marts.day_details, "signal_day")
TABLE_FAMILIES = (HEADERS, TIME_DETAILS, DAY_DETAILS)

TIME_MART = MartSpec(tables.TIME_MART, TIME_DETAILS, marts.time_mart)
DAY_MART = MartSpec(tables.DAY_MART, DAY_DETAILS, marts.day_mart)
MARTS = (TIME_MART, DAY_MART)

LISTING = Table(
    "WEEK_SIGNAL_TIME_LISTING",
    {
        "signal_type": "string",
        "row_rank": "bigint",
        "id": "string",
        "std_dt": "date",
        **PUBLISHED_COIN_COLUMNS,
        "signal_time": TIME,
    },
    ("signal_type",),
)


def run_publish(
    records: DataFrame,
    warehouse: Warehouse,
    interval_start: datetime,
    catch_up: bool = False,
) -> date:
    """Publish the week of one scheduler interval (UTC), plus all earlier weeks if `catch_up`."""
    label = label_of_interval(interval_start)
    publish(records, warehouse, Days.through(label) if catch_up else Days.one(label))
    return label


def publish(records: DataFrame, warehouse: Warehouse, labels: Days = ALL_DAYS) -> None:
    """Overwrite the given weeks in the twelve tables, then build both marts from those tables."""
    publish_tables(records, warehouse, TABLE_FAMILIES, labels)
    _build_marts(warehouse, labels)


def republish(records: DataFrame, warehouse: Warehouse, labels: Days) -> DataFrame:
    """Republish the given weeks and return the mart rows whose counts changed, ignoring ids."""
    keys = ["mart", *marts.MART_KEY, "signal_time", "signal_day"]

    def count_mart_rows() -> DataFrame:
        rows_by_mart = {
            mart.table.name: warehouse.read(mart.table, labels) for mart in MARTS
        }
        return union_with_label(rows_by_mart, "mart").groupBy(*keys).count()

    counts_by_side = {"rows_before": materialize(count_mart_rows())}
    if labels.only != frozenset():
        publish(records, warehouse, labels)
    counts_by_side["rows_after"] = count_mart_rows()
    totals = [
        F.sum(expr(f"if(side = '{side}', count, 0)")).alias(side)
        for side in counts_by_side
    ]
    comparison = union_with_label(counts_by_side, "side").groupBy(*keys).agg(*totals)
    return materialize(comparison.filter("rows_before != rows_after"))


def publish_from_days(warehouse: Warehouse, labels: Days = ALL_DAYS) -> None:
    """Publish all fourteen tables directly from the daily tables, bypassing weekly records.

    A record's id is derived from its signal type, week label and coin, so each signal is published
    independently. This avoids a join, and no task has to hold a high-volume coin's entire week.
    """
    signals = assign_week_labels(
        read_daily_signals(warehouse, days=days_of_weeks(labels)), labels
    )
    partial_records = materialize(
        build_partial_records(signals).hint("rebalance", "week_table", "std_dt")
    )
    write_mart = partial(warehouse.replace_partitions, rebalance=False)
    writes = [
        partial(
            publish_tables,
            partial_records.drop(*LIST_COLUMNS).distinct(),
            warehouse,
            [HEADERS],
        ),
        partial(
            publish_tables,
            partial_records,
            warehouse,
            [TIME_DETAILS, DAY_DETAILS],
            rebalance=False,
        ),
        partial(
            write_mart, tables.TIME_MART, marts.time_mart_from_records(partial_records)
        ),
        partial(
            write_mart, tables.DAY_MART, marts.day_mart_from_records(partial_records)
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def _build_marts(warehouse: Warehouse, labels: Days) -> None:
    headers = read_table_family(warehouse, HEADERS, labels)

    def build(mart: MartSpec) -> None:
        build_mart(
            mart,
            headers,
            read_table_family(warehouse, mart.details, labels),
            warehouse,
            labels,
        )

    run_concurrently(warehouse.spark, [partial(build, mart) for mart in MARTS])


def publish_tables(
    records: DataFrame,
    warehouse: Warehouse,
    families: Sequence[TableFamily],
    labels: Days = ALL_DAYS,
    rebalance: bool = True,
) -> None:
    """Overwrite the given weeks in each family's four tables.

    Nothing is written for a signal type with no records. With `rebalance`, large arrays are sliced
    and shuffled first to spread the write across tasks.
    """
    selected_records = records.filter(labels.has_date(col("std_dt")))

    def write_table(family: TableFamily, type_spec: SignalType) -> None:
        type_records = selected_records.filter(
            col("week_table") == type_spec.week_table
        )
        if rebalance and family.element:
            type_records = marts.slice_records(type_records, family.element).hint(
                "rebalance", "std_dt", "slice"
            )
        rows = family.rows(type_records).drop("table_header")
        warehouse.replace_partitions(family.table(type_spec), rows, rebalance=False)

    writes = [
        partial(write_table, family, type_spec)
        for family in families
        for type_spec in SIGNAL_TYPES
    ]
    run_concurrently(warehouse.spark, writes)


def read_table_family(
    warehouse: Warehouse, family: TableFamily, labels: Days = ALL_DAYS
) -> DataFrame:
    """Read and union a family's four tables, tagging each row with its `table_header`."""
    rows_by_header = {
        t.table_header: warehouse.read(family.table(t), labels) for t in SIGNAL_TYPES
    }
    return union_with_label(rows_by_header, "table_header")


def build_mart(
    mart: MartSpec,
    headers: DataFrame,
    details: DataFrame,
    warehouse: Warehouse,
    labels: Days = ALL_DAYS,
    table_headers: Sequence[str] = TABLE_HEADERS,
) -> None:
    """Overwrite only the partitions for the given weeks and signal types in one mart."""
    header_names = [
        type_spec.table_header
        for type_spec in get_signal_types_by("table_header", table_headers)
    ]
    selected_headers = headers.filter(
        labels.has_date(col("std_dt")) & col("table_header").isin(header_names)
    )
    rows = mart.rows(broadcast_if_small(selected_headers), details)
    warehouse.replace_partitions(mart.table, rows, rebalance=not labels.is_single)


def write_listing(time_mart: DataFrame, warehouse: Warehouse) -> None:
    """Export the time mart so that each type's files, sorted by name, are in published order."""
    warehouse.replace(
        LISTING,
        marts.build_ranked_listing(time_mart).orderBy("signal_type", "row_rank"),
    )


def read_listing(warehouse: Warehouse) -> DataFrame:
    """Read and sort the exported listing, since a parallel scan does not preserve row order."""
    return warehouse.read(LISTING).orderBy("signal_type", "row_rank")
