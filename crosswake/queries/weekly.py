"""Weekly rollup queries, including backfill and compaction."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosswake.domain import (
    CROSS_TYPES,
    DEAD,
    GOLDEN,
    PUMPING,
    VOL,
    get_feed_kinds,
    validate_choice,
)
from crosswake.functions.clock import DAY
from crosswake.operators.ranking import with_list_rank
from crosswake.operators.weekly import collect_signal_lists
from crosswake.periods import Days, days_of_label, label_of_interval
from crosswake.plans import rebuild, weekly
from crosswake.queries import fragments as sql
from crosswake.queries.daily import create_loaded_warehouse
from crosswake.queries.defaults import HISTORY_END, LOADED_AT, REPORT_LABEL
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.scratch import materialize
from crosswake.sources.warehouse import Warehouse


def _run_rollup(
    spark: SparkSession, folder: str, last_label: date, *signal_types: str
) -> DataFrame:
    days = Days.through(last_label - DAY)
    warehouse = create_loaded_warehouse(
        spark, folder, days, *get_feed_kinds(signal_types)
    )
    weekly.roll_up_weeks(warehouse, Days.through(last_label), LOADED_AT, signal_types)
    return weekly.read_weekly_records(warehouse, signal_types)


_RECORDS = f"""(
    SELECT week_table, {sql.hashed_id(f"signal_type, std_dt, {sql.COIN}")} AS doc_id,
           std_dt, {sql.COIN}, signal_time_list, signal_day_list, {sql.LOADED_AT}
    FROM {sql.WEEK_LISTS} JOIN {sql.TYPES} USING (signal_type)
    WHERE std_dt <= '2024-01-29'
)"""


def _weekly_records_sql(week_table: str) -> str:
    return f"SELECT * EXCLUDE (week_table) FROM {_RECORDS} WHERE week_table = '{week_table}'"


def week_vol_time(
    spark: SparkSession, folder: str, last_label: date = REPORT_LABEL
) -> DataFrame:
    """Return volume signal timestamps and weekdays per coin and week."""
    return _run_rollup(spark, folder, last_label, VOL).drop("week_table")


WEEK_VOL_TIME_SQL = _weekly_records_sql("week_vol_time")


def week_pumping_time(
    spark: SparkSession, folder: str, last_label: date = REPORT_LABEL
) -> DataFrame:
    """Return pump signal timestamps and weekdays per coin and week."""
    return _run_rollup(spark, folder, last_label, PUMPING).drop("week_table")


WEEK_PUMPING_TIME_SQL = _weekly_records_sql("week_pumping_time")


def week_golden_cross_time(
    spark: SparkSession, folder: str, last_label: date = REPORT_LABEL
) -> DataFrame:
    """Return golden cross timestamps and weekdays per coin and week."""
    return _run_rollup(spark, folder, last_label, GOLDEN).drop("week_table")


WEEK_GOLDEN_CROSS_TIME_SQL = _weekly_records_sql("week_golden_cross_time")


def week_dead_cross_time(
    spark: SparkSession, folder: str, last_label: date = REPORT_LABEL
) -> DataFrame:
    """Return dead cross timestamps and weekdays per coin and week."""
    return _run_rollup(spark, folder, last_label, DEAD).drop("week_table")


WEEK_DEAD_CROSS_TIME_SQL = _weekly_records_sql("week_dead_cross_time")


def week_cross_time(
    spark: SparkSession,
    folder: str,
    last_label: date = REPORT_LABEL,
    cross_types: Sequence[str] = CROSS_TYPES,
) -> DataFrame:
    """Return the union of the weekly golden cross and dead cross tables."""
    validated_types = [
        validate_choice(name, CROSS_TYPES, "cross type") for name in cross_types
    ]
    return _run_rollup(spark, folder, last_label, *validated_types)


WEEK_CROSS_TIME_SQL = f"SELECT * FROM {_RECORDS} WHERE week_table LIKE '%cross%'"


def weekly_rollup_run(
    spark: SparkSession,
    folder: str,
    interval_start: datetime = datetime(2024, 1, 21, 15, 5),
) -> DataFrame:
    """Load the daily data for one weekly interval, run its rollup, and return the records."""
    warehouse = create_loaded_warehouse(
        spark, folder, days_of_label(label_of_interval(interval_start))
    )
    weekly.run_weekly(warehouse, interval_start, LOADED_AT)
    return weekly.read_weekly_records(warehouse)


WEEKLY_ROLLUP_RUN_SQL = f"SELECT * FROM {_RECORDS} WHERE std_dt = '2024-01-29'"


def week_rollup_any_label(
    spark: SparkSession, folder: str, label: date = HISTORY_END
) -> DataFrame:
    """Roll up signals for any label date, not just Mondays, and rank by signal list per type."""
    in_period = days_of_label(label).has_time(col("created_time"))
    signals_df = (
        Inputs(spark, folder)
        .signals()
        .filter(in_period)
        .withColumn("std_dt", lit(label))
    )
    signal_lists_df = materialize(collect_signal_lists(signals_df))
    return with_list_rank(
        signal_lists_df, "signal_type", "signal_time_list", "list_rank"
    )


WEEK_ROLLUP_ANY_LABEL_SQL = f"""
SELECT *, rank() OVER (PARTITION BY signal_type ORDER BY signal_time_list) AS list_rank
FROM (
    SELECT signal_type, DATE '2024-01-31' AS std_dt, {sql.COIN}, {sql.SIGNAL_LIST_AGGREGATES}
    FROM {sql.SIGNALS}
    WHERE {sql.COIN_NOT_NULL} AND created_time::DATE BETWEEN '2024-01-22' AND '2024-01-30'
    GROUP BY ALL
)
"""


def backfill_range(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 12, 6),
    last: date = date(2024, 1, 30),
) -> DataFrame:
    """Backfill a date range and its complete weeks, then summarise the stored signals."""
    warehouse = Warehouse.temporary(spark, "backfill")
    rebuild.backfill(Inputs(spark, folder).raw(), warehouse, first, last, LOADED_AT)
    return rebuild.summarise_stored_signals(warehouse, first, last)


BACKFILL_RANGE_SQL = f"""
SELECT grain, std_dt, signal_type, {sql.COIN}, count(*) AS signal_count,
       min(created_time) AS first_time, max(created_time) AS last_time
FROM (
    SELECT 'day' AS grain, created_time::DATE AS std_dt, * FROM {sql.SIGNALS}
    WHERE std_dt BETWEEN '2023-12-06' AND '2024-01-30'
    UNION ALL
    SELECT 'week', {sql.WEEK_LABEL} AS label, * FROM {sql.SIGNALS}
    WHERE {sql.COIN_NOT_NULL} AND label - 7 >= '2023-12-06' AND label - 1 <= '2024-01-30'
)
GROUP BY ALL
"""


def compact_week_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to the latest record per table, coin and week, with the original row count."""
    warehouse = Warehouse.temporary(spark, "compact")
    weekly.compact_records(Inputs(spark, folder).read(tables.WEEK_RECORDS), warehouse)
    return weekly.read_compacted_records(warehouse)


COMPACT_WEEK_RECORDS_SQL = f"""
SELECT week_table, * EXCLUDE (week_table), count(*) OVER same_week AS copies
FROM week_records
WINDOW same_week AS (PARTITION BY week_table, std_dt, {sql.COIN})
QUALIFY row_number() OVER (same_week ORDER BY created_time DESC, doc_id DESC) = 1
"""
