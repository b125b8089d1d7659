"""Queries for each step of rolling up daily signals and publishing weekly records to marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosswake.domain import COIN
from crosswake.operators import marts, ranking, weekly
from crosswake.operators.daily import filter_by_created_date
from crosswake.periods import ALL_DAYS
from crosswake.queries import fragments as sql
from crosswake.queries.defaults import REPORT_LABEL
from crosswake.queries.publishing import WEEK_INFO_SQL, WEEK_SIGNAL_TIME_SQL
from crosswake.queries.steps.snapshots import dated_signals
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs


def drop_columns(spark: SparkSession, folder: str, kind: str = "cross") -> DataFrame:
    """Return a raw table's rows with a non-null `created_time`, dropping `doc_id`."""
    return filter_by_created_date(
        Inputs(spark, folder).read(tables.raw(kind)), ALL_DAYS
    )


DROP_COLUMNS_SQL = (
    "SELECT * EXCLUDE (doc_id) FROM raw_cross WHERE created_time IS NOT NULL"
)


def union_signal_types(spark: SparkSession, folder: str) -> DataFrame:
    """Union the signals of all four types, keeping duplicates."""
    signals = Inputs(spark, folder).signals()
    return signals.select("signal_type", "signal_code", *COIN, "created_time")


UNION_SIGNAL_TYPES_SQL = f"""
SELECT signal_type, signal_code, {sql.COIN}, created_time FROM {sql.SIGNALS}
"""


def filter_week_range(
    spark: SparkSession, folder: str, label: date = REPORT_LABEL
) -> DataFrame:
    """Return the signals in the rollup for one week label."""
    return weekly.assign_single_label(dated_signals(spark, folder, ALL_DAYS), label)


FILTER_WEEK_RANGE_SQL = f"""
SELECT signal_type, doc_id, signal_code, {sql.COIN}, created_time, {sql.WEEK_LABEL} AS std_dt
FROM {sql.SIGNALS} WHERE std_dt = '2024-01-29'
"""


def join_week_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect lists of signal times and weekdays per type, week and coin."""
    return weekly.collect_signal_lists(
        weekly.assign_week_labels(dated_signals(spark, folder, ALL_DAYS), ALL_DAYS)
    )


JOIN_WEEK_LISTS_SQL = f"SELECT * FROM {sql.WEEK_LISTS}"


def collect_signal_times(spark: SparkSession, folder: str) -> DataFrame:
    """Collect signal times per type, week and coin."""
    return join_week_lists(spark, folder).drop("signal_day_list")


COLLECT_SIGNAL_TIMES_SQL = f"SELECT * EXCLUDE (signal_day_list) FROM {sql.WEEK_LISTS}"


def collect_signal_days(spark: SparkSession, folder: str) -> DataFrame:
    """Collect weekdays per type, week and coin in time order, so Sunday (0) comes last."""
    return join_week_lists(spark, folder).drop("signal_time_list")


COLLECT_SIGNAL_DAYS_SQL = f"SELECT * EXCLUDE (signal_time_list) FROM {sql.WEEK_LISTS}"


def sort_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sort weekly rows lexicographically by `signal_time_list`, earliest signal first."""
    weekly_lists = join_week_lists(spark, folder)
    return ranking.sort_by_list(weekly_lists, "signal_time_list", "signal_type", *COIN)


SORT_BY_LIST_SQL = f"{JOIN_WEEK_LISTS_SQL} ORDER BY signal_time_list"


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the stored weekly record columns to match the relational schema."""
    return marts.rename_to_published_columns(
        Inputs(spark, folder).read(tables.WEEK_RECORDS)
    )


RENAME_COLUMNS_SQL = f"""
SELECT table_header, doc_id AS id, std_dt, coin_code AS coin_cd, korea_name AS kor_nm,
       english_name AS eng_nm, signal_time_list, signal_day_list, created_time
FROM week_records JOIN {sql.TYPES} USING (week_table)
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the header columns of the stored weekly records without reading the list columns."""
    return marts.headers(Inputs(spark, folder).read(tables.WEEK_RECORDS))


PROJECT_COLUMNS_SQL = WEEK_INFO_SQL


def explode_signal_times(spark: SparkSession, folder: str) -> DataFrame:
    """Explode weekly records into one row per signal time, keeping the stored week label."""
    return marts.time_details(Inputs(spark, folder).read(tables.WEEK_RECORDS))


EXPLODE_SIGNAL_TIMES_SQL = f"""
SELECT table_header, id, unnest(times) AS signal_time, std_dt FROM {sql.PUBLISHED_RECORDS}
"""


def explode_signal_days(spark: SparkSession, folder: str) -> DataFrame:
    """Explode weekly records into one row per weekday entry, keeping the stored week label."""
    return marts.day_details(Inputs(spark, folder).read(tables.WEEK_RECORDS))


EXPLODE_SIGNAL_DAYS_SQL = f"""
SELECT table_header, id, unnest(weekdays) AS signal_day, std_dt FROM {sql.PUBLISHED_RECORDS}
"""


def join_header_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Join published headers to their time detail rows."""
    read = Inputs(spark, folder).read
    return marts.join_details(read(tables.WEEK_HEADERS), read(tables.WEEK_TIME_DETAILS))


JOIN_HEADER_DETAIL_SQL = f"""
SELECT table_header, id, std_dt, coin_cd, kor_nm, eng_nm, signal_time FROM {sql.PUBLISHED_TIMES}
"""


def sort_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the time mart across all types by week (descending), Korean name and signal time."""
    read = Inputs(spark, folder).read
    mart = marts.time_mart(read(tables.WEEK_HEADERS), read(tables.WEEK_TIME_DETAILS))
    return mart.orderBy(
        *(direction(name) for name, direction in marts.PUBLISHED_ORDER.items())
    )


SORT_MART_SQL = (
    f"{WEEK_SIGNAL_TIME_SQL} ORDER BY std_dt DESC, kor_nm, signal_time NULLS FIRST"
)
