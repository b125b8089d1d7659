"""Queries for inspecting each derived field across all input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from crosswake.domain import COIN
from crosswake.functions import calendar, keys
from crosswake.functions.clock import WEEK, interval_literal
from crosswake.operators.daily import with_calendar_fields
from crosswake.queries import fragments as sql
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs


def _derive_raw_fields(spark: SparkSession, folder: str, **fields: Column) -> DataFrame:
    raw_rows = Inputs(spark, folder).raw_rows()
    return raw_rows.select("kind", "doc_id", "created_time").withColumns(fields)


def _derive_raw_fields_sql(field_expr: str) -> str:
    return f"SELECT kind, doc_id, created_time, {field_expr} FROM {sql.RAW_ROWS}"


def std_date(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the date that each raw row is loaded under."""
    return _derive_raw_fields(spark, folder, std_dt=calendar.date_of("created_time"))


STD_DATE_SQL = _derive_raw_fields_sql("created_time::DATE AS std_dt")


def std_month(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each raw row's month (1 to 12)."""
    return _derive_raw_fields(spark, folder, std_mon=calendar.month_of("created_time"))


STD_MONTH_SQL = _derive_raw_fields_sql("month(created_time)::INT AS std_mon")


def std_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each raw row's weekday (Sunday = 0)."""
    return _derive_raw_fields(
        spark, folder, std_day=calendar.weekday_of("created_time")
    )


STD_WEEKDAY_SQL = _derive_raw_fields_sql("strftime(created_time, '%w')::INT AS std_day")


def std_week_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each raw row's week of the year (0 to 53), with weeks starting on Sunday."""
    return _derive_raw_fields(
        spark, folder, std_week_ord=calendar.week_ordinal_of("created_time")
    )


STD_WEEK_ORDINAL_SQL = _derive_raw_fields_sql(
    "strftime(created_time, '%U')::INT AS std_week_ord"
)


def std_time(spark: SparkSession, folder: str) -> DataFrame:
    """Format each raw row's time of day as HH:mm:ss."""
    return _derive_raw_fields(
        spark, folder, std_time=calendar.time_text("created_time")
    )


STD_TIME_SQL = _derive_raw_fields_sql("strftime(created_time, '%H:%M:%S') AS std_time")


def previous_monday(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the rollup start date for a run on each raw row's date: the previous week's Monday."""
    return _derive_raw_fields(
        spark, folder, monday=calendar.week_monday("created_time", weeks_back=1)
    )


PREVIOUS_MONDAY_SQL = _derive_raw_fields_sql(
    "date_trunc('week', created_time)::DATE - 7 AS monday"
)


def enrich_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Prepend the five calendar fields to raw pumps; the source `std_mon` takes precedence."""
    return with_calendar_fields(Inputs(spark, folder).read(tables.raw("pumping")))


ENRICH_CALENDAR_SQL = f"""
SELECT {sql.calendar_fields("raw_pumping.std_mon")}, * EXCLUDE (std_mon) FROM raw_pumping
"""


def _aggregate_by_period(spark: SparkSession, folder: str, period: Column) -> DataFrame:
    return (
        Inputs(spark, folder)
        .signals()
        .groupBy("signal_type", period.alias("std_dt"))
        .agg(
            count("*").alias("signal_count"),
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
        )
    )


def _aggregate_by_period_sql(period: str) -> str:
    return f"""
SELECT signal_type, {period} AS std_dt, count(*) AS signal_count,
       min(created_time) AS first_time, max(created_time) AS last_time
FROM {sql.SIGNALS} GROUP BY ALL
"""


def tumbling_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate signals by type and day."""
    return _aggregate_by_period(spark, folder, calendar.date_of("created_time"))


TUMBLING_DAY_SQL = _aggregate_by_period_sql("created_time::DATE")


def tumbling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate signals by type and week label."""
    return _aggregate_by_period(spark, folder, calendar.week_label("created_time"))


TUMBLING_WEEK_SQL = _aggregate_by_period_sql(sql.WEEK_LABEL)


def shift_to_local(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each logged run's UTC interval to local time and count the raw rows for that date."""
    inputs = Inputs(spark, folder)
    local_start = calendar.to_local("interval_start")
    runs = inputs.read(tables.LOAD_RUNS).select(
        "run_id",
        "kind",
        local_start.alias("local_start"),
        (local_start + interval_literal(WEEK)).alias("week_later"),
        calendar.date_of(local_start).alias("std_dt"),
    )
    rows_by_day = inputs.raw_rows().groupBy(
        "kind", calendar.date_of("created_time").alias("std_dt")
    )
    return runs.join(rows_by_day.count(), ["kind", "std_dt"], "left").select(
        *runs.columns, zeroifnull("count").alias("raw_rows")
    )


SHIFT_TO_LOCAL_SQL = f"""
WITH runs AS (
    SELECT run_id, kind, interval_start + INTERVAL 9 HOUR AS local_start,
           local_start + INTERVAL 7 DAY AS week_later, local_start::DATE AS std_dt
    FROM load_runs
)
SELECT runs.*, count(doc_id) AS raw_rows
FROM runs LEFT JOIN {sql.RAW_ROWS} r ON r.kind = runs.kind AND created_time::DATE = std_dt
GROUP BY ALL
"""


def split_signal_time(spark: SparkSession, folder: str) -> DataFrame:
    """Split each published signal timestamp into the time mart's date and time strings."""
    formatted_columns = {
        "signal_dt": calendar.date_text("signal_time"),
        "signal_tm": calendar.time_text("signal_time"),
    }
    return (
        Inputs(spark, folder)
        .read(tables.WEEK_TIME_DETAILS)
        .withColumns(formatted_columns)
    )


SPLIT_SIGNAL_TIME_SQL = """
SELECT *, strftime(signal_time, '%Y-%m-%d') AS signal_dt,
       strftime(signal_time, '%H:%M:%S') AS signal_tm
FROM week_time_details
"""


def signal_type_label(spark: SparkSession, folder: str) -> DataFrame:
    """Map each published header to its signal type, or null if the table is unknown."""
    headers = Inputs(spark, folder).read(tables.WEEK_HEADERS)
    return headers.select(
        "id", "table_header", keys.translate_type("table_header", "signal_type")
    )


SIGNAL_TYPE_LABEL_SQL = f"""
SELECT id, table_header, signal_type FROM week_headers LEFT JOIN {sql.TYPES} USING (table_header)
"""


def weekly_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored weekly record's deterministic rollup ID from its type, week and coin."""
    signal_type = keys.translate_type("week_table", "signal_type")
    deterministic_id = keys.stable_id(signal_type, "std_dt", *COIN).alias(
        "repeatable_id"
    )
    return (
        Inputs(spark, folder)
        .read(tables.WEEK_RECORDS)
        .select("doc_id", deterministic_id)
    )


WEEKLY_ROW_ID_SQL = f"""
SELECT doc_id, {sql.hashed_id(f"signal_type, std_dt, {sql.COIN}")} AS repeatable_id
FROM week_records LEFT JOIN {sql.TYPES} USING (week_table)
"""
