"""Queries that run each streaming job once over the available input files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from crosswake.domain import COIN, DEAD, GOLDEN, KINDS, PUBLISHED_COIN, PUMPING
from crosswake.functions.clock import timestamp_literal
from crosswake.functions.keys import coin_is_complete, translate_type
from crosswake.operators.frames import union_with_label
from crosswake.operators.weekly import LIST_COLUMNS, assign_week_labels
from crosswake.periods import Days
from crosswake.plans.daily import read_daily_rows, read_daily_signals
from crosswake.plans.screener import read_detected_signals
from crosswake.plans.weekly import read_weekly_records
from crosswake.queries import fragments as sql
from crosswake.queries.daily import DAILY_SIGNAL_COLUMNS, DAILY_SIGNALS_SQL
from crosswake.queries.screening import PRICE_BARS_SQL
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming import alerts, daily, schedule, screener, trades, weekly
from crosswake.streaming.runtime import await_all, get_last_completed_date


def stream_daily_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming raw files to the three daily tables exactly once and return their union."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark, "stream")
    await_all(
        daily.append_daily(inputs.stream(tables.raw(k)), k, warehouse) for k in KINDS
    )
    return read_daily_rows(warehouse).select(*DAILY_SIGNAL_COLUMNS)


STREAM_DAILY_SIGNALS_SQL = DAILY_SIGNALS_SQL


def stream_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up on-time signals into weekly records for every closed week."""
    warehouse = Warehouse.temporary(spark, "stream")
    weekly.roll_up_closed_weeks(
        Inputs(spark, folder).signal_stream(), warehouse
    ).awaitTermination()
    signal_type = translate_type("week_table", "signal_type")
    return read_weekly_records(warehouse).select(
        signal_type, "std_dt", *COIN, *LIST_COLUMNS
    )


STREAM_WEEKLY_ROLLUP_SQL = f"""
SELECT signal_type, {sql.WEEK_LABEL} AS std_dt, {sql.COIN}, {sql.SIGNAL_LIST_AGGREGATES}
FROM {sql.SIGNALS}
WHERE {sql.COIN_NOT_NULL} AND received_time < std_dt + INTERVAL 5 MINUTE
  AND std_dt + INTERVAL 5 MINUTE <= (SELECT max(received_time) FROM {sql.SIGNALS})
GROUP BY ALL
"""


def stream_signal_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each coin's latest cross and pump timestamps and its snapshot membership."""
    warehouse = Warehouse.temporary(spark, "stream")
    signals = Inputs(spark, folder).signal_stream(GOLDEN, DEAD, PUMPING)
    daily.track_coin_state(signals, warehouse).awaitTermination()
    return daily.get_coin_state(warehouse)


STREAM_SIGNAL_STATE_SQL = f"""
SELECT {sql.COIN}, g AS golden_cross_time, d AS dead_cross_time, p AS pumping_time,
       coalesce(d > g, false) AS in_cross_snapshots,
       CASE WHEN d > g AND p > g THEN 'pumping_yet'
            WHEN d > g AND p < g AND p::DATE >= min(g::DATE) FILTER (d > g) OVER ()
                THEN 'pumping_not_yet' END AS pump_snapshot
FROM (SELECT {sql.COIN}, {sql.LATEST_TIMES} FROM {sql.SIGNALS} WHERE kind <> 'vol' GROUP BY ALL)
"""


def stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain ten-minute bars from the trade stream, handling redeliveries and late trades."""
    warehouse = Warehouse.temporary(spark, "stream")
    ticks = Inputs(spark, folder).stream(tables.TRADE_TICKS)
    trades.maintain_price_bars(ticks, warehouse).awaitTermination()
    return warehouse.read(trades.PRICE_BARS).drop(*trades.PRICE_BARS.partition_by)


STREAM_PRICE_BARS_SQL = PRICE_BARS_SQL


def stream_screener(spark: SparkSession, folder: str) -> DataFrame:
    """Detect signals in every closed ten-minute bar of the trade stream."""
    warehouse = Warehouse.temporary(spark, "stream")
    ticks = Inputs(spark, folder).stream(tables.TRADE_TICKS)
    screener.screen_live(ticks, warehouse).awaitTermination()
    return read_detected_signals(warehouse).select(
        "signal_type", *COIN, "created_time", "close_price"
    )


STREAM_SCREENER_SQL = f"""
SELECT * FROM {sql.SCREENED_SIGNALS} WHERE created_time <= (SELECT max(tick_time) FROM {sql.TICKS})
"""


def stream_golden_pump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for every pump within six hours after a golden cross for the same coin."""
    warehouse = Warehouse.temporary(spark, "stream")
    signals = Inputs(spark, folder).signal_stream(GOLDEN, PUMPING)
    alerts.alert_on_pumps_after_golden(signals, warehouse).awaitTermination()
    return warehouse.read(alerts.PUMP_ALERTS).drop(*alerts.PUMP_ALERTS.partition_by)


STREAM_GOLDEN_PUMP_ALERTS_SQL = f"""
SELECT p.doc_id, p.coin_code, p.korea_name, p.english_name,
       max(g.created_time) AS golden_cross_time, p.created_time AS pumping_time
FROM raw_pumping p
JOIN raw_cross g ON {sql.coin_join_condition("p", "g")} AND g.cross_type = 'goldencross'
    AND g.created_time < p.created_time AND g.created_time >= p.created_time - INTERVAL 6 HOUR
GROUP BY ALL
"""


def stream_busy_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Flag one-hour windows, sliding by ten minutes, in which a coin has at least five signals."""
    warehouse = Warehouse.temporary(spark, "stream")
    alerts.flag_busy_coins(
        Inputs(spark, folder).signal_stream(), warehouse
    ).awaitTermination()
    return warehouse.read(alerts.BUSY_WINDOWS).drop(*alerts.BUSY_WINDOWS.partition_by)


STREAM_BUSY_COINS_SQL = f"""
SELECT {sql.COIN}, {sql.TIME_BUCKET} - to_minutes(minutes_back) AS window_start, count(*) AS signal_count,
       count(*) FILTER (signal_type = 'pumping') AS pump_count
FROM (SELECT *, unnest(range(0, 60, 10)) AS minutes_back FROM {sql.SIGNALS})
GROUP BY ALL HAVING count(*) >= 5
"""


def stream_week_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed weekly records into the time mart, keeping the latest version of each."""
    warehouse = Warehouse.temporary(spark, "stream")
    records = Inputs(spark, folder).stream(tables.WEEK_RECORDS)
    weekly.publish_newest_records(records, warehouse).awaitTermination()
    return warehouse.read(tables.TIME_MART)


STREAM_WEEK_PUBLISH_SQL = f"""
WITH newest AS (
    FROM {sql.PUBLISHED_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY signal_type, std_dt, coin_cd, kor_nm, eng_nm
        ORDER BY created_time DESC, id DESC
    ) = 1
)
SELECT {sql.TIME_MART_COLUMNS} FROM (SELECT *, unnest(times) AS signal_time FROM newest)
"""


def _read_mart(warehouse: Warehouse, table: tables.Table) -> DataFrame:
    return warehouse.read(table).withColumnsRenamed(dict(zip(PUBLISHED_COIN, COIN)))


def trace_signal_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each detected signal with its daily load date and published week label."""
    loaded = read_daily_rows(warehouse).selectExpr("signal_code", "std_dt AS loaded_dt")
    published = _read_mart(warehouse, tables.TIME_MART).withColumnsRenamed(
        {"signal_time": "created_time", "std_dt": "published_dt"}
    )
    join_keys = ["signal_type", *COIN, "created_time"]
    return (
        read_detected_signals(warehouse)
        .join(loaded.hint("merge"), "signal_code", "left")
        .join(published.hint("merge"), join_keys, "left")
        .select(*join_keys, "loaded_dt", "published_dt")
    )


def live_screener_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the trade stream and return each signal's lineage."""
    warehouse = Warehouse.temporary(spark, "stream")
    ticks = Inputs(spark, folder).stream(tables.TRADE_TICKS)
    schedule.run_from_trades(ticks, warehouse).awaitTermination()
    return trace_signal_lineage(warehouse)


LIVE_SCREENER_TO_MARTS_SQL = f"""
SELECT signal_type, {sql.COIN}, created_time,
       if(created_time::DATE < clock::DATE, created_time::DATE, NULL) AS loaded_dt,
       if({sql.WEEK_LABEL} + INTERVAL 15 MINUTE <= clock AND {sql.COIN_NOT_NULL}, {sql.WEEK_LABEL}, NULL)
           AS published_dt
FROM (SELECT *, (SELECT max(tick_time) FROM {sql.TICKS}) AS clock FROM ({STREAM_SCREENER_SQL}))
"""


def reconcile_cutover(warehouse: Warehouse, switch: datetime) -> DataFrame:
    """Count backfilled, on-time and late signals and mart rows per type, closed week and coin."""
    closed_weeks = Days.through(
        get_last_completed_date(warehouse, weekly.WEEK_CLOSE_PROGRESS)
    )
    backfilled = read_daily_signals(warehouse).filter(
        col("received_time") < timestamp_literal(switch)
    )
    sources = {
        "backfilled_count": assign_week_labels(backfilled, closed_weeks),
        "timely_count": warehouse.read(weekly.ON_TIME_SIGNALS, closed_weeks),
        "late_count": warehouse.read(weekly.LATE_SIGNALS),
        "time_rows": _read_mart(warehouse, tables.TIME_MART),
        "day_rows": _read_mart(warehouse, tables.DAY_MART),
    }
    counts = [count_if(col("part") == metric).alias(metric) for metric in sources]
    valid_rows = union_with_label(sources, "part").filter(coin_is_complete())
    by_record = valid_rows.groupBy("signal_type", "std_dt", *COIN)
    return by_record.agg(*counts, F.max("signal_time").alias("last_time"))


def backfill_then_stream(
    spark: SparkSession, folder: str, switch: datetime = datetime(2024, 1, 3, 12)
) -> DataFrame:
    """Backfill, cut over to streaming, merge late signals, then reconcile against the marts."""
    warehouse = Warehouse.temporary(spark, "stream")
    await_all(
        schedule.backfill_and_start_streams(Inputs(spark, folder), warehouse, switch)
    )
    weekly.merge_late_signals(warehouse, publishing=True)
    return reconcile_cutover(warehouse, switch)


BACKFILL_THEN_STREAM_SQL = f"""
WITH signals AS (
    SELECT *, {sql.WEEK_LABEL} AS std_dt, std_dt + INTERVAL 5 MINUTE AS closing,
           received_time >= '2024-01-03 12:00' AS is_streamed
    FROM {sql.SIGNALS} QUALIFY closing <= max(received_time) OVER ()
)
SELECT signal_type, std_dt, {sql.COIN}, count(*) FILTER (NOT is_streamed) AS backfilled_count,
       count(*) FILTER (is_streamed AND received_time < closing) AS timely_count,
       count(*) FILTER (is_streamed AND received_time >= closing) AS late_count,
       count(*) AS time_rows, count(*) AS day_rows, max(created_time) AS last_time
FROM signals WHERE {sql.COIN_NOT_NULL} GROUP BY ALL
"""
