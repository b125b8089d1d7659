"""Ingestion, cleaning and audit queries for the feeds and the published tables."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswake.analytics import audits
from crosswake.functions.clock import timestamp_literal
from crosswake.operators.bars import price_bars
from crosswake.operators.detectors import detect_all_signals
from crosswake.plans import ingest, latest
from crosswake.queries import fragments as sql
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse


def ingest_signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON lines and report whether each was stored, superseded or rejected."""
    lines = Inputs(spark, folder).read(tables.SIGNAL_LINES)
    return ingest.ingest_lines(lines, Warehouse.temporary(spark, "ingest"))


_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM signal_lines
)"""

INGEST_SIGNAL_LINES_SQL = rf"""
WITH fields AS (
    SELECT line_id, kind, received_time, doc, doc ->> '_id' AS doc_id,
           doc ->> (kind || 'Code') AS signal_code, doc ->> 'coinCode' AS coin_code,
           doc ->> 'koreaName' AS korea_name, doc ->> 'englishName' AS english_name,
           doc ->> 'type' AS cross_type,
           try_cast(regexp_extract(
               doc ->> 'createdTime', '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?$'
           ) AS TIMESTAMP) AS created_time
    FROM {_DOCUMENTS}
), checked AS (
    SELECT *, CASE WHEN coalesce(kind, '') NOT IN ('pumping', 'vol', 'cross') THEN 'bad_kind'
                   WHEN doc IS NULL THEN 'bad_json'
                   WHEN doc_id IS NULL THEN 'no_id'
                   WHEN created_time IS NULL THEN 'bad_time'
                   WHEN kind = 'cross'
                    AND coalesce(cross_type, '') NOT IN ('goldencross', 'deadcross') THEN 'bad_type'
              END AS fault
    FROM fields
)
SELECT line_id, kind,
       if(row_number() OVER (PARTITION BY kind, doc_id ORDER BY received_time DESC, line_id DESC)
          = 1, 'stored', 'superseded') AS status,
       doc_id, signal_code, {sql.COIN}, cross_type, created_time
FROM checked WHERE fault IS NULL
UNION ALL BY NAME
SELECT line_id, kind, fault AS status FROM checked WHERE fault IS NOT NULL
"""


def signal_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift: frequency and first and last seen times per field and JSON type."""
    return audits.profile_json_fields(Inputs(spark, folder).read(tables.SIGNAL_LINES))


SIGNAL_FIELD_CENSUS_SQL = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS total FROM {_DOCUMENTS} WHERE doc IS NOT NULL
)
SELECT kind, field.key AS field_name,
       CASE WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(DISTINCT line_id) AS line_count, min(received_time) AS first_seen,
       max(received_time) AS last_seen, count(DISTINCT line_id) / max(total) AS share
FROM objects, json_each(doc) AS field
GROUP BY ALL
"""


def signal_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that downstream jobs would drop, and count them by received date."""
    raw_rows = Inputs(spark, folder).raw_rows()
    return ingest.check_quality(raw_rows, Warehouse.temporary(spark, "quality"))


SIGNAL_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
    SELECT *, created_time IS NULL AS timeless, NOT ({sql.COIN_NOT_NULL}) AS nameless,
           kind = 'cross' AND coalesce(cross_type, '') NOT IN ('goldencross', 'deadcross')
               AS typeless
    FROM {sql.RAW_ROWS}
)
SELECT kind, received_time::DATE AS received_dt, count(*) AS row_count,
       count(*) FILTER (timeless) AS null_time, count(*) FILTER (nameless) AS incomplete_coin,
       count(*) FILTER (typeless) AS bad_type,
       count(*) FILTER (timeless OR nameless OR typeless) AS rejected,
       count(*) FILTER (received_time::DATE > created_time::DATE) AS late
FROM flagged GROUP BY ALL
"""


def dedup_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the unified signals table, removing duplicates caused by writer retries."""
    warehouse = Warehouse.temporary(spark, "signals")
    ingest.store_unified_signals(Inputs(spark, folder).signals(), warehouse)
    return warehouse.read(ingest.UNIFIED_SIGNALS).drop("std_dt")


DEDUP_SIGNALS_SQL = f"""
SELECT signal_type, doc_id, signal_code, {sql.COIN}, created_time, received_time,
       count(*) OVER retries AS copies
FROM {sql.SIGNALS}
WINDOW retries AS (PARTITION BY signal_type, signal_code, {sql.COIN}, created_time)
QUALIFY row_number() OVER (retries ORDER BY received_time, doc_id) = 1
"""


def latest_signal_upsert(
    spark: SparkSession,
    folder: str,
    borders: tuple[datetime, ...] = (datetime(2024, 1, 22), datetime(2024, 1, 29)),
) -> DataFrame:
    """Load each coin's latest signal times up to the first batch boundary, then upsert later batches."""
    signals = Inputs(spark, folder).signals()
    received_time = col("received_time")
    warehouse = Warehouse.temporary(spark, "latest")
    latest.initialise(
        signals.filter(received_time < timestamp_literal(borders[0])), warehouse
    )
    for start, end in pairwise([*borders, None]):
        batch = signals.filter(received_time >= timestamp_literal(start))
        latest.merge(
            batch.filter(received_time < timestamp_literal(end)) if end else batch,
            warehouse,
        )
    return latest.read_latest(warehouse)


LATEST_SIGNAL_UPSERT_SQL = f"""
SELECT *, CASE WHEN initial_time IS NULL THEN 'inserted'
               WHEN latest_time > initial_time THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT signal_type, {sql.COIN},
           max(created_time) FILTER (received_time < '2024-01-22') AS initial_time,
           max(created_time) AS latest_time
    FROM {sql.SIGNALS} GROUP BY ALL
)
"""


def load_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the scheduler log to count signals that append-only daily loads missed or duplicated."""
    inputs = Inputs(spark, folder)
    return audits.load_audit(inputs.raw_rows(), inputs.read(tables.LOAD_RUNS))


LOAD_RUN_AUDIT_SQL = f"""
WITH per_row AS (
    SELECT r.kind, r.doc_id, r.created_time::DATE AS std_dt, count(run_id) AS runs,
           count(run_id) FILTER (received_time <= start_time + INTERVAL 9 HOUR) AS appends
    FROM {sql.RAW_ROWS} r
    LEFT JOIN (FROM load_runs WHERE run_state = 'success' AND start_time IS NOT NULL) l
        ON l.kind = r.kind AND (interval_start + INTERVAL 9 HOUR)::DATE = r.created_time::DATE
    WHERE created_time IS NOT NULL GROUP BY ALL
)
SELECT kind, std_dt, count(*) AS raw_rows, max(runs) AS good_runs,
       sum(appends)::BIGINT AS stored_rows, count(*) FILTER (appends = 0) AS missed_rows,
       count(*) FILTER (appends > 1) AS doubled_rows
FROM per_row GROUP BY ALL
"""


def header_detail_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find published records that are incomplete, duplicated or internally inconsistent."""
    published_tables = (
        tables.WEEK_HEADERS,
        tables.WEEK_TIME_DETAILS,
        tables.WEEK_DAY_DETAILS,
    )
    return audits.publish_audit(*map(Inputs(spark, folder).read, published_tables))


HEADER_DETAIL_AUDIT_SQL = """
WITH headers AS (
    SELECT table_header, id, count(*) AS n FROM week_headers GROUP BY ALL
), times AS (
    SELECT table_header, id, list_sort(list(dayofweek(signal_time))) AS by_time
    FROM week_time_details GROUP BY ALL
), weekdays AS (
    SELECT table_header, id, list_sort(list(signal_day)) AS by_day
    FROM week_day_details GROUP BY ALL
), counted AS (
    SELECT *, coalesce(n, 0) AS header_rows, coalesce(len(by_time), 0) AS time_rows,
           coalesce(len(by_day), 0) AS day_rows
    FROM headers
    FULL JOIN times USING (table_header, id)
    FULL JOIN weekdays USING (table_header, id)
)
SELECT table_header, id,
       CASE WHEN header_rows = 0 THEN 'no_header'
            WHEN header_rows > 1 THEN 'repeated_header'
            WHEN time_rows = 0 OR day_rows = 0 THEN 'missing_details'
            WHEN time_rows <> day_rows THEN 'count_mismatch'
            WHEN by_time IS DISTINCT FROM by_day THEN 'weekday_mismatch' END AS fault,
       header_rows, time_rows, day_rows
FROM counted WHERE fault IS NOT NULL
"""


def screener_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of at least three consecutive screener runs with no records for any coin."""
    return audits.find_outages(Inputs(spark, folder).raw_rows())


SCREENER_OUTAGES_SQL = f"""
SELECT slot + INTERVAL 10 MINUTE AS outage_start, lead(slot) OVER slots AS outage_end,
       date_diff('minute', outage_start, outage_end) // 10 AS missed_runs,
       n AS rows_before, lead(n) OVER slots AS rows_after
FROM (SELECT {sql.TIME_BUCKET} AS slot, count(*) AS n FROM {sql.RAW_ROWS} WHERE slot NOTNULL GROUP BY ALL)
WINDOW slots AS (ORDER BY slot) QUALIFY missed_runs >= 3
"""


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between recorded signals and those recomputed from trades, by day and type."""
    inputs = Inputs(spark, folder)
    return audits.screener_agreement(
        inputs.signals(), detect_all_signals(price_bars(inputs.ticks()))
    )


DETECTOR_AGREEMENT_SQL = f"""
WITH stored AS (SELECT DISTINCT signal_type, {sql.COIN}, {sql.TIME_BUCKET} AS mark FROM {sql.SIGNALS}),
found AS (SELECT DISTINCT signal_type, {sql.COIN}, {sql.TIME_BUCKET} AS mark FROM {sql.SCREENED_SIGNALS}),
entries AS (
    SELECT 'stored' AS side, * FROM stored
    UNION ALL SELECT 'found', * FROM found
    UNION ALL SELECT 'both', * FROM (FROM stored INTERSECT FROM found)
)
SELECT signal_type, mark::DATE AS std_dt, count(*) FILTER (side = 'stored') AS recorded,
       count(*) FILTER (side = 'found') AS recomputed, count(*) FILTER (side = 'both') AS matched,
       matched / (recorded + recomputed - matched) AS agreement
FROM entries GROUP BY signal_type, std_dt
"""
