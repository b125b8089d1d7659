"""DuckDB SQL fragments shared across queries."""

COIN = "coin_code, korea_name, english_name"
COIN_NOT_NULL = (
    "coin_code IS NOT NULL AND korea_name IS NOT NULL AND english_name IS NOT NULL"
)
WEEK_LABEL = "(date_trunc('week', created_time)::DATE + 7)"
TIME_BUCKET = "time_bucket(INTERVAL 10 MINUTE, created_time)"
THROUGH_REPORT_DAY = "created_time < '2024-01-29'"
ON_REPORT_DAY = "created_time::DATE = '2024-01-28'"
REPORT_DAY = "DATE '2024-01-28' AS std_dt"
LOADED_AT = "TIMESTAMP '2024-01-29 00:15:00' AS created_time"


def coin_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the coin key for two table aliases."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in COIN.split(", ")
    )


def calendar_fields(month_override: str = "NULL") -> str:
    """Build the SELECT expressions for the five calendar columns."""
    return f"""created_time::DATE AS std_dt,
       coalesce({month_override}, month(created_time))::INT AS std_mon,
       strftime(created_time, '%w')::INT AS std_day,
       strftime(created_time, '%U')::INT AS std_week_ord,
       strftime(created_time, '%H:%M:%S') AS std_time"""


def hashed_id(columns: str) -> str:
    """Build a hashed ID from comma-separated columns. Values must not contain control characters."""
    parts = ", ".join(
        f"coalesce({c}::VARCHAR, chr(27) || '0')" for c in columns.split(", ")
    )
    return f"left(sha256(concat_ws(chr(31), {parts})), 24)"


TYPES = """(FROM (VALUES
    ('vol', 'week_vol_time', 'WEEK_VOL'),
    ('pumping', 'week_pumping_time', 'WEEK_PUMPING'),
    ('goldencross', 'week_golden_cross_time', 'WEEK_GOLDEN_CROSS'),
    ('deadcross', 'week_dead_cross_time', 'WEEK_DEAD_CROSS')
) AS types(signal_type, week_table, table_header))"""

RAW_ROWS = f"""(
    SELECT 'vol' AS kind, doc_id, vol_code AS signal_code, {COIN}, NULL::VARCHAR AS cross_type,
           created_time, received_time, NULL::INT AS own_month
    FROM raw_vol
    UNION ALL
    SELECT 'pumping', doc_id, pumping_code, {COIN}, NULL, created_time, received_time, std_mon
    FROM raw_pumping
    UNION ALL
    SELECT 'cross', doc_id, cross_code, {COIN}, cross_type, created_time, received_time, NULL
    FROM raw_cross
)"""

SIGNALS = f"""(
    SELECT if(kind = 'cross', cross_type, kind) AS signal_type, *
    FROM {RAW_ROWS}
    WHERE created_time IS NOT NULL
      AND (kind <> 'cross' OR cross_type IN ('goldencross', 'deadcross'))
)"""


def signals_of_type(signal_type: str) -> str:
    return f"(FROM {SIGNALS} WHERE signal_type = '{signal_type}')"


LATEST_TIMES = """max(created_time) FILTER (signal_type = 'goldencross') AS g,
           max(created_time) FILTER (signal_type = 'deadcross') AS d,
           max(created_time) FILTER (signal_type = 'pumping') AS p"""

LATEST = f"(SELECT {COIN}, {LATEST_TIMES} FROM {SIGNALS} WHERE {THROUGH_REPORT_DAY} GROUP BY ALL)"

SIGNAL_LIST_AGGREGATES = """list(created_time ORDER BY created_time) AS signal_time_list,
           list(dayofweek(created_time)::INT ORDER BY created_time) AS signal_day_list"""

WEEK_LISTS = f"""(
    SELECT signal_type, {WEEK_LABEL} AS std_dt, {COIN}, {SIGNAL_LIST_AGGREGATES}
    FROM {SIGNALS} WHERE {COIN_NOT_NULL} GROUP BY ALL
)"""

PUBLISHED_RECORDS = f"""(
    SELECT signal_type, table_header, doc_id AS id, std_dt, created_time,
           coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm,
           if(len(signal_time_list) > 0, signal_time_list, [NULL]) AS times,
           if(len(signal_day_list) > 0, signal_day_list, [NULL]) AS weekdays
    FROM week_records JOIN {TYPES} USING (week_table)
)"""

TIME_MART_COLUMNS = """id, std_dt, signal_type, signal_time,
       strftime(signal_time, '%Y-%m-%d') AS signal_dt,
       strftime(signal_time, '%H:%M:%S') AS signal_tm, coin_cd, kor_nm, eng_nm"""

PUBLISHED_TIMES = f"""(
    FROM week_headers
    JOIN week_time_details USING (table_header, id)
    JOIN {TYPES} USING (table_header)
)"""

TICKS = """(
    SELECT DISTINCT ON (tick_id) * FROM trade_ticks
    WHERE tick_time IS NOT NULL AND price > 0 AND volume > 0
)"""

BAR_AGGREGATES = """first(price ORDER BY tick_time, tick_id) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY tick_time, tick_id) AS close_price,
           sum(volume)::DECIMAL(28, 8) AS volume, count(*) AS tick_count"""

BARS = f"""(
    SELECT {COIN}, time_bucket(INTERVAL 10 MINUTE, tick_time) AS bar_time, {BAR_AGGREGATES}
    FROM {TICKS} GROUP BY ALL
)"""

CROSS_TYPE = """CASE WHEN lag(diff) OVER bars <= 0 AND diff > 0 THEN 'goldencross'
                WHEN lag(diff) OVER bars >= 0 AND diff < 0 THEN 'deadcross' END"""

FLAGGED_BARS = f"""(
    WITH summed AS (
        SELECT *, row_number() OVER bars AS n, lag(close_price) OVER bars AS previous_close,
               sum(close_price) OVER (bars ROWS 4 PRECEDING) AS short_sum,
               sum(close_price) OVER (bars ROWS 19 PRECEDING) AS long_sum,
               4 * short_sum - long_sum AS diff,
               sum(volume) OVER (bars ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier_volume
        FROM {BARS} WINDOW bars AS (PARTITION BY {COIN} ORDER BY bar_time)
    )
    SELECT *, bar_time + INTERVAL 10 MINUTE AS created_time,
           if(n > 20, {CROSS_TYPE}, NULL) AS cross_type,
           n > 20 AND 10 * volume >= earlier_volume AS is_spike,
           100 * close_price::DECIMAL(28, 4) >= 105 * previous_close::DECIMAL(28, 4) AS is_pump
    FROM summed WINDOW bars AS (PARTITION BY {COIN} ORDER BY bar_time)
)"""

SCREENED_SIGNALS = f"""(
    FROM (
        SELECT unnest([if(is_spike, 'vol', NULL), if(is_pump, 'pumping', NULL), cross_type])
               AS signal_type, {COIN}, created_time, close_price
        FROM {FLAGGED_BARS}
    ) WHERE signal_type IS NOT NULL
)"""


def days(start_date: str, end_date: str) -> str:
    """Build a date spine subquery from `start_date` through `end_date`, inclusive."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS std_dt)"
