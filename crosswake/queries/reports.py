"""Activity profiles and market-wide reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosswake.analytics import activity, market
from crosswake.domain import DEAD, GOLDEN, PUMPING
from crosswake.queries import fragments as sql
from crosswake.queries.defaults import HISTORY_END, HISTORY_START, REPORT_LABEL
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count signals by weekday for each coin and signal type, using the published detail rows."""
    read_table = Inputs(spark, folder).read
    return activity.weekday_profile(
        read_table(tables.WEEK_HEADERS), read_table(tables.WEEK_DAY_DETAILS)
    )


WEEKDAY_PROFILE_SQL = f"""
SELECT signal_type, coin_cd, kor_nm, eng_nm,
       count(*) FILTER (signal_day = 0) AS sun, count(*) FILTER (signal_day = 1) AS mon,
       count(*) FILTER (signal_day = 2) AS tue, count(*) FILTER (signal_day = 3) AS wed,
       count(*) FILTER (signal_day = 4) AS thu, count(*) FILTER (signal_day = 5) AS fri,
       count(*) FILTER (signal_day = 6) AS sat,
       list_position([sun, mon, tue, wed, thu, fri, sat],
                     greatest(sun, mon, tue, wed, thu, fri, sat)) - 1 AS busiest_day,
       count(DISTINCT std_dt) AS active_weeks
FROM (SELECT DISTINCT * FROM week_headers)
JOIN week_day_details USING (table_header, id)
JOIN {sql.TYPES} USING (table_header)
WHERE signal_day BETWEEN 0 AND 6
GROUP BY signal_type, coin_cd, kor_nm, eng_nm
"""


def time_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count signals across the market by type, weekday and time of day."""
    return activity.time_of_day_profile(Inputs(spark, folder).signals())


TIME_OF_DAY_PROFILE_SQL = f"""
SELECT signal_type, dayofweek(created_time)::INT AS std_day,
       strftime({sql.TIME_BUCKET}, '%H:%M') AS run_time,
       count(*) AS signal_count, count(DISTINCT ({sql.COIN})) AS coin_count,
       count(*) / sum(count(*)) OVER (PARTITION BY signal_type) AS share
FROM {sql.SIGNALS} WHERE {sql.COIN_NOT_NULL} GROUP BY signal_type, std_day, run_time
"""

_WEEKLY_COUNTS = f"""(
    SELECT signal_type, {sql.WEEK_LABEL} AS std_dt, {sql.COIN}, count(*) AS n,
           count(DISTINCT created_time::DATE) AS active_days
    FROM {sql.SIGNALS} WHERE {sql.COIN_NOT_NULL} GROUP BY ALL
)"""


def weekly_top_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten coins by signal count for each week and type, including ties."""
    return activity.top_coins(Inputs(spark, folder).signals())


WEEKLY_TOP_COINS_SQL = f"""
SELECT signal_type, std_dt, {sql.COIN}, rank() OVER (rivals ORDER BY n DESC) AS coin_rank,
       n AS signal_count, active_days, n / sum(n) OVER rivals AS share
FROM {_WEEKLY_COUNTS} WINDOW rivals AS (PARTITION BY signal_type, std_dt) QUALIFY coin_rank <= 10
"""


def week_over_week_change(
    spark: SparkSession, folder: str, last_label: date = REPORT_LABEL
) -> DataFrame:
    """Classify each coin's week-over-week change in signal count as new, gone, up, down or flat."""
    return activity.week_over_week(Inputs(spark, folder).signals(), last_label)


WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH active AS (
    SELECT *, std_dt - 7 * row_number() OVER (
        PARTITION BY signal_type, {sql.COIN} ORDER BY std_dt
    )::INT AS island
    FROM {_WEEKLY_COUNTS}
), this_week AS (
    SELECT *, count(*) OVER (PARTITION BY signal_type, {sql.COIN}, island ORDER BY std_dt) AS streak
    FROM active
), week_before AS (
    SELECT signal_type, std_dt + 7 AS std_dt, {sql.COIN}, n AS earlier FROM active
)
SELECT signal_type, std_dt, {sql.COIN}, coalesce(n, 0) AS signal_count,
       coalesce(earlier, 0) AS previous_count,
       CASE WHEN earlier IS NULL THEN 'new' WHEN n IS NULL THEN 'gone' WHEN n > earlier THEN 'up'
            WHEN n < earlier THEN 'down' ELSE 'flat' END AS trend,
       coalesce(streak, 0) AS streak_weeks
FROM this_week FULL JOIN week_before USING (signal_type, std_dt, {sql.COIN})
WHERE std_dt <= '2024-01-29'
"""


def signal_calendar_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count signals and distinct coins by day, week, month and overall, per type and for all types."""
    return activity.calendar_totals(Inputs(spark, folder).signals())


SIGNAL_CALENDAR_TOTALS_SQL = f"""
WITH placed AS (
    SELECT signal_type AS own_type, {sql.COIN}, unnest(['day', 'week', 'month', 'total']) AS grain,
           unnest([created_time, date_trunc('week', created_time),
                   date_trunc('month', created_time), NULL])::DATE AS period_start
    FROM {sql.SIGNALS}
)
SELECT grain, period_start, coalesce(own_type, 'all') AS signal_type, count(*) AS signal_count,
       count(DISTINCT ({sql.COIN})) AS coin_count
FROM placed GROUP BY grain, period_start, ROLLUP (own_type)
"""


def coin_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's end-of-day state transitions from golden crosses, pumps and dead crosses."""
    return market.state_changes(Inputs(spark, folder).signals(GOLDEN, DEAD, PUMPING))


COIN_STATE_CHANGES_SQL = f"""
WITH day_ends AS (
    SELECT std_dt, {sql.COIN}, {sql.LATEST_TIMES}
    FROM (SELECT DISTINCT created_time::DATE AS std_dt FROM {sql.SIGNALS})
    JOIN {sql.SIGNALS} ON created_time::DATE <= std_dt
    GROUP BY ALL
), changes AS (
    SELECT std_dt, {sql.COIN},
           CASE WHEN g IS NOT DISTINCT FROM d THEN 'none' WHEN g IS NULL OR d > g THEN 'dead'
                WHEN p > g THEN 'pumped' ELSE 'waiting' END AS new_state,
           lag(new_state, 1, 'none') OVER (PARTITION BY {sql.COIN} ORDER BY std_dt) AS old_state
    FROM day_ends QUALIFY old_state <> new_state
)
SELECT std_dt, {sql.COIN}, old_state, new_state,
       (std_dt - lag(std_dt) OVER (PARTITION BY {sql.COIN} ORDER BY std_dt))::INT AS days_in_old
FROM changes
"""


def market_breadth_daily(
    spark: SparkSession,
    folder: str,
    first: date = HISTORY_START,
    last: date = HISTORY_END,
) -> DataFrame:
    """Count the coins in the golden-cross and dead-cross states on each day."""
    return market.compute_market_breadth(
        Inputs(spark, folder).signals(GOLDEN, DEAD), first, last
    )


MARKET_BREADTH_DAILY_SQL = f"""
WITH day_ends AS (
    SELECT std_dt, {sql.COIN}, {sql.LATEST_TIMES}
    FROM {sql.days("2023-12-03", "2024-01-31")} JOIN {sql.SIGNALS} ON created_time::DATE <= std_dt
    GROUP BY ALL
), sides AS (
    SELECT std_dt, coalesce(g > d, g NOTNULL) AS golden, coalesce(d > g, d NOTNULL) AS dead,
           lag(golden, 1, false) OVER (PARTITION BY {sql.COIN} ORDER BY std_dt) AS was_golden
    FROM day_ends
)
SELECT std_dt, count(*) FILTER (golden) AS golden_coins, count(*) FILTER (dead) AS dead_coins,
       count(*) FILTER (golden AND NOT was_golden) AS turned_golden,
       golden_coins / nullif(golden_coins + dead_coins, 0) AS golden_share
FROM {sql.days("2023-12-04", "2024-01-31")} LEFT JOIN sides USING (std_dt) GROUP BY std_dt
"""


def market_wide_pumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find screener runs in which an unusually large number of coins pumped."""
    return market.find_market_wide_pumps(Inputs(spark, folder).signals(PUMPING))


MARKET_WIDE_PUMPS_SQL = f"""
WITH slots AS (
    SELECT {sql.TIME_BUCKET} AS slot_start, count(DISTINCT coin_code) AS coin_count,
           count(*) AS signal_count
    FROM raw_pumping WHERE coin_code IS NOT NULL AND created_time IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(coin_count) OVER day_before, 0) / 144 AS usual_count
FROM slots
WINDOW day_before AS (
    ORDER BY slot_start RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 10 MINUTE PRECEDING
)
QUALIFY coin_count >= 5 AND 144 * coin_count >= 3 * coalesce(sum(coin_count) OVER day_before, 0)
"""
