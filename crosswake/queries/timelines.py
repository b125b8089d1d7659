"""Queries for per-coin signal sequences and subsequent price returns."""

from pyspark.sql import DataFrame, SparkSession

from crosswake.analytics import returns, sequences
from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING, VOL
from crosswake.operators.cooldown import cooldown_alerts
from crosswake.queries import fragments as sql
from crosswake.sources.inputs import Inputs


def signal_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each coin's signals, starting a new session after a gap of over 30 minutes."""
    return sequences.sessionize_signals(Inputs(spark, folder).signals())


SIGNAL_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, created_time - lag(created_time) OVER (PARTITION BY {sql.COIN} ORDER BY created_time)
              > INTERVAL 30 MINUTE AS opens
    FROM {sql.SIGNALS}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {sql.COIN} ORDER BY created_time) AS burst
    FROM gaps
)
SELECT {sql.COIN}, min(created_time) AS start_time, max(created_time) AS end_time,
       count(*) AS signal_count, list_sort(list(DISTINCT signal_type)) AS signal_types
FROM numbered GROUP BY {sql.COIN}, burst
"""


def golden_to_first_pump(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first pump between each golden cross and the next dead cross, with elapsed time."""
    return sequences.first_pump_after_golden(
        Inputs(spark, folder).signals(GOLDEN, DEAD, PUMPING)
    )


GOLDEN_TO_FIRST_PUMP_SQL = f"""
WITH crosses AS (
    SELECT doc_id, {sql.COIN}, created_time AS golden_cross_time,
           (SELECT min(d.created_time) FROM raw_cross d
            WHERE {sql.coin_join_condition("d", "g")} AND d.cross_type = 'deadcross'
              AND d.created_time > g.created_time) AS next_dead_time
    FROM {sql.signals_of_type("goldencross")} g
), pumped AS (
    SELECT *, (SELECT min(p.created_time) FROM raw_pumping p
               WHERE {sql.coin_join_condition("p", "g")} AND p.created_time > golden_cross_time
                 AND p.created_time < coalesce(next_dead_time, 'infinity')) AS first_pump_time
    FROM crosses g
)
SELECT *, (epoch_us(first_pump_time) - epoch_us(golden_cross_time)) // 1000 AS wait_ms FROM pumped
"""


def cross_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Build each coin's golden and dead cross regimes, with pump and volume signal counts."""
    return sequences.build_regimes(Inputs(spark, folder).signals())


def _regimes_sql(keys: str) -> str:
    return f"""(
    WITH clear AS (
        SELECT {keys}, min(cross_type) AS cross_type, created_time AS start_time
        FROM {sql.SIGNALS} WHERE kind = 'cross' GROUP BY ALL HAVING count(DISTINCT signal_type) = 1
    ), turns AS (
        FROM clear
        QUALIFY cross_type <> lag(cross_type, 1, '') OVER (PARTITION BY {keys} ORDER BY start_time)
    )
    SELECT *, lead(start_time) OVER (PARTITION BY {keys} ORDER BY start_time) AS end_time FROM turns
)"""


CROSS_REGIMES_SQL = f"""
SELECT r.*, count(*) FILTER (signal_type = 'pumping') AS pump_count,
       count(*) FILTER (signal_type = 'vol') AS vol_count
FROM {_regimes_sql(sql.COIN)} r
JOIN {sql.SIGNALS} s ON {sql.coin_join_condition("r", "s")}
    AND created_time >= start_time AND created_time < coalesce(end_time, 'infinity')
GROUP BY ALL
"""


def volume_before_pump(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the coin's volume signals in the hour before each pump."""
    return sequences.volume_before_pumps(Inputs(spark, folder).signals(PUMPING, VOL))


VOLUME_BEFORE_PUMP_SQL = f"""
SELECT p.doc_id, p.coin_code, p.korea_name, p.english_name, p.created_time AS pumping_time,
       count(v.doc_id) AS vol_count, min(v.created_time) AS first_vol_time,
       max(v.created_time) AS last_vol_time
FROM raw_pumping p
LEFT JOIN raw_vol v ON {sql.coin_join_condition("p", "v")}
    AND v.created_time >= p.created_time - INTERVAL 1 HOUR AND v.created_time < p.created_time
WHERE p.created_time IS NOT NULL GROUP BY ALL
"""


def signal_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel stage reached per coin and week: volume signal, golden cross, then pump."""
    return sequences.build_weekly_funnel(
        Inputs(spark, folder).signals(VOL, GOLDEN, PUMPING)
    )


SIGNAL_FUNNEL_SQL = f"""
WITH weeks AS (
    SELECT {sql.WEEK_LABEL} AS std_dt, {sql.COIN},
           min(created_time) FILTER (signal_type = 'vol') AS vol_time,
           list(created_time) FILTER (signal_type = 'goldencross') AS crosses,
           list(created_time) FILTER (signal_type = 'pumping') AS pumps
    FROM {sql.SIGNALS} WHERE {sql.COIN_NOT_NULL} GROUP BY ALL HAVING vol_time IS NOT NULL
), crossed AS (
    SELECT *, list_min([t FOR t IN crosses IF t > vol_time]) AS golden_cross_time FROM weeks
)
SELECT std_dt, {sql.COIN}, vol_time, golden_cross_time,
       list_min([t FOR t IN pumps IF t > golden_cross_time]) AS pumping_time,
       1 + (golden_cross_time NOTNULL)::INT + (pumping_time NOTNULL)::INT AS stage
FROM crossed
"""


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts per coin and type, with a one-hour cooldown from the last alert sent."""
    return cooldown_alerts(
        Inputs(spark, folder).signals(), ["signal_type", *COIN], "created_time"
    )


ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE series AS (
    SELECT signal_type, {sql.COIN}, list(created_time ORDER BY created_time) AS ahead
    FROM {sql.SIGNALS} GROUP BY ALL
), alerts AS (
    SELECT *, 1::BIGINT AS alert_no FROM series
    UNION ALL
    SELECT signal_type, {sql.COIN}, [t FOR t IN ahead IF t >= ahead[1] + INTERVAL 1 HOUR],
           alert_no + 1
    FROM alerts WHERE ahead[-1] >= ahead[1] + INTERVAL 1 HOUR
)
SELECT signal_type, {sql.COIN}, ahead[1] AS alert_time, alert_no,
       len([t FOR t IN ahead IF t < ahead[1] + INTERVAL 1 HOUR]) AS signal_count
FROM alerts
"""

_PRICES = f"""(
    SELECT coin_code, tick_time, arg_max(price, tick_id) AS price FROM {sql.TICKS} GROUP BY ALL
)"""


def signal_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recorded signal's as-of price and its one-hour and one-day forward returns."""
    inputs = Inputs(spark, folder)
    return returns.forward_returns(inputs.signals(), inputs.ticks())


SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH prices AS {_PRICES}
SELECT signal_type, doc_id, s.coin_code, created_time,
       a.price AS price_at, h.price AS price_1h, d.price AS price_24h,
       h.price::DOUBLE / a.price AS ratio_1h, d.price::DOUBLE / a.price AS ratio_24h
FROM {sql.SIGNALS} s
ASOF LEFT JOIN prices a ON s.coin_code = a.coin_code AND created_time >= a.tick_time
ASOF LEFT JOIN prices h
    ON s.coin_code = h.coin_code AND created_time + INTERVAL 1 HOUR >= h.tick_time
ASOF LEFT JOIN prices d
    ON s.coin_code = d.coin_code AND created_time + INTERVAL 1 DAY >= d.tick_time
WHERE s.coin_code IS NOT NULL
"""


def cross_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize per-coin returns from each recorded golden cross to the next dead cross."""
    inputs = Inputs(spark, folder)
    return returns.summarize_round_trips(inputs.signals(GOLDEN, DEAD), inputs.ticks())


CROSS_ROUND_TRIPS_SQL = f"""
WITH prices AS {_PRICES}, trips AS (
    SELECT r.coin_code, c.price > o.price AS won, c.price::DOUBLE / o.price AS ratio
    FROM {_regimes_sql("coin_code")} r
    ASOF JOIN prices o ON r.coin_code = o.coin_code AND start_time >= o.tick_time
    ASOF JOIN prices c ON r.coin_code = c.coin_code AND end_time >= c.tick_time
    WHERE cross_type = 'goldencross'
)
SELECT coin_code, count(*) AS trip_count, count(*) FILTER (won) AS win_count,
       min(ratio) AS worst_ratio, geomean(ratio) AS mean_ratio
FROM trips GROUP BY ALL
"""
