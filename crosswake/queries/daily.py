"""Queries for the daily loads and the coin-state snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswake.domain import COIN, DEAD, GOLDEN, KINDS, PUMPING
from crosswake.functions.clock import DAY
from crosswake.operators import state
from crosswake.operators.frames import join_null_safe, union_with_label
from crosswake.operators.state import Mode
from crosswake.periods import ALL_DAYS, Days, day_of_interval
from crosswake.plans import daily, recovery
from crosswake.queries import fragments as sql
from crosswake.queries.defaults import HISTORY_END, HISTORY_START, LOADED_AT, REPORT_DAY
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse


def create_loaded_warehouse(
    spark: SparkSession, folder: str, days: Days, *kinds: str
) -> Warehouse:
    """Create a temporary warehouse and load `days` into the daily tables for `kinds` (default: all)."""
    warehouse = Warehouse.temporary(spark, "daily")
    daily.load_days(Inputs(spark, folder).raw(kinds or KINDS), warehouse, days)
    return warehouse


def _load_daily_table(
    spark: SparkSession, folder: str, kind: str, last_day: date
) -> DataFrame:
    return create_loaded_warehouse(spark, folder, Days.through(last_day), kind).read(
        tables.daily(kind)
    )


def day_pumping_load(
    spark: SparkSession, folder: str, last_day: date = REPORT_DAY
) -> DataFrame:
    """Backfill and return the daily pumping table. A source `std_mon` overrides the derived value."""
    return _load_daily_table(spark, folder, "pumping", last_day)


DAY_PUMPING_LOAD_SQL = f"""
SELECT {sql.calendar_fields("raw_pumping.std_mon")}, * EXCLUDE (doc_id, std_mon)
FROM raw_pumping WHERE {sql.THROUGH_REPORT_DAY}
"""


def day_vol_load(
    spark: SparkSession, folder: str, last_day: date = REPORT_DAY
) -> DataFrame:
    """Backfill and return the daily volume table: five calendar columns, then the raw columns."""
    return _load_daily_table(spark, folder, "vol", last_day)


DAY_VOL_LOAD_SQL = f"""
SELECT {sql.calendar_fields()}, * EXCLUDE (doc_id) FROM raw_vol WHERE {sql.THROUGH_REPORT_DAY}
"""


def day_cross_load(
    spark: SparkSession, folder: str, last_day: date = REPORT_DAY
) -> DataFrame:
    """Backfill and return the daily cross table, preserving unknown types and nested fields."""
    return _load_daily_table(spark, folder, "cross", last_day)


DAY_CROSS_LOAD_SQL = f"""
SELECT {sql.calendar_fields()}, * EXCLUDE (doc_id) FROM raw_cross WHERE {sql.THROUGH_REPORT_DAY}
"""

DAILY_SIGNAL_COLUMNS = (
    *("kind", "std_dt", "std_mon", "std_day", "std_week_ord", "std_time"),
    *("signal_code", *COIN, "cross_type", "created_time"),
)


def daily_signals(spark: SparkSession, folder: str, days: Days = ALL_DAYS) -> DataFrame:
    """Load `days` and return the union of all three daily tables."""
    return daily.read_daily_rows(create_loaded_warehouse(spark, folder, days)).select(
        *DAILY_SIGNAL_COLUMNS
    )


DAILY_SIGNALS_SQL = f"""
SELECT kind, {sql.calendar_fields("own_month")}, signal_code, {sql.COIN}, cross_type, created_time
FROM {sql.RAW_ROWS} WHERE created_time IS NOT NULL
"""


def _create_warehouse_with_cross_snapshots(
    spark: SparkSession, folder: str, day: date
) -> Warehouse:
    warehouse = create_loaded_warehouse(spark, folder, Days.through(day), "cross")
    daily.refresh_cross_snapshots(warehouse, day, LOADED_AT)
    return warehouse


def _create_warehouse_with_snapshots(
    spark: SparkSession, folder: str, day: date, mode: Mode
) -> Warehouse:
    warehouse = create_loaded_warehouse(
        spark, folder, Days.through(day), "cross", "pumping"
    )
    daily.refresh_snapshots(warehouse, day, LOADED_AT, mode)
    return warehouse


def not_yet_golden_cross(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return coins whose latest dead cross is newer than their latest golden cross, oldest first."""
    snapshot = _create_warehouse_with_cross_snapshots(spark, folder, day).read(
        tables.NOT_YET_GOLDEN_CROSS
    )
    return snapshot.orderBy("dead_cross_time", *COIN)


NOT_YET_GOLDEN_CROSS_SQL = f"""
SELECT {sql.REPORT_DAY}, {sql.COIN}, d AS dead_cross_time, {sql.LOADED_AT}
FROM {sql.LATEST} WHERE d > g
"""


def yet_golden_cross(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the latest golden cross for each coin with a more recent dead cross, oldest first."""
    snapshot = _create_warehouse_with_cross_snapshots(spark, folder, day).read(
        tables.YET_GOLDEN_CROSS
    )
    return snapshot.orderBy("golden_cross_time", *COIN)


YET_GOLDEN_CROSS_SQL = f"""
SELECT {sql.REPORT_DAY}, {sql.COIN}, g AS golden_cross_time, {sql.LOADED_AT}
FROM {sql.LATEST} WHERE d > g
"""


def pumping_not_yet(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return golden-snapshot coins whose latest pump in the lookback window precedes their cross."""
    return _create_warehouse_with_snapshots(spark, folder, day, Mode.LITERAL).read(
        tables.PUMPING_NOT_YET
    )


PUMPING_NOT_YET_SQL = f"""
SELECT {sql.REPORT_DAY}, {sql.COIN}, g AS golden_cross_time, p AS last_pumping_time,
       {sql.LOADED_AT}
FROM {sql.LATEST}
WHERE d > g AND p < g AND p::DATE >= (SELECT min(g)::DATE FROM {sql.LATEST} WHERE d > g)
"""


def pumping_yet(spark: SparkSession, folder: str, day: date = REPORT_DAY) -> DataFrame:
    """Return golden-snapshot coins that pumped after their cross, with the latest pump time."""
    return _create_warehouse_with_snapshots(spark, folder, day, Mode.LITERAL).read(
        tables.PUMPING_YET
    )


PUMPING_YET_SQL = f"""
SELECT {sql.REPORT_DAY}, {sql.COIN}, g AS golden_cross_time, p AS pumping_time, {sql.LOADED_AT}
FROM {sql.LATEST} WHERE d > g AND p > g
"""


def daily_load_run(
    spark: SparkSession,
    folder: str,
    interval_start: datetime = datetime(2024, 1, 27, 15),
) -> DataFrame:
    """Backfill prior days, run one daily interval, and return that day's rows from all seven tables."""
    prior_days = Days.through(day_of_interval(interval_start) - DAY)
    warehouse = create_loaded_warehouse(spark, folder, prior_days)
    day = daily.run_daily(Inputs(spark, folder), warehouse, interval_start, LOADED_AT)
    time_columns = {
        **{tables.daily(kind): "created_time" for kind in KINDS},
        tables.NOT_YET_GOLDEN_CROSS: "dead_cross_time",
        tables.YET_GOLDEN_CROSS: "golden_cross_time",
        tables.PUMPING_NOT_YET: "last_pumping_time",
        tables.PUMPING_YET: "pumping_time",
    }
    dfs_by_table = {
        table.name: warehouse.read(table).select(
            "std_dt", *COIN, col(time_column).alias("signal_time")
        )
        for table, time_column in time_columns.items()
    }
    return union_with_label(dfs_by_table, "table_name").filter(col("std_dt") == day)


DAILY_LOAD_RUN_SQL = f"""
SELECT 'day_' || kind AS table_name, {sql.REPORT_DAY}, {sql.COIN}, created_time AS signal_time
FROM {sql.RAW_ROWS} WHERE {sql.ON_REPORT_DAY}
UNION ALL
SELECT 'day_not_yet_golden_cross', * EXCLUDE (created_time) FROM ({NOT_YET_GOLDEN_CROSS_SQL})
UNION ALL
SELECT 'day_yet_golden_cross', * EXCLUDE (created_time) FROM ({YET_GOLDEN_CROSS_SQL})
UNION ALL
SELECT 'day_pumping_not_yet', std_dt, {sql.COIN}, last_pumping_time FROM ({PUMPING_NOT_YET_SQL})
UNION ALL
SELECT 'day_pumping_yet', std_dt, {sql.COIN}, pumping_time FROM ({PUMPING_YET_SQL})
"""


def cross_state_corrected(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return both cross snapshots under the corrected rules, with each coin's latest cross times."""
    warehouse = create_loaded_warehouse(spark, folder, Days.through(day), "cross")
    latest_crosses = daily.refresh_cross_snapshots(
        warehouse, day, LOADED_AT, Mode.CORRECTED
    )
    snapshots = {
        "not_yet_golden_cross": warehouse.read(tables.NOT_YET_GOLDEN_CROSS),
        "yet_golden_cross": warehouse.read(tables.YET_GOLDEN_CROSS),
    }
    snapshot_coins = union_with_label(snapshots, "snapshot").select(
        "snapshot", "std_dt", *COIN
    )
    return join_null_safe(snapshot_coins, latest_crosses, COIN)


CROSS_STATE_CORRECTED_SQL = f"""
SELECT if(d IS NULL OR g > d, 'yet_golden_cross', 'not_yet_golden_cross') AS snapshot,
       {sql.REPORT_DAY}, {sql.COIN}, g AS golden_cross_time, d AS dead_cross_time
FROM {sql.LATEST} WHERE g IS DISTINCT FROM d
"""


def pump_state_corrected(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the pumped and awaiting-pump snapshots of golden coins under the corrected rules."""
    warehouse = _create_warehouse_with_snapshots(spark, folder, day, Mode.CORRECTED)
    awaiting_pump = warehouse.read(tables.PUMPING_NOT_YET)
    snapshots = {
        "pumping_not_yet": awaiting_pump.withColumnRenamed(
            "last_pumping_time", "pumping_time"
        ),
        "pumping_yet": warehouse.read(tables.PUMPING_YET),
    }
    return union_with_label(snapshots, "snapshot").drop("created_time")


PUMP_STATE_CORRECTED_SQL = f"""
SELECT if(p > g, 'pumping_yet', 'pumping_not_yet') AS snapshot,
       {sql.REPORT_DAY}, {sql.COIN}, g AS golden_cross_time, p AS pumping_time
FROM {sql.LATEST} WHERE g IS NOT NULL AND (d IS NULL OR g > d) AND p IS DISTINCT FROM g
"""


def state_history(
    spark: SparkSession,
    folder: str,
    first: date = HISTORY_START,
    last: date = HISTORY_END,
) -> DataFrame:
    """Return all four snapshots as of the end of each day from `first` through `last`."""
    return state.state_history(
        Inputs(spark, folder).signals(GOLDEN, DEAD, PUMPING), first, last
    )


STATE_HISTORY_SQL = f"""
WITH fallen AS (
    SELECT std_dt, {sql.COIN}, {sql.LATEST_TIMES}
    FROM {sql.days("2023-12-04", "2024-01-31")} JOIN {sql.SIGNALS} ON created_time::DATE <= std_dt
    GROUP BY ALL HAVING d > g
)
SELECT 'not_yet_golden_cross' AS snapshot, std_dt, {sql.COIN}, d AS cross_time,
       NULL::TIMESTAMP AS pumping_time
FROM fallen
UNION ALL SELECT 'yet_golden_cross', std_dt, {sql.COIN}, g, NULL FROM fallen
UNION ALL SELECT 'pumping_yet', std_dt, {sql.COIN}, g, p FROM fallen WHERE p > g
UNION ALL SELECT 'pumping_not_yet', std_dt, {sql.COIN}, g, p FROM fallen
          QUALIFY p < g AND p::DATE >= min(g::DATE) OVER (PARTITION BY std_dt)
"""


def resume_daily_loads(
    spark: SparkSession,
    folder: str,
    first: date = HISTORY_START,
    last: date = date(2024, 1, 30),
) -> DataFrame:
    """Run and report the daily loads that have no successful run in the scheduler log."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark, "resume")
    load_runs = inputs.read(tables.LOAD_RUNS)
    return recovery.resume_loads(inputs.raw(), load_runs, warehouse, first, last)


RESUME_DAILY_LOADS_SQL = f"""
WITH due AS (
    SELECT unnest(['pumping', 'vol', 'cross']) AS kind, std_dt
    FROM {sql.days("2023-12-04", "2024-01-30")}
), attempts AS (
    SELECT kind, (interval_start + INTERVAL 9 HOUR)::DATE AS std_dt, run_state FROM load_runs
)
SELECT kind, std_dt,
       (SELECT count(*) FROM attempts a WHERE a.kind = due.kind AND a.std_dt = due.std_dt)
           AS earlier_attempts,
       (SELECT count(*) FROM {sql.RAW_ROWS} r
        WHERE r.kind = due.kind AND r.created_time::DATE = due.std_dt) AS rows_loaded
FROM due ANTI JOIN (FROM attempts WHERE run_state = 'success') USING (kind, std_dt)
"""


def stale_snapshot_run(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 22),
    last: date = REPORT_DAY,
    market: str = "rally",
) -> DataFrame:
    """Return all four snapshots after each daily run in the range, including stale snapshots."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark, "daily")
    raw_by_kind = {
        kind: inputs.read(tables.raw(kind, market)) for kind in ("cross", "pumping")
    }
    daily.run_days(raw_by_kind, warehouse, first, last, LOADED_AT)
    return warehouse.read(daily.SNAPSHOT_LOG)


def _forward_fill_snapshots_sql(table_name: str) -> str:
    """Build a subquery that selects each snapshot's latest non-empty version as of each run date."""
    return f"""(
    SELECT run_dt, {table_name}.* FROM runs JOIN {table_name} ON std_dt <= run_dt
    QUALIFY std_dt = max(std_dt) OVER (PARTITION BY run_dt, snapshot)
)"""


STALE_SNAPSHOT_RUN_SQL = f"""
WITH runs AS (SELECT std_dt AS run_dt FROM {sql.days("2024-01-22", "2024-01-28")}),
signals AS (
    SELECT cross_type AS signal_type, {sql.COIN}, created_time FROM rally_cross
    WHERE cross_type IN ('goldencross', 'deadcross')
    UNION ALL SELECT 'pumping', {sql.COIN}, created_time FROM rally_pumping
), latest AS (
    SELECT run_dt, {sql.COIN}, {sql.LATEST_TIMES}
    FROM runs JOIN signals ON created_time::DATE <= run_dt GROUP BY ALL
), crosses AS (
    SELECT unnest(['not_yet_golden_cross', 'yet_golden_cross']) AS snapshot, run_dt AS std_dt,
           {sql.COIN}, unnest([d, g]) AS cross_time, NULL::TIMESTAMP AS pumping_time
    FROM latest WHERE d > g
), golden AS (
    SELECT *, min(cross_time::DATE) OVER (PARTITION BY run_dt) AS horizon
    FROM {_forward_fill_snapshots_sql("crosses")} WHERE snapshot = 'yet_golden_cross'
), pumps AS (
    SELECT if(p > cross_time, 'pumping_yet', 'pumping_not_yet') AS snapshot, l.run_dt AS std_dt,
           l.coin_code, l.korea_name, l.english_name, cross_time, p
    FROM golden JOIN latest l ON l.run_dt = golden.run_dt AND {sql.coin_join_condition("l", "golden")}
    WHERE p <> cross_time AND p::DATE >= horizon
)
FROM {_forward_fill_snapshots_sql("crosses")} UNION ALL FROM {_forward_fill_snapshots_sql("pumps")}
"""
