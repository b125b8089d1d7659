"""Queries for each step of building coin-state snapshots from raw crosses and pumps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswake.domain import COIN, DEAD, GOLDEN, PUMPING
from crosswake.functions.calendar import date_of
from crosswake.operators import state
from crosswake.operators.signals import select_signals_for_kind
from crosswake.operators.state import Mode
from crosswake.periods import Days
from crosswake.plans.daily import build_cross_snapshots
from crosswake.queries import fragments as sql
from crosswake.queries.defaults import LOADED_AT, REPORT_DAY
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs

_SIGNAL_COLUMNS = ("signal_type", "doc_id", "signal_code", *COIN, "created_time")
_SIGNAL_ROWS = f"""
SELECT {", ".join(_SIGNAL_COLUMNS)}, created_time::DATE AS std_dt FROM {sql.SIGNALS}
"""


def dated_signals(
    spark: SparkSession, folder: str, days: Days, *signal_types: str
) -> DataFrame:
    """Return the signals for `days` as they would appear in the daily tables, without writing."""
    signals = Inputs(spark, folder).signals(*signal_types)
    return signals.filter(days.has_time(col("created_time"))).select(
        *_SIGNAL_COLUMNS, date_of("created_time").alias("std_dt")
    )


def filter_time_range(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the signals from midnight on `day` (inclusive) to the next midnight (exclusive)."""
    return dated_signals(spark, folder, Days.one(day))


FILTER_TIME_RANGE_SQL = f"{_SIGNAL_ROWS} WHERE {sql.ON_REPORT_DAY}"


def filter_as_of(spark: SparkSession, folder: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the cross and pump history through `day`, the input to that day's snapshots."""
    return dated_signals(spark, folder, Days.through(day), GOLDEN, DEAD, PUMPING)


FILTER_AS_OF_SQL = f"{_SIGNAL_ROWS} WHERE kind <> 'vol' AND {sql.THROUGH_REPORT_DAY}"


def filter_equals(
    spark: SparkSession, folder: str, signal_type: str = GOLDEN
) -> DataFrame:
    """Return the signals that match `signal_type` exactly, excluding alternate spellings."""
    return dated_signals(spark, folder, Days(), signal_type)


FILTER_EQUALS_SQL = f"{_SIGNAL_ROWS} WHERE cross_type = 'goldencross'"


def route_signal_kind(
    spark: SparkSession, folder: str, kind: str = "cross"
) -> DataFrame:
    """Select the signals for one feed, using that feed's column names."""
    return select_signals_for_kind(dated_signals(spark, folder, Days()), kind)


ROUTE_SIGNAL_KIND_SQL = f"""
SELECT * RENAME (signal_type AS cross_type, signal_code AS cross_code)
FROM ({_SIGNAL_ROWS} WHERE kind = 'cross')
"""


def latest_signal(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each coin's latest golden cross, dead cross and pump timestamps."""
    return state.get_latest_times(
        filter_as_of(spark, folder, day), GOLDEN, DEAD, PUMPING
    )


LATEST_SIGNAL_SQL = f"""
SELECT {sql.COIN}, g AS golden_cross_time, d AS dead_cross_time, p AS pumping_time
FROM {sql.LATEST} WHERE coalesce(g, d, p) IS NOT NULL
"""


def _latest_crosses(spark: SparkSession, folder: str, day: date) -> DataFrame:
    crosses = dated_signals(spark, folder, Days.through(day), GOLDEN, DEAD)
    return state.get_latest_times(crosses, DEAD, GOLDEN)


def join_dead_golden(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each coin's latest dead cross with its latest golden cross, if any."""
    return _latest_crosses(spark, folder, day).filter("dead_cross_time IS NOT NULL")


def _latest_time_sql(signal_type: str, name: str) -> str:
    return f"""(
    SELECT {sql.COIN}, max(created_time) AS {name} FROM {sql.signals_of_type(signal_type)}
    WHERE {sql.THROUGH_REPORT_DAY} GROUP BY ALL
)"""


JOIN_DEAD_GOLDEN_SQL = f"""
SELECT d.*, golden_cross_time
FROM {_latest_time_sql("deadcross", "dead_cross_time")} d
LEFT JOIN {_latest_time_sql("goldencross", "golden_cross_time")} g ON {sql.coin_join_condition("d", "g")}
"""


def filter_time_order(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Keep coins whose dead cross is strictly after their golden cross; both must be non-null."""
    return _latest_crosses(spark, folder, day).filter(
        state.in_dead_cross_snapshot(Mode.LITERAL)
    )


FILTER_TIME_ORDER_SQL = (
    f"{JOIN_DEAD_GOLDEN_SQL} WHERE dead_cross_time > golden_cross_time"
)


def sort_by_cross_time(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the dead cross snapshot, sorted by ascending dead cross time."""
    snapshots = build_cross_snapshots(_latest_crosses(spark, folder, day), Mode.LITERAL)
    return snapshots[tables.NOT_YET_GOLDEN_CROSS]


SORT_BY_CROSS_TIME_SQL = f"""
SELECT {sql.COIN}, dead_cross_time FROM ({FILTER_TIME_ORDER_SQL}) ORDER BY dead_cross_time
"""


def load_timestamp(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the golden cross snapshot ready to write, with one load timestamp for all rows."""
    golden_snapshot = state.yet_golden_cross(
        _latest_crosses(spark, folder, day), Mode.LITERAL
    )
    return state.with_load_metadata(golden_snapshot, day, LOADED_AT)


LOAD_TIMESTAMP_SQL = f"""
SELECT {sql.REPORT_DAY}, {sql.COIN}, golden_cross_time, {sql.LOADED_AT}
FROM ({FILTER_TIME_ORDER_SQL})
"""


def stamp_period(spark: SparkSession, folder: str, day: date = REPORT_DAY) -> DataFrame:
    """Add the snapshot date to each coin's latest signal timestamps."""
    return state.with_load_metadata(
        latest_signal(spark, folder, day), day, LOADED_AT
    ).drop("created_time")


STAMP_PERIOD_SQL = f"SELECT {sql.REPORT_DAY}, * FROM ({LATEST_SIGNAL_SQL})"


def latest_golden_snapshot(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the golden cross snapshot used as input to the pump snapshots."""
    return state.golden_as_of(load_timestamp(spark, folder, day), day)


LATEST_GOLDEN_SNAPSHOT_SQL = (
    f"SELECT {sql.COIN}, golden_cross_time FROM ({FILTER_TIME_ORDER_SQL})"
)


def earliest_golden(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the snapshot's earliest golden cross, whose date is the lower bound for pumps."""
    return state.get_earliest_golden_cross(latest_golden_snapshot(spark, folder, day))


EARLIEST_GOLDEN_SQL = f"""
SELECT min(golden_cross_time) AS earliest_golden_time FROM ({LATEST_GOLDEN_SNAPSHOT_SQL})
"""


def join_scalar_bound(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the pumps from the snapshot's earliest golden cross date through `day`."""
    pumps = dated_signals(spark, folder, Days.through(day), PUMPING)
    return state.filter_eligible_pumps(
        pumps, latest_golden_snapshot(spark, folder, day), Mode.LITERAL
    )


JOIN_SCALAR_BOUND_SQL = f"""
{_SIGNAL_ROWS}
WHERE kind = 'pumping' AND {sql.THROUGH_REPORT_DAY} AND std_dt >= ({EARLIEST_GOLDEN_SQL})::DATE
"""


def join_golden_pump(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Left join each coin in the golden cross snapshot to its latest eligible pump."""
    pumps = dated_signals(spark, folder, Days.through(day), PUMPING)
    return state.with_latest_pump(
        latest_golden_snapshot(spark, folder, day), pumps, Mode.LITERAL
    )


JOIN_GOLDEN_PUMP_SQL = f"""
SELECT g.*, max(p.created_time) AS pumping_time
FROM ({LATEST_GOLDEN_SNAPSHOT_SQL}) g
LEFT JOIN ({JOIN_SCALAR_BOUND_SQL}) p ON {sql.coin_join_condition("g", "p")}
GROUP BY ALL
"""
