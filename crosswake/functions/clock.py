"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ), independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` first convert their input to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from crosswake.domain import SLOT

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Periods are counted from a Monday midnight that precedes all data, so period numbers are never
# negative and seven-day periods start on Mondays.
ORIGIN = date(1, 1, 1)
_UNIX_EPOCH = date(1970, 1, 1)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(length: timedelta) -> Column:
    """Return an interval literal of the given length."""
    return expr(f"INTERVAL '{length.total_seconds():.6f}' SECOND")


def period_number(time: Column | str, length: timedelta = SLOT) -> Column:
    """Return the index of the period containing `time`. Consecutive periods differ by one."""
    seconds, fraction = divmod(length, timedelta(seconds=1))
    if seconds < 1 or fraction:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {length}"
        )
    elapsed = (as_column(time) - timestamp_literal(ORIGIN)).cast("long")
    return call_function("div", elapsed, lit(seconds))


def period_start(period_index: Column | str, length: timedelta = SLOT) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_literal(ORIGIN) + interval_literal(length) * as_column(
        period_index
    )


def floor_time(time: Column | str, length: timedelta = SLOT) -> Column:
    """Truncate `time` to the start of its period."""
    return period_start(period_number(time, length), length)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def as_instant(time: Column | str, epoch: date = _UNIX_EPOCH) -> Column:
    """Convert a wall-clock timestamp to an instant, mapping `epoch` to the Unix epoch.

    By default, this interprets `time` as UTC. Watermarks accept only instants.
    """
    return timestamp_micros(micros_between(timestamp_literal(epoch), time))


def from_instant(instant: Column | str, epoch: date = _UNIX_EPOCH) -> Column:
    """Convert an instant back to a wall-clock timestamp. Inverse of `as_instant`."""
    return timestamp_literal(epoch) + interval_literal(
        timedelta(microseconds=1)
    ) * unix_micros(instant)
