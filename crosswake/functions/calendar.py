"""Calendar fields derived from a wall-clock timestamp or date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    month,
    next_day,
    substring,
    substring_index,
)

from crosswake.domain import LOCAL_OFFSET
from crosswake.functions.clock import as_column, interval_literal


def date_of(time: Column | str) -> Column:
    """Return the local date without any time zone conversion."""
    return as_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the month number, where January is 1."""
    return month(date_of(time))


def weekday_of(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_of(time)) - 1


def week_ordinal_of(time: Column | str) -> Column:
    """Return the week number as the year-to-date count of Sundays (0-53), not the ISO week."""
    latest_sunday = dayofyear(date_of(time)) - weekday_of(time)
    return floor((latest_sunday + 6) / 7).cast("int")


def date_text(time: Column | str) -> Column:
    """Format the date as yyyy-MM-dd."""
    return date_of(time).cast("string")


def time_text(time: Column | str) -> Column:
    """Format the time of day as HH:mm:ss, truncating fractional seconds."""
    return substring(substring_index(as_column(time).cast("string"), " ", -1), 1, 8)


def week_label(time: Column | str) -> Column:
    """Return the Monday after the Monday-to-Sunday week containing `time`."""
    return next_day(date_of(time), "Mon")


def week_monday(time: Column | str, weeks_back: int = 0) -> Column:
    """Return the Monday that starts the week containing `time`, minus `weeks_back` weeks."""
    return date_sub(week_label(time), 7 * (weeks_back + 1))


def to_local(utc_time: Column | str) -> Column:
    """Convert a scheduler's UTC timestamp to local wall-clock time."""
    return as_column(utc_time) + interval_literal(LOCAL_OFFSET)
