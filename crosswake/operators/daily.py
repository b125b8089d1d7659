"""Transform raw signal rows into daily table rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from crosswake.functions import calendar
from crosswake.periods import ALL_DAYS, Days
from crosswake.sources.tables import RAW_PARTITION_COLUMN

CALENDAR_FIELDS = {
    "std_dt": calendar.date_of,
    "std_mon": calendar.month_of,
    "std_day": calendar.weekday_of,
    "std_week_ord": calendar.week_ordinal_of,
    "std_time": calendar.time_text,
}


def with_calendar_fields(df: DataFrame, time_column: str = "created_time") -> DataFrame:
    """Prepend the five calendar columns. Existing non-null values take precedence."""
    fields = {}
    for name, derive in CALENDAR_FIELDS.items():
        fields[name] = (
            coalesce(name, derive(time_column))
            if name in df.columns
            else derive(time_column)
        )
    other_columns = [f"`{name}`" for name in df.columns if name not in fields]
    return df.select(
        *(value.alias(name) for name, value in fields.items()), *other_columns
    )


def filter_by_created_date(raw_df: DataFrame, days: Days) -> DataFrame:
    """Filter raw rows by creation date and drop the storage metadata columns."""
    if RAW_PARTITION_COLUMN in raw_df.columns:
        raw_df = raw_df.filter(days.has_date(col(RAW_PARTITION_COLUMN)))
    return raw_df.filter(days.has_time(col("created_time"))).drop(
        "doc_id", RAW_PARTITION_COLUMN
    )


def build_daily_rows(raw_df: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Build the daily table rows for the given days from a batch or streaming DataFrame.

    `std_dt` determines which partition a load overwrites, so it is always derived from
    `created_time`. A feed's own `std_dt` is kept as `raw_std_dt` and cannot overwrite another day.
    """
    return with_calendar_fields(
        filter_by_created_date(raw_df, days).withColumnRenamed("std_dt", "raw_std_dt")
    )
