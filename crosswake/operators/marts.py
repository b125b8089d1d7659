"""Normalize weekly records into header and detail tables, and build the two denormalized marts.

Each DataFrame combines the four signal types, with `week_table` or `table_header` as the
discriminator column. Rows from any other table are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    asc_nulls_first,
    col,
    desc,
    explode_outer,
    greatest,
    lit,
    posexplode,
    sequence,
    transform,
)

from crosswake.domain import COIN, PUBLISHED_COIN, SIGNAL_TYPES, TABLE_HEADERS
from crosswake.functions.calendar import date_text, time_text
from crosswake.functions.keys import translate_type
from crosswake.operators.ranking import with_rank
from crosswake.sources.tables import DAY_MART, TIME_MART

DETAIL_KEY = ["table_header", "id"]
MART_KEY = ["signal_type", "std_dt", *PUBLISHED_COIN]
PUBLISHED_ORDER = {"std_dt": desc, "kor_nm": asc, "signal_time": asc_nulls_first}


def rename_to_published_columns(records: DataFrame) -> DataFrame:
    """Filter weekly records to the four known tables and apply the published column names."""
    is_known_table = col("week_table").isin(
        [entry.week_table for entry in SIGNAL_TYPES]
    )
    return (
        records.filter(is_known_table)
        .select(translate_type("week_table", "table_header"), "*")
        .withColumnsRenamed({"doc_id": "id", **dict(zip(COIN, PUBLISHED_COIN))})
        .drop("week_table")
    )


def headers(records: DataFrame) -> DataFrame:
    """Return one header row per weekly record, with its ID, week label and coin."""
    return rename_to_published_columns(records).select(
        *DETAIL_KEY, "std_dt", *PUBLISHED_COIN
    )


def select_record_keys(records: DataFrame) -> DataFrame:
    """Select each weekly record's mart key: signal type, week label and coin."""
    signal_type = translate_type("table_header", "signal_type")
    return rename_to_published_columns(records).select(signal_type, *MART_KEY[1:])


def slice_records(
    records: DataFrame, element_name: str, size: int = 10_000
) -> DataFrame:
    """Split each record's array into rows of at most `size` elements, indexed by `slice`."""
    array_column = f"{element_name}_list"
    starts = sequence(lit(1), greatest(array_size(array_column), lit(1)), lit(size))
    slices = posexplode(
        transform(starts, lambda start: F.slice(array_column, start, size))
    )
    return records.select(
        "week_table", "doc_id", "std_dt", slices.alias("slice", array_column)
    )


def _explode_list(element_name: str) -> Column:
    """Explode a record's array. An empty or null array yields one row with a null element."""
    return explode_outer(f"{element_name}_list").alias(element_name)


def time_details(records: DataFrame) -> DataFrame:
    """Return one detail row per signal time, with the week label it is stored under."""
    return rename_to_published_columns(records).select(
        *DETAIL_KEY, _explode_list("signal_time"), "std_dt"
    )


def day_details(records: DataFrame) -> DataFrame:
    """Return one detail row per weekday entry, with the week label it is stored under."""
    return rename_to_published_columns(records).select(
        *DETAIL_KEY, _explode_list("signal_day"), "std_dt"
    )


def join_details(header_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Join headers to their details, preserving duplicates on both sides.

    No aggregation follows this join, so Spark can split a skewed join key across multiple
    tasks.
    """
    known_headers = header_rows.filter(col("table_header").isin(*TABLE_HEADERS))
    return known_headers.join(details.drop("std_dt"), DETAIL_KEY)


def _to_time_mart(df: DataFrame) -> DataFrame:
    derived_columns = {
        "signal_type": translate_type("table_header", "signal_type"),
        "signal_dt": date_text("signal_time"),
        "signal_tm": time_text("signal_time"),
    }
    return df.withColumns(derived_columns).select(*TIME_MART.columns)


def time_mart(header_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Build the time mart: one row per signal with its coin, type, date and time."""
    return _to_time_mart(join_details(header_rows, details))


def time_mart_from_records(records: DataFrame) -> DataFrame:
    """Build the time mart directly from weekly records, avoiding a join."""
    return _to_time_mart(
        rename_to_published_columns(records).select("*", _explode_list("signal_time"))
    )


def _to_day_mart(df: DataFrame) -> DataFrame:
    return df.select("*", translate_type("table_header", "signal_type")).select(
        *DAY_MART.columns
    )


def day_mart(header_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Build the weekday mart with one row per signal, keeping duplicates to preserve counts."""
    return _to_day_mart(join_details(header_rows, details))


def day_mart_from_records(records: DataFrame) -> DataFrame:
    """Build the weekday mart directly from weekly records."""
    return _to_day_mart(
        rename_to_published_columns(records).select("*", _explode_list("signal_day"))
    )


def build_ranked_listing(mart: DataFrame) -> DataFrame:
    """Rank time mart rows within each signal type by week (latest first), Korean name and time."""
    return with_rank(mart, "signal_type", PUBLISHED_ORDER, "row_rank").select(
        "signal_type", "row_rank", "id", "std_dt", *PUBLISHED_COIN, "signal_time"
    )
