"""Weekly records: one nested row per signal type, coin and week."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)

from crosswake.domain import COIN
from crosswake.functions.calendar import week_label, weekday_of
from crosswake.functions.clock import timestamp_literal
from crosswake.functions.keys import coin_is_complete, stable_id, translate_type
from crosswake.periods import Days, days_of_label

RECORD_KEY = ("week_table", "std_dt", *COIN)
LIST_COLUMNS = ("signal_time_list", "signal_day_list")


def assign_week_labels(daily_signals: DataFrame, labels: Days) -> DataFrame:
    """Filter daily signals to the selected weeks and replace `std_dt` with the week label."""
    label = week_label("std_dt")
    return daily_signals.filter(labels.has_date(label)).withColumn("std_dt", label)


def assign_single_label(daily_signals: DataFrame, label: date) -> DataFrame:
    """Like `assign_week_labels`, but for a single label, which need not be a Monday."""
    in_label_range = days_of_label(label).has_date(col("std_dt"))
    return daily_signals.filter(in_label_range).withColumn("std_dt", lit(label))


def collect_signal_lists(labelled_signals: DataFrame) -> DataFrame:
    """Collect sorted signal times and their weekdays per type, week label and complete coin key.

    Only the timestamps are shuffled. Weekdays are derived from the sorted list, which keeps the
    two lists aligned.
    """
    sorted_times = sort_array(collect_list("created_time")).alias("signal_time_list")
    signal_lists = (
        labelled_signals.filter(coin_is_complete())
        .groupBy("signal_type", "std_dt", *COIN)
        .agg(sorted_times)
    )
    return signal_lists.withColumn(
        "signal_day_list", transform("signal_time_list", weekday_of)
    )


def _to_records(signal_lists: DataFrame) -> DataFrame:
    return signal_lists.select(
        translate_type("signal_type", "week_table"),
        stable_id("signal_type", "std_dt", *COIN).alias("doc_id"),
        "std_dt",
        *COIN,
        *LIST_COLUMNS,
    )


def build_weekly_records(labelled_signals: DataFrame, loaded_at: datetime) -> DataFrame:
    """Aggregate labelled signals into records for all weekly tables, ready to write."""
    return _to_records(collect_signal_lists(labelled_signals)).withColumn(
        "created_time", timestamp_literal(loaded_at)
    )


def build_partial_records(labelled_signals: DataFrame) -> DataFrame:
    """Build one partial record per signal, with the same id as its full weekly record."""
    list_exprs = array("created_time"), array(weekday_of("created_time"))
    return _to_records(
        labelled_signals.filter(coin_is_complete()).withColumns(
            dict(zip(LIST_COLUMNS, list_exprs))
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per table, week label and coin, with the row count as `copies`.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    latest_record = max_by(
        struct("doc_id", *LIST_COLUMNS, "created_time"),
        struct("created_time", "doc_id"),
    )
    return (
        records.groupBy(*RECORD_KEY)
        .agg(latest_record.alias("newest"), count("*").alias("copies"))
        .select(*RECORD_KEY, "newest.*", "copies")
        .select(
            "week_table",
            "doc_id",
            "std_dt",
            *COIN,
            *LIST_COLUMNS,
            "created_time",
            "copies",
        )
    )
