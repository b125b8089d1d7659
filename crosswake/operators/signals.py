"""Combine the three feeds into a single table of typed signals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from crosswake.domain import (
    COIN,
    CROSS_TYPES,
    TYPE_NAMES,
    code_column,
    get_signal_types_by,
)
from crosswake.operators.daily import CALENDAR_FIELDS
from crosswake.operators.frames import union_with_label

# Columns with the same meaning in every feed. Others are dropped because their types may conflict.
_SHARED_COLUMNS = {
    *CALENDAR_FIELDS,
    *("doc_id", "signal_code", *COIN, "cross_type", "created_time", "received_time"),
}


def union_kinds(frames_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw or daily tables into one schema with `kind`, `signal_code` and `cross_type`."""
    aligned_frames = {}
    for kind, df in frames_by_kind.items():
        df = df.withColumnRenamed(code_column(kind), "signal_code")
        if kind != "cross":
            df = df.withColumn("cross_type", lit(None).cast("string"))
        aligned_frames[kind] = df.drop(*set(df.columns) - _SHARED_COLUMNS)
    return union_with_label(aligned_frames, "kind")


def has_known_type() -> Column:
    """Return a predicate that rejects cross rows whose type is not exactly golden or dead."""
    is_known_cross = col("cross_type").isNotNull() & col("cross_type").isin(
        *CROSS_TYPES
    )
    return (col("kind") != "cross") | is_known_cross


def to_typed_signals(
    unioned_df: DataFrame, signal_types: Sequence[str] = TYPE_NAMES
) -> DataFrame:
    """Derive `signal_type`, keeping rows that have a timestamp and match `signal_types`."""
    is_cross = col("kind") == "cross"
    requested_cross_types = [name for name in signal_types if name in CROSS_TYPES]
    is_requested = col("kind").isin(*signal_types) | (
        is_cross & col("cross_type").isin(requested_cross_types)
    )
    signal_type = when(is_cross, col("cross_type")).otherwise(col("kind"))
    return (
        unioned_df.filter(is_requested & col("created_time").isNotNull())
        .select(signal_type.alias("signal_type"), "*")
        .drop("kind", "cross_type")
    )


def select_signals_for_kind(signals: DataFrame, kind: str) -> DataFrame:
    """Select the signals for one feed and restore that feed's column names."""
    type_names = [entry.signal_type for entry in get_signal_types_by("kind", [kind])]
    df = signals.filter(is_type(*type_names)).withColumnRenamed(
        "signal_code", code_column(kind)
    )
    if kind == "cross":
        return df.withColumnRenamed("signal_type", "cross_type")
    return df.drop("signal_type")


def is_type(*signal_types: str) -> Column:
    return col("signal_type").isin(*signal_types)


def time_if_type(signal_type: str) -> Column:
    """Return `created_time` for signals of the given type, and null otherwise."""
    return when(is_type(signal_type), col("created_time"))


def deduplicate_retries(signals: DataFrame) -> DataFrame:
    """Deduplicate signals, keeping the earliest received record and the total number of copies."""
    dedup_keys = ["signal_code", *COIN, "created_time"]
    deduplicated_df = signals.groupBy(*dedup_keys, "signal_type").agg(
        F.min(struct("received_time", "doc_id")).alias("first"),
        count("*").alias("copies"),
    )
    return deduplicated_df.select(
        "signal_type", "first.doc_id", *dedup_keys, "first.received_time", "copies"
    )
