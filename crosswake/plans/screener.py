"""Screener job that detects signals in trades and writes the three raw signal tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosswake.domain import COIN, KINDS, code_column
from crosswake.functions.calendar import date_of
from crosswake.functions.keys import stable_id
from crosswake.operators.bars import price_bars
from crosswake.operators.detectors import (
    DEFAULT_RULES,
    ScreenerRules,
    detect_all_signals,
)
from crosswake.operators.frames import union_with_label
from crosswake.operators.signals import select_signals_for_kind, to_typed_signals
from crosswake.periods import ALL_DAYS, Days
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.warehouse import Warehouse


def run_screener(
    ticks: DataFrame, warehouse: Warehouse, rules: ScreenerRules = DEFAULT_RULES
) -> None:
    """Detect signals in `ticks` and overwrite their date partitions in the three raw tables.

    As in the other jobs, nothing is written for a day with no signals. The warehouse folder can
    then be used as the input folder for the daily load.
    """
    detected_signals = detect_all_signals(price_bars(ticks, rules.bar_length), rules)
    documents = materialize(to_signal_documents(detected_signals))

    def write_table(kind: str) -> None:
        warehouse.replace_partitions(
            tables.raw(kind), select_signals_for_kind(documents, kind)
        )

    run_concurrently(warehouse.spark, [partial(write_table, kind) for kind in KINDS])


def to_signal_documents(detected_signals: DataFrame) -> DataFrame:
    """Convert detected signals to the raw table schema, assigning deterministic ids."""
    signal_id = stable_id("signal_type", "created_time", *COIN)
    return detected_signals.select(
        signal_id.alias("doc_id"),
        signal_id.alias("signal_code"),
        *COIN,
        "signal_type",
        "created_time",
        col("created_time").alias("received_time"),
        "close_price",
        date_of("created_time").alias(tables.RAW_PARTITION_COLUMN),
    )


def read_raw_tables(
    warehouse: Warehouse, days: Days = ALL_DAYS
) -> dict[str, DataFrame]:
    """Read the raw tables written by the screener, keyed by kind."""
    tables_with_price = {
        k: replace(tables.raw(k), optional={"close_price": tables.PRICE}) for k in KINDS
    }
    return {
        kind: warehouse.read(table, days) for kind, table in tables_with_price.items()
    }


def read_detected_signals(warehouse: Warehouse) -> DataFrame:
    """Read the screener's raw tables as a single DataFrame of typed signals."""
    raw = read_raw_tables(warehouse).items()
    signals_by_kind = {
        kind: df.withColumnRenamed(code_column(kind), "signal_code") for kind, df in raw
    }
    return to_typed_signals(union_with_label(signals_by_kind, "kind"))
