"""Merge legacy history with the recorded signals into continuous time and day marts.

The same coin, week and signal type can appear in three sources. Raw signals take precedence over
weekly records, and weekly records over published headers. Within a source, the latest record is
selected, with ties broken by the highest id.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
)

from crosswake.functions.calendar import week_label, weekday_of
from crosswake.functions.keys import stable_id, translate_type
from crosswake.operators import marts
from crosswake.operators.frames import union_with_label, union_all
from crosswake.operators.weekly import build_partial_records
from crosswake.periods import complete_labels, days_of_weeks
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse

# Ordered from lowest to highest priority.
SOURCES = ("published", "records", "raw")

ORIGINS = Table(
    "migration_origins", dict.fromkeys(("id", "source", "old_id"), "string")
)
QUARANTINE = Table(
    "migration_quarantine", dict.fromkeys(("source", "old_id", "reason"), "string")
)


def migrate_history(inputs: Inputs, warehouse: Warehouse, last_day: date) -> None:
    """Write both marts for all legacy weeks and the raw weeks that are complete as of `last_day`.

    Each row gets the id that the weekly jobs would assign. `ORIGINS` records the lineage of each
    id, and `QUARANTINE` records why a legacy id was rejected.
    """
    in_complete_weeks = days_of_weeks(complete_labels(None, last_day)).has_time(
        col("created_time")
    )
    signals = (
        inputs.signals()
        .filter(in_complete_weeks)
        .withColumn("std_dt", week_label("created_time"))
    )
    raw_mart = marts.time_mart_from_records(build_partial_records(signals))
    records = inputs.read(tables.WEEK_RECORDS)
    headers = (
        inputs.read(tables.WEEK_HEADERS).select(*tables.WEEK_HEADERS.columns).distinct()
    )
    details = inputs.read(tables.WEEK_TIME_DETAILS)
    detail_keys = materialize(details.select(*marts.DETAIL_KEY).distinct())

    candidates_by_source = {
        "raw": raw_mart.select(*marts.MART_KEY).distinct(),
        "records": marts.rename_to_published_columns(records),
        "published": marts.join_details(headers, detail_keys),
    }
    resolved = materialize(_resolve_conflicts(candidates_by_source))
    origins = resolved.filter("reason IS NULL").select(*ORIGINS.columns)

    legacy_marts = {
        "records": marts.time_mart_from_records(records),
        "published": marts.time_mart(headers, details),
    }
    legacy_rows = union_with_label(legacy_marts, "source").withColumnRenamed(
        "id", "old_id"
    )
    legacy_rows = legacy_rows.join(
        origins.filter("source != 'raw'").hint("merge"), ["source", "old_id"]
    )
    mart_rows = materialize(
        raw_mart.unionByName(legacy_rows.select(*tables.TIME_MART.columns))
    )
    rows_with_weekday = mart_rows.withColumn("signal_day", weekday_of("signal_time"))
    unusable_ids = _find_unusable_ids(records, headers, detail_keys)
    quarantined = union_all([resolved.filter("reason IS NOT NULL"), unusable_ids])
    writes = [
        partial(
            warehouse.replace_partitions, mart, rows_with_weekday.select(*mart.columns)
        )
        for mart in (tables.TIME_MART, tables.DAY_MART)
    ]
    writes.append(partial(warehouse.replace, ORIGINS, origins))
    writes.append(
        partial(warehouse.replace, QUARANTINE, quarantined.select(*QUARANTINE.columns))
    )
    run_concurrently(warehouse.spark, writes)


def migrated_rows(warehouse: Warehouse) -> DataFrame:
    """Read the time mart with each row's `source` and `old_id`."""
    return warehouse.read(tables.TIME_MART).join(
        warehouse.read(ORIGINS).hint("merge"), "id"
    )


def _resolve_conflicts(candidates_by_source: dict[str, DataFrame]) -> DataFrame:
    """Return each candidate with its new `id` and a rejection `reason` (null if selected)."""
    signal_type = coalesce("signal_type", translate_type("table_header", "signal_type"))
    source_priority = array_position(lit(list(SOURCES)), col("source"))
    candidates = materialize(
        union_with_label(candidates_by_source, "source")
        .withColumns({"signal_type": signal_type, "old_id": col("id")})
        .select(
            stable_id(*marts.MART_KEY).alias("id"),
            struct(source_priority, "created_time", "old_id", "source").alias("entry"),
        )
    )
    selected = candidates.groupBy("id").agg(F.max("entry").alias("winner"))
    is_lower_priority = col("entry.source") != col("winner.source")
    reason = when(is_lower_priority, concat(lit("covered_by_"), "winner.source"))
    reason = reason.when(col("entry.old_id") != col("winner.old_id"), "superseded")
    return candidates.join(selected.hint("merge"), "id").select(
        "id", "entry.source", "entry.old_id", reason.alias("reason")
    )


def _find_unusable_ids(
    records: DataFrame, headers: DataFrame, detail_keys: DataFrame
) -> DataFrame:
    """Return the legacy ids that cannot produce any mart rows, each with a `reason`."""
    unmatched_records = records.filter(
        translate_type("week_table", "signal_type").isNull()
    )
    joined = headers.join(
        detail_keys.withColumn("has_times", lit(True)), marts.DETAIL_KEY, "full"
    )
    reason = (
        when(translate_type("table_header", "signal_type").isNull(), "unknown_table")
        .when(col("std_dt").isNull(), "no_header")
        .when(col("has_times").isNull(), "no_time_details")
    )
    reasons_by_source = {
        "records": unmatched_records.selectExpr(
            "doc_id AS old_id", "'unknown_table' AS reason"
        ),
        "published": joined.select(col("id").alias("old_id"), reason.alias("reason")),
    }
    return union_with_label(reasons_by_source, "source").filter("reason IS NOT NULL")
