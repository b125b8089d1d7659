"""Load ingested JSON documents into the daily tables and downstream marts.

Extra fields are stored as a single JSON string, so new fields and type changes cause no data loss.
A non-null `line_id` distinguishes ingested rows from raw feed rows in the same partitions.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    from_json,
    map_filter,
    map_keys,
    sort_array,
    when,
)

from crosswake.domain import COIN, KINDS, code_column
from crosswake.functions.documents import (
    STRICT_JSON_OPTIONS,
    parse_json_fields,
    blank_json_strings,
    get_field_text,
)
from crosswake.operators.daily import build_daily_rows
from crosswake.operators.frames import find_mismatched_days, union_with_label, union_all
from crosswake.operators.signals import union_kinds, to_typed_signals
from crosswake.operators.weekly import assign_week_labels
from crosswake.periods import ALL_DAYS, Days, days_of_weeks, label_of_day, local_now
from crosswake.plans import publish, weekly
from crosswake.plans.ingest import document_table
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.warehouse import Warehouse

_INGEST_COLUMNS = {
    "cross_type": "string",
    "line_id": "bigint",
    "extra_fields": "string",
}


def load_ingested(warehouse: Warehouse, loaded_at: datetime | None = None) -> None:
    """Rewrite daily partitions whose documents changed, and roll up and publish their weeks.

    A day or week left empty by a resent document is cleared. Daily partitions are written last
    so that, after an interruption, a rerun still detects the changes and reprocesses their weeks.
    """

    def find_changed_days(kind: str) -> Days:
        source_and_target = _read_documents_as_daily_rows(
            warehouse, kind, ALL_DAYS
        ), _read_loaded_rows(warehouse, kind)
        return Days.among(find_mismatched_days(*source_and_target, ["line_id"]))

    def build_updated_rows(kind: str, days: Days) -> DataFrame:
        raw_feed_rows = warehouse.read_with_extras(_daily_table(kind), days).filter(
            "line_id IS NULL"
        )
        return union_all(
            [raw_feed_rows, _read_documents_as_daily_rows(warehouse, kind, days)]
        )

    def write_daily_partitions(kind: str) -> None:
        updated_rows = build_updated_rows(kind, changed_days[kind])
        warehouse.rebuilding(changed_days[kind]).replace_partitions(
            tables.daily(kind), updated_rows
        )

    changed_days = run_concurrently(
        warehouse.spark, [partial(find_changed_days, kind) for kind in KINDS]
    )
    changed_days = dict(zip(KINDS, changed_days))
    labels = Days.among(
        label_of_day(day) for days in changed_days.values() for day in days.only
    )
    if not labels.only:
        return
    signals = to_typed_signals(
        union_kinds({k: build_updated_rows(k, days_of_weeks(labels)) for k in KINDS})
    )
    rebuild_warehouse = warehouse.rebuilding(labels)
    weekly.write_weeks(
        assign_week_labels(signals, labels),
        rebuild_warehouse,
        labels,
        loaded_at or local_now(),
    )
    publish.publish(
        weekly.read_weekly_records(warehouse, labels=labels), rebuild_warehouse, labels
    )
    run_concurrently(
        warehouse.spark, [partial(write_daily_partitions, kind) for kind in KINDS]
    )


def read_loaded_documents(warehouse: Warehouse) -> DataFrame:
    """Union the ingested rows of all daily tables and parse their extra fields into `extras`."""
    columns = [
        "std_dt",
        "signal_code",
        *COIN,
        "cross_type",
        "created_time",
        "extra_fields",
    ]
    rows_by_kind = {
        kind: _read_loaded_rows(warehouse, kind).withColumnRenamed(
            code_column(kind), "signal_code"
        )
        for kind in KINDS
    }
    documents = union_with_label(
        {kind: df.select(*columns) for kind, df in rows_by_kind.items()}, "kind"
    )
    return documents.withColumn("extras", parse_json_fields("extra_fields")).drop(
        "extra_fields"
    )


def with_known_extras(documents: DataFrame) -> DataFrame:
    """List the non-null field names in `extras` and extract known fields (null on type mismatch)."""
    non_null_extras = map_filter("extras", lambda _, value: value.type != "null")
    tags_json = get_field_text("extras", "tagList", "array")
    is_string_array = blank_json_strings(tags_json).rlike(r'\A\[[",nul]*\]\z')
    averages = parse_json_fields(get_field_text("extras", "averages", "object"))
    version_candidates = [
        get_field_text("extras", "writerVersion", json_type)
        for json_type in ("string", "integer")
    ]
    extracted_cols = {
        "extra_fields": sort_array(map_keys(non_null_extras)),
        "memo": get_field_text("extras", "memo", "string"),
        "vol_ratio": get_field_text("extras", "volRatio", "number").try_cast("double"),
        "tag_list": when(
            is_string_array, from_json(tags_json, "array<string>", STRICT_JSON_OPTIONS)
        ),
        "long_bars": get_field_text("averages", "longBars", "integer").try_cast(
            "bigint"
        ),
        "confirmed": get_field_text("extras", "confirmed", "boolean") == "true",
        "writer_version": coalesce(*version_candidates),
    }
    return (
        documents.withColumn("averages", averages)
        .withColumns(extracted_cols)
        .drop("extras", "averages")
    )


def _daily_table(kind: str) -> tables.Table:
    return replace(
        tables.daily(kind), optional={**tables.daily(kind).optional, **_INGEST_COLUMNS}
    )


def _read_loaded_rows(warehouse: Warehouse, kind: str) -> DataFrame:
    return warehouse.read(_daily_table(kind)).filter("line_id IS NOT NULL")


def _read_documents_as_daily_rows(
    warehouse: Warehouse, kind: str, days: Days
) -> DataFrame:
    return build_daily_rows(warehouse.read(document_table(kind)).drop("bucket"), days)
