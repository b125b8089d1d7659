"""Ingestion jobs: parse JSON lines, quarantine invalid rows, and deduplicate producer retries."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, substring, when

from crosswake.analytics.audits import quality_report, add_quality_flags
from crosswake.domain import KINDS, code_column
from crosswake.functions.calendar import date_of
from crosswake.operators.frames import union_all
from crosswake.operators.lines import (
    DOCUMENT_COLUMNS,
    get_latest_documents,
    parse_lines,
)
from crosswake.operators.signals import deduplicate_retries
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import DAY_PARTITION_COLUMNS, COIN_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse

# Each four-hex-digit prefix of a document id covers about eighteen hours.
ID_TIME_DIGITS = 4
DOCUMENT_BUCKETS = 1024

_SIGNAL_COLUMNS = {
    "doc_id": "string",
    "signal_code": "string",
    **COIN_COLUMNS,
    "created_time": TIME,
    "received_time": TIME,
}
LINE_QUARANTINE = Table(
    "quarantined_lines",
    {**tables.SIGNAL_LINES.columns, "reason": "string", "received_dt": "date"},
    ("received_dt",),
)
SIGNAL_QUARANTINE = Table(
    "quarantined_signals",
    {
        "kind": "string",
        **_SIGNAL_COLUMNS,
        "cross_type": "string",
        "faults": "array<string>",
        "received_dt": "date",
    },
    ("received_dt",),
)
UNIFIED_SIGNALS = Table(
    "signals",
    {"signal_type": "string", **_SIGNAL_COLUMNS, "copies": "bigint", "std_dt": "date"},
    DAY_PARTITION_COLUMNS,
)


def document_table(kind: str) -> Table:
    """Return the ingested document table for `kind`, including the columns the daily load needs."""
    ingest_cols = {
        "cross_type": "string",
        "line_id": "bigint",
        "extra_fields": "string",
        "bucket": "int",
    }
    return Table(
        f"documents_{kind}", {**tables.raw(kind).columns, **ingest_cols}, ("bucket",)
    )


def _document_bucket() -> Column:
    """Compute a document's bucket from its id alone, so all its versions are co-located.

    Document store ids begin with their creation time. Hashing only that prefix concentrates each
    batch in a few buckets, and only those buckets need to be rewritten.
    """
    return pmod(F.hash(substring("doc_id", 1, ID_TIME_DIGITS)), DOCUMENT_BUCKETS)


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert valid lines by document id, quarantine the rest, and return each line's status."""
    parsed = materialize(parse_lines(lines).withColumn("bucket", _document_bucket()))
    valid_lines = parsed.filter("fault IS NULL")
    invalid_lines = parsed.filter("fault IS NOT NULL")
    upserts = [
        partial(_upsert, valid_lines.filter(col("kind") == k), warehouse, k)
        for k in KINDS
    ]
    *documents, _ = run_concurrently(
        warehouse.spark,
        [*upserts, partial(_quarantine_lines, invalid_lines, warehouse)],
    )

    # Join on `line_id` rather than `doc_id` so that frequently resent documents do not cause skew.
    stored_lines = union_all(documents).select(
        "line_id", lit("stored").alias("outcome")
    )
    return parsed.join(stored_lines, "line_id", "left").select(
        "line_id",
        "kind",
        coalesce("fault", "outcome", lit("superseded")).alias("status"),
        *(
            when(col("fault").isNull(), col(name)).alias(name)
            for name in DOCUMENT_COLUMNS
        ),
    )


def _upsert(arrivals: DataFrame, warehouse: Warehouse, kind: str) -> DataFrame:
    """Upsert incoming documents and return the updated contents of the affected buckets."""
    table = document_table(kind)
    arrivals = arrivals.withColumnRenamed("signal_code", code_column(kind)).select(
        *table.columns
    )
    bucket_filter = col("bucket").isin(
        [n for (n,) in arrivals.select("bucket").distinct().collect()]
    )
    versions = union_all([warehouse.read(table).filter(bucket_filter), arrivals])
    warehouse.replace_partitions(table, get_latest_documents(versions))
    return warehouse.read(table).filter(bucket_filter)


def _quarantine_lines(bad: DataFrame, warehouse: Warehouse) -> None:
    incoming = bad.withColumns(
        {"reason": col("fault"), "received_dt": date_of("received_time")}
    ).select(*LINE_QUARANTINE.columns)
    existing = warehouse.read(LINE_QUARANTINE)
    warehouse.append(
        LINE_QUARANTINE, incoming.join(existing, ["received_dt", "line_id"], "anti")
    )


def check_quality(raw_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine raw rows that downstream jobs would drop, and return counts per received date."""
    flagged_rows = add_quality_flags(raw_rows)
    rejected_rows = flagged_rows.filter("rejected").select(*SIGNAL_QUARANTINE.columns)
    warehouse.replace_partitions(SIGNAL_QUARANTINE, rejected_rows)
    return quality_report(flagged_rows)


def store_unified_signals(signals: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate producer retries and overwrite the affected partitions of the unified table."""
    deduplicated = deduplicate_retries(signals).withColumn(
        "std_dt", date_of("created_time")
    )
    warehouse.replace_partitions(UNIFIED_SIGNALS, deduplicated)
