"""Tests for input validation, document collections, line ingestion, and shared scratch storage."""

import json
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count, count_if, lit

from crosswake.domain import KINDS
from crosswake.operators.daily import build_daily_rows
from crosswake.periods import ALL_DAYS
from crosswake.plans import ingest
from crosswake.plans.daily import load_days
from crosswake.sources import scratch, tables
from crosswake.sources.collections import to_document_fields, read_collection
from crosswake.sources.database import Database
from crosswake.sources.inputs import Inputs, SchemaError
from tests.builders import parse_time, collect_tables, make_df
from tests.compare import assert_same_rows


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, awkward_inputs, tmp_path
):
    raw_df = awkward_inputs.read(tables.raw("vol"))
    invalid_df = raw_df.drop("coin_code").withColumn("created_time", lit("noon"))
    invalid_df.write.parquet(str(tmp_path / "raw_vol"))
    with pytest.raises(
        SchemaError, match="raw_vol: coin_code is missing.*created_time is string"
    ):
        Inputs(spark, str(tmp_path)).raw(["vol"])


@pytest.mark.parametrize(
    ("file_format", "kind"), [("json", "pumping"), ("orc", "cross"), ("csv", "vol")]
)
def test_non_parquet_formats_preserve_extra_columns(
    spark, awkward_inputs, tmp_path, file_format, kind
):
    table = tables.raw(kind)
    source_df = awkward_inputs.read(table).withColumn("venue", lit("east"))
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "header": "true"}
    if file_format == "csv":
        options |= {
            "multiLine": "true",
            "nullValue": "NULL",
            "ignoreTrailingWhiteSpace": "false",
        }
    source_df.write.save(str(tmp_path / table.name), file_format, **options)
    result = (
        Inputs(spark, str(tmp_path), file_format, options)
        .read(table)
        .select(source_df.columns)
    )
    assert result.dtypes == source_df.dtypes
    assert_same_rows(result, source_df)


def test_daily_load_merges_schemas_across_input_files(
    spark, awkward_inputs, warehouse, tmp_path
):
    raw_df = (
        awkward_inputs.read(tables.raw("vol"))
        .filter("created_time IS NOT NULL")
        .limit(1)
    )
    (tmp_path / "raw_vol").mkdir()
    for name, file_df in (
        ("a", raw_df),
        ("b", raw_df.withColumn("venue", lit("east"))),
        ("c", raw_df),
    ):
        pq.write_table(file_df.toArrow(), tmp_path / "raw_vol" / f"{name}.parquet")
    load_days(Inputs(spark, str(tmp_path)).raw(["vol"]), warehouse, ALL_DAYS)
    stored_df = warehouse.read_with_extras(tables.daily("vol"))
    assert_same_rows(stored_df.select("venue"), [("east",), (None,), (None,)])


def test_exported_documents_round_trip_through_daily_load(spark, tmp_path):
    fields = {
        "crossCode": "C1",
        "coinCode": "KRW-A",
        "koreaName": "코인",
        "englishName": "Coin",
        "type": "deadcross",
        "orderBook": {"topBid": 3},
    }
    extended_json = {
        "_id": {"$oid": "ab"},
        "createdTime": {"$date": "2024-03-10T02:30:00.125Z"},
    }
    (tmp_path / "cross.json").write_text(json.dumps(fields | extended_json))
    daily_df = build_daily_rows(
        read_collection(spark, "cross", str(tmp_path / "cross.json"))
    )
    assert to_document_fields(daily_df).drop("receivedTime").first().asDict(
        recursive=True
    ) == fields | {
        "stdDt": "2024-03-10",
        "stdMon": 3,
        "stdDay": 0,
        "stdWeekOrd": 10,
        "stdTime": "02:30:00",
        "createdTime": datetime(2024, 3, 10, 2, 30, 0, 125000),
    }


def test_connector_timestamps_are_read_as_utc(spark, awkward_inputs, tmp_path):
    timestamp = lit("2024-03-10 02:30:00Z").cast("timestamp")
    documents_df = to_document_fields(awkward_inputs.read(tables.raw("vol")))
    documents_df.withColumn("createdTime", timestamp).write.parquet(
        str(tmp_path / "vol")
    )
    raw_df = read_collection(spark, "vol", str(tmp_path / "vol"), "parquet")
    assert raw_df.first().created_time == datetime(2024, 3, 10, 2, 30)


INGESTED_TABLES = [ingest.LINE_QUARANTINE, *map(ingest.document_table, KINDS)]


def test_incremental_ingestion_matches_full_load_and_is_idempotent(
    awkward_inputs, warehouse, other_warehouse
):
    lines_df = awkward_inputs.read(tables.SIGNAL_LINES)
    statuses_df = ingest.ingest_lines(lines_df, other_warehouse)
    expected = collect_tables(other_warehouse, *INGESTED_TABLES)
    assert (
        sum(map(len, expected.values()))
        == statuses_df.filter("status <> 'superseded'").count()
    )

    for batch_filter in ("line_id >= 250", "line_id < 250"):
        ingest.ingest_lines(lines_df.filter(batch_filter), warehouse)
    assert collect_tables(warehouse, *INGESTED_TABLES) == expected
    assert_same_rows(ingest.ingest_lines(lines_df, warehouse), statuses_df)
    assert collect_tables(warehouse, *INGESTED_TABLES) == expected


def test_resent_document_is_upserted_with_new_date_and_extra_fields(spark, warehouse):
    def ingest_document(line_id: int, **fields):
        line = (line_id, "vol", json.dumps({"_id": "x", **fields}), parse_time("02-05"))
        ingest.ingest_lines(make_df(spark, [line], tables.SIGNAL_LINES.ddl), warehouse)

    extra_fields = {"writer": {"tags": ["a", None]}, "confirmed": True, "ratio": 2.5}
    ingest_document(1, createdTime="2023-02-01T10:00:00")
    ingest_document(2, createdTime="2023-02-02T10:00:00", **extra_fields)
    (stored_row,) = build_daily_rows(
        warehouse.read(ingest.document_table("vol"))
    ).collect()
    assert stored_row.std_dt == date(2023, 2, 2)
    assert json.loads(stored_row.extra_fields) == extra_fields


def test_rejected_rows_are_quarantined_with_failure_reasons(awkward_inputs, warehouse):
    report_df = ingest.check_quality(awkward_inputs.raw_rows(), warehouse)
    reasons = ("null_time", "incomplete_coin", "bad_type")
    quarantine_counts_df = warehouse.read(ingest.SIGNAL_QUARANTINE).agg(
        count("*"), *(count_if(array_contains("faults", reason)) for reason in reasons)
    )
    assert_same_rows(
        quarantine_counts_df, report_df.agg(*map(F.sum, ("rejected", *reasons)))
    )
    assert all(quarantine_counts_df.first())


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=Mock(get=settings.get, getAll=settings))
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session({}))
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(mock_cluster_session({}), or_embedded=True)
