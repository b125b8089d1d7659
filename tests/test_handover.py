"""Loading ingested documents into the marts, exporting collections, and migrating history."""

import json
from datetime import date

from pyspark.sql.functions import array, col, struct

from crosswake.domain import SIGNAL_TYPES, VOL
from crosswake.periods import ALL_DAYS
from crosswake.plans import (
    collections,
    daily,
    ingest,
    ingested,
    migrate,
    publish,
    rebuild,
)
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from tests import awkward
from tests.builders import (
    LOADED_AT,
    parse_time,
    concat_coin_codes,
    make_coin,
    collect_tables,
    list_data_files,
    find_rewritten_folders,
    make_df,
    make_raw_inputs,
    make_raw_tables,
    stop_before_writing,
)
from tests.compare import assert_same_rows

MARTS = (tables.TIME_MART, tables.DAY_MART)


def ingest_volume_documents(warehouse, *documents: tuple) -> None:
    """Ingest (line_id, coin, time, extra_fields) tuples as volume documents, using coin as `_id`."""
    lines = []
    for line_id, coin, time, extra_fields in documents:
        fields = dict(
            zip(
                ("_id", "coinCode", "koreaName", "englishName"),
                (coin, *make_coin(coin)),
            )
        )
        body = json.dumps(
            {**fields, "createdTime": parse_time(time).isoformat(), **extra_fields}
        )
        lines.append((line_id, "vol", body, LOADED_AT))
    ingest.ingest_lines(
        make_df(warehouse.spark, lines, tables.SIGNAL_LINES.ddl), warehouse
    )


def test_resent_document_is_removed_from_old_day_and_week_partitions(
    spark, warehouse, tmp_path
):
    raw_inputs = make_raw_inputs(
        spark, tmp_path / "raw", [("R", VOL, parse_time("02-15"))]
    )
    daily.load_days(raw_inputs.raw(), warehouse, ALL_DAYS)
    ingest_volume_documents(warehouse, (1, "A", "02-01", {}), (2, "B", "02-08", {}))
    ingested.load_ingested(warehouse)

    ingest_volume_documents(warehouse, (3, "A", "02-15", {}))
    files_before = list_data_files(warehouse)
    with stop_before_writing(warehouse, tables.DAY_MART):
        ingested.load_ingested(warehouse)
    ingested.load_ingested(warehouse)
    rewritten_folders = find_rewritten_folders(warehouse, files_before)
    assert not any(
        "02-08" in folder or "02-13" in folder for folder in rewritten_folders
    )
    assert concat_coin_codes(warehouse.read(tables.daily("vol"))) == "ABR"
    expected = [
        ("B", date(2023, 2, 13)),
        ("A", date(2023, 2, 20)),
        ("R", date(2023, 2, 20)),
    ]
    for table in (*MARTS, tables.header(SIGNAL_TYPES[0])):
        assert_same_rows(warehouse.read(table).select("coin_cd", "std_dt"), expected)

    files_before = list_data_files(warehouse)
    ingested.load_ingested(warehouse)
    assert list_data_files(warehouse) == files_before


def test_extra_field_values_are_preserved_when_types_change(warehouse):
    original = {
        "memo": " é\n",
        "volRatio": 2,
        "tagList": ['a"],1', None],
        "confirmed": False,
    }
    original |= {"averages": {"longBars": 20}, "writerVersion": 3, "gone": None}
    drifted = {"memo": 1, "volRatio": "2", "tagList": ["a", 1], "confirmed": "true"}
    drifted |= {
        "averages": {"longBars": 2.5},
        "writerVersion": "3.1",
        "[Z]": {"a": [{}]},
    }
    ingest_volume_documents(
        warehouse, (1, "A", "02-01", original), (2, "B", "02-02", drifted)
    )
    ingested.load_ingested(warehouse)

    stored_rows = (
        warehouse.read_with_extras(tables.daily("vol")).orderBy("coin_code").collect()
    )
    assert [json.loads(row.extra_fields) for row in stored_rows] == [original, drifted]
    typed_df = ingested.with_known_extras(ingested.read_loaded_documents(warehouse))
    expected = [
        (
            sorted(original.keys() - {"gone"}),
            " é\n",
            2.0,
            original["tagList"],
            20,
            False,
            "3",
        )
    ]
    expected += [(sorted(drifted), None, None, None, None, None, "3.1")]
    assert_same_rows(typed_df.select(typed_df.columns[-7:]), expected)


def test_exported_collections_round_trip(awkward_inputs, warehouse):
    audit_trail = array(struct(col("created_time").alias("seen_at")))
    raw = {
        kind: df.withColumn("audit_trail", audit_trail)
        for kind, df in awkward_inputs.raw().items()
    }
    rebuild.backfill(raw, warehouse, date(2024, 1, 22), date(2024, 1, 28), LOADED_AT)
    daily.refresh_snapshots(warehouse, date(2024, 1, 28), LOADED_AT)
    collections.export_collections(warehouse)
    collections.export_collections(warehouse)

    exported_rows = {}
    tables_before = collect_tables(warehouse, *collections.EXPORTED_TABLES).values()
    for table, stored_rows in zip(collections.EXPORTED_TABLES, tables_before):
        exported_rows[table.name] = collections.read_exported_collection(
            warehouse, table
        ).collect()
        assert_same_rows([row[:-1] for row in exported_rows[table.name]], stored_rows)

    cross_row = next(
        r for r in exported_rows["day_cross"] if r.cross_type and r.averages == (5, 20)
    )
    document = json.loads(cross_row.document)
    assert (document["type"], document["stdDt"]) == (
        cross_row.cross_type,
        str(cross_row.std_dt),
    )
    assert document["averages"] == {"shortBars": 5, "longBars": 20}
    assert document["auditTrail"] == [{"seenAt": document["createdTime"]}]
    weekly_row = exported_rows["week_vol_time"][0]
    document = json.loads(weekly_row.document)
    assert document["_id"] == {"$oid": weekly_row.doc_id}
    assert document["createdTime"] == {"$date": "2023-02-06T00:15:00Z"}


def test_migration_prefers_raw_signals_then_records_and_quarantines_excluded_rows(
    spark, warehouse, other_warehouse, tmp_path
):
    week_label = date(2023, 2, 6)
    time = parse_time("02-05")
    records = [("r1", "A", 1), ("r2", "B", 2), ("r3", "B", 1)]
    headers = [("h1", "B"), ("h2", "C"), ("h3", "C"), ("h3", "C"), ("h4", "C")]
    legacy_tables = {
        "week_records": [
            *(
                (
                    i,
                    "week_vol_time",
                    week_label,
                    *make_coin(c),
                    [],
                    [],
                    parse_time(f"02-0{d}"),
                )
                for i, c, d in records
            ),
            ("r4", "other", week_label, *make_coin("D"), [time], [0], time),
        ],
        "week_headers": [
            (i, "WEEK_VOL", week_label, *make_coin(coin)) for i, coin in headers
        ],
        "week_time_details": [
            (i, "WEEK_VOL", time) for i in ("h1", "h2", "h3", "h3", "h5")
        ],
    }
    awkward.write_tables(
        tmp_path / "old", make_raw_tables([("A", VOL, time)]) | legacy_tables
    )
    inputs = Inputs(spark, str(tmp_path / "old"))
    with stop_before_writing(warehouse, tables.DAY_MART):
        migrate.migrate_history(inputs, warehouse, time.date())
    migrate.migrate_history(inputs, warehouse, time.date())

    migrated_df = migrate.migrated_rows(warehouse).select(
        "coin_cd", "source", "old_id", "signal_time"
    )
    expected = [("A", "raw", None, time), ("B", "records", "r2", None)]
    assert_same_rows(migrated_df, expected + [("C", "published", "h3", time)] * 2)
    weekdays_df = warehouse.read(tables.DAY_MART).select("coin_cd", "signal_day")
    assert_same_rows(weekdays_df, [("A", 0), ("B", None), ("C", 0), ("C", 0)])
    assert dict(warehouse.read(migrate.QUARANTINE).drop("source").collect()) == {
        "r1": "covered_by_raw",
        "r3": "superseded",
        "r4": "unknown_table",
        "h1": "covered_by_records",
        "h2": "superseded",
        "h4": "no_time_details",
        "h5": "no_header",
    }

    daily.load_days(inputs.raw(), other_warehouse, ALL_DAYS)
    publish.publish_from_days(other_warehouse)
    for mart in MARTS:
        assert_same_rows(
            warehouse.read(mart).filter("coin_cd = 'A'"), other_warehouse.read(mart)
        )
