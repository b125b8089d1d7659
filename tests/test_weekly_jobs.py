"""Test weekly rollups, publishing, and multi-period jobs such as backfills and repairs."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct

from crosswake.domain import KINDS, SIGNAL_TYPES, TYPE_NAMES, VOL
from crosswake.operators import marts
from crosswake.periods import ALL_DAYS, Days
from crosswake.plans import daily, publish, rebuild, recovery, weekly
from crosswake.queries.weekly import week_cross_time
from crosswake.sources import tables
from crosswake.sources.warehouse import Warehouse
from tests.builders import (
    BOUNDARY_CASES,
    LOADED_AT,
    parse_time,
    collect_tables,
    list_data_files,
    find_rewritten_folders,
    make_raw_inputs,
    stop_before_writing,
)
from tests.compare import assert_same_rows

SUNDAY, LABEL = date(2023, 2, 5), date(2023, 2, 6)
INTERVAL = datetime(2023, 1, 29, 15, 5)
LOADED_TABLES = [*map(tables.daily, KINDS), *map(tables.weekly, SIGNAL_TYPES)]
MARTS = [tables.TIME_MART, tables.DAY_MART]
PUBLISHED_TABLES = [
    *MARTS,
    *(f.table(entry) for f in publish.TABLE_FAMILIES for entry in SIGNAL_TYPES),
]
ALL_TABLES = [*LOADED_TABLES, *tables.SNAPSHOTS, *PUBLISHED_TABLES]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return make_raw_inputs(spark, tmp_path_factory.mktemp("raw"), BOUNDARY_CASES)


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse with all tables built through Sunday. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    rebuild.from_signals(inputs, warehouse, SUNDAY, LOADED_AT)
    return warehouse


def test_week_spans_monday_midnight_through_sunday(built):
    records_df = weekly.read_weekly_records(built, [VOL]).filter(col("std_dt") == LABEL)
    expected_times = [
        parse_time("01-30 00:00"),
        parse_time("02-05 08:00"),
        parse_time("02-05 20:00"),
    ]
    assert_same_rows(
        records_df.select("doc_id", "coin_code", "signal_time_list", "signal_day_list"),
        [("243f0b16a1c51c7911eb95bb", "A", expected_times, [1, 0, 0])],
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_each_mart_has_one_row_per_signal_with_complete_coin_key(built, mart):
    grouped_by_type = (
        built.read(mart).filter(col("std_dt") == LABEL).groupBy("signal_type")
    )
    counts_df = grouped_by_type.agg(count_distinct("id"), count("*"))
    assert_same_rows(counts_df, zip(TYPE_NAMES, (1, 5, 7, 7), (3, 6, 7, 7)))


def test_midweek_label_includes_week_to_date_signals(inputs, warehouse):
    daily.load_days(inputs.raw(["vol"]), warehouse, ALL_DAYS)
    midweek_label = weekly.run_weekly(
        warehouse, INTERVAL + timedelta(days=2), LOADED_AT
    )
    records_df = weekly.read_weekly_records(warehouse).select(
        "std_dt", "signal_day_list"
    )
    assert_same_rows(records_df, [(date(2023, 2, 8), [1, 0, 0, 1])])
    assert midweek_label == date(2023, 2, 8)


def test_weekly_rerun_overwrites_its_partition_and_skips_types_without_signals(
    inputs, warehouse
):
    rebuild.backfill(inputs.raw(["vol"]), warehouse, None, SUNDAY, LOADED_AT)
    rows_before = collect_tables(warehouse, *LOADED_TABLES)
    files_before = list_data_files(warehouse)
    weekly.run_weekly(warehouse, INTERVAL, LOADED_AT)
    assert collect_tables(warehouse, *LOADED_TABLES) == rows_before
    assert find_rewritten_folders(warehouse, files_before) == {
        f"week_vol_time/std_dt={LABEL}"
    }


def test_rollup_warns_when_last_daily_load_is_missing(inputs, warehouse, caplog):
    daily.load_days(inputs.raw(["vol"]), warehouse, Days.through(date(2023, 2, 4)))
    weekly.run_weekly(warehouse, INTERVAL, LOADED_AT)
    assert f"no daily table holds {SUNDAY}" in caplog.text


def test_rejects_unknown_types_and_headers(built, warehouse):
    with pytest.raises(ValueError, match="unknown signal type 'GoldenCross'"):
        weekly.roll_up_weeks(warehouse, ALL_DAYS, LOADED_AT, ["GoldenCross"])
    with pytest.raises(ValueError, match="unknown cross type 'vol'"):
        week_cross_time(built.spark, built.root, cross_types=[VOL])
    headers_df, details_df = (
        publish.read_table_family(built, family)
        for family in publish.TABLE_FAMILIES[:2]
    )
    with pytest.raises(ValueError, match="unknown table header 'WEEK_CROSS'"):
        publish.build_mart(
            publish.TIME_MART,
            headers_df,
            details_df,
            warehouse,
            ALL_DAYS,
            ["WEEK_CROSS"],
        )


def test_backfill_matches_incremental_runs_and_skips_partial_weeks(
    inputs, warehouse, other_warehouse
):
    raw_signals = inputs.raw()
    start_date = date(2023, 1, 29)
    rebuild.backfill(raw_signals, warehouse, start_date, LABEL, LOADED_AT)
    for offset in range((LABEL - start_date).days + 1):
        daily.load_days(
            raw_signals, other_warehouse, Days.one(start_date + timedelta(days=offset))
        )
    weekly.run_weekly(other_warehouse, INTERVAL, LOADED_AT)
    assert collect_tables(warehouse, *LOADED_TABLES) == collect_tables(
        other_warehouse, *LOADED_TABLES
    )

    files_before = list_data_files(warehouse)
    rebuild.backfill(raw_signals, warehouse, start_date, start_date, LOADED_AT)
    assert find_rewritten_folders(warehouse, files_before) == {
        f"day_vol/std_dt={start_date}"
    }


def test_full_rebuild_recovers_from_failure_at_each_stage(inputs, built, warehouse):
    for table in (
        tables.weekly(SIGNAL_TYPES[1]),
        tables.header(SIGNAL_TYPES[2]),
        tables.DAY_MART,
    ):
        with stop_before_writing(warehouse, table):
            rebuild.from_signals(inputs, warehouse, SUNDAY, LOADED_AT)
    rebuild.from_signals(inputs, warehouse, SUNDAY, LOADED_AT)
    expected = collect_tables(built, *ALL_TABLES)
    assert len(expected) == 25 and all(expected.values())
    assert collect_tables(warehouse, *ALL_TABLES) == expected


def test_repair_propagates_to_marts_of_published_week(
    spark, inputs, built, warehouse, tmp_path
):
    on_time_cases = [
        case for case in BOUNDARY_CASES if case != ("A", VOL, parse_time("02-05 08:00"))
    ]
    initial_inputs = make_raw_inputs(spark, tmp_path / "early", on_time_cases)
    rebuild.from_signals(initial_inputs, warehouse, SUNDAY, LOADED_AT)

    def repair():
        return recovery.repair_late_signals(
            inputs.raw(), warehouse, SUNDAY, loaded_at=LOADED_AT
        )

    with stop_before_writing(warehouse, tables.DAY_MART):
        repair()
    row_count_deltas_df = repair().mart_changes.selectExpr(
        "mart", "rows_after - rows_before"
    )
    assert_same_rows(row_count_deltas_df, [(tables.DAY_MART.name, 1)])
    assert collect_tables(warehouse, *ALL_TABLES) == collect_tables(built, *ALL_TABLES)
    files_before = list_data_files(warehouse)
    assert (
        repair().mart_changes.isEmpty() and list_data_files(warehouse) == files_before
    )


def test_drop_withdrawn_deletes_signals_from_all_tables(
    spark, inputs, built, warehouse, tmp_path
):
    # The first signal is the only one in its week, so that week must end up empty.
    withdrawn_signals = [
        ("Z", VOL, parse_time("01-11 08:00")),
        ("A", VOL, parse_time("02-05 09:30")),
    ]
    initial_inputs = make_raw_inputs(
        spark, tmp_path / "earlier", BOUNDARY_CASES + withdrawn_signals
    )
    rebuild.from_signals(initial_inputs, warehouse, SUNDAY, LOADED_AT)
    repair = partial(recovery.repair_late_signals, inputs.raw(), warehouse, SUNDAY)
    repair_with_deletes = partial(
        repair, date(2023, 1, 1), LOADED_AT, drop_withdrawn=True
    )

    files_before = list_data_files(warehouse)
    with pytest.raises(ValueError, match="first day"):
        repair(drop_withdrawn=True)
    assert (
        repair().mart_changes.isEmpty() and list_data_files(warehouse) == files_before
    )

    with stop_before_writing(warehouse, tables.DAY_MART):
        repair_with_deletes()
    repair_with_deletes()
    assert collect_tables(warehouse, *ALL_TABLES) == collect_tables(built, *ALL_TABLES)
    files_before = list_data_files(warehouse)
    assert (
        repair_with_deletes().mart_changes.isEmpty()
        and list_data_files(warehouse) == files_before
    )


def test_publishing_one_week_succeeds_when_a_type_has_no_records(built, warehouse):
    records_df = weekly.read_weekly_records(built).filter(
        "week_table <> 'week_pumping_time'"
    )
    publish.run_publish(records_df, warehouse, INTERVAL)
    for mart in MARTS:
        assert warehouse.periods(mart) == [LABEL]
        assert warehouse.read(mart).count() == 17


def test_publishing_from_daily_tables_matches_full_rebuild(inputs, built, warehouse):
    daily.load_days(inputs.raw(), warehouse, ALL_DAYS)
    publish.publish_from_days(warehouse, Days.through(LABEL))
    assert collect_tables(warehouse, *PUBLISHED_TABLES) == collect_tables(
        built, *PUBLISHED_TABLES
    )


def test_mart_rerun_overwrites_only_its_week_and_type_partition(built, warehouse):
    headers_df, details_df = (
        publish.read_table_family(built, family)
        for family in publish.TABLE_FAMILIES[:2]
    )
    build_time_mart = partial(
        publish.build_mart, publish.TIME_MART, headers_df, details_df, warehouse
    )
    build_time_mart()
    files_before = list_data_files(warehouse)
    build_time_mart(Days.one(LABEL), ["WEEK_VOL"])
    rewritten_partitions = find_rewritten_folders(warehouse, files_before)
    assert rewritten_partitions == {f"WEEK_SIGNAL_TIME/std_dt={LABEL}/signal_type=vol"}
    assert_same_rows(warehouse.read(tables.TIME_MART), built.read(tables.TIME_MART))


def test_listing_files_are_sorted_by_week_descending_then_name_and_time(
    awkward_inputs, warehouse
):
    read = awkward_inputs.read
    mart_df = marts.time_mart(read(tables.WEEK_HEADERS), read(tables.WEEK_TIME_DETAILS))
    publish.write_listing(mart_df, warehouse)
    for signal_type in TYPE_NAMES:
        files = sorted(
            Path(warehouse.path(publish.LISTING)).glob(
                f"signal_type={signal_type}/*.parquet"
            )
        )
        sort_keys = [
            (
                -row["std_dt"].toordinal(),
                row["kor_nm"],
                row["signal_time"] or datetime.min,
            )
            for path in files
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)


def test_compaction_tracks_replaced_ids_and_is_idempotent(awkward_inputs, warehouse):
    records_df = awkward_inputs.read(tables.WEEK_RECORDS)

    def compact(df):
        weekly.compact_records(df, warehouse)
        compacted_df = weekly.read_compacted_records(warehouse).drop("copies")
        return compacted_df.collect(), warehouse.read(weekly.REPLACED_IDS).collect()

    compacted_rows, replaced_rows = compact(records_df)
    assert_same_rows(
        [(row.doc_id,) for row in compacted_rows + replaced_rows],
        records_df.select("doc_id"),
    )
    assert {row.replaced_by for row in replaced_rows} <= {
        row.doc_id for row in compacted_rows
    }

    for rerun_compacted, rerun_replaced in (
        compact(records_df),
        compact(weekly.read_weekly_records(warehouse)),
    ):
        assert_same_rows(rerun_compacted, compacted_rows)
        assert_same_rows(rerun_replaced, replaced_rows)
