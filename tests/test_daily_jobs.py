"""Tests for daily loads, snapshots, and recovery from skipped loads and late signals."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, struct

from crosswake.domain import COIN, DEAD, GOLDEN, KINDS, PUMPING, SIGNAL_TYPES
from crosswake.operators.state import Mode, state_history
from crosswake.periods import ALL_DAYS, Days
from crosswake.plans import daily, latest, rebuild, recovery
from crosswake.sources import tables
from crosswake.sources.warehouse import Warehouse
from tests.builders import (
    BOUNDARY_CASES,
    LOADED_AT,
    parse_time,
    concat_coin_codes,
    collect_tables,
    list_data_files,
    find_rewritten_folders,
    make_df,
    make_raw_inputs,
    make_signal_df,
    stop_before_writing,
)
from tests.compare import assert_same_rows, rows_of

DAY = date(2023, 2, 5)
INTERVAL = datetime(2023, 2, 4, 15)
DAILY_TABLES = [tables.daily(kind) for kind in KINDS]
WEEKLY_TABLES = [tables.weekly(signal_type) for signal_type in SIGNAL_TYPES]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return make_raw_inputs(spark, tmp_path_factory.mktemp("raw"), BOUNDARY_CASES)


@pytest.fixture
def loaded(inputs, warehouse) -> Warehouse:
    daily.load_days(inputs.raw(), warehouse, ALL_DAYS)
    return warehouse


def get_snapshot_codes(warehouse: Warehouse) -> list[str]:
    return [concat_coin_codes(warehouse.read(table)) for table in tables.SNAPSHOTS]


def test_rerun_overwrites_day_partition_and_skips_empty_day(inputs, loaded):
    rows = collect_tables(loaded, *DAILY_TABLES)
    files = list_data_files(loaded)
    daily.load_days(inputs.raw(), loaded, Days.one(DAY))
    assert collect_tables(loaded, *DAILY_TABLES) == rows
    assert find_rewritten_folders(loaded, files) == {
        f"day_{k}/std_dt={DAY}" for k in ("vol", "cross")
    }


def test_extra_columns_pass_through_and_override_derived_except_std_dt(inputs, loaded):
    extra_columns = {
        "std_mon": lit(99),
        "std_dt": lit(date(2023, 1, 30)),
        "book.top": struct(lit(1).alias("bid")),
    }
    daily.load_days(
        {"vol": inputs.raw()["vol"].withColumns(extra_columns)}, loaded, Days.one(DAY)
    )
    stored_df = loaded.read_with_extras(tables.daily("vol"))
    assert stored_df.count() == 6
    assert_same_rows(
        stored_df.filter(col("std_dt") == DAY).select(
            "std_mon", "raw_std_dt", "`book.top`"
        ),
        [(99, date(2023, 1, 30), (1,))] * 3,
    )


def test_load_days_rejects_unknown_kind(inputs, warehouse):
    with pytest.raises(ValueError, match="unknown kind 'volume'"):
        daily.load_days({"volume": inputs.raw()["vol"]}, warehouse, ALL_DAYS)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (Mode.LITERAL, ["AFG", "AFG", "F", "A"]),
        (Mode.CORRECTED, ["ACFG", "BDH", "DH", "B"]),
    ],
)
def test_snapshots_classify_boundary_cases(loaded, mode, expected):
    daily.refresh_snapshots(loaded, DAY, LOADED_AT, mode)
    assert get_snapshot_codes(loaded) == expected


def test_snapshots_sort_oldest_cross_first_and_use_latest_pump(loaded):
    daily.refresh_snapshots(loaded, DAY, LOADED_AT)
    snapshots = [
        pq.read_table(loaded.path(table)).to_pydict() for table in tables.SNAPSHOTS
    ]
    assert snapshots[0]["coin_code"] == ["A", "F", "G"]
    assert snapshots[1]["coin_code"] == ["A", "G", "F"]
    assert snapshots[3]["pumping_time"] == [parse_time("02-03 12:00")]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [(Mode.LITERAL, ["AFG", "AFG", "F", "A"]), (Mode.CORRECTED, [""] * 4)],
)
def test_empty_result_retains_or_clears_snapshot_by_mode(loaded, mode, expected):
    daily.refresh_snapshots(loaded, DAY, LOADED_AT, mode)
    daily.refresh_snapshots(loaded, date(2023, 1, 1), LOADED_AT, mode)
    assert get_snapshot_codes(loaded) == expected


def test_snapshots_are_empty_when_warehouse_has_no_tables(warehouse):
    daily.refresh_snapshots(warehouse, DAY, LOADED_AT)
    assert get_snapshot_codes(warehouse) == [""] * 4
    assert not list_data_files(warehouse)


def test_retried_daily_run_matches_uninterrupted_run(
    inputs, warehouse, other_warehouse
):
    for target in (warehouse, other_warehouse):
        daily.load_days(inputs.raw(), target, Days.through(date(2023, 2, 4)))
    for table in (tables.daily("cross"), tables.YET_GOLDEN_CROSS, tables.PUMPING_YET):
        with stop_before_writing(warehouse, table):
            daily.run_daily(inputs, warehouse, INTERVAL, LOADED_AT)
    for target in (warehouse, other_warehouse):
        assert daily.run_daily(inputs, target, INTERVAL, LOADED_AT) == DAY
    output_tables = [*DAILY_TABLES, *tables.SNAPSHOTS]
    assert collect_tables(warehouse, *output_tables) == collect_tables(
        other_warehouse, *output_tables
    )
    assert get_snapshot_codes(warehouse) == ["AFG", "AFG", "F", "A"]


@pytest.mark.parametrize("mode", list(Mode))
def test_state_history_matches_daily_snapshot_refreshes(inputs, loaded, mode):
    days = [DAY + timedelta(days=n) for n in (-1, 0, 1)]
    expected = []
    for day in days:
        daily.refresh_snapshots(loaded, day, LOADED_AT, mode)
        for table in tables.SNAPSHOTS:
            snapshot_name = lit(table.name.removeprefix("day_"))
            refreshed_df = loaded.read(table).filter(col("std_dt") == day)
            expected += refreshed_df.select(snapshot_name, "std_dt", *COIN).collect()
    history = state_history(
        inputs.signals(GOLDEN, DEAD, PUMPING), days[0], days[-1], mode
    )
    assert_same_rows(history.select("snapshot", "std_dt", *COIN), expected)


def test_resume_skips_successful_loads_and_is_idempotent(spark, inputs, warehouse):
    previous_day = date(2023, 2, 4)
    previous_interval = datetime(2023, 2, 3, 15)
    attempts = [
        *((kind, previous_interval, "success") for kind in KINDS),
        ("cross", previous_interval, "failed"),
        ("vol", INTERVAL, "failed"),
        ("vol", INTERVAL, None),
        ("Cross", INTERVAL, "success"),
    ]
    rows = [
        (n, kind, start, start, state)
        for n, (kind, start, state) in enumerate(attempts)
    ]
    resume_args = (
        inputs.raw(),
        make_df(spark, rows, tables.LOAD_RUNS.ddl),
        warehouse,
        previous_day,
        DAY,
    )

    with stop_before_writing(warehouse, recovery.LOAD_LOG):
        recovery.resume_loads(*resume_args)
    expected = [("vol", DAY, 2, 3), ("cross", DAY, 0, 1), ("pumping", DAY, 0, 0)]
    assert_same_rows(recovery.resume_loads(*resume_args), expected)
    assert [warehouse.periods(table) for table in DAILY_TABLES] == [[], [DAY], [DAY]]

    files = list_data_files(warehouse)
    assert recovery.resume_loads(*resume_args).isEmpty()
    assert not find_rewritten_folders(warehouse, files)
    assert_same_rows(warehouse.read(recovery.LOAD_LOG), expected)


def test_repair_rewrites_only_partitions_with_late_signals(
    spark, inputs, warehouse, other_warehouse, tmp_path
):
    rebuild.backfill(inputs.raw(), warehouse, None, DAY, LOADED_AT)
    files = list_data_files(warehouse)
    late_signals = [
        ("B", PUMPING, parse_time("02-04 10:00")),
        ("C", PUMPING, parse_time("02-04 11:00")),
    ]
    complete_raw = make_raw_inputs(
        spark, tmp_path / "later", BOUNDARY_CASES + late_signals
    ).raw()

    def run_repair():
        return recovery.repair_late_signals(
            complete_raw, warehouse, DAY, loaded_at=LOADED_AT
        ).records

    with stop_before_writing(warehouse, tables.daily("pumping")):
        run_repair()
    report = run_repair().select("coin_code", "count_before", "late_count")
    assert_same_rows(report, [("B", 1, 1), ("C", 0, 1)])
    assert find_rewritten_folders(warehouse, files) == {
        "day_pumping/std_dt=2023-02-04",
        "week_pumping_time/std_dt=2023-02-06",
    }
    assert run_repair().isEmpty()

    rebuild.backfill(complete_raw, other_warehouse, None, DAY, LOADED_AT)
    output_tables = [*DAILY_TABLES, *WEEKLY_TABLES]
    assert collect_tables(warehouse, *output_tables) == collect_tables(
        other_warehouse, *output_tables
    )


def test_latest_times_are_monotonic_and_unchanged_by_failed_merge(spark, warehouse):
    def signals(**days):
        return make_signal_df(
            spark, [(coin, "vol", parse_time(day)) for coin, day in days.items()]
        )

    def read_latest_rows():
        return rows_of(
            latest.read_latest(warehouse).select("coin_code", "latest_time", "action")
        )

    latest.initialise(signals(A="02-02", B="02-02"), warehouse)
    rows_before = read_latest_rows()
    batch = signals(A="02-01", B="02-03", C="02-01")
    with pytest.raises(Exception, match="lost"):
        latest.merge(batch.filter(raise_error("lost").isNull()), warehouse)
    assert read_latest_rows() == rows_before

    for _ in range(2):
        latest.merge(batch, warehouse)
        assert read_latest_rows() == [
            ("A", parse_time("02-02"), "unchanged"),
            ("B", parse_time("02-03"), "updated"),
            ("C", parse_time("02-01"), "inserted"),
        ]


def test_pump_snapshots_use_retained_golden_snapshot_after_restart(
    spark, warehouse, tmp_path
):
    events = [("pumping", "02-01 08:00"), ("goldencross", "02-01 09:00")]
    events += [("deadcross", "02-01 10:00")]
    events += [("pumping", "02-02 08:00"), ("goldencross", "02-02 09:00")]
    raw = make_raw_inputs(
        spark,
        tmp_path / "raw",
        [("N", kind, parse_time(time)) for kind, time in events],
    ).raw()
    first_day = date(2023, 2, 1)
    second_day = date(2023, 2, 2)
    daily.run_days(raw, warehouse, first_day, first_day)
    with stop_before_writing(warehouse, daily.SNAPSHOT_LOG):
        daily.run_days(raw, warehouse, first_day, second_day)
    daily.run_days(raw, warehouse, first_day, second_day)

    retained_rows = [
        ("not_yet_golden_cross", first_day, parse_time("02-01 10:00"), None),
        ("yet_golden_cross", first_day, parse_time("02-01 09:00"), None),
        (
            "pumping_not_yet",
            first_day,
            parse_time("02-01 09:00"),
            parse_time("02-01 08:00"),
        ),
    ]
    expected = [(day, *row) for day in (first_day, second_day) for row in retained_rows]
    expected.append(
        (
            second_day,
            "pumping_yet",
            second_day,
            parse_time("02-01 09:00"),
            parse_time("02-02 08:00"),
        )
    )
    assert_same_rows(
        warehouse.read(daily.SNAPSHOT_LOG).drop(*tables.COIN_COLUMNS), expected
    )
