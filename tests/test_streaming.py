"""Streaming output matches batch output across micro-batch boundaries, restarts and failures."""

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from crosswake import cli
from crosswake.domain import COIN, DEAD, GOLDEN, KINDS, PUMPING
from crosswake.functions.keys import translate_type
from crosswake.operators.bars import price_bars
from crosswake.operators.detectors import ScreenerRules, detect_all_signals
from crosswake.operators.state import Mode
from crosswake.operators.weekly import LIST_COLUMNS
from crosswake.periods import ALL_DAYS
from crosswake.plans.daily import load_days, refresh_snapshots, read_daily_rows
from crosswake.plans.publish import publish
from crosswake.plans.recovery import repair_late_signals
from crosswake.plans.screener import read_detected_signals, run_screener
from crosswake.plans.weekly import read_weekly_records
from crosswake.queries import streams
from crosswake.queries.daily import DAILY_SIGNAL_COLUMNS
from crosswake.sources import files, tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming import (
    alerts,
    daily,
    late_trades,
    schedule,
    screener,
    trades,
    weekly,
)
from crosswake.streaming.runtime import await_all
from tests import awkward
from tests.builders import (
    LOADED_AT,
    parse_time,
    concat_coin_codes,
    make_coin,
    collect_tables,
    list_data_files,
    find_rewritten_folders,
    make_raw_tables,
    stop_before_writing,
)
from tests.compare import assert_matches_sql, assert_same_rows

ROWS = awkward.make_tables(seed=1)


class LandingZone:
    """An input folder that receives files incrementally for a stream writing to `warehouse`."""

    def __init__(self, warehouse: Warehouse, folder: Path):
        self.inputs = Inputs(warehouse.spark, str(folder))
        self._warehouse = warehouse
        self._folder = folder
        self._numbers = count(1)

    def land(self, rows_by_table: dict[str, list[tuple]]) -> None:
        file_number = next(self._numbers)
        for table, rows in rows_by_table.items():
            path = self._folder / table / f"{file_number}.parquet"
            awkward.write_rows(path, table, rows)
            os.utime(path, (file_number, file_number))

    def replay(
        self, run_stream: Callable[[], object], stop_at: Table | None, order: str = ""
    ) -> None:
        """Land the edge-case tables in three batches and run the stream after each.

        Tables that have the `order` column are sorted by it first. If `stop_at` is set, the
        second run fails before writing that table and is retried.
        """
        ordered_rows = dict(ROWS)
        for table, columns in awkward.SCHEMAS.items():
            if order in columns:
                sort_index = list(columns).index(order)
                ordered_rows[table] = sorted(
                    ROWS[table], key=lambda row: row[sort_index] or LOADED_AT
                )
        for batch in range(3):
            self.land(
                {
                    t: r[len(r) * batch // 3 : len(r) * (batch + 1) // 3]
                    for t, r in ordered_rows.items()
                }
            )
            if stop_at and batch == 1:
                with stop_before_writing(self._warehouse, stop_at):
                    run_stream()
            run_stream()


@pytest.fixture
def landing(warehouse, tmp_path) -> LandingZone:
    return LandingZone(warehouse, tmp_path / "landing")


def test_daily_stream_appends_rows_exactly_once_with_extra_columns(
    landing, warehouse, awkward_folder
):
    def run_stream():
        read_stream = landing.inputs.stream
        await_all(
            daily.append_daily(read_stream(tables.raw(k)), k, warehouse) for k in KINDS
        )

    landing.replay(run_stream, stop_at=tables.daily("vol"))
    run_stream()
    actual_df = read_daily_rows(warehouse).select(*DAILY_SIGNAL_COLUMNS)
    assert_matches_sql(actual_df, streams.STREAM_DAILY_SIGNALS_SQL, awkward_folder)
    assert (
        not warehouse.read(tables.daily("cross"))
        .filter("averages.long_bars = 20")
        .isEmpty()
    )


def test_backfill_stream_and_repair_write_same_table_without_duplicates(
    landing, warehouse
):
    def run_stream():
        raw_df = landing.inputs.stream(tables.raw("vol"))
        daily.append_daily(raw_df, "vol", warehouse).awaitTermination()

    def land_signals(*coins: str):
        landing.land(
            make_raw_tables(
                [
                    (coin, "vol", parse_time(f"02-0{n}"))
                    for n, coin in enumerate(coins, 1)
                ]
            )
        )

    land_signals("A", "B")
    load_days(landing.inputs.raw(), warehouse, ALL_DAYS)
    land_signals("C", "D")
    move_effects = [files.move, lambda *_: 1 / 0]
    with patch.object(
        files, "move", lambda *args: move_effects.pop(0)(*args)
    ), pytest.raises(Exception):
        run_stream()
    run_stream()
    assert concat_coin_codes(warehouse.read(tables.daily("vol"))) == "ABCD"

    land_signals("E")
    repair_late_signals(landing.inputs.raw(), warehouse, date(2023, 2, 2))
    run_stream()
    assert concat_coin_codes(warehouse.read(tables.daily("vol"))) == "ABCDE"


def test_streaming_snapshot_is_empty_after_last_coin_is_removed(landing, warehouse):
    first_batch = [
        ("A", kind, parse_time(f"02-01 0{n}:00"))
        for n, kind in enumerate((PUMPING, GOLDEN, DEAD))
    ]
    for batch, expected in (
        (first_batch, ["A", ""]),
        ([("A", PUMPING, parse_time("02-02"))], ["", "A"]),
    ):
        landing.land(make_raw_tables(batch))
        daily.track_coin_state(
            landing.inputs.signal_stream(), warehouse
        ).awaitTermination()
        assert [
            concat_coin_codes(warehouse.read(table)) for table in tables.SNAPSHOTS[2:]
        ] == expected


def test_processing_time_trigger_picks_up_files_added_after_start(landing, warehouse):
    raw_df = landing.inputs.stream(tables.raw("vol"))
    query = daily.append_daily(
        raw_df, "vol", warehouse, every=timedelta(milliseconds=200)
    )
    try:
        for coin, expected in (("A", "A"), ("B", "AB")):
            landing.land(make_raw_tables([(coin, "vol", parse_time("02-01"))]))
            query.processAllAvailable()
            assert concat_coin_codes(warehouse.read(tables.daily("vol"))) == expected
    finally:
        query.stop()


def test_stream_reads_raw_table_partitioned_by_day(
    spark, awkward_inputs, warehouse, other_warehouse
):
    run_screener(awkward_inputs.ticks(), other_warehouse)
    raw_df = Inputs(spark, other_warehouse.root).stream(tables.raw("vol"))
    daily.append_daily(raw_df, "vol", warehouse).awaitTermination()
    assert_same_rows(
        warehouse.read(tables.daily("vol")).select("vol_code"),
        other_warehouse.read(tables.raw("vol")).select("vol_code"),
    )


@pytest.mark.parametrize("mode", list(Mode))
def test_streaming_snapshots_match_batch_snapshots(
    landing, warehouse, other_warehouse, awkward_inputs, mode
):
    def run_stream():
        signals_df = landing.inputs.signal_stream(GOLDEN, DEAD, PUMPING)
        daily.track_coin_state(signals_df, warehouse, mode=mode).awaitTermination()

    landing.replay(run_stream, stop_at=tables.PUMPING_YET)
    load_days(awkward_inputs.raw(), other_warehouse, ALL_DAYS)
    refresh_snapshots(other_warehouse, date(2024, 1, 31), LOADED_AT, mode)
    for table in tables.SNAPSHOTS:
        streamed_df, batch_df = (
            w.read(table).drop("created_time") for w in (warehouse, other_warehouse)
        )
        assert_same_rows(streamed_df, batch_df)


def test_closed_weeks_match_batch_rollup_of_on_time_signals(
    landing, warehouse, awkward_folder
):
    def run_stream():
        weekly.roll_up_closed_weeks(
            landing.inputs.signal_stream(), warehouse
        ).awaitTermination()

    landing.replay(
        run_stream, stop_at=weekly.WEEK_CLOSE_PROGRESS, order="received_time"
    )
    signal_type = translate_type("week_table", "signal_type")
    actual_df = read_weekly_records(warehouse).select(
        signal_type, "std_dt", *COIN, *LIST_COLUMNS
    )
    assert_matches_sql(actual_df, streams.STREAM_WEEKLY_ROLLUP_SQL, awkward_folder)


def test_week_is_written_once_at_five_past_midnight_and_late_signals_are_quarantined(
    landing, warehouse
):
    def ingest_signal(coin: str, created: str, received: str) -> set[str]:
        files_before = list_data_files(warehouse)
        landing.land(
            make_raw_tables([(coin, "vol", parse_time(created), parse_time(received))])
        )
        weekly.roll_up_closed_weeks(
            landing.inputs.signal_stream(), warehouse
        ).awaitTermination()
        return {
            folder
            for folder in find_rewritten_folders(warehouse, files_before)
            if "week_vol" in folder
        }

    assert not ingest_signal("A", "02-05 23:00", "02-06 00:04:59.999999")
    assert ingest_signal("B", "02-05 23:30", "02-06 00:05") == {
        "week_vol_time/std_dt=2023-02-06"
    }
    assert not ingest_signal("C", "02-07 00:00", "02-07 00:00")
    assert concat_coin_codes(read_weekly_records(warehouse)) == "A"
    assert concat_coin_codes(warehouse.read(weekly.LATE_SIGNALS)) == "B"

    assert weekly.merge_late_signals(warehouse).only == {date(2023, 2, 6)}
    assert concat_coin_codes(read_weekly_records(warehouse)) == "AB"
    assert not weekly.merge_late_signals(warehouse).only


def test_cutover_from_backfill_to_streaming_matches_full_load(
    landing, warehouse, awkward_folder
):
    cutover = datetime(2024, 1, 3, 12)
    split_time = datetime(2024, 1, 22, 1)

    def run_pipeline():
        await_all(
            schedule.backfill_and_start_streams(landing.inputs, warehouse, cutover)
        )
        weekly.merge_late_signals(warehouse, publishing=True)

    raw_tables = [f"raw_{kind}" for kind in KINDS]
    received_index = {
        name: list(awkward.SCHEMAS[name]).index("received_time") for name in raw_tables
    }
    landing.land(
        {
            t: [row for row in ROWS[t] if row[received_index[t]] < split_time]
            for t in raw_tables
        }
    )
    with stop_before_writing(warehouse, weekly.MERGED_BATCHES):
        run_pipeline()
    landing.land(
        {
            t: [row for row in ROWS[t] if row[received_index[t]] >= split_time]
            for t in raw_tables
        }
    )
    run_pipeline()
    reconciliation_df = streams.reconcile_cutover(warehouse, cutover)
    assert_matches_sql(
        reconciliation_df, streams.BACKFILL_THEN_STREAM_SQL, awkward_folder
    )
    actual_df = read_daily_rows(warehouse).select(*DAILY_SIGNAL_COLUMNS)
    assert_matches_sql(actual_df, streams.STREAM_DAILY_SIGNALS_SQL, awkward_folder)


def test_streamed_record_upserts_only_matching_coin_in_published_week(
    landing, warehouse, awkward_inputs
):
    publish(awkward_inputs.read(tables.WEEK_RECORDS), warehouse)
    columns = ("id", "std_dt", "signal_type", "kor_nm")
    rows_before = warehouse.read(tables.TIME_MART).select(*columns).collect()
    label = awkward.WEEK_LABELS[0]
    korean_name = "코인C"
    record = (
        "new",
        "week_vol_time",
        label,
        "KRW-C",
        korean_name,
        "Coin C",
        [],
        [],
        LOADED_AT,
    )
    landing.land({"week_records": [record]})
    files_before = list_data_files(warehouse)
    records_df = landing.inputs.stream(tables.WEEK_RECORDS)
    weekly.publish_newest_records(records_df, warehouse).awaitTermination()

    unchanged_ids = [
        (row.id,) for row in rows_before if row[1:] != (label, "vol", korean_name)
    ]
    assert_same_rows(
        warehouse.read(tables.TIME_MART).select("id"), [*unchanged_ids, ("new",)]
    )
    assert (
        sum(
            "SIGNAL_TIME" in folder
            for folder in find_rewritten_folders(warehouse, files_before)
        )
        == 1
    )


def test_newer_records_replace_older_ones_in_the_mart(
    landing, warehouse, awkward_folder
):
    def run_stream():
        records_df = landing.inputs.stream(tables.WEEK_RECORDS)
        weekly.publish_newest_records(records_df, warehouse).awaitTermination()

    landing.replay(run_stream, stop_at=tables.TIME_MART)
    actual_df = warehouse.read(tables.TIME_MART)
    assert_matches_sql(actual_df, streams.STREAM_WEEK_PUBLISH_SQL, awkward_folder)


def test_price_bars_handle_late_and_redelivered_trades(
    landing, warehouse, awkward_folder
):
    def run_stream():
        ticks_df = landing.inputs.stream(tables.TRADE_TICKS)
        trades.maintain_price_bars(ticks_df, warehouse).awaitTermination()

    landing.replay(run_stream, stop_at=trades.BAR_TRADES.parts)
    actual_df = warehouse.read(trades.PRICE_BARS).drop("std_dt", "hour_number")
    assert_matches_sql(actual_df, streams.STREAM_PRICE_BARS_SQL, awkward_folder)

    files_before = list_data_files(warehouse)
    landing.land(
        {"trade_ticks": [(1, *make_coin("A"), datetime(2024, 1, 1, 0, 30), 1, 1)]}
    )
    run_stream()
    (rewritten_partition,) = (
        folder
        for folder in find_rewritten_folders(warehouse, files_before)
        if "price_bars/" in folder
    )
    assert "std_dt=2024-01-01/hour_number=" in rewritten_partition


def test_streaming_pipeline_matches_batch_screener_and_populates_marts(
    landing, warehouse, awkward_folder
):
    def run_stream():
        ticks_df = landing.inputs.stream(tables.TRADE_TICKS)
        schedule.run_from_trades(ticks_df, warehouse).awaitTermination()

    landing.replay(run_stream, stop_at=screener.CLOCKS, order="tick_time")
    actual_df = read_detected_signals(warehouse).select(
        "signal_type", *COIN, "created_time", "close_price"
    )
    assert_matches_sql(actual_df, streams.STREAM_SCREENER_SQL, awkward_folder)
    lineage_df = streams.trace_signal_lineage(warehouse)
    assert_matches_sql(lineage_df, streams.LIVE_SCREENER_TO_MARTS_SQL, awkward_folder)
    assert (
        warehouse.read(tables.DAY_MART).count()
        == warehouse.read(tables.TIME_MART).count()
        > 0
    )


def test_scheduled_commands_populate_both_marts_from_trades(spark, landing, warehouse):
    prices = {"02-05 23:30": 100, "02-05 23:40": 105, "02-06 00:00": 105}
    ticks = [
        (n, *make_coin("A"), parse_time(time), prices[time], 1)
        for n, time in enumerate(prices)
    ]
    landing.land({"trade_ticks": ticks})
    for command in (
        f"stream screener --inputs {landing.inputs.folder} --lateness 2",
        f"load-day --inputs {warehouse.root} --interval-start 2023-02-04T15:00",
        "roll-up-week --interval-start 2023-01-29T15:05",
        "publish-week --interval-start 2023-01-29T15:15",
    ):
        cli.main(
            [*command.split(), "--warehouse", warehouse.root], session=lambda: spark
        )
    assert_same_rows(
        warehouse.read(tables.TIME_MART).select("signal_tm"), [("23:50:00",)]
    )
    assert_same_rows(warehouse.read(tables.DAY_MART).select("signal_day"), [(0,)])


def test_late_trades_are_quarantined_and_repair_is_idempotent(
    landing, warehouse, other_warehouse
):
    def ingest_trades(*rows: tuple) -> None:
        ticks = [
            (tick_id, *make_coin("N"), parse_time(f"02-01 {time}"), price, 1)
            for tick_id, time, price in rows
        ]
        landing.land({"trade_ticks": ticks})
        ticks_df = landing.inputs.stream(tables.TRADE_TICKS)
        screener.screen_live(
            ticks_df, warehouse, lateness=timedelta(minutes=5)
        ).awaitTermination()

    ingest_trades((1, "09:00", 100), (2, "09:10", 110), (3, "09:44", 101))
    # One redelivered trade, two late trades (one duplicated), and one within the allowed lateness.
    ingest_trades(
        (2, "09:10", 110),
        (4, "09:19", 100),
        *[(5, "09:20", 120)] * 2,
        (6, "09:30", 119),
    )
    assert {row.tick_id for row in warehouse.read(screener.LATE_TRADES).collect()} == {
        2,
        4,
        5,
    }

    with stop_before_writing(warehouse, screener.CLOSED_BARS):
        late_trades.repair_late_trades(warehouse)
    expected_changes = [(parse_time("02-01 09:20"), "withdrawn", 110, 100, 1, 2)]
    expected_changes += [(parse_time("02-01 09:30"), "added", None, 120, None, 1)]
    assert_same_rows(
        late_trades.repair_late_trades(warehouse).drop("signal_type", *COIN),
        expected_changes,
    )
    assert late_trades.repair_late_trades(warehouse).isEmpty()

    ingest_trades((4, "09:19", 100), (7, "09:15", 91))
    late_trades.repair_late_trades(warehouse)
    ingest_trades((8, "10:00", 101))
    run_screener(landing.inputs.ticks(), other_warehouse)
    raw_tables = [tables.raw(kind) for kind in KINDS]
    assert collect_tables(warehouse, *raw_tables) == collect_tables(
        other_warehouse, *raw_tables
    )
    expected_bars_df = price_bars(landing.inputs.ticks().filter("tick_id < 8"))
    assert_same_rows(
        warehouse.read(screener.CLOSED_BARS).drop("std_dt"), expected_bars_df
    )


def test_trades_with_same_timestamp_are_all_counted_across_micro_batches(
    landing, warehouse
):
    ordered_trades = [
        (1, "A", "02-01 00:00", 100),
        *(
            (tick_id, "A", "02-01 00:10", price)
            for tick_id, price in ((2, 90), (3, 91), (4, 105))
        ),
        (5, "B", "02-01 00:20", 1),
    ]
    for tick_id, coin, time, price in ordered_trades:
        landing.land(
            {"trade_ticks": [(tick_id, coin, coin, coin, parse_time(time), price, 1)]}
        )
    ticks_df = replace(landing.inputs, options={"maxFilesPerTrigger": "1"}).stream(
        tables.TRADE_TICKS
    )
    screener.screen_live(ticks_df, warehouse).awaitTermination()
    actual_df = read_detected_signals(warehouse).select(
        "signal_type", "created_time", "close_price"
    )
    assert_same_rows(actual_df, [(PUMPING, parse_time("02-01 00:20"), 105)])


def test_streaming_bars_align_with_batch_for_custom_length_and_pre_epoch_times(
    landing, warehouse
):
    rules = ScreenerRules(bar_length=timedelta(minutes=7))
    times = [
        datetime(1969, 12, 31, 23, 30) + timedelta(minutes=5 * n) for n in range(12)
    ]
    rising_ticks = [(n, "A", "A", "A", time, 2**n, 1) for n, time in enumerate(times)]
    landing.land(
        {"trade_ticks": [*rising_ticks, (99, "B", "B", "B", parse_time("02-01"), 1, 1)]}
    )
    ticks_df = landing.inputs.stream(tables.TRADE_TICKS)
    screener.screen_live(ticks_df, warehouse, rules=rules).awaitTermination()
    batch_df = detect_all_signals(
        price_bars(landing.inputs.ticks(), rules.bar_length), rules
    )
    columns = ("created_time", "close_price")
    streamed_df = read_detected_signals(warehouse)
    assert_same_rows(streamed_df.select(*columns), batch_df.select(*columns))
    assert streamed_df.count() > 5


def test_alert_fires_when_golden_cross_arrives_after_pump(
    landing, warehouse, awkward_folder
):
    def run_stream():
        signals_df = landing.inputs.signal_stream(GOLDEN, PUMPING)
        alerts.alert_on_pumps_after_golden(signals_df, warehouse).awaitTermination()

    landing.replay(run_stream, stop_at=alerts.PUMP_ALERTS, order="received_time")
    actual_df = warehouse.read(alerts.PUMP_ALERTS).drop("std_dt", "hour_number")
    assert_matches_sql(actual_df, streams.STREAM_GOLDEN_PUMP_ALERTS_SQL, awkward_folder)


def test_busy_windows_aggregate_across_micro_batches_and_day_boundaries(
    landing, warehouse, awkward_folder
):
    def run_stream():
        alerts.flag_busy_coins(
            landing.inputs.signal_stream(), warehouse
        ).awaitTermination()

    landing.replay(run_stream, stop_at=alerts.BUSY_WINDOWS, order="received_time")
    actual_df = warehouse.read(alerts.BUSY_WINDOWS).drop("std_dt", "hour_number")
    assert_matches_sql(actual_df, streams.STREAM_BUSY_COINS_SQL, awkward_folder)
