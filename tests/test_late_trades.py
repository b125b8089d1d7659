"""Check that storing and repairing bars minimizes shuffles and materialization of unchanged rows."""

import random
import re
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from crosswake.domain import COIN
from crosswake.operators.bars import price_bars
from crosswake.operators.detectors import detect_all_signals
from crosswake.plans.screener import read_detected_signals
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import TRADE_TICKS
from crosswake.streaming import late_trades, screener, trades
from crosswake.streaming.screener import Progress
from tests.builders import parse_time, make_coin, list_data_files, make_df
from tests.compare import assert_same_rows, get_query_plan

TIMELY, LATE = 1500, 60
SIGNAL_KEY = ["signal_type", *COIN, "created_time"]


@pytest.fixture(scope="module")
def ticks(spark):
    """Return synthetic trades for two coins over three days, with every seventh duplicated."""
    rng = random.Random(1)
    times = [
        parse_time("02-01") + timedelta(minutes=rng.randrange(3 * 1440))
        for _ in range(TIMELY + LATE)
    ]
    rows = [
        (
            tick_id,
            *make_coin(rng.choice("AN")),
            time,
            rng.randrange(95, 105),
            rng.randrange(1, 9),
        )
        for tick_id, time in enumerate(times)
    ]
    return make_df(spark, rows + rows[::7], TRADE_TICKS.ddl)


def test_ledger_write_uses_one_shuffle_and_one_file_per_day(
    ticks, warehouse, monkeypatch
):
    monkeypatch.setattr(trades, "record", record_spy := Mock(wraps=trades.record))
    ledger = screener.ON_TIME_TRADES
    ledger.count(ticks, warehouse, 0)
    (call,) = [
        call for call in record_spy.call_args_list if call.args[1] == ledger.parts
    ]
    shuffle_count = len(
        re.findall(r"^\(\d+\) Exchange", get_query_plan(call.args[2]), re.MULTILINE)
    )
    assert shuffle_count + call.kwargs.get("rebalance", True) == 1
    assert [path.parts[0] for path in list_data_files(warehouse)].count(
        ledger.parts.name
    ) == 3


@pytest.mark.parametrize("crowded_filter", [False, True])
def test_repair_matches_full_recompute_without_materializing_unchanged_bars(
    ticks, warehouse, monkeypatch, crowded_filter
):
    if crowded_filter:
        monkeypatch.setattr("crosswake.operators.sieve.WORDS", 1)
    materialized_dfs = []

    def materialize_and_capture(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(late_trades, "materialize", materialize_and_capture)
    on_time_df = ticks.filter(f"tick_id < {TIMELY}")
    screener.process_on_time_trades(
        on_time_df, warehouse, Progress(), Progress(0, datetime.max)
    )
    # The late batch also includes five redelivered on-time trades.
    screener.store_late_trades(ticks.filter(f"tick_id >= {TIMELY - 5}"), warehouse, 0)
    changes_df = late_trades.repair_late_trades(warehouse)

    before, after = (
        set(detect_all_signals(price_bars(df)).select(*SIGNAL_KEY).collect())
        for df in (on_time_df, ticks)
    )
    expected = [
        (*signal, "added" if signal in after else "withdrawn")
        for signal in before ^ after
    ]
    assert before - after and after - before
    assert_same_rows(changes_df.select(*SIGNAL_KEY, "action"), expected)
    assert_same_rows(read_detected_signals(warehouse).select(*SIGNAL_KEY), after)
    assert_same_rows(
        warehouse.read(screener.CLOSED_BARS).drop("std_dt"), price_bars(ticks)
    )
    assert max(df.count() for df in materialized_dfs) <= max(LATE + 5, len(expected))
