"""Tests for price bars, detectors at their exact thresholds, and the screener job."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from crosswake.domain import DEAD, GOLDEN, KINDS, PUMPING, SLOT, VOL
from crosswake.operators import bars, detectors
from crosswake.operators.detectors import DEFAULT_RULES, ScreenerRules
from crosswake.operators.smoothing import with_exponential_means
from crosswake.periods import ALL_DAYS
from crosswake.plans import daily, screener
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from tests.builders import make_coin, collect_tables, make_df
from tests.compare import assert_same_rows

START = datetime(2024, 3, 10)


def make_ticks_df(spark, **series_by_coin: list[tuple[str, str]]):
    """Build a DataFrame with one trade per coin and slot from (price, volume) pairs."""
    trades = [
        (*make_coin(name), START + n * SLOT, Decimal(price), Decimal(volume))
        for name, values in series_by_coin.items()
        for n, (price, volume) in enumerate(values)
    ]
    return make_df(
        spark, [(n, *trade) for n, trade in enumerate(trades)], tables.TRADE_TICKS.ddl
    )


def collect_signals(
    ticks_df, rules: ScreenerRules = DEFAULT_RULES
) -> list[tuple[str, str, int]]:
    """Return detected signals as sorted (coin code, signal type, 1-based bar number) tuples."""
    signals = detectors.detect_all_signals(
        bars.price_bars(ticks_df, rules.bar_length), rules
    ).collect()
    return sorted(
        (row.coin_code, row.signal_type, (row.created_time - START) // rules.bar_length)
        for row in signals
    )


def test_exact_five_percent_rise_triggers_pump_signal(spark):
    ticks_df = make_ticks_df(
        spark, A=[("0.3", "1"), ("0.315", "1")], B=[("0.3", "1"), ("0.3149", "1")]
    )
    assert collect_signals(ticks_df) == [("A", PUMPING, 2)]


def test_exactly_twice_the_twenty_bar_average_triggers_volume_signal(spark):
    baseline = [("1", "4000000000.00000001")] * 20
    ticks_df = make_ticks_df(
        spark,
        A=[*baseline, ("1", "8000000000.00000002")],
        B=[*baseline, ("1", "8000000000.00000001")],
        C=[*[("1", "1")] * 19, ("1", "100")],
    )
    assert collect_signals(ticks_df) == [("A", VOL, 21)]


def test_smallest_move_from_flat_price_triggers_cross_after_moving_average_warmup(
    spark,
):
    flat = [("0.1", "1")]
    up = [("0.1001", "1")]
    down = [("0.0999", "1")]
    ticks_df = make_ticks_df(
        spark, A=flat * 20 + up, B=flat * 20 + down, C=flat * 19 + up, D=flat * 40
    )
    assert collect_signals(ticks_df) == [("A", GOLDEN, 21), ("B", DEAD, 21)]


def test_all_screener_rules_are_configurable(spark):
    rules = ScreenerRules(
        timedelta(minutes=20), 1, 2, 1, Decimal("1.5"), Decimal("0.01")
    )
    ticks_df = make_ticks_df(spark, A=[("100", "1")] * 5 + [("101", "2")])
    assert collect_signals(ticks_df, rules) == [
        ("A", GOLDEN, 3),
        ("A", PUMPING, 3),
        ("A", VOL, 3),
    ]
    with pytest.raises(ValueError, match="less than long_bars"):
        ScreenerRules(short_bars=20)


def test_partial_aggregates_of_skewed_bar_merge_correctly(spark):
    tick_id = col("id") % 3000
    ticks_df = spark.range(9000).select(
        tick_id.alias("tick_id"),
        *(lit(value).cast("string") for value in make_coin("N")),
        expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 1 SECOND * (id % 500)"),
        (tick_id % 97 + 1).cast("decimal(18,4)"),
        (tick_id % 5 + 1).cast("decimal(18,8)"),
    )
    result = bars.price_bars(ticks_df.toDF(*tables.TRADE_TICKS.columns)).drop(
        "bar_time"
    )
    assert_same_rows(result, [(*make_coin("N"), 1, 97, 1, 2999 % 97 + 1, 9000, 3000)])


@pytest.mark.parametrize("block_rows", [3, 512])
def test_exponential_moving_averages_match_recurrence_across_blocks(spark, block_rows):
    rng = random.Random(5)
    spans = {"fast": 2, "slow": 300}
    rows, expected = [], []
    for key, length in (("long", 1100), (None, 7), ("single", 1)):
        emas = None
        for n in range(1, length + 1):
            value = 1e14 if n == 1 else rng.uniform(0.0001, 2)
            emas = [
                ema + (value - ema) * 2 / (span + 1)
                for ema, span in zip(emas or [value] * 2, spans.values())
            ]
            rows.append((key, n, value))
            expected.append((key, n, value, n, *emas))
    series_df = make_df(spark, rows, "key string, n int, value double")
    smoothed_df = with_exponential_means(
        series_df, ["key"], "n", "value", spans, block_rows
    )
    assert_same_rows(smoothed_df, expected)


def test_screener_is_idempotent_and_daily_load_accepts_its_output(
    spark, awkward_inputs, warehouse, other_warehouse
):
    raw_tables = [tables.raw(kind) for kind in KINDS]
    screener.run_screener(awkward_inputs.ticks(), warehouse)
    first_run = collect_tables(warehouse, *raw_tables)
    screener.run_screener(awkward_inputs.ticks(), warehouse)
    assert collect_tables(warehouse, *raw_tables) == first_run

    daily.load_days(Inputs(spark, warehouse.root).raw(), other_warehouse, ALL_DAYS)
    assert (
        daily.read_daily_signals(other_warehouse).count()
        == sum(map(len, first_run.values()))
        > 0
    )
