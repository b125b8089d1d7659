"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from crosswake.analytics import estimates
from crosswake.analytics.co_movement import find_co_pumping_pairs_approx
from crosswake.domain import COIN, PUMPING, SLOT
from crosswake.operators.bars import price_bars
from crosswake.periods import label_of_day
from crosswake.plans import sketches
from tests.builders import make_signal_df
from tests.compare import assert_same_rows

NEW_YEAR = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"


def test_active_coin_estimates_are_within_five_percent(
    spark, awkward_inputs, warehouse
):
    synthetic_df = spark.range(90_000).selectExpr(
        "'vol' AS signal_type",
        "string(id % 70000) AS coin_code",
        f"{NEW_YEAR} + INTERVAL 1 DAY * (id DIV 30000) * 3.5 AS created_time",
    )
    signals_df = awkward_inputs.signals().unionByName(
        synthetic_df, allowMissingColumns=True
    )
    daily_coins = defaultdict(list)
    for row in signals_df.collect():
        coin_key = row.coin_code, row.korea_name, row.english_name
        daily_coins[row.signal_type, row.created_time.date()].append(coin_key)

    sketches.store_coin_sketches(signals_df, warehouse)
    result = sketches.stored_active_coins(warehouse).collect()
    assert {(row.signal_type, row.std_dt) for row in result} == set(daily_coins)
    for row in result:
        trailing_week = [
            daily_coins.get((row.signal_type, row.std_dt - timedelta(n)), [])
            for n in range(7)
        ]
        assert row.signal_count == len(trailing_week[0])
        for estimate, window in (
            (row.day_coins, trailing_week[:1]),
            (row.week_coins, trailing_week),
        ):
            exact_count = len(set().union(*window))
            assert abs(estimate - exact_count) <= 0.05 * exact_count
    assert (
        warehouse.read(sketches.COIN_SKETCHES).agg(F.max(length("coins"))).first()[0]
        < 17_000
    )


def test_coin_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    coin_exprs = [f"string(id) AS {name}" for name in COIN]
    signals_df = spark.range(20_000).selectExpr(
        "'vol' AS signal_type", f"{NEW_YEAR} AS created_time", *coin_exprs
    )
    baseline, duplicated = (
        estimates.estimate_active_coins(estimates.daily_coin_sketches(df)).first()
        for df in (signals_df.coalesce(1), signals_df.union(signals_df).repartition(5))
    )
    assert (baseline.day_coins, baseline.week_coins) == (
        duplicated.day_coins,
        duplicated.week_coins,
    )
    assert duplicated.signal_count == 2 * baseline.signal_count


def assert_percentiles_within_tolerance(percentiles: list, values: list) -> None:
    """Assert that each estimate is an input value with a rank error of at most 0.5% plus one."""
    values = sorted(values)
    assert percentiles == sorted(percentiles)
    for estimate, percent in zip(percentiles, estimates.PERCENTILES, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        target_rank = percent / 100 * len(values)
        tolerance = 0.005 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_arrival_delay_percentiles_are_within_rank_tolerance(spark, awkward_inputs):
    synthetic_df = spark.range(80_000).selectExpr(
        "'vol' AS kind",
        f"{NEW_YEAR} AS created_time",
        f"{NEW_YEAR} + INTERVAL 1 MILLISECOND * hash(id) AS received_time",
    )
    raw_df = awkward_inputs.raw_rows().unionByName(
        synthetic_df, allowMissingColumns=True
    )
    delays = defaultdict(list)
    for row in raw_df.dropna(subset="created_time").collect():
        delay = (row.received_time - row.created_time) // timedelta(microseconds=1)
        delays[row.kind, row.created_time.date()].append(delay)

    result = estimates.arrival_delay_percentiles(raw_df).collect()
    assert len(result) == len(delays)
    for kind, day, count, max_delay, *percentiles in result:
        assert (count, max_delay) == (len(delays[kind, day]), max(delays[kind, day]))
        assert_percentiles_within_tolerance(percentiles, delays[kind, day])


def test_bar_volume_percentiles_are_within_rank_tolerance(
    awkward_inputs, sample_inputs
):
    bars_df = price_bars(awkward_inputs.ticks().union(sample_inputs.ticks()))
    volumes = defaultdict(list)
    for bar in bars_df.collect():
        volumes[bar[:3]].append(float(bar.volume))
    result = estimates.bar_volume_percentiles(bars_df).collect()
    assert {row[:3]: row.bar_count for row in result} == {
        c: len(v) for c, v in volumes.items()
    }
    for row in result:
        assert_percentiles_within_tolerance(list(row[4:]), volumes[row[:3]])


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_count(
    spark, awkward_inputs
):
    coin_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 294 IN (1, 2, 4) THEN 'just heavy'
                   WHEN id % 210 = 5 THEN 'too light' ELSE string(id) END"""
    synthetic_df = spark.range(300_000).selectExpr(
        f"{coin_expr} AS coin_code", f"{NEW_YEAR} AS tick_time"
    )
    ticks_df = awkward_inputs.ticks().unionByName(
        synthetic_df, allowMissingColumns=True
    )
    weekly_counts = defaultdict(lambda: defaultdict(int))
    for coin, time in ticks_df.select("coin_code", "tick_time").dropna().collect():
        weekly_counts[label_of_day(time.date())][coin] += 1

    heavy_hitters = {
        (row.std_dt, row.coin_code): row
        for row in estimates.find_heavy_hitters(ticks_df).collect()
    }
    assert "just heavy" in {coin for _, coin in heavy_hitters}
    for week_label, counts in weekly_counts.items():
        total = sum(counts.values())
        for coin, count in counts.items():
            if row := heavy_hitters.get((week_label, coin)):
                assert row.week_rows == total and count >= total / 200
                assert abs(row.estimated_rows - count) <= total / 200
            else:
                assert count < total / 100


def test_approx_pairs_reach_90_percent_recall_at_similarity_threshold(
    spark, awkward_inputs
):
    rng, synthetic_signals = random.Random(6), []
    for pair in range(150):
        slots = rng.sample(range(8000), 10)
        for coin, coin_slots in ((f"{pair}a", slots[:7]), (f"{pair}b", slots[3:])):
            synthetic_signals += [
                (coin, PUMPING, datetime(2024, 1, 1) + slot * SLOT)
                for slot in coin_slots
            ]
    pumps_df = awkward_inputs.signals(PUMPING).unionByName(
        make_signal_df(spark, synthetic_signals), True
    )
    slots_by_coin = defaultdict(set)
    for row in pumps_df.dropna(subset="coin_code").collect():
        slots_by_coin[row.coin_code].add((row.created_time - datetime.min) // SLOT)
    exact_pairs = {
        (coin_a, coin_b, len(a), len(b), len(a & b) / len(a | b))
        for (coin_a, a), (coin_b, b) in combinations(sorted(slots_by_coin.items()), 2)
        if min(len(a), len(b)) >= 5
    }

    approx_pairs = set(map(tuple, find_co_pumping_pairs_approx(pumps_df).collect()))
    similar_pairs = {pair for pair in exact_pairs if pair[-1] >= 0.4}
    assert approx_pairs <= {pair for pair in exact_pairs if pair[-1] >= 0.25}
    assert (
        len(similar_pairs) >= 150
        and len(similar_pairs - approx_pairs) <= len(similar_pairs) / 10
    )
    assert_same_rows(
        find_co_pumping_pairs_approx(pumps_df.union(pumps_df).repartition(5)),
        approx_pairs,
    )
