"""Model tests for holdout accuracy, look-ahead leakage, and recovery of synthetic patterns."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from crosswake.domain import GOLDEN, PUMPING, VOL
from crosswake.functions.clock import DAY, HOUR, WEEK, timestamp_literal
from crosswake.models import anomalies, forecast, pump_odds, rhythms
from crosswake.sources import tables
from tests.builders import make_coin, make_df, make_signal_df
from tests.compare import assert_same_rows

START = datetime(2024, 1, 1)
CUTOFF = datetime(2024, 1, 15)
FORECAST_WEEK = date(2024, 1, 22)


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def label_cross_outcomes(signals_df) -> list[tuple]:
    rows = signals_df.dropna(subset="coin_code").collect()
    pump_times = defaultdict(list)
    for row in rows:
        if row.signal_type == PUMPING:
            pump_times[row.coin_code].append(row.created_time)
    return [
        (
            *(row.doc_id, row.coin_code, row.created_time),
            any(
                timedelta(0) < t - row.created_time <= 6 * HOUR
                for t in pump_times[row.coin_code]
            ),
        )
        for row in rows
        if row.signal_type == GOLDEN
    ]


def test_pump_model_outperforms_per_coin_base_rate(sample_inputs, warehouse):
    signals_df = sample_inputs.signals()
    pump_odds.train_and_score(signals_df, warehouse, CUTOFF)
    scores = warehouse.read(pump_odds.SCORES_TABLE).collect()
    crosses = label_cross_outcomes(signals_df)
    assert_same_rows(
        [row[:4] for row in scores], [row for row in crosses if row[2] >= CUTOFF]
    )

    train_labels = defaultdict(list)
    for _, coin, time, pumped in crosses:
        if time < CUTOFF:
            train_labels[coin].append(pumped)
    pooled_labels = [pumped for labels in train_labels.values() for pumped in labels]
    test_labels = [row.pumped for row in scores]
    baseline_auc = area_under_roc(
        test_labels,
        [np.mean(train_labels.get(r.coin_code, pooled_labels)) for r in scores],
    )
    model_auc = area_under_roc(test_labels, [row.probability for row in scores])
    assert model_auc > max(baseline_auc, 0.7)
    report = warehouse.read(pump_odds.QUALITY_TABLE).first()
    assert report.area_under_roc == pytest.approx(model_auc, abs=0.005)


def test_cross_features_do_not_leak_future_data(awkward_inputs):
    signals_df = awkward_inputs.signals()
    features_df = pump_odds.build_golden_cross_features(signals_df).cache()
    assert_same_rows(
        features_df.drop(*pump_odds.FEATURES), label_cross_outcomes(signals_df)
    )
    point_in_time_df = pump_odds.build_golden_cross_features(
        signals_df.filter(col("created_time") <= timestamp_literal(CUTOFF))
    )
    actual_df = features_df.filter(
        col("golden_cross_time") <= timestamp_literal(CUTOFF)
    )
    assert_same_rows(actual_df.drop("pumped"), point_in_time_df.drop("pumped"))


def test_forecast_outperforms_naive_baseline_without_leakage(
    sample_inputs, warehouse, other_warehouse
):
    signals_df = sample_inputs.signals()
    forecast.train_and_forecast(signals_df, warehouse, FORECAST_WEEK)
    forecasts_df = warehouse.read(forecast.FORECASTS_TABLE)
    rows = forecasts_df.collect()
    model_mae = np.mean([abs(row.predicted_count - row.actual_count) for row in rows])
    naive_mae = np.mean([abs(row.last_week_count - row.actual_count) for row in rows])
    assert model_mae < naive_mae
    assert_same_rows(
        warehouse.read(forecast.ERRORS_TABLE), [(len(rows), model_mae, naive_mae)]
    )

    history_df = signals_df.filter(
        col("created_time") < timestamp_literal(FORECAST_WEEK)
    )
    forecast.train_and_forecast(history_df, other_warehouse, FORECAST_WEEK)
    point_in_time_df = other_warehouse.read(forecast.FORECASTS_TABLE)
    assert_same_rows(
        point_in_time_df.drop("actual_count"), forecasts_df.drop("actual_count")
    )


def test_forecast_covers_all_series_with_history_despite_inactive_weeks(
    awkward_inputs, warehouse
):
    signals_df = awkward_inputs.signals()
    weekly_counts = defaultdict(Counter)
    for row in signals_df.dropna(subset="coin_code").collect():
        week_offset = (row.created_time.date() - FORECAST_WEEK) // WEEK
        weekly_counts[row.signal_type, row.coin_code][week_offset] += 1
    forecast.train_and_forecast(signals_df, warehouse, FORECAST_WEEK)
    forecasts_df = warehouse.read(forecast.FORECASTS_TABLE)
    expected = [
        (*series, counts[-1], counts[0])
        for series, counts in weekly_counts.items()
        if min(counts) < 0
    ]
    assert_same_rows(forecasts_df.drop("predicted_count"), expected)
    assert all(0 <= row.predicted_count < 1000 for row in forecasts_df.collect())


def test_models_fall_back_to_baselines_without_training_data(spark, warehouse):
    signals_df = make_signal_df(spark, [("A", GOLDEN, CUTOFF + DAY)] * 2)
    pump_odds.train_and_score(signals_df, warehouse, CUTOFF)
    assert_same_rows(
        warehouse.read(pump_odds.SCORES_TABLE).select("probability"), [(0.5,)] * 2
    )
    forecast.train_and_forecast(signals_df, warehouse, FORECAST_WEEK)
    assert_same_rows(
        warehouse.read(forecast.FORECASTS_TABLE), [(GOLDEN, "A", 2, 0, 2.0)]
    )


def make_peak_hour_signals(spark, peak_hours: list[int], noise_count: int):
    """Build one coin per peak, named after that hour, with 20 signals in it plus random noise."""
    rng = random.Random(7)
    signals = [
        (f"{peak}-{n}", VOL, START + hour * HOUR)
        for n, peak in enumerate(peak_hours)
        for hour in [peak] * 20 + rng.choices(range(24), k=noise_count)
    ]
    return make_signal_df(spark, signals + [("N", VOL, START)] * 19)


@pytest.mark.parametrize(
    ("peaks", "noise"),
    [([3, 9, 15, 21] * 8, 6), ([3] * 50 + [9, 15, 21], 0), ([3, 9], 0), ([3], 0)],
)
def test_clustering_recovers_synthetic_peak_hours(spark, warehouse, peaks, noise):
    assignments = rhythms.cluster_coins(
        make_peak_hour_signals(spark, peaks, noise), warehouse
    ).collect()
    assert sorted(row.peak_hour for row in assignments) == sorted(peaks)
    assert len({(row.peak_hour, row.cluster) for row in assignments}) == len(set(peaks))
    centroids = warehouse.read(rhythms.CENTRES_TABLE).collect()
    assert sorted(np.argmax(row.centre) for row in centroids) == sorted(set(peaks))


def test_coins_are_assigned_to_nearest_centroid_regardless_of_partitioning(
    sample_inputs, warehouse
):
    signals_df = sample_inputs.signals()
    clusters_df = rhythms.cluster_coins(signals_df, warehouse)
    centroids = np.array(
        [row.centre for row in sorted(warehouse.read(rhythms.CENTRES_TABLE).collect())]
    )
    assert len(centroids) == 4
    for row in clusters_df.join(
        rhythms.hourly_profiles(signals_df), "coin_code"
    ).collect():
        assert np.linalg.norm(centroids - row.profile, axis=1).argmin() == row.cluster
    assert_same_rows(
        rhythms.cluster_coins(signals_df.repartition(7), warehouse), clusters_df
    )


def test_only_injected_anomalies_are_flagged(spark):
    rng, trades, signals = random.Random(8), [], []
    for coin, day in ((coin, day) for coin in "ABCD" for day in range(21)):
        midnight = START + day * DAY
        perturbed_coin = coin if day == 10 else None
        for n in range(20):
            price = 100 + rng.randrange(3) + (4 * n if perturbed_coin == "A" else 0)
            volume = rng.randint(1, 3) * (30 if perturbed_coin in ("A", "D") else 1)
            trade = (
                len(trades),
                *make_coin(coin),
                midnight + n * HOUR,
                Decimal(price),
                Decimal(volume),
            )
            trades += [trade] * (3 if perturbed_coin == "B" else 1)
        signals += [(coin, PUMPING, midnight)] * (
            12 if perturbed_coin == "A" else rng.randrange(2)
        )
        signals += [(coin, VOL, midnight)] * 6
    trades += [
        (-1, None, None, None, START, None, None),
        (-2, *make_coin("A"), None, None, None),
    ]
    is_delayed = "coin_code = 'C' AND day(created_time) = 11"
    received_time = expr(f"received_time + INTERVAL 2 DAYS * int({is_delayed})")

    anomalies_df = anomalies.detect_anomalous_days(
        make_df(spark, trades, tables.TRADE_TICKS.ddl),
        make_signal_df(spark, signals).withColumn("received_time", received_time),
    )
    day = date(2024, 1, 11)
    assert_same_rows(
        anomalies_df.select("coin_code", "std_dt", "reason"),
        [
            ("A", day, "organised_pump"),
            ("B", day, "feed_fault"),
            ("C", day, "feed_fault"),
        ],
    )
