"""Queries for sketch-based estimates and machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crosswake.analytics import co_movement, estimates
from crosswake.domain import GOLDEN, PUMPING, VOL
from crosswake.models import anomalies, forecast, pump_odds, rhythms
from crosswake.operators.bars import price_bars
from crosswake.plans import sketches
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse


def approx_active_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and seven-day distinct counts of active coins from stored daily sketches."""
    warehouse = Warehouse.temporary(spark, "sketches")
    sketches.store_coin_sketches(Inputs(spark, folder).signals(), warehouse)
    return sketches.stored_active_coins(warehouse)


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion latency percentiles to decide how long the daily load should wait."""
    return estimates.arrival_delay_percentiles(Inputs(spark, folder).raw_rows())


def approx_bar_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ten-minute volume percentiles per coin for setting volume signal thresholds."""
    return estimates.bar_volume_percentiles(price_bars(Inputs(spark, folder).ticks()))


def approx_heavy_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter coins in each week's trade feed."""
    return estimates.find_heavy_hitters(Inputs(spark, folder).ticks())


def approx_co_pumping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-pumping coin pairs in markets too large for an exact search. May miss some pairs."""
    return co_movement.find_co_pumping_pairs_approx(
        Inputs(spark, folder).signals(PUMPING)
    )


def pump_after_golden_model(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Predict the probability of a pump within six hours of each golden cross from `cutoff` on."""
    warehouse = Warehouse.temporary(spark, "pump-odds")
    signals = Inputs(spark, folder).signals(VOL, PUMPING, GOLDEN)
    pump_odds.train_and_score(signals, warehouse, cutoff)
    return warehouse.read(pump_odds.SCORES_TABLE)


def coin_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group coins into four clusters by their hour-of-day signal distribution."""
    signals = Inputs(spark, folder).signals()
    return rhythms.cluster_coins(signals, Warehouse.temporary(spark, "rhythms"))


def weekly_signal_forecast(
    spark: SparkSession, folder: str, week_start: date = date(2024, 1, 22)
) -> DataFrame:
    """Forecast signal counts per type and coin for the week beginning on `week_start`."""
    warehouse = Warehouse.temporary(spark, "forecast")
    forecast.train_and_forecast(Inputs(spark, folder).signals(), warehouse, week_start)
    return warehouse.read(forecast.FORECASTS_TABLE)


def unusual_coin_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous days per coin that may indicate a coordinated pump or a feed error."""
    inputs = Inputs(spark, folder)
    return anomalies.detect_anomalous_days(inputs.ticks(), inputs.signals())
