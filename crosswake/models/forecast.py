"""Forecast next week's signal count per signal type and coin.

A single linear model learns how far a count reverts from last week's value towards longer moving
averages. It is fitted on differences, so it treats a coin with a million signals like one with ten,
and without training data it falls back to last week's count.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from crosswake.functions.calendar import date_of
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse

SPANS = (2, 4, 8)
FEATURES = [f"pull_{weeks}" for weeks in SPANS]

# Counts with mean m have a variance of about m + m * m / DISPERSION. Inverse-variance weighting
# keeps the largest coins from dominating the fit.
DISPERSION = 10

MODEL_NAME = "weekly_signal_forecast"
FORECASTS_TABLE = Table(
    f"{MODEL_NAME}s",
    {
        "signal_type": "string",
        "coin_code": "string",
        "last_week_count": "bigint",
        "actual_count": "bigint",
        "predicted_count": "double",
    },
)
ERRORS_TABLE = Table(
    f"{MODEL_NAME}_errors",
    {"forecasts": "bigint", "model_error": "double", "last_week_error": "double"},
)

_SERIES_KEYS = ["signal_type", "coin_code"]


def build_weekly_examples(signals: DataFrame, week_start: date) -> DataFrame:
    """Build one row per series and week after its first, with features from earlier weeks only.

    `week` is 0 for the seven days from `week_start` and negative before. Gaps are zero-filled.
    """
    week = floor(datediff(date_of("created_time"), lit(week_start)) / 7)
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("week")
    actual = col("actual_count")
    previous = lag("actual_count").over(series_window)
    moving_averages = [
        avg(actual).over(series_window.rowsBetween(-span, -1)) for span in SPANS
    ]
    level = 1 + moving_averages[-1]
    return (
        signals.filter(col("coin_code").isNotNull() & (week <= 0))
        .groupBy(*_SERIES_KEYS, week.alias("week"))
        .count()
        .withColumn("until", lead("week", 1, 1).over(series_window) - 1)
        .select(
            *_SERIES_KEYS,
            "count",
            posexplode(sequence("week", "until")).alias("gap", "week"),
        )
        .withColumn("actual_count", when(col("gap") == 0, col("count")).otherwise(0))
        .withColumns(
            {
                "last_week_count": previous,
                "label": actual - previous,
                "weight": 1 / (level + level * level / DISPERSION),
                **{
                    name: mean - previous
                    for name, mean in zip(FEATURES, moving_averages)
                },
            }
        )
        .filter("last_week_count IS NOT NULL")
    )


def train(examples: DataFrame, warehouse: Warehouse) -> None:
    """Fit and save the model on the weeks before the forecast week.

    An all-zero example is added so that training works without history. Any coefficients fit it.
    """
    values = {"weight": lit(1.0), **dict.fromkeys(["label", *FEATURES], lit(0.0))}
    zero_example = (
        warehouse.spark.range(1, numPartitions=1).withColumns(values).drop("id")
    )
    training_data = examples.filter("week < 0").select(*values).union(zero_example)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(
            weightCol="weight", fitIntercept=False, regParam=0.01, solver="l-bfgs"
        ),
    ]
    Pipeline(stages=stages).fit(training_data).write().overwrite().save(
        warehouse.model_path(MODEL_NAME)
    )


def predict(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Forecast each series with the saved model."""
    model = PipelineModel.load(warehouse.model_path(MODEL_NAME))
    predicted = greatest(col("last_week_count") + col("prediction"), lit(0.0))
    forecasts = model.transform(examples.filter("week = 0")).withColumn(
        "predicted_count", predicted
    )
    return forecasts.select(*FORECASTS_TABLE.columns)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the last-week baseline."""
    actual = col("actual_count")
    return forecasts.agg(
        count("*").alias("forecasts"),
        avg(F.abs(col("predicted_count") - actual)).alias("model_error"),
        avg(F.abs(col("last_week_count") - actual)).alias("last_week_error"),
    )


def train_and_forecast(
    signals: DataFrame, warehouse: Warehouse, week_start: date
) -> None:
    """Train on the signals before `week_start`, then store that week's forecasts and errors."""
    examples = materialize(build_weekly_examples(signals, week_start))
    train(examples, warehouse)
    warehouse.replace(FORECASTS_TABLE, predict(examples, warehouse))
    warehouse.replace(ERRORS_TABLE, evaluate_forecasts(warehouse.read(FORECASTS_TABLE)))
