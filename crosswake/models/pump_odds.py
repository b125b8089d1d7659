"""Predict whether a pump follows a golden cross, using logistic regression on recent activity."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from crosswake.domain import GOLDEN, PUMPING, VOL
from crosswake.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    interval_literal,
    timestamp_literal,
)
from crosswake.operators.signals import is_type
from crosswake.operators.timeline import join_totals_as_of
from crosswake.sources.scratch import materialize
from crosswake.sources.tables import TIME, Table
from crosswake.sources.warehouse import Warehouse

HORIZON = timedelta(hours=6)
LOOK_BACKS = {"1h": HOUR, "6h": 6 * HOUR, "1d": DAY, "7d": WEEK}
FEATURES = [
    *(f"{name}_{span}" for name in (VOL, PUMPING) for span in LOOK_BACKS),
    "track_record",
]

# Pseudo-count added to each outcome to smooth a coin's `track_record`.
PRIOR_CROSSES = 2

MODEL_NAME = "pump_after_golden"
SCORES_TABLE = Table(
    f"{MODEL_NAME}_scores",
    {
        "doc_id": "string",
        "coin_code": "string",
        "golden_cross_time": TIME,
        "pumped": "boolean",
        "probability": "double",
    },
)
QUALITY_TABLE = Table(
    f"{MODEL_NAME}_quality",
    {
        "crosses": "bigint",
        "pumped": "bigint",
        "brier_score": "double",
        "area_under_roc": "double",
    },
)


def build_golden_cross_features(signals: DataFrame) -> DataFrame:
    """Return each golden cross with its `pumped` label and point-in-time features."""
    signals = signals.filter("coin_code IS NOT NULL")
    crosses = materialize(_add_activity_counts(signals))

    # To avoid label leakage, a cross counts towards `track_record` only once its outcome is known.
    cross_time = col("golden_cross_time")
    resolved = crosses.select(
        "coin_code",
        "pumped",
        (cross_time + interval_literal(HORIZON)).alias("known_time"),
    )
    outcome_counts = {"hits": count_if("pumped"), "misses": count_if(~col("pumped"))}
    log_odds = log((col("hits") + PRIOR_CROSSES) / (col("misses") + PRIOR_CROSSES))
    return join_totals_as_of(
        crosses.withColumn("known_time", cross_time),
        resolved,
        ["coin_code"],
        "known_time",
        outcome_counts,
    ).select(*crosses.columns, log_odds.alias("track_record"))


def _add_activity_counts(signals: DataFrame) -> DataFrame:
    """Count signals around each cross by differencing per-coin running counts at fixed offsets."""
    cross_keys = ["doc_id", "coin_code", "golden_cross_time"]
    offsets = [timedelta(0), HORIZON, *(-span for span in LOOK_BACKS.values())]
    probe_times = array(
        *(col("golden_cross_time") + interval_literal(offset) for offset in offsets)
    )
    probes = (
        signals.filter(is_type(GOLDEN))
        .withColumnRenamed("created_time", "golden_cross_time")
        .select(*cross_keys, posexplode(probe_times).alias("nth", "created_time"))
    )
    counts = {name: count_if(is_type(name)) for name in (VOL, PUMPING)}

    def count_between(name: str, start: timedelta, end: timedelta) -> Column:
        offset_idx = col("nth")
        sign = when(offset_idx == offsets.index(end), 1).when(
            offset_idx == offsets.index(start), -1
        )
        return F.sum(sign * col(name))

    lookback_features = [
        log1p(count_between(name, -span, timedelta(0))).alias(f"{name}_{suffix}")
        for name in counts
        for suffix, span in LOOK_BACKS.items()
    ]
    return (
        join_totals_as_of(
            probes,
            signals.filter(is_type(*counts)),
            ["coin_code"],
            "created_time",
            counts,
        )
        .groupBy(*cross_keys)
        .agg(
            (count_between(PUMPING, timedelta(0), HORIZON) > 0).alias("pumped"),
            *lookback_features,
        )
    )


def train(features: DataFrame, warehouse: Warehouse, cutoff: datetime) -> None:
    """Fit and save the model on crosses whose outcome was known before `cutoff`.

    The fit is smoothed with one zero-feature example per class. This keeps the odds finite when
    the history contains only one class, and gives a probability of 0.5 when there is no history.
    """
    resolved = features.filter(
        col("golden_cross_time") < timestamp_literal(cutoff - HORIZON)
    )
    smoothing_rows = warehouse.spark.range(2, numPartitions=1).toDF("label")
    examples = resolved.select(
        col("pumped").cast("long").alias("label"), *FEATURES
    ).union(smoothing_rows.withColumns(dict.fromkeys(FEATURES, lit(0.0))))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(
            regParam=0.01, tol=1e-4, family="binomial", probabilityCol="odds"
        ),
    ]
    Pipeline(stages=stages).fit(examples).write().overwrite().save(
        warehouse.model_path(MODEL_NAME)
    )


def score(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict each cross's pump probability with the saved model."""
    scored = PipelineModel.load(warehouse.model_path(MODEL_NAME)).transform(features)
    return scored.withColumn("probability", vector_to_array("odds")[1]).select(
        *SCORES_TABLE.columns
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with cross and pump counts, the Brier score and the ROC AUC."""
    labelled = scores.withColumn("label", col("pumped").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("crosses"),
        count_if("pumped").alias("pumped"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def train_and_score(signals: DataFrame, warehouse: Warehouse, cutoff: datetime) -> None:
    """Train on data before `cutoff`, then store scores and metrics for all later crosses."""
    features = materialize(build_golden_cross_features(signals))
    train(features, warehouse, cutoff)
    holdout = features.filter(col("golden_cross_time") >= timestamp_literal(cutoff))
    warehouse.replace(SCORES_TABLE, score(holdout, warehouse))
    warehouse.replace(QUALITY_TABLE, evaluate_scores(warehouse.read(SCORES_TABLE)))
