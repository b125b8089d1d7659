"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the standardized
statistics. Each partition computes a fixed-size partial sum of the normal equations, so all
labelled rows are used. Isotonic regression then turns ridge scores into probabilities. It is fitted
on leave-one-out scores, which ridge regression gives in closed form, so no holdout set is needed.

Scores use the full text and no other column. Null texts are scored as empty strings, duplicate
rows get the same score, and empty input gives empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    zeroifnull,
)

from crosswake.llm.arrays import from_lists, to_lists
from crosswake.llm.frames import checkpoint, join_labels
from crosswake.llm.statistics import STATISTICS, text_statistics

_CALIBRATION_BINS = 200
# Floor the standard deviation so statistics that barely vary in training cannot dominate distances.
_MIN_DEVIATION = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The kernel `bandwidth` is in standard deviations of the statistics."""

    n_features: int = 384
    bandwidth: float = 5.0
    ridge: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate the kernel, followed by an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    @property
    def width(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = from_lists(statistics)[0].reshape(-1, len(self.frequencies))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and a calibration curve from ascending `ridge_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability that a text is of good quality, given its `text_statistics`."""

        @arrow_udf("double")
        def probability(statistics: pa.Array) -> pa.Array:
            ridge_scores = self.features(statistics) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.probabilities)
            )

        return probability(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, checkpointed so that fitting and scoring share one scan."""
    return checkpoint(documents.select("doc_id", text_statistics().alias("statistics")))


def fit_quality(
    document_stats: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a quality model on all rows whose `doc_id` has a `label`: 1 for good, 0 for bad.

    Null labels are ignored and duplicate rows count each time. Without labels, all scores are 0.5.
    """
    examples = checkpoint(
        join_labels(document_stats.select("doc_id", "statistics"), labels)
    )
    stddevs = examples.agg(
        *(zeroifnull(stddev_pop(col("statistics")[i])) for i in range(len(STATISTICS)))
    ).first()
    scales = config.bandwidth * np.maximum(stddevs, _MIN_DEVIATION)
    features = FourierFeatures.draw(scales, config.n_features, config.seed)

    equations = _normal_equations(examples, features)
    inverse = np.linalg.inv(equations[:, :-1] + config.ridge * np.eye(features.width))
    weights = inverse @ equations[:, -1]
    if not equations.any():
        return QualityModel(features, weights, np.zeros(1), np.full(1, 0.5))

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        return pa.array(
            (design_matrix @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    scored = examples.select(
        "label", score_leave_one_out("statistics", "label").alias("score")
    )
    return QualityModel(features, weights, *_calibrate(scored))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute [Z'Z | Z'y] by summing within partitions, then merging partial sums by matrix row."""
    shape = features.width, features.width + 1

    def accumulate_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        design_matrix = features(batch["statistics"])
        total += design_matrix.T @ np.column_stack(
            [design_matrix, batch["label"].to_numpy()]
        )

    def merge_partial_sums(total: np.ndarray, batch: pa.RecordBatch) -> None:
        sums = from_lists(batch["sums"])[0].reshape(-1, shape[1])
        np.add.at(total, batch["row"].to_numpy(), sums)

    def aggregate_partitions(
        df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                accumulate(total, batch)
            nonzero_rows = np.flatnonzero(total.any(axis=1))
            sums = to_lists(
                total[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * shape[1]
            )
            yield pa.record_batch({"row": nonzero_rows, "sums": sums})

        return df.mapInArrow(sum_partition, "row long, sums array<double>")

    equations = np.zeros(shape)
    merged_rows = aggregate_partitions(
        aggregate_partitions(examples, accumulate_products).repartition("row"),
        merge_partial_sums,
    )
    for batch in merged_rows.toArrow().to_batches():
        merge_partial_sums(equations, batch)
    return equations


def _calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Group the scores into narrow bins and fit an isotonic regression of label on score."""
    clipped = least(greatest("score", lit(-1.0)), lit(2.0))
    bins = scored.groupBy(
        (F.round(clipped * _CALIBRATION_BINS) / _CALIBRATION_BINS).alias("score")
    )
    bins = bins.agg(
        avg("label").alias("label"), count("*").cast("double").alias("weight")
    )
    curve = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        bins.coalesce(1)
    )
    return curve.boundaries.toArray(), curve.predictions.toArray().clip(0, 1)
