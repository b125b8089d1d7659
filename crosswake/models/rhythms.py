"""Cluster coins by the hour-of-day distribution of their signals."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    lit,
    transform,
)

from crosswake.sources.scratch import materialize
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse

HOURS = range(24)
PROFILES_PER_TASK = 100_000
MIN_TASKS = 4
SEEDS = range(10)

CLUSTERS_TABLE = Table(
    "coin_rhythm_clusters",
    {
        "coin_code": "string",
        "signal_count": "bigint",
        "peak_hour": "int",
        "cluster": "int",
    },
)
CENTRES_TABLE = Table(
    "coin_rhythm_centres",
    {"cluster": "int", "coin_count": "bigint", "centre": "array<double>"},
)


def hourly_profiles(signals: DataFrame, min_signals: int = 20) -> DataFrame:
    """Return the fraction of signals per hour of day for each coin with at least `min_signals`."""
    counts = col("counts")
    total = col("signal_count")
    return (
        signals.filter("coin_code IS NOT NULL")
        .withColumn("hour", F.hour("created_time"))
        .groupBy("coin_code")
        .agg(
            F.count("*").alias("signal_count"),
            array(*(count_if(col("hour") == hour) for hour in HOURS)).alias("counts"),
        )
        .filter(total >= min_signals)
        .select(
            "coin_code",
            total,
            (array_position(counts, array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(counts, lambda count: count / total).alias("profile"),
        )
    )


def cluster_coins(
    signals: DataFrame, warehouse: Warehouse, n_clusters: int = 4
) -> DataFrame:
    """Assign each coin to a k-means cluster and write the cluster centres to `CENTRES_TABLE`."""
    coins = materialize(hourly_profiles(signals)).withColumn(
        "features", array_to_vector("profile")
    )
    points = coins.groupBy("profile").agg(F.count("*").alias("weight"))
    point_count = points.count()
    if min(point_count, n_clusters) < 2:
        assignments = coins.withColumn("cluster", lit(0))
    else:
        assignments = _fit_kmeans(
            points, point_count, min(point_count, n_clusters)
        ).transform(coins)

    centre = array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre")
    centres = assignments.groupBy("cluster").agg(
        F.count("*").alias("coin_count"), centre
    )
    warehouse.replace(CENTRES_TABLE, centres)
    return assignments.drop("profile", "features")


def _fit_kmeans(points: DataFrame, point_count: int, n_clusters: int) -> KMeansModel:
    """Fit k-means on deterministic partitions, since its initialization samples per partition."""
    partitioned_points = materialize(
        points.repartition(max(point_count // PROFILES_PER_TASK, MIN_TASKS), "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector("profile").alias("features"), "weight")
    )
    k_means = KMeans(
        k=n_clusters, maxIter=100, weightCol="weight", predictionCol="cluster"
    )
    for seed in SEEDS:
        model = k_means.setSeed(seed).fit(partitioned_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty from every start"
    )
