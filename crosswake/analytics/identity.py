"""Entity resolution and history tracking for coins across name and code changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from crosswake.domain import COIN
from crosswake.functions.keys import coin_is_complete
from crosswake.operators.graph import find_connected_components
from crosswake.operators.timeline import (
    count_instants,
    find_value_runs,
    estimate_task_count,
)
from crosswake.sources.scratch import materialize

NAME_COLUMNS = ["korea_name", "english_name"]


def build_name_history(raw_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of each coin code's names and their validity intervals."""
    name_records = raw_rows.filter(
        coin_is_complete() & col("created_time").isNotNull()
    ).select("coin_code", "created_time", struct(*NAME_COLUMNS).alias("names"))
    num_tasks = estimate_task_count(raw_rows)
    timestamp_counts = count_instants(
        name_records, ["coin_code"], "created_time", "signal_count", num_tasks
    )
    return find_value_runs(
        timestamp_counts,
        ["coin_code"],
        "created_time",
        "names",
        ["signal_count"],
        num_tasks,
    ).select(
        "coin_code",
        col("run_number").alias("version"),
        "names.*",
        col("start_time").alias("valid_from"),
        col("end_time").alias("valid_to"),
        "signal_count",
    )


def resolve_coin_identities(raw_rows: DataFrame) -> DataFrame:
    """Group coin keys that are transitively linked by a shared code or name pair.

    Graph nodes are coin codes. Each is linked to the minimum code with the same names, which
    connects all matching codes using one edge per key.
    """
    key_counts = materialize(raw_rows.filter(coin_is_complete()).groupBy(*COIN).count())
    min_codes = key_counts.groupBy(*NAME_COLUMNS).agg(
        F.min("coin_code").alias("target")
    )
    edges = key_counts.join(min_codes, NAME_COLUMNS).select(
        col("coin_code").alias("source"), "target"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "coin_code")
    grouped = key_counts.join(components, "coin_code", "left").withColumn(
        "group_code", coalesce("root", "coin_code")
    )
    totals = grouped.groupBy("group_code").agg(
        count("*").alias("group_size"), F.sum("count").alias("group_signals")
    )
    return grouped.join(totals, "group_code").select(*COIN, *totals.columns)
