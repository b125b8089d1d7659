"""Distributed ranking for groups that are too large to sort in a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    lit,
    rank,
    spark_partition_id,
)

from crosswake.operators.frames import join_null_safe
from crosswake.sources.scratch import materialize

# Arrays are partitioned by a prefix of this length and compared in full only within a partition.
LIST_PREFIX_LENGTH = 4


def with_rank(
    df: DataFrame,
    group_key: str,
    order_by: Mapping[str, Callable[[str], Column]],
    rank_column: str,
) -> DataFrame:
    """Add each row's rank within `group_key`, with the same semantics as SQL `RANK()`.

    `order_by` maps each sort column to its direction, such as `F.desc`. Rows are counted per
    distinct sort key, collapsing any number of ties into one row, and then range-partitioned
    evenly. Each partition is ranked locally and offset by the row counts of preceding partitions.
    """
    sort_exprs = [direction(column) for column, direction in order_by.items()]
    key_counts = df.groupBy(group_key, *order_by).agg(count("*").alias("_rows"))
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    ranges = materialize(
        key_counts.repartitionByRange(col(group_key), *sort_exprs).withColumn(
            "_range", spark_partition_id()
        )
    )

    def count_preceding_rows(window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("_rows").over(preceding_window), lit(0))

    offsets = (
        ranges.groupBy(group_key, "_range")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_offset",
            count_preceding_rows(Window.partitionBy(group_key).orderBy("_range")),
        )
        .drop("_rows")
    )
    local_offset = count_preceding_rows(
        Window.partitionBy(group_key, "_range").orderBy(*sort_exprs)
    )
    ranks = join_null_safe(
        ranges.withColumn("_within", local_offset), offsets, [group_key, "_range"]
    ).select(
        group_key, *order_by, (col("_offset") + col("_within") + 1).alias(rank_column)
    )
    return join_null_safe(df, ranks, [group_key, *order_by])


def with_list_rank(
    df: DataFrame, group_key: str, array_column: str, rank_column: str
) -> DataFrame:
    """Rank by an array column like `with_rank`, without using full arrays as keys or samples."""
    prefixed_df = df.withColumn("_head", F.slice(array_column, 1, LIST_PREFIX_LENGTH))
    rank_within_prefix = rank().over(
        Window.partitionBy(group_key, rank_column).orderBy(array_column)
    )
    ranked_df = with_rank(prefixed_df, group_key, {"_head": asc}, rank_column)
    return ranked_df.withColumn(
        rank_column, col(rank_column) + rank_within_prefix - 1
    ).drop("_head")


def sort_by_list(df: DataFrame, array_column: str, *tiebreakers: str) -> DataFrame:
    """Sort by an array column, then by `tiebreakers`."""
    return df.repartitionByRange(
        F.slice(array_column, 1, LIST_PREFIX_LENGTH)
    ).sortWithinPartitions(array_column, *tiebreakers)
