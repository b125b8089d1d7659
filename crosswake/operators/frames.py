"""Shared DataFrame helpers for unions, joins, partitioning and dates."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    date_add,
    lit,
    octet_length,
    to_json,
    xxhash64,
    zeroifnull,
)

BROADCAST_THRESHOLD_BYTES = 64 * 2**20


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_label(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending each one's name as `label_column`."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in frames.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Scan `rows` to estimate its size, then hint a broadcast if it fits or a merge join if not.

    Spark's own estimate is based on file sizes. Repetitive data compresses so well that Spark
    might otherwise broadcast millions of rows.
    """
    row_bytes = octet_length(concat_ws("", *rows.columns)) + 16 * len(rows.columns)
    estimated_bytes = rows.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(rows) if estimated_bytes <= max_bytes else rows.hint("merge")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions before compute-heavy work.

    Spark sizes tasks by bytes and would otherwise coalesce small inputs into very few partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `std_dt` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("std_dt")
    )


def distinct_days(rows: DataFrame, column: str = "std_dt") -> set[date]:
    """Collect a column's distinct dates. The result is bounded by date range, not row count."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def find_mismatched_days(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> set[date]:
    """Return the days on which two tables differ in row count or sum of row hashes.

    Only these aggregates are shuffled. Rows are hashed as JSON to preserve the positions of nulls.
    """
    row_hash = xxhash64(to_json(array(*(col(c).cast("string") for c in columns))))
    signed_hashes = union_all(
        df.select("std_dt", lit(sign).alias("sign"), row_hash.alias("fingerprint"))
        for df, sign in ((left, 1), (right, -1))
    )
    checksum_diff = F.sum(col("sign") * col("fingerprint").cast("decimal(20,0)"))
    is_mismatch = ((F.sum("sign") != 0) | (checksum_diff != 0)).alias("differs")
    return {
        day
        for day, _ in signed_hashes.groupBy("std_dt")
        .agg(is_mismatch)
        .filter("differs")
        .collect()
    }
