"""DataFrame helpers shared by the corpus operators."""

from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from crosswake.llm.arrays import columns, offsets_of, reduce_rows, run_offsets
from crosswake.operators.frames import repartition_by_keys
from crosswake.sources.scratch import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHANGING_SETTINGS = Lock()

TILE = ("group", "low", "high")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until a later garbage collection, so disk usage accumulates
    across a job's steps. The cleanup setting is read when a DataFrame is created, so the session's
    original value is restored right after that.
    """
    conf = df.sparkSession.conf
    with _CHANGING_SETTINGS:
        original_value = conf.get(_RELEASE_SHUFFLES)
        conf.set(_RELEASE_SHUFFLES, True)
        try:
            with_cleanup = df.select("*")
        finally:
            conf.set(_RELEASE_SHUFFLES, original_value)
    return materialize(with_cleanup)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_document_key(
    documents: DataFrame, output_col: str, lookup: DataFrame
) -> DataFrame:
    """Left join `lookup` on `document_key`, adding its `value` column as `output_col`."""
    key_col = unique_column_name(documents, "document_key")
    lookup = lookup.select(
        col("document_key").alias(key_col), col("value").alias(output_col)
    )
    return documents.join(lookup, document_key() == col(key_col), "left").drop(key_col)


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Identical rows get the same key."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join non-null labels on `doc_id` as a 0/1 `label`, resolving conflicts to 1."""
    doc_labels = labels.filter(col("label").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((col("label").cast("int") > 0).cast("int")).alias("label")
    )
    return df.join(doc_labels, "doc_id")


def add_global_rank(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a consecutive, zero-based `rank` ordered by `sort_cols`, using per-partition offsets."""
    ordered = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        ordered.groupBy("_range").agg(count("*"), F.min("rank")).collect()
    )
    partition_ids, counts, min_ranks = (
        np.array(partition_stats, np.int64).reshape(-1, 3).T
    )
    rank_offsets = pa.table(
        {"_range": partition_ids, "_shift": offsets_of(counts)[:-1] - min_ranks}
    )
    with_offsets = ordered.join(
        broadcast(df.sparkSession.createDataFrame(rank_offsets)), "_range"
    )
    return with_offsets.select(*df.columns, (col("rank") + col("_shift")).alias("rank"))


def partition_into_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Partition each `group`'s comparisons into tiles of about two blocks, sorted by `TILE`.

    `members` must have a `node` id, an `is_core` flag, and the group's `n_core` and `n_outer`.
    Pairs of core members need no comparison and are skipped; every other pair is compared in
    exactly one tile. A group with only core members therefore costs nothing, regardless of size.
    """
    outer_blocks = ceil(col("n_outer") / block_size)
    core_blocks = ceil(col("n_core") / block_size)
    is_core = col("is_core")
    salt = xxhash64("node")
    block = when(is_core, outer_blocks + pmod(salt, core_blocks))
    blocks_to_compare = when(is_core, outer_blocks).otherwise(
        outer_blocks + core_blocks
    )
    replicated = members.filter("n_outer > 0").select(
        "*",
        block.otherwise(pmod(salt, outer_blocks)).alias("block"),
        explode(sequence(lit(0).cast("long"), blocks_to_compare - 1)).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other", "is_core", "n_core", "n_outer")
    return repartition_by_keys(tiles, *TILE).sortWithinPartitions(
        *TILE, "block", "node"
    )


def tile_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, first-block end, and end offsets of each tile in a batch."""
    group, low, high, block = columns(batch, *TILE, "block")
    offsets = run_offsets(group, low, high)
    return offsets[:-1], offsets[:-1] + reduce_rows(block == low, offsets), offsets[1:]
