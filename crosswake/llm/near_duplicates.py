"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no work.
2. Bucket the signatures with multi-index hashing (`hamming`). Every pair within the index's
   radius shares a bucket, as do most pairs somewhat beyond it.
3. Compare each node with its leader, the most central node it shares a bucket with. This links
   a large cluster of near duplicates with one comparison per member.
4. Prune members of large buckets that have too many exclusive shingles to reach the threshold
   with any other member. This rules out pages that only share a template without comparing them.
5. Compare the still unconnected members of each bucket in tiles of bounded size: first by
   signature distance and then, as in step 3, on their full shingle sets.

Bucket sizes are not capped. With the default index, the false negative rate is about five in a
million at exactly 75% similarity, and four in a hundred million at 80%.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from crosswake.llm.arrays import columns, from_lists, run_offsets, to_lists
from crosswake.llm.batches import coalesce_batches
from crosswake.llm.components import component_roots
from crosswake.llm.frames import (
    TILE,
    checkpoint,
    unique_column_name,
    partition_into_tiles,
)
from crosswake.llm.hamming import MultiIndex, find_close_pairs, find_shared_buckets
from crosswake.llm.shingles import are_similar, shingle_set, minhash_sketch
from crosswake.llm.words import to_byte_array
from crosswake.operators.frames import (
    broadcast_if_small,
    get_shuffle_partitions,
    union_all,
)

_CELLS = ("low_cell", "high_cell")
_PAIRS = "low_cell long, high_cell long, left array<long>, right array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria. `block_size` and `crowd_size` only affect performance."""

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()
    block_size: int = 256
    crowd_size: int = 32

    @property
    def max_distance(self) -> int:
        """Hamming distance cutoff that a similar pair exceeds with probability below 1e-6."""
        length = self.index.length
        mismatch_prob = 1 - self.min_percent / 100
        tail_prob = 1.0
        for distance in range(length + 1):
            n_combinations = math.comb(length, distance)
            tail_prob -= (
                n_combinations
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (length - distance)
            )
            if tail_prob < 1e-6:
                break
        return max(distance, self.index.radius)


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's lowest id) and `kept`.

    Words are split on ASCII whitespace with A-Z lowercased; a text shorter than one shingle counts
    as a single shingle. Null or blank texts never match. Rows with a null id never match either,
    have a null `component_id` and are kept. Duplicate rows get the same result, and rows that
    share only an id are treated as versions of one document. Long texts are not truncated, other
    columns are ignored regardless of name, and empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketch_col = minhash_sketch("text", rule.shingle_words, rule.index.length).alias(
        "sketch"
    )
    sketches = checkpoint(
        texts.select("doc_id", sketch_col).select("doc_id", "sketch.*")
    )
    nodes = checkpoint(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = component_roots(_find_verified_links(nodes, texts, rule))
    groups = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return sketches.join(groups.hint("merge"), "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    join_key = unique_column_name(documents, "marked_id")
    row_number_col = unique_column_name(documents, "place")
    duplicate_ids = checkpoint(
        near_duplicate_groups(documents, rule)
        .filter("doc_id IS NOT NULL")
        .groupBy(col("doc_id").alias(join_key))
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    join_condition = col("doc_id") == col(join_key)
    unique_documents = documents.join(
        broadcast_if_small(duplicate_ids.select(join_key)), join_condition, "left_anti"
    )
    multi_row_ids = duplicate_ids.filter("kept").select(join_key)
    if multi_row_ids.isEmpty():
        return unique_documents
    version_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    versions = documents.join(
        broadcast_if_small(multi_row_ids), join_condition, "left_semi"
    )
    first_versions = versions.withColumn(
        row_number_col, row_number().over(version_window)
    ).filter(col(row_number_col) == 1)
    return unique_documents.union(first_versions.drop(row_number_col))


def _find_verified_links(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect every similar pair that shares a bucket."""
    centrality = F.sum("mates").over(Window.partitionBy("node"))
    members = find_shared_buckets(nodes, rule.index).withColumn(
        "centrality", centrality
    )
    members = checkpoint(members.drop("mates"))
    leaders = _assign_leaders(members, rule)

    candidate_texts = texts.withColumnRenamed("doc_id", "node")
    candidate_texts = candidate_texts.join(
        broadcast_if_small(leaders.select("node")), "node", "left_semi"
    ).distinct()
    sets = checkpoint(
        candidate_texts.select(
            "node", shingle_set("text", rule.shingle_words).alias("set")
        )
    )

    leader_pairs = leaders.filter("node != leader").selectExpr(
        "cell AS low_cell",
        "cell AS high_cell",
        "array(node) AS left",
        "array(leader) AS right",
    )
    leader_edges = _confirm(leader_pairs, sets, rule)
    clusters = leader_edges.selectExpr("left AS node", "right AS family")
    large_bucket_sets = sets.join(
        broadcast_if_small(leaders.filter("in_crowd").select("node")), "node"
    )
    # Exclusive shingles are counted across all versions, so the count is only a valid bound if there is one.
    has_one_version = count("*").over(Window.partitionBy("node")) == 1
    node_metadata = checkpoint(
        leaders.join(nodes.hint("merge"), "node")
        .join(clusters.hint("merge"), "node", "left")
        .join(
            _count_exclusive_shingles(large_bucket_sets).hint("merge"), "node", "left"
        )
        .withColumn("family", coalesce("family", "node"))
        .withColumn("n_own", zeroifnull(when(has_one_version, col("n_own"))))
        .drop("fingerprint", "in_crowd")
    )
    pairs = _remaining_candidate_pairs(
        _prune_bucket_members(members, node_metadata, rule), node_metadata, rule
    )
    return leader_edges.union(_confirm(pairs, sets, rule))


def _assign_leaders(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign each node a `leader` and a `cell`, and flag members of large buckets as `in_crowd`.

    A cell is a block of at most `block_size` nodes sorted by leader, so they share few leaders.
    """
    sort_key = struct(-col("centrality"), col("node").alias("leader"))
    is_large_bucket = (count("*") > rule.crowd_size).alias("is_crowded")
    buckets = checkpoint(
        members.groupBy("group").agg(F.min(sort_key).alias("best"), is_large_bucket)
    )
    leaders = (
        members.join(buckets.hint("merge"), "group")
        .groupBy("node")
        .agg(
            F.min("best")["leader"].alias("leader"),
            F.max("is_crowded").alias("in_crowd"),
        )
    )
    sorted_by_leader = leaders.hint("rebalance", "leader").sortWithinPartitions(
        "leader"
    )
    cell = expr(f"monotonically_increasing_id() DIV {rule.block_size:d}")
    return checkpoint(sorted_by_leader.withColumn("cell", cell))


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles of each `node` that appear in no other input set, as `n_own`."""

    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        data, offsets = to_byte_array(packed)
        return to_lists(data.view(np.int64), offsets // 8)

    shingles = sets.select("node", explode(unpack_shingles("set")).alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("node")
    )
    return shingle_counts.filter("n = 1").groupBy("node").agg(count("*").alias("n_own"))


def _prune_bucket_members(
    members: DataFrame, node_metadata: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add each member's cluster (`family`) and drop large-bucket members that cannot match.

    The similarity upper bound assumes that all of a member's non-exclusive shingles appear in the
    bucket's smallest eligible set.
    """
    size = col("n_shingles")
    n_exclusive = col("n_own")

    def can_meet_threshold(other_size: Column) -> Column:
        return 100 * (size - n_exclusive) >= rule.min_percent * (
            n_exclusive + greatest(other_size, size - n_exclusive)
        )

    sizes = node_metadata.select("node", "family", "n_shingles", "n_own")
    members = members.join(sizes.hint("merge"), "node")
    min_eligible_size = F.min(when(can_meet_threshold(lit(0)), size)).alias("smallest")
    large_buckets = members.groupBy("group").agg(
        count("*").alias("n"), min_eligible_size
    )
    large_buckets = checkpoint(large_buckets.filter(col("n") > rule.crowd_size))
    members = members.join(large_buckets.hint("merge"), "group", "left")
    eligible_members = members.filter(
        col("n").isNull() | can_meet_threshold(col("smallest"))
    )
    return checkpoint(eligible_members.select("group", "node", "family"))


def _remaining_candidate_pairs(
    members: DataFrame, node_metadata: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs in each bucket that pass the signature distance and size filters."""
    largest_cluster = F.max(struct("count", "family"))
    multi_cluster_buckets = checkpoint(
        members.groupBy("group", "family")
        .count()
        .groupBy("group")
        .agg(
            largest_cluster["family"].alias("core"),
            largest_cluster["count"].alias("n_core"),
            (F.sum("count") - largest_cluster["count"]).alias("n_outer"),
        )
        .filter("n_outer > 0")
    )
    node_details = node_metadata.drop("family", "n_own").hint("merge")
    enriched_members = members.join(multi_cluster_buckets.hint("merge"), "group").join(
        node_details, "node"
    )
    enriched_members = enriched_members.withColumn(
        "is_core", col("family") == col("core")
    ).drop("core")
    return partition_into_tiles(enriched_members, rule.block_size).mapInArrow(
        partial(_generate_tile_pairs, rule=rule), _PAIRS
    )


def _generate_tile_pairs(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tiles in coalesce_batches(batches, *TILE, max_bytes=2**21):
        node, leader, cluster = columns(tiles, "node", "leader", "family")
        cell, size = columns(tiles, "cell", "n_shingles")
        for a, b in find_close_pairs(tiles, rule.index, rule.max_distance):
            is_new_pair = (
                (cluster[a] != cluster[b])
                & (leader[a] != node[b])
                & (leader[b] != node[a])
            )
            min_size, max_size = np.sort([size[a], size[b]], axis=0)
            is_candidate = is_new_pair & (100 * min_size >= rule.min_percent * max_size)
            a, b = a[is_candidate], b[is_candidate]
            cell_pairs = np.sort([cell[a], cell[b]], axis=0)
            order = np.lexsort(cell_pairs)
            offsets = run_offsets(*cell_pairs[:, order])
            endpoints = [to_lists(node[rows[order]], offsets) for rows in (a, b)]
            distinct_cell_pairs = cell_pairs[:, order[offsets[:-1]]]
            yield pa.record_batch(
                [*distinct_cell_pairs, *endpoints], names=[*_CELLS, "left", "right"]
            )


def _confirm(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the pairs whose full shingle sets are similar, skipping those already connected.

    Each set is shuffled once per cell pair that needs it, rather than once per candidate pair.
    """
    grouped_pairs = pairs.groupBy(*_CELLS).agg(
        collect_list(struct("left", "right")).alias("parts")
    )
    pairs = checkpoint(
        grouped_pairs.selectExpr(
            *_CELLS, "flatten(parts.left) AS left", "flatten(parts.right) AS right"
        )
    )
    required_nodes = pairs.select(
        *_CELLS, explode(array_union("left", "right")).alias("node")
    )
    pairs_and_sets = union_all([pairs, required_nodes.join(sets.hint("merge"), "node")])
    # Cell pair sizes are skewed. Range partitioning balances them; hash partitioning does not.
    pairs_and_sets = pairs_and_sets.repartitionByRange(
        get_shuffle_partitions(pairs_and_sets), *_CELLS
    )
    compare = partial(_compare_sets, min_percent=rule.min_percent)
    edges = pairs_and_sets.sortWithinPartitions(*_CELLS).mapInArrow(
        compare, "left long, right long"
    )
    return checkpoint(edges)


def _compare_sets(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, *_CELLS):
        sets = batch.filter(batch["node"].is_valid())
        sets_by_node = defaultdict(list)
        for node, packed in set(zip(sets["node"].to_pylist(), sets["set"].to_pylist())):
            sets_by_node[node].append(np.frombuffer(packed, np.uint64))

        components = {node: [node] for node in sets_by_node}
        edges = []
        for a, b in zip(
            *(from_lists(batch[side])[0].tolist() for side in ("left", "right"))
        ):
            if components[a] is not components[b] and any(
                are_similar(*pair, min_percent)
                for pair in product(sets_by_node[a], sets_by_node[b])
            ):
                edges.append((a, b))
                smaller, larger = sorted((components[a], components[b]), key=len)
                larger += smaller
                components.update(dict.fromkeys(smaller, larger))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )
