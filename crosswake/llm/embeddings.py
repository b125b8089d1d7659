"""Find near-duplicate vectors by cosine similarity using random projection LSH (Charikar, 2002).

Each pass hashes every vector to the signs of 63 random projections and sorts by that bit string,
which places similar vectors close together. Each vector is compared exactly with a bounded window
of its successors, including across partition boundaries. The verified links from all passes are
merged into connected components.

In dense regions a window covers less of the hash space. Each pass therefore measures, per vector,
the hash prefix that its windows fully cover, which gives the probability of missing a neighbour
(following Aumüller et al., 2019). Unresolved vectors get additional passes until that probability
is low enough, or are compared pairwise when that is cheaper.

A window cannot find every link in a group larger than itself, so links are then counted exactly
within each component. Members within half the threshold angle of the centroid are all linked to
each other by the triangle inequality and need no comparison; the rest are compared in tiles.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from crosswake.llm.arrays import (
    columns,
    from_lists,
    reduce_rows,
    sorted_unique,
    to_lists,
)
from crosswake.llm.batches import coalesce_batches
from crosswake.llm.components import component_roots, union_components
from crosswake.llm.frames import (
    TILE,
    checkpoint,
    add_global_rank,
    tile_bounds,
    partition_into_tiles,
)
from crosswake.operators.frames import (
    get_shuffle_partitions,
    repartition_by_keys,
    union_all,
)

_HASH_BITS = 63
_WINDOWS_PER_BLOCK = 8


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the similarity search.

    Vectors are linked if their cosine similarity is at least `min_cosine`, and a pair exactly at
    that threshold is found with probability `recall`. At most `passes_at_once` copies of the
    vectors are kept on disk at a time by the passes.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    window: int = 512
    passes_at_once: int = 3
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, window above 0"
            )

    @property
    def same_bit(self) -> float:
        """The probability that two vectors with similarity `min_cosine` agree on a hash bit."""
        return 1 - math.acos(self.min_cosine) / math.pi

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes run on all vectors, which suffices for uniform hashes."""
        hit_probability = self.same_bit ** math.log2(max(n_vectors / self.window, 2))
        return math.ceil(math.log(1 - self.recall) / math.log(1 - hit_probability))


def group_similar_embeddings(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other directly linked rows, and `component_id` is the smallest reachable
    id. Vectors that are null, empty, all zero, or contain a null or non-finite value have no links,
    and vectors of different dimensions are never linked. Duplicate rows are counted separately and
    link to each other. `kept` is true if the row's id equals its `component_id`, which is null only
    if all ids in the component are null. Extra columns have no effect regardless of their names,
    and empty input produces empty output.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    # Two differently seeded hashes form a 128-bit key for exact duplicates.
    rows = rows.withColumns(
        {"key_a": xxhash64("embedding"), "key_b": xxhash64(lit(1), "embedding")}
    )
    nodes = checkpoint(
        rows.filter("embedding IS NOT NULL")
        .groupBy("key_a", "key_b", "embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    link_counts = _count_links(
        nodes, component_roots(_window_links(nodes, search)), search
    )
    node_results = nodes.join(link_counts.hint("merge"), "node", "left").select(
        "key_a",
        "key_b",
        (zeroifnull("n_others") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "least_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(node_results.hint("merge"), ["key_a", "key_b"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def random_projections(length: int, pass_number: int, seed: int) -> np.ndarray:
    """Return the projection matrix for a pass. The last column gives the hash's leading bit."""
    return np.random.default_rng([seed, pass_number]).standard_normal(
        (length, _HASH_BITS)
    )


def _normalize_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the embeddings in double precision, returning flat values and offsets."""
    values, offsets = from_lists(embeddings)
    values = values.astype(np.float64)
    lengths = np.diff(offsets)
    values /= np.repeat(reduce_rows(np.abs(values), offsets, np.maximum), lengths)
    return (
        values / np.repeat(np.sqrt(reduce_rows(values**2, offsets)), lengths),
        offsets,
    )


def _matrices_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    values, offsets = _normalize_embeddings(embeddings)
    for length in sorted_unique(np.diff(offsets)):
        rows = np.flatnonzero(np.diff(offsets) == length)
        yield rows, values[offsets[rows, None] + np.arange(length)]


def _window_links(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Find links that connect each similar pair at the target recall, regardless of density.

    A pair meets the target once either endpoint does, so later passes only need unresolved nodes.
    """
    n_planned = search.passes(nodes.count())
    unresolved = nodes.select(
        "node", "key_a", "embedding", lit(0.0).alias("log_missed")
    )
    passes, links = range(n_planned), []
    while passes:
        results = _run_passes(unresolved, passes, search)
        links.append(results.filter("node IS NULL").select("left", "right"))
        unresolved = _filter_unresolved_nodes(unresolved, results, passes, search)
        n_extra = _next_pass_count(unresolved, passes.stop, search)
        if n_extra > n_planned:
            non_core = _flag_core_component(
                unresolved, union_all(links), search
            ).filter("NOT is_core")
            n_extra = min(_next_pass_count(non_core, passes.stop, search), passes.stop)
        passes = range(passes.stop, passes.stop + n_extra)
    return union_all(
        [
            *links,
            _exact_links(
                _flag_core_component(unresolved, union_all(links), search), search
            ),
        ]
    )


def _run_passes(nodes: DataFrame, passes: range, search: SearchConfig) -> DataFrame:
    """Return rows with either a link (`left`, `right`) or a `node`'s `shared_bits` in a `pass`."""
    results = union_all(
        _scan_sorted_windows(
            nodes, passes[start : start + search.passes_at_once], search
        )
        for start in range(0, len(passes), search.passes_at_once)
    )
    boundary_rows = results.filter("place IS NOT NULL").drop(
        "left", "right", "shared_bits"
    )
    cross_partition = _cross_partition_links(boundary_rows, search)
    within_partition = results.filter("place IS NULL").select(cross_partition.columns)
    return within_partition.union(cross_partition).coalesce(
        get_shuffle_partitions(nodes)
    )


def _filter_unresolved_nodes(
    nodes: DataFrame, results: DataFrame, passes: range, search: SearchConfig
) -> DataFrame:
    """Return nodes whose `log_missed`, the log probability of missing a neighbour, is too high.

    A neighbour is always found if it shares more leading bits than the far ends of both windows do.
    That prefix length is averaged over the passes: when a node's hash is an outlier for its region,
    its windows cover a wide range, but its neighbours rarely hash the same way. A node that is not
    an endpoint of any full window in some pass has been compared with all vectors of its dimension.
    """
    avg_bits = avg("shared_bits")
    n_passes = count("*")
    hit_probability = when(
        avg_bits < _HASH_BITS, F.pow(search.same_bit, avg_bits + 1)
    ).otherwise(0.0)
    gains = (
        results.filter("shared_bits IS NOT NULL")
        .repartition("node")
        .groupBy("node", "pass")
        .agg(F.max("shared_bits").alias("shared_bits"))
        .groupBy("node")
        .agg(
            (n_passes * log1p(-hit_probability)).alias("gain"),
            n_passes.alias("n_passes"),
        )
        .filter(col("n_passes") == len(passes))
    )
    return checkpoint(
        nodes.join(gains.hint("merge"), "node")
        .withColumn("log_missed", col("log_missed") + col("gain"))
        .filter(col("log_missed") > math.log(1 - search.recall))
        .select(nodes.columns)
    )


def _next_pass_count(
    unresolved: DataFrame, n_completed: int, search: SearchConfig
) -> int:
    """Return the number of passes to run next, or 0 if pairwise comparison is cheaper.

    A pass replicates each node once, whereas tiling replicates it once per block.
    """
    passes_needed = n_completed * (
        try_divide(lit(math.log(1 - search.recall)), "log_missed") - 1
    )
    eligible = unresolved.filter(passes_needed < unresolved.count() / search.block_size)
    n_eligible, avg_passes = eligible.agg(count("*"), avg(passes_needed)).first()
    if n_eligible <= search.passes_at_once * search.block_size:
        return 0
    return search.passes_at_once * math.ceil(avg_passes / search.passes_at_once)


def _flag_core_component(
    unresolved: DataFrame, links: DataFrame, search: SearchConfig
) -> DataFrame:
    """Flag the component with the most unresolved nodes as `is_core`.

    Its members are already connected, so they need no further links to each other.
    """
    if unresolved.count() <= search.block_size:
        return unresolved.withColumn("is_core", lit(False))
    with_roots = unresolved.join(component_roots(links).hint("merge"), "node", "left")
    with_roots = checkpoint(with_roots.withColumn("root", coalesce("root", "node")))
    core_root = (
        with_roots.groupBy("root").count().orderBy(desc("count"), "root").first().root
    )
    return with_roots.withColumn("is_core", col("root") == core_root).drop("root")


def _exact_links(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Find links that connect every similar pair with at most one member in the core."""
    n_core, n_outer = members.agg(
        count_if("is_core"), count_if(~col("is_core"))
    ).first()
    if not n_outer:
        return members.selectExpr("node AS left", "node AS right").limit(0)
    members = members.select("node", "embedding", "is_core").withColumns(
        {"group": size("embedding"), "n_core": lit(n_core), "n_outer": lit(n_outer)}
    )
    link_fn = partial(_link_in_tiles, min_cosine=search.min_cosine)
    return checkpoint(
        partition_into_tiles(members, search.block_size).mapInArrow(
            link_fn, "left long, right long"
        )
    )


def _link_in_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tiles in coalesce_batches(batches, *TILE):
        values, offsets = _normalize_embeddings(tiles["embedding"])
        nodes = tiles["node"].to_numpy()
        roots = np.arange(len(tiles))
        for start, middle, end in zip(*tile_bounds(tiles)):
            unit_vectors = values[offsets[start] : offsets[end]].reshape(
                end - start, -1
            )
            right_start = start if middle == end else middle
            cosines = (
                unit_vectors[: middle - start] @ unit_vectors[right_start - start :].T
            )
            left, right = np.nonzero(cosines >= min_cosine)
            roots = union_components(roots, start + left, right_start + right)
        yield pa.record_batch({"left": nodes, "right": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _scan_sorted_windows(
    nodes: DataFrame, passes: range, search: SearchConfig
) -> DataFrame:
    """Sort the vectors for these passes in one shuffle and slide a window over each partition.

    Apart from the links (`left`, `right`) and `shared_bits`, only vectors at partition boundaries
    are stored. Their number scales with the partition count rather than the table size.
    """

    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        hashes = np.zeros((len(embeddings), len(passes)), np.int64)
        for rows, unit_vectors in _matrices_by_dimension(embeddings):
            for i, pass_number in enumerate(passes):
                signs = (
                    unit_vectors
                    @ random_projections(
                        unit_vectors.shape[1], pass_number, search.seed
                    )
                    > 0
                )
                hashes[rows, i] = signs @ (1 << np.arange(_HASH_BITS))
        return to_lists(hashes.ravel(), np.arange(len(hashes) + 1) * len(passes))

    hashed = nodes.select(
        "node",
        "key_a",
        "embedding",
        size("embedding").alias("length"),
        posexplode(hash_embeddings("embedding")).alias("pass", "hash"),
    ).withColumn("pass", col("pass") + passes.start)
    hashed = hashed.withColumn("tie", xxhash64("key_a", "pass"))
    sort_cols = "pass", "length", "hash", "tie"
    ordered = (
        hashed.drop("key_a")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    rows = ordered.drop("tie").withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    schema = rows.schema.toNullable().add("left", "long").add("right", "long")
    schema = schema.add("shared_bits", "integer")
    results = checkpoint(
        rows.mapInArrow(partial(_scan_partition, search=search), schema)
    )
    return results.withColumn("first_pass", lit(passes.start))


def _scan_partition(
    batches: Iterable[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's scan results, plus each row of its first and last window once."""
    window, tail, n_seen = search.window, [], 0
    for batch in coalesce_batches(batches):
        rows = pa.table(batch.columns, batch.column_names)
        buffer = pa.concat_tables([*tail, rows])
        results = _concat_tables(
            _compare_windows(buffer, search),
            _window_shared_bits(buffer, window, across=False),
        )
        yield from _concat_tables(rows[: max(window - n_seen, 0)], results).to_batches()
        tail = [buffer[-window:]]
        n_seen = n_seen + len(rows)
    if n_seen > window:
        yield from _concat_tables(
            buffer[-min(n_seen - window, window) :], results[:0]
        ).to_batches()


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def _window_shared_bits(sorted_rows: pa.Table, window: int, across: bool) -> pa.Table:
    """Return both endpoints of each full window with the length of their common hash prefix.

    `across` selects windows that span partitions instead of those within a single partition.
    """

    def endpoints_match(column: str) -> np.ndarray:
        values = sorted_rows[column].to_numpy()
        return values[:-window] == values[window:]

    starts = np.flatnonzero(
        endpoints_match("pass")
        & endpoints_match("length")
        & (endpoints_match("range") != across)
    )
    hashes = sorted_rows["hash"].to_numpy()
    powers = 1 << np.arange(_HASH_BITS)
    shared_bits = _HASH_BITS - powers.searchsorted(
        hashes[starts] ^ hashes[starts + window], "right"
    )
    endpoints = sorted_rows.select(["node", "pass"]).take(
        np.concatenate([starts, starts + window])
    )
    return endpoints.append_column(
        "shared_bits", pa.array(np.tile(shared_bits, 2), pa.int32())
    )


def _cross_partition_links(boundary_rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the scan results for windows that cross partition boundaries.

    Neighbours stay within one window of each other here, however small the partitions are.
    """
    ranked = add_global_rank(boundary_rows, "first_pass", "place")
    # Blocks overlap: the first window of each block is also the tail of the previous block.
    block_rows = _WINDOWS_PER_BLOCK * search.window
    block = expr(f"rank DIV {block_rows:d}")
    in_overlap = col("rank") % block_rows < search.window
    blocks = sequence(when(in_overlap & (block > 0), block - 1).otherwise(block), block)
    with_blocks = ranked.drop("first_pass", "place").withColumn(
        "block", explode(blocks)
    )

    def scan_block(block: pa.Table) -> pa.Table:
        sorted_rows = block.sort_by("rank")
        return _concat_tables(
            _compare_windows(sorted_rows, search),
            _window_shared_bits(sorted_rows, search.window, across=True),
        )

    by_block = repartition_by_keys(with_blocks, "block").groupBy("block")
    schema = "left long, right long, node long, pass int, shared_bits int"
    return checkpoint(by_block.applyInArrow(scan_block, schema))


def _compare_windows(block: pa.Table, search: SearchConfig) -> pa.Table:
    nodes = block["node"].to_numpy()
    roots = np.arange(len(block))
    window = search.window
    for rows, unit_vectors in _matrices_by_dimension(
        block["embedding"].combine_chunks()
    ):
        for start in range(0, len(rows), window):
            cosines = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            left, right = np.nonzero(cosines >= search.min_cosine)
            in_window = (left < right) & (right <= left + window)
            roots = union_components(
                roots, rows[start + left[in_window]], rows[start + right[in_window]]
            )
    return pa.table({"left": nodes, "right": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _component_members(
    nodes: DataFrame, roots: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the linked nodes with their component as `group` and an `is_core` flag."""

    @arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return to_lists(*_normalize_embeddings(embeddings))

    groups = roots.union(roots.select("root", "root").distinct()).toDF("node", "group")
    members = nodes.drop("key_a", "key_b").join(groups.hint("merge"), "node")
    members = checkpoint(members.withColumn("embedding", normalize("embedding")))
    centroids = checkpoint(
        members.select("group", posexplode("embedding").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "total"))).total.alias("centre"))
    )
    # The margin guards against rounding errors: borderline members are compared explicitly.
    min_core_cosine = math.cos(math.acos(search.min_cosine) / 2) + 1e-9
    is_core = _dot_product("embedding", "centre") > min_core_cosine * sqrt(
        _dot_product("centre", "centre")
    )
    members = members.join(centroids.hint("merge"), "group").withColumn(
        "is_core", is_core
    )
    return checkpoint(members.drop("centre"))


def _count_links(nodes: DataFrame, roots: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each linked `node` with its `component_id` and its neighbours' row count, `n_others`."""
    members = _component_members(nodes, roots, search)
    totals = checkpoint(
        members.groupBy("group").agg(
            F.min("least_id").alias("component_id"),
            count_if("is_core").alias("n_core"),
            count_if(~col("is_core")).alias("n_outer"),
            F.sum(when(col("is_core"), col("copies"))).alias("core_rows"),
        )
    )
    members = members.join(totals.hint("merge"), "group")
    n_core_links = when(col("is_core"), col("core_rows") - col("copies"))
    tiles = partition_into_tiles(
        members.drop("least_id", "component_id", "core_rows"), search.block_size
    )
    count_fn = partial(_count_in_tiles, min_cosine=search.min_cosine)
    counts = [
        members.select("node", "component_id", n_core_links.alias("n")),
        tiles.mapInArrow(count_fn, "node long, n long"),
    ]
    by_node = union_all(counts).groupBy("node")
    return by_node.agg(
        F.min("component_id").alias("component_id"), F.sum("n").alias("n_others")
    )


def _count_in_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tiles in coalesce_batches(batches, *TILE):
        values, offsets = from_lists(tiles["embedding"])
        nodes, copies = columns(tiles, "node", "copies")
        counts = np.zeros(len(tiles), np.int64)
        for start, middle, end in zip(*tile_bounds(tiles)):
            unit_vectors = values[offsets[start] : offsets[end]].reshape(
                end - start, -1
            )
            if middle == end:
                adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
                right_slice = slice(start, end)
            else:
                left, right = np.split(unit_vectors, [middle - start])
                adjacency = left @ right.T >= min_cosine
                right_slice = slice(middle, end)
            counts[start:middle] += adjacency @ copies[right_slice]
            counts[right_slice] += copies[start:middle] @ adjacency
        yield pa.record_batch({"node": nodes, "n": counts}).filter(counts > 0)
