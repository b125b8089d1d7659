import math

import numpy as np
import pytest

from crosswake.llm import queries
from crosswake.llm.embeddings import (
    SearchConfig,
    _window_links,
    group_similar_embeddings,
    random_projections,
)
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import find_connected_components, read_sample_rows


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "1 AS node", "2 AS n_links", "3 AS kept", "4 AS key_a")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_similarity(anchors, cosine, rng):
    noise = rng.standard_normal(anchors.shape)
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows):
    ids = [vec_id for vec_id, _ in rows]
    matrix = l2_normalize(np.array([vector for _, vector in rows]))
    adjacency = matrix @ matrix.T >= 0.9
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (i, int(n) - 1, roots[i], i == roots[i])
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_groups_far_larger_than_the_window_are_counted_exactly(scattered):
    rng = np.random.default_rng(0)
    anchors = l2_normalize(rng.standard_normal((300, 32)))
    cluster = make_vectors_at_similarity(
        np.tile(anchors[0], (400, 1)), rng.uniform(0.93, 1, (400, 1)), rng
    )
    arc = [
        math.cos(angle) * anchors[1] + math.sin(angle) * anchors[2]
        for angle in np.arange(9) * 0.3
    ]
    below_threshold = make_vectors_at_similarity(anchors[3:40], 0.8999, rng)
    parts = [anchors, cluster, cluster[:50], 7 * cluster[:9], arc, below_threshold]
    matrix = rng.permutation(np.vstack(parts))
    rows = list(enumerate(matrix.tolist()))
    config = SearchConfig(window=32, block_size=64, passes_at_once=16)
    assert_same_rows(
        group_similar_embeddings(make_embeddings_df(scattered, rows), config),
        brute_force_duplicates(rows),
    )


def test_isolated_pairs_at_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((2000, 64)))
    rows = list(
        enumerate(
            np.vstack(
                [anchors, make_vectors_at_similarity(anchors, 0.9001, rng)]
            ).tolist()
        )
    )
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, rows), SearchConfig(window=64, recall=0.99)
    )
    assert result_df.filter("n_links = 1").count() >= 0.98 * len(rows)


@pytest.mark.parametrize("block_size", [16, 512], ids=["further passes", "tiles"])
def test_pairs_in_dense_region_meet_target_recall(spark, block_size):
    rng = np.random.default_rng(3)
    isolated = l2_normalize(rng.standard_normal((2400, 64)))
    # A third of the rows have a mutual cosine similarity of about 0.75 and form pairs at 0.901.
    anchors = l2_normalize(rng.standard_normal((600, 63)))
    offsets = np.vstack(
        [anchors, make_vectors_at_similarity(anchors, (0.901 - 0.75) / 0.25, rng)]
    )
    dense = np.column_stack([np.full(len(offsets), math.sqrt(0.75)), 0.5 * offsets])
    rows = list(enumerate(np.vstack([dense, isolated]).tolist()))
    config = SearchConfig(
        window=16, recall=0.99, passes_at_once=16, block_size=block_size
    )
    actual = group_similar_embeddings(make_embeddings_df(spark, rows), config).collect()
    n_mismatches = len(set(brute_force_duplicates(rows)) - set(map(tuple, actual)))
    assert n_mismatches <= 0.01 * len(dense)


@pytest.mark.parametrize("window", [20, 200])
def test_finds_all_pairs_within_window_across_batch_and_partition_boundaries(
    scattered, window
):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((600, 64)))
    matrix = np.vstack([anchors, make_vectors_at_similarity(anchors, 0.9001, rng)])
    nodes_df = scattered.createDataFrame(
        enumerate(matrix.tolist()), ["node", "embedding"]
    )
    # Reproduce the sort order of a single pass, which runs over range partitions of about 90 rows.
    ranks = np.argsort(np.lexsort((matrix @ random_projections(64, 0, seed=0) > 0).T))
    within_window = np.flatnonzero(np.abs(ranks[:600] - ranks[600:]) <= window)
    links_df = _window_links(
        nodes_df.withColumn("key_a", nodes_df.node),
        SearchConfig(window=window, recall=0.01),
    )
    actual_pairs = {tuple(sorted(link)) for link in links_df.collect()}
    assert (
        {(n, n + 600) for n in within_window}
        <= actual_pairs
        < {(n, n + 600) for n in range(600)}
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e200, 1e200]),
        (None, [1e-200, 1e-200]),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    rows += [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0])]
    expected += [(30, 0, 30, True), (31, 0, 31, True)]
    assert_same_rows(
        group_similar_embeddings(make_embeddings_df(spark, rows)), expected
    )


def test_empty_table(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    result_df = queries.near_duplicate_embeddings(spark, sample_folder("sf0.1"))
    rows = read_sample_rows("embeddings", "vec_id", "embedding", size="sf0.1")
    assert_same_rows(result_df, brute_force_duplicates(rows))
