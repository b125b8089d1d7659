import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crosswake.llm import frames
from crosswake.llm.arrays import merge_spans
from crosswake.llm.batches import coalesce_batches, set_default_arrow_batch_size
from crosswake.llm.components import component_roots
from crosswake.llm.words import Words
from tests.llm.corpus import find_connected_components


@settings(deadline=None)
@given(st.lists(st.text("ab \n\0é말", max_size=40), min_size=1, max_size=6))
def test_words_are_split_per_text_and_hashed_by_content(texts):
    words = Words.split(pa.array(texts))
    expected = [re.findall(rb"\S+", text.encode()) for text in texts]
    actual = words.strings().to_pylist()
    assert actual == [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = "".join(
        "x" if any(s <= i < s + n for s, n in spans) else " " for i in range(40)
    )
    expected = [run.span() for run in re.finditer("x+", covered)]
    assert list(zip(*merge_spans(starts, starts + lengths))) == expected


def test_coalesce_batches_never_splits_a_key_group():
    keys = sorted(random.Random(1).choices(range(40), k=500))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=7)
    merged = [
        batch["key"].to_pylist()
        for batch in coalesce_batches(batches, "key", max_bytes=300)
    ]
    assert sum(merged, []) == keys and len(merged) > 5
    assert all(
        batch[-1] != next_batch[0] for batch, next_batch in zip(merged, merged[1:])
    )


def test_global_rank_is_contiguous_and_ordered_across_partitions(scattered):
    df = scattered.range(500).select("id", (col("id") * 7 % 3).alias("hot"))
    ranked = sorted(
        frames.add_global_rank(df, "hot", "id").collect(),
        key=lambda row: (row.hot, row.id),
    )
    assert [row.rank for row in ranked] == list(range(500))


def test_checkpoint_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(config_key)
    assert frames.checkpoint(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.get(config_key) == before


def test_default_arrow_batch_size_does_not_override_explicit_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    set_default_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(8 * 2**20)
    session.conf.set(config_key, 1000)
    set_default_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1000"


def test_tiles_cover_every_pair_once_except_core_pairs(scattered):
    members = scattered.range(60).selectExpr(
        "0L AS group",
        "id AS node",
        "id < 40 AS is_core",
        "40 AS n_core",
        "20 AS n_outer",
    )
    tile_rows = frames.partition_into_tiles(members, 8).collect()
    pair_counts = Counter(
        (min(a.node, b.node), max(a.node, b.node))
        for a, b in combinations(tile_rows, 2)
        if (a.low, a.high) == (b.low, b.high)
        and (a.block != b.block or a.low == a.high)
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if pair[1] >= 40
    )
    assert max(Counter((row.low, row.high) for row in tile_rows).values()) < 30


def test_connected_components_of_shuffled_chain_star_and_random_edges(scattered):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 200), 300)
    edges = list(zip(chain, chain[1:])) + [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = component_roots(
        scattered.createDataFrame(edges, "left long, right long")
    ).collect()
    assert sorted(roots) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
