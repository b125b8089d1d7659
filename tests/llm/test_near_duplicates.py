import re
from itertools import combinations

import numpy as np
import pytest

from crosswake.llm import near_duplicates, queries
from crosswake.llm.hamming import MultiIndex
from crosswake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import (
    ascii_lower,
    assert_keeps_columns,
    make_documents_df,
    replace_random_words,
    find_connected_components,
    make_text,
    read_sample_rows,
    make_words,
)


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    roots = find_connected_components(shingles, edges)
    return [(i, len(shingles[i]), roots[i], i == roots[i]) for i in shingles]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 7, 2), MultiIndex(9, 4, 0)]
)
def test_signatures_within_hamming_radius_always_share_a_bucket(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(256, size=(500, index.length), dtype=np.uint8)
    # Worst case: all chunks but one exceed the per-chunk error limit by one.
    errors = np.arange(index.chunk_length) <= index.chunk_errors
    errors = rng.permuted(np.tile(errors, (500, index.chunks, 1)), axis=2).reshape(
        500, -1
    )
    assert not (index.keys(signatures) == index.keys(signatures + errors)).any()
    for row in errors:
        row[rng.choice(np.flatnonzero(row))] = False
    assert (errors.sum(axis=1) == index.radius).all()
    assert (index.keys(signatures) == index.keys(signatures + errors)).any(axis=1).all()


def test_large_clusters_chains_and_threshold_cases_match_brute_force(scattered):
    base = make_text(120, "base")
    passage = make_text(60, "passage")
    chain_words = make_words(400, "chain")
    texts = [replace_random_words(base, n % 7, n) for n in range(150)]
    texts += [f"{passage} {make_text(5 + n % 40, n)}" for n in range(120)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 12)]
    texts += [" ".join(make_words(44, "edge")[:size]) for size in (44, 34)]
    texts += [" ".join(make_words(45, "below")[:size]) for size in (45, 34)]
    texts += [None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
    texts += [
        make_text(100_000, "long"),
        replace_random_words(make_text(100_000, "long"), 900, "long"),
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    actual = near_duplicate_groups(
        make_documents_df(scattered, rows), SimilarityConfig(block_size=16)
    )
    assert_same_rows(actual, brute_force_near_duplicates(rows))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each `_confirm` call verifies on their full shingle sets."""
    counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, shingle_sets, config):
        counts.append(pairs.selectExpr("explode(left)").count())
        return original_confirm(pairs, shingle_sets, config)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return counts


@pytest.mark.parametrize("own_words", [20, 40])
def test_shared_template_does_not_cause_all_pairs_comparison(
    spark, compared, own_words
):
    rows = [
        (n, f"{make_text(100, 'template')} page{n} {make_text(own_words, n)}")
        for n in range(1500)
    ]
    rows.append((1500, f"{rows[7][1]} again"))
    dropped = near_duplicate_groups(make_documents_df(spark, rows)).filter("NOT kept")
    assert dropped.select("doc_id", "component_id").collect() == [(1500, 7)]
    assert sum(compared) < 5 * len(rows)


def test_large_cluster_needs_about_one_comparison_per_document(spark, compared):
    base = make_text(200, "family")
    rows = [(0, replace_random_words(base, 9, "outsider"))] + [
        (n, replace_random_words(base, 1, n)) for n in range(1, 1500)
    ]
    assert (
        near_duplicate_groups(make_documents_df(spark, rows)).filter("kept").count()
        == 2
    )
    assert sum(compared) < 2 * len(rows)


def test_null_and_duplicate_ids(spark):
    text = make_text(80, 1)
    other_text = make_text(80, 2)
    rows = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 1, 0)),
        (None, text),
        (8, other_text),
        (8, None),
    ]
    df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (None, text), (8, other_text)],
    )
    assert_keeps_columns(deduplicated_df, df)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    actual = queries.near_duplicate_documents(spark, sample_folder("sf0.01"))
    assert_same_rows(
        actual,
        brute_force_near_duplicates(read_sample_rows("documents", "doc_id", "text")),
    )
