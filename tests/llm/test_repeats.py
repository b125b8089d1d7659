import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswake.llm import queries
from crosswake.llm.repeats import remove_repeats
from crosswake.llm.suffixes import multikey_quicksort
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_text,
    read_sample_rows,
)


def brute_force_repeats(rows, window=100):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduplicated = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", repeat_mask)
        ], deduplicated


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3), max_size=60))
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows))) and [
        rows[i] for i in order
    ] == sorted(rows)


def test_frequent_passages_duplicates_and_boundary_cases_match_brute_force(scattered):
    passage = make_text(60, "passage")
    base = make_text(300, "base")
    exact = make_text(40, "exact")
    texts = [
        f"{make_text(n % 9, n)} {passage[n % 50 :]} {make_text(n % 5, -n)}"
        for n in range(300)
    ]
    texts += [replace_random_words(base, n % 6, n) for n in range(30)]
    texts += [
        exact[:100],
        f"<{exact[:100]}>",
        f"<{exact[:99]}!",
        exact[:60],
        exact[60:160],
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 100,
        "a" * 101,
        "\0" * 250,
        "말é" * 400,
        "to " * 900,
    ]
    texts += [make_text(60_000, "long") + passage + make_text(200, "long")]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    assert_same_rows(
        remove_repeats(make_documents_df(scattered, rows)), brute_force_repeats(rows)
    )


@pytest.mark.parametrize("window", [8, 21])
def test_binary_alphabet_texts_match_brute_force(scattered, window):
    rng = random.Random(window)
    texts = (
        "".join(rng.choices("a\0", [3, 1], k=rng.randrange(300))) for _ in range(150)
    )
    rows = list(enumerate(texts))
    assert_same_rows(
        remove_repeats(make_documents_df(scattered, rows), window),
        brute_force_repeats(rows, window),
    )


def test_null_and_duplicate_ids(spark):
    text = make_text(50, 1)
    other_text = make_text(50, 2)
    rows = [
        (None, text),
        (1, other_text),
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (4, other_text),
    ]
    actual = remove_repeats(make_documents_df(spark, rows)).select("doc_id", "kept")
    assert_same_rows(
        actual, [(i, b"" if i == 3 else doc_text.encode()) for i, doc_text in rows]
    )


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, sample_folder("sf0.01")), expected
    )
