import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from crosswake.llm import decontamination, queries
from crosswake.llm.decontamination import BYTES_PER_SCAN, decontaminate, find_leaks
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    sample_folder,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_keeps_columns,
    make_documents_df,
    make_text,
    make_words,
)

QUESTION = make_words(14, "question")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[4:] + make_words(5, "overlap"))),
    (2, "Évian, 42?"),
    (2, "Évian, 42?"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
    (5, "echo " * 30),
]
ROWS = [
    (1, "말 é " + ", ".join(QUESTION).upper() + "! after"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:])),
    (4, "évian 42 or Évian-42 Évian 42 and Évian 421"),
    (5, None),
    (6, ""),
    (None, "a Nameless_item"),
    (7, "echo " * 25),
    (7, "echo " * 25),
    (7, "echo"),
    (
        8,
        make_text(200_000, "long")
        + " "
        + " ".join(QUESTION + make_words(5, "overlap")),
    ),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(doc_id, text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        size = min(len(item_tokens), 10)
        ngrams = [
            item_tokens[i : i + size]
            for i in range(len(item_tokens) - size + 1)
            if size
        ]
        for i in (
            i for i in range(len(doc_tokens)) if doc_tokens[i : i + size] in ngrams
        ):
            matched_positions.update(range(i, i + size))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("bytes_per_scan", [BYTES_PER_SCAN, 100])
def test_leaks_match_brute_force_with_single_or_multiple_scans(
    scattered, bytes_per_scan
):
    documents_df = make_documents_df(scattered, ROWS)
    leaks = find_leaks(
        documents_df, make_benchmark_df(scattered), bytes_per_scan=bytes_per_scan
    ).collect()
    assert_same_rows(
        [row[:4] for row in leaks], [brute_force_contamination(*row) for row in ROWS]
    )
    assert [row.spans for row in leaks if row.doc_id == 4] == [[(3, 7, 12, 29)]]


def test_sharded_benchmark_scans_corpus_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Use one batch: rows 2 and 3 match a question when concatenated, but neither does alone.
    documents_df = spark.createDataFrame(ROWS[:7], "doc_id long, text string").coalesce(
        1
    )
    documents_df = documents_df.mapInArrow(count_rows, documents_df.schema).selectExpr(
        "*", "'own' AS leaks", "1 AS `a.b`"
    )
    clean_rows = decontaminate(
        documents_df, make_benchmark_df(spark), bytes_per_scan=100
    ).collect()
    assert_same_rows(
        clean_rows, [(*row, "own", 1) for row in ROWS if row[0] in (2, 3, 5, 6)]
    )
    assert rows_read.value == 2 * 7


def test_removes_contaminated_documents_or_spans(spark):
    documents_df = make_documents_df(spark, ROWS[:7])
    clean_df = decontaminate(documents_df, make_benchmark_df(spark))
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 5, 6]
    assert_keeps_columns(clean_df, documents_df)
    assert (
        "Exchange" not in get_query_plan(clean_df)
        and get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    )

    spans_removed_df = decontaminate(
        documents_df, make_benchmark_df(spark), remove="spans"
    )
    changed_texts = {1: "말 é ! after", 4: "évian 42 or  and Évian 421", None: "a "}
    assert (
        dict(spans_removed_df.select("doc_id", "text").collect())
        == dict(ROWS[:7]) | changed_texts
    )
    assert_keeps_columns(spans_removed_df, documents_df)


def test_hash_collision_is_not_a_match(monkeypatch):
    def constant_window_hashes(hashes, size):
        return np.zeros(max(len(hashes) - size + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "b c"]}), 10
    )
    leaks = decontamination._scan_for_leaks(
        pa.array(["b a c b", "c b c"]), SimpleNamespace(value=index)
    )
    assert leaks.field("item_ids").to_pylist() == [[], ["2"]]


def test_empty_tables(spark):
    assert (
        find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert leaks_df.collect() == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    result_df = queries.benchmark_leaks(spark, folder)
    assert_matches_sql(result_df, queries.BENCHMARK_LEAKS_SQL, folder)
    assert not result_df.filter("contaminated").isEmpty()
