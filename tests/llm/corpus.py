"""Helpers to build small test corpora. All generated words are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import sample_folder

# Names that collide with the operators' internal columns, and one that needs quoting.
CLASHING_NAMES = [
    *(
        "node",
        "root",
        "group",
        "rank",
        "kept",
        "label",
        "score",
        "leaks",
        "removed",
        "site",
    ),
    *(
        "line_hash",
        "marked_id",
        "place",
        "document_key",
        "value",
        "spans",
        "row",
        "data",
        "a.b",
    ),
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def make_words(
    count: int, seed: object, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object, syllables: list[str] = _SYLLABLES) -> str:
    return " ".join(make_words(count, seed, syllables))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def make_documents_df(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and `extra_schema`, plus `CLASHING_NAMES` columns."""
    df = spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_NAMES))


def assert_keeps_columns(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == "own" for row in result_df.collect() for name in CLASHING_NAMES
    )


def read_sample_rows(table: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(f"{sample_folder(size)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
