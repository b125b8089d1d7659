"""Named queries that run each corpus operator on the full tables in a folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`labels` (doc_id, quality, toxic) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from crosswake.llm import (
    boilerplate,
    decontamination,
    embeddings,
    language,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    toxicity,
)
from crosswake.llm.batches import set_default_arrow_batch_size

TOKENIZER_NAME = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Flag rows whose id hashes to the held-out fold. Rows with a null id are always held out."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return coalesce(fold == fold_index, lit(True))


def _labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels_df = read_table(spark, folder, "labels").filter(~held_out)
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _build_predictions(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage and hash the matched item ids."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
items AS (SELECT *, least(len(words), 10) AS n FROM split WHERE doc_id IS NULL AND len(words) > 0),
item_windows AS (
    SELECT item, unnest(list_transform(range(1, len(words) - n + 2),
        lambda i: array_to_string(words[i:i + n - 1], ' '))) AS content
    FROM items),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i
    FROM split WHERE doc_id IS NOT NULL),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + n)) AS position
    FROM ahead JOIN (SELECT DISTINCT n FROM items) ON n <= len(words)
    JOIN item_windows ON content = array_to_string(words[1:n], ' ')),
totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a 75% similarity threshold on five-word shingles."""
    set_default_arrow_batch_size(spark)
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def cross_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    return boilerplate.boilerplate_report(read_table(spark, folder, "documents"))


CROSS_SITE_BOILERPLATE_SQL = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS i FROM split)),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS goes
    FROM lines GROUP BY content)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT goes), '') AS text
FROM lines JOIN spread USING (content) GROUP BY doc_id
UNION ALL SELECT doc_id, 0, 0, NULL FROM documents WHERE text IS NULL
"""


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and group at a cosine similarity threshold of 0.9."""
    return embeddings.group_similar_embeddings(read_table(spark, folder, "embeddings"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    documents_df = read_table(spark, folder, "documents")
    pieces_df = packing.split_into_pieces(
        documents_df, tokenizer_file or default_tokenizer_file()
    )
    return packing.pack_pieces(pieces_df)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    held_out = in_fold(0, 5)
    features_df = quality.compute_document_statistics(
        read_table(spark, folder, "documents")
    )
    model = quality.fit_quality(
        features_df, _labels(spark, folder, "quality", held_out)
    )
    return _build_predictions(features_df, held_out, model.score(), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, training on 75% of the documents."""
    documents_df = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_languages(documents_df.filter(~held_out))
    return documents_df.select("doc_id", model.predict().alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans("found.spans", "lang").alias("spans"),
    )


def _format_spans(
    spans: Column | str, label: str, start: str = "start", end: str = "end"
) -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label], span[start], span[end])
    )
    return array_join(entries, ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, counts by kind, and live and example counts."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return secrets.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in secrets.BASE_KINDS),
        sha2(
            _format_spans(filter_findings("kind", *secrets.BASE_KINDS), "kind"), 256
        ).alias("base_sha256"),
        _format_spans("findings", "kind").alias("spans"),
        _format_spans("findings", "kind", "secret_start", "secret_end").alias(
            "value_spans"
        ),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize what deduplicating 100-byte substrings removes from each document."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's documents and 75% of their labels."""
    labels_df = _labels(spark, folder, "toxic", in_fold(2, 4))
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents_df = read_table(spark, folder, "documents")
    score = train_toxicity_model(spark, folder).score()
    return _build_predictions(documents_df, in_fold(2, 4), score, toxicity.THRESHOLD)
