"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are hashed and broadcast. Every n-gram of every document is
looked up in that index, and matches are verified word by word to rule out hash collisions.
A benchmark too large for one broadcast is scanned in shards, against only the candidate documents
selected by a Bloom filter of all its n-grams. The result is the same, and the corpus is read at
most twice.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
shorter than the window size is a single n-gram. Null document or item text has no words. Rows are
evaluated independently of their ids; items that share an id count as one, and an item with a null
id produces matches but is not listed. Long texts are scanned in full, and other columns have no
effect regardless of their names. An empty benchmark matches nothing, and an empty corpus returns
no rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from crosswake.llm.arrays import (
    from_lists,
    merge_spans_by_row,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    sorted_unique,
    to_lists,
    to_structs,
    window_hashes,
)
from crosswake.llm.batches import MEGABYTE, map_texts, sanitize_text
from crosswake.llm.bloom import build_filter, probe_filter
from crosswake.llm.frames import (
    join_by_document_key,
    checkpoint,
    document_key,
    unique_column_name,
)
from crosswake.llm.words import Words
from crosswake.operators.frames import union_all

WINDOW_WORDS = 10
# This much benchmark text produces an index of about 80 MB (250 MB in the worst case).
BYTES_PER_SCAN = 8 * MEGABYTE

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS = "array<struct<first_word: long, end_word: long, start: int, end: int>>"
_LEAKS = f"struct<n_words: long, spans: {_SPANS}, item_ids: array<string>>"
_WINDOWS = "struct<length: int, hashes: array<long>>"
_SUSPICION = "struct<n_words: long, is_suspect: boolean>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    bytes_per_scan: int = BYTES_PER_SCAN,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids` and `spans` per row.

    A span is a maximal run of matched words, given as end-exclusive word and code point offsets.
    """
    texts = documents.select("doc_id", "text")
    leaks_df = _add_leaks(texts, "leaks", benchmark, window_words, bytes_per_scan)
    n_hit = aggregate(
        "leaks.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    item_ids = sort_array("leaks.item_ids").alias("item_ids")
    return leaks_df.select(
        "doc_id", "leaks.n_words", n_hit.alias("n_hit"), item_ids, "leaks.spans"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    bytes_per_scan: int = BYTES_PER_SCAN,
) -> DataFrame:
    """Remove contaminated "documents" or only their matched "spans", preserving all columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    leaks_col = unique_column_name(documents, "leaks")
    leaks_df = _add_leaks(documents, leaks_col, benchmark, window_words, bytes_per_scan)
    spans = col(leaks_col).spans
    if remove == "documents":
        return leaks_df.filter(size(spans) == 0).drop(leaks_col)
    clean_segments = zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, F.length(sanitize_text())),
        lambda start, end: sanitize_text().substr(start + 1, end - start),
    )
    clean_text = when(size(spans) > 0, array_join(clean_segments, "")).otherwise(
        col("text")
    )
    return leaks_df.withColumn("text", clean_text).drop(leaks_col)


def _add_leaks(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    bytes_per_scan: int,
) -> DataFrame:
    """Add leaks as a struct column, without a shuffle if the benchmark fits in one scan.

    A larger benchmark is sharded by item, and candidate documents are scanned once per shard.
    Matches from all but the last scan are checkpointed and joined back to the candidates.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / bytes_per_scan)

    def build_shard_scan(shard_id: int) -> tuple[Column, Broadcast]:
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        index = items.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(shard_df.toArrow(), window_words)
        )
        return (
            map_texts(
                "text", partial(_scan_for_leaks, index=index), _LEAKS, 2 * MEGABYTE
            ),
            index,
        )

    if num_shards == 1:
        return documents.withColumn(
            name, _prevent_recomputation(build_shard_scan(0)[0])
        )

    clean_df, candidates_df = _prefilter_documents(documents, name, items, window_words)
    shard_hits = []
    for shard_id in range(1, num_shards):
        leaks, index = build_shard_scan(shard_id)
        hits = candidates_df.select(
            document_key().alias("document_key"),
            _prevent_recomputation(leaks).alias("leaks"),
        )
        shard_hits.append(checkpoint(hits.filter("size(leaks.spans) > 0")))
        index.destroy()
    leaks_df = candidates_df.withColumn(
        name, _prevent_recomputation(build_shard_scan(0)[0])
    )
    return clean_df.union(_add_hits(leaks_df, name, union_all(shard_hits)))


def _prefilter_documents(
    documents: DataFrame, name: str, items: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split documents into clean rows (with empty leaks) and candidates."""
    windows = map_texts(
        "text", partial(_item_windows, window_words=window_words), _WINDOWS
    )
    windows = checkpoint(items.select(windows.alias("windows")).select("windows.*"))
    lengths = windows.filter("length > 0").agg(collect_set("length")).first()[0]
    pages = build_filter(windows.select(explode("hashes").alias("hash")))
    pages = items.sparkSession.sparkContext.broadcast(pages)

    bloom_result = map_texts(
        "text", partial(_flag_candidates, pages=pages, lengths=lengths), _SUSPICION
    )
    flagged_df = documents.withColumn(name, _prevent_recomputation(bloom_result))
    is_candidate = col(name).is_suspect
    no_leaks = struct(col(name).n_words, array(), array()).cast(_LEAKS)
    clean_df = flagged_df.filter(~is_candidate).withColumn(name, no_leaks)
    return clean_df, checkpoint(flagged_df.filter(is_candidate).drop(name))


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), _SEPARATORS)


def _item_windows(texts: pa.Array, window_words: int) -> pa.Array:
    """Return the window `length` and window `hashes` for each benchmark item."""
    words = _words(texts)
    lengths = np.minimum(words.counts, window_words)
    by_item = zip(np.split(words.hashes(), words.offsets[1:-1]), np.maximum(lengths, 1))
    hashes = [
        window_hashes(word_hashes, length).view(np.int64)
        for word_hashes, length in by_item
    ]
    return to_structs(length=lengths, hashes=hashes)


def _flag_candidates(texts: pa.Array, pages: Broadcast, lengths: list[int]) -> pa.Array:
    words = _words(texts)
    word_hashes = words.hashes()
    word_to_row = offsets_to_row_indices(words.offsets)
    is_candidate = np.zeros(len(texts), bool)
    for length in lengths:
        starts = probe_filter(
            pages.value, window_hashes(word_hashes, length).view(np.int64)
        )
        # Ignore windows that cross documents so both corpus passes agree regardless of batching.
        in_same_row = word_to_row[starts] == word_to_row[starts + length - 1]
        is_candidate[word_to_row[starts[in_same_row]]] = True
    return to_structs(n_words=words.counts, is_suspect=is_candidate)


def _prevent_recomputation(value: Column) -> Column:
    """Prevent Spark from evaluating `value` a second time when a filter references it."""
    return explode(array(value))


def _add_hits(found: DataFrame, name: str, hits: DataFrame) -> DataFrame:
    other_leaks_col = unique_column_name(found, "other_leaks")
    hits_by_document = (
        hits.distinct()
        .groupBy("document_key")
        .agg(collect_list("leaks").alias("value"))
    )
    all_leaks = coalesce(array_append(other_leaks_col, col(name)), array(name))

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        can_merge = span.first_word <= last.end_word
        return when(can_merge, merged).otherwise(array_append(acc, span))

    spans = aggregate(
        sort_array(flatten(all_leaks.spans)), array().cast(_SPANS), merge_span
    )
    leaks = col(name).withField("spans", spans)
    leaks = leaks.withField("item_ids", array_distinct(flatten(all_leaks.item_ids)))
    return (
        join_by_document_key(found, other_leaks_col, hits_by_document.hint("merge"))
        .withColumn(name, leaks)
        .drop(other_leaks_col)
    )


def _build_benchmark_index(items: pa.Table, window_words: int) -> tuple:
    """Return the item ids, the vocabulary, and a lookup table of distinct windows per length.

    Each table holds sorted hashes, the windows as rows of token ids, and the items containing
    each window.
    """
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words = _words(items["text"].combine_chunks())
    encoded_words = words.strings().dictionary_encode()
    token_ids = encoded_words.indices.to_numpy()
    lengths = np.minimum(words.counts, window_words)

    tables = []
    for length in sorted_unique(lengths[lengths > 0]):
        counts = np.where(lengths == length, words.counts - length + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        windows = token_ids[starts[:, None] + np.arange(length)]
        hashes = window_hashes(mix64(token_ids), length)[starts]
        order = np.lexsort([*windows.T, hashes])
        offsets = run_offsets(*windows[order].T)
        postings = to_lists(
            np.repeat(encoded_ids.indices.to_numpy(), counts)[order], offsets
        )
        unique_indices = order[offsets[:-1]]
        tables.append((hashes[unique_indices], windows[unique_indices], postings))
    return encoded_ids.dictionary, encoded_words.dictionary, tables


def _scan_for_leaks(texts: pa.Array, index: Broadcast) -> pa.Array:
    item_ids, vocabulary, tables = index.value
    words = _words(texts)
    token_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    word_hashes = mix64(token_ids)
    word_to_row = offsets_to_row_indices(words.offsets)
    # Only look up windows within a single run of in-vocabulary words in one document.
    run_ids = np.cumsum(token_ids < 0) + word_to_row

    match_starts, match_ends, row_item_pairs = (
        [np.empty(0, np.int64)] for _ in range(3)
    )
    for hashes, windows, postings in tables:
        length = windows.shape[1]
        probes = window_hashes(word_hashes, length)
        in_same_run = run_ids[: len(probes)] == run_ids[length - 1 :]
        starts = np.flatnonzero(in_same_run & (token_ids[: len(probes)] >= 0))
        slots = hashes.searchsorted(probes[starts])
        hash_matches = hashes.take(slots, mode="clip") == probes[starts]
        starts = starts[hash_matches]
        slots = slots[hash_matches]
        n_slots = hashes.searchsorted(probes[starts], "right") - slots
        starts = np.repeat(starts, n_slots)
        slots = concat_ranges(slots, n_slots)
        verified = (
            token_ids[starts[:, None] + np.arange(length)] == windows[slots]
        ).all(axis=1)
        starts, slots = starts[verified], slots[verified]

        row_indices, slots = np.divmod(
            sorted_unique(word_to_row[starts] << 32 | slots), 2**32
        )
        matched_items, offsets = from_lists(postings.take(slots))
        row_item_pairs.append(
            np.repeat(row_indices, np.diff(offsets)) << 32 | matched_items
        )
        match_starts.append(starts)
        match_ends.append(starts + length)

    row_indices, item_indices = np.divmod(
        sorted_unique(np.concatenate(row_item_pairs)), 2**32
    )
    has_id = item_ids.take(item_indices).is_valid().to_numpy(zero_copy_only=False)
    item_offsets = row_indices[has_id].searchsorted(np.arange(len(texts) + 1))
    return to_structs(
        n_words=words.counts,
        spans=_merge_hit_spans(
            words, word_to_row, np.concatenate(match_starts), np.concatenate(match_ends)
        ),
        item_ids=to_lists(item_ids.take(item_indices[has_id]), item_offsets),
    )


def _merge_hit_spans(
    words: Words, word_to_row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge matched windows, given as word offsets within the batch, into per-document spans."""
    row_indices, starts, ends = merge_spans_by_row(word_to_row[starts], starts, ends)
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

    spans = to_structs(
        first_word=starts - words.offsets[row_indices],
        end_word=ends - words.offsets[row_indices],
        start=to_char_offsets(words.starts[starts])
        - to_char_offsets(words.text_starts[row_indices]),
        end=to_char_offsets(words.ends[ends - 1])
        - to_char_offsets(words.text_starts[row_indices]),
    )
    return to_lists(spans, row_indices.searchsorted(np.arange(len(words.offsets))))
