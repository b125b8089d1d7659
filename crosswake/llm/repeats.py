"""Exact substring deduplication using a sparse suffix array.

A window is `min_bytes` consecutive bytes of one document. It is a repeat if the same bytes occur
earlier: in a document with a smaller id, or at a lower offset in the same document.

1. Later duplicates of whole documents are excluded from the index; all their bytes are removed.
2. Each window selects an anchor suffix by content (see `suffixes`). An initial hash-only shuffle
   drops anchors with a unique prefix, since none of their windows can repeat.
3. The remaining suffixes, with the context their windows need, are range-partitioned by prefix
   using sampled boundaries. Ties are broken by position to avoid skew, so a passage that appears
   in a third of the corpus is spread over many buckets.
4. Each bucket is sorted by multikey quicksort, and longest common prefix (LCP) lengths identify
   equal windows.
5. A prefix at a bucket boundary may continue in the next bucket, so windows that are still
   unmatched there are compared across buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from crosswake.llm.arrays import (
    bounded_slices,
    columns,
    from_lists,
    merge_spans_by_row,
    mix64,
    offsets_of,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
    to_structs,
)
from crosswake.llm.batches import coalesce_batches, text_slices
from crosswake.llm.frames import checkpoint
from crosswake.llm.suffixes import anchor_length, choose_anchors, sort_strings
from crosswake.llm.words import to_byte_array
from crosswake.operators.frames import broadcast_if_small, get_shuffle_partitions

MIN_BYTES = 100

# An anchor's position and depths are packed into a single long for the shuffle.
_ANCHOR_DTYPE = np.dtype(
    [("position", "<i4"), ("min_depth", "<i2"), ("max_depth", "<i2")]
)
_FINDINGS_SCHEMA = "doc_id long, start long, end long, unmatched binary"
_REMOVAL_SCHEMA = "struct<spans: array<struct<start: long, end: long>>, kept: binary>"


def remove_repeats(documents_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs earlier in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed byte `spans` and
    the remaining bytes in `kept`. A span boundary may split a multi-byte character; use
    `make_valid_utf8` to convert `kept` back to text.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Rows with a null id, or an id shared by different texts, cannot be ordered, so they are left
    unchanged and excluded from matching. Long texts are not truncated, extra columns are ignored
    regardless of name, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= 2**14:
        raise ValueError("min_bytes must lie between 8 and 16,384")
    data = coalesce(col("text").cast("binary"), lit(b""))
    texts_df = documents_df.select(col("doc_id").cast("long"), data.alias("data"))
    excluded_df = _find_excluded_ids(texts_df, min_bytes)
    originals_df = texts_df.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )
    spans_df = _repeated_spans(
        texts_df, _shared_anchors(originals_df, min_bytes), min_bytes
    )
    spans_df = spans_df.union(
        excluded_df.filter("is_copy").selectExpr("doc_id", "0L", "n_bytes")
    )
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(data: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(data[s], starts[s], ends[s]) for s in text_slices(data)]
        )

    return (
        texts_df.join(doc_spans_df.hint("merge"), "doc_id", "left")
        .withColumn("cut", remove_spans_udf("data", "spans.start", "spans.end"))
        .select("doc_id", length("data").cast("long").alias("n_bytes"), "cut.*")
    )


def _find_excluded_ids(texts_df: DataFrame, window: int) -> DataFrame:
    """Find ids to exclude from the suffix array: later duplicates and ids with conflicting texts."""
    digests_df = checkpoint(
        texts_df.filter("doc_id IS NOT NULL")
        .select(
            "doc_id",
            unhex(sha2("data", 256)).alias("digest"),
            length("data").alias("n"),
        )
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"),
            F.min("n").cast("long").alias("n_bytes"),
            (F.min("digest") == F.max("digest")).alias("has_one_text"),
        )
    )
    eligible_df = digests_df.filter(col("has_one_text") & (col("n_bytes") >= window))
    first_ids_df = eligible_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates_df = eligible_df.join(
        checkpoint(first_ids_df.filter("n > 1")).hint("merge"), "digest"
    )
    output_cols = ["doc_id", "n_bytes", col("has_one_text").alias("is_copy")]
    ambiguous_df = digests_df.filter("NOT has_one_text").select(*output_cols)
    return checkpoint(
        duplicates_df.filter("doc_id > first").select(*output_cols).union(ambiguous_df)
    )


def _shared_anchors(texts_df: DataFrame, window: int) -> DataFrame:
    """Collect, per `doc_id`, the `anchors` that share a prefix with another anchor suffix."""
    anchors_df = texts_df.mapInArrow(
        partial(_hash_anchors, window=window),
        "doc_id long, anchor long, key long, shared boolean",
    )
    is_duplicate_key = count("*").over(Window.partitionBy("key")) > 1
    shared_df = anchors_df.withColumn(
        "shared", col("shared") | is_duplicate_key
    ).filter("shared")
    return checkpoint(
        shared_df.groupBy("doc_id").agg(collect_set("anchor").alias("anchors"))
    )


def _hash_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors, using the hash as the key only for its first occurrence in each batch.

    Later occurrences are already known to be shared, so they get scattered keys to avoid skew.
    """
    for batch in filter(len, batches):
        parts = []
        for chunk in text_slices(batch["data"], 2**18):
            text_indices, *anchor_fields = choose_anchors(
                *to_byte_array(batch["data"][chunk]), window
            )
            parts.append(
                [batch["doc_id"][chunk].to_numpy()[text_indices], *anchor_fields]
            )
        doc_ids, positions, hashes, *depths = np.concatenate(parts, axis=1)
        anchors = np.rec.fromarrays([positions, *depths], dtype=_ANCHOR_DTYPE).view(
            np.int64
        )

        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        keys = np.where(is_first, hashes, mix64(doc_ids).view(np.int64) + positions)
        is_shared = np.bincount(codes)[codes] > 1
        yield pa.record_batch(
            {"doc_id": doc_ids, "anchor": anchors, "key": keys, "shared": is_shared}
        )


def _repeated_spans(
    texts_df: DataFrame, anchors_df: DataFrame, window: int
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) that together cover exactly the repeated windows."""
    suffixes_df = texts_df.join(anchors_df.hint("merge"), "doc_id").mapInArrow(
        partial(_extract_suffix_contexts, window=window),
        "doc_id long, position int, max_depth short, context binary",
    )
    prefix = substring("context", col("max_depth") + 1, _prefix_length(window))
    buckets_df = suffixes_df.repartitionByRange(
        get_shuffle_partitions(texts_df), prefix, "doc_id", "position"
    )
    compare = partial(_compare_buckets, window=window)
    findings_df = checkpoint(
        buckets_df.sortWithinPartitions(prefix).mapInArrow(compare, _FINDINGS_SCHEMA)
    )

    # Each bucket emits only its earliest occurrence of a window, so these groups are small.
    rank = F.rank().over(Window.partitionBy("unmatched").orderBy("doc_id", "start"))
    boundary_df = findings_df.filter("unmatched IS NOT NULL").withColumn("place", rank)
    cross_bucket_df = boundary_df.filter("place > 1").drop("place")
    return (
        findings_df.filter("unmatched IS NULL").union(cross_bucket_df).drop("unmatched")
    )


def _prefix_length(window: int) -> int:
    return min(anchor_length(window), 16)


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _gather_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Gather `width` bytes from each start offset, zero-padding out-of-bounds positions."""
    return sliding_window_view(np.pad(data, width), width)[starts + width]


def _extract_suffix_contexts(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's `context`: the bytes covered by all of its windows.

    The anchor suffix starts at offset `max_depth` within the context.
    """
    for batch in batches:
        for sub_batch in (
            batch[text_slice] for text_slice in text_slices(batch["data"])
        ):
            data, text_starts = to_byte_array(sub_batch["data"])
            packed, offsets = from_lists(sub_batch["anchors"])
            anchors = packed.view(_ANCHOR_DTYPE)
            text_indices = offsets_to_row_indices(offsets)
            starts = (
                text_starts[text_indices] + anchors["position"] - anchors["max_depth"]
            )
            lengths = (
                anchors["max_depth"].astype(np.int64) - anchors["min_depth"] + window
            )
            for chunk in bounded_slices(lengths, 2**22):
                rows = _gather_byte_windows(data, starts[chunk], 2 * window)
                contexts = rows[np.arange(2 * window) < lengths[chunk, None]]
                suffixes = {
                    "doc_id": sub_batch["doc_id"].take(text_indices[chunk]),
                    "position": anchors["position"][chunk],
                    "max_depth": anchors["max_depth"][chunk],
                    "context": _binary_array(contexts, offsets_of(lengths[chunk])),
                }
                yield pa.record_batch(suffixes)


def _compare_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's repeated spans, plus its `unmatched` boundary windows and their bytes."""
    for bucket in coalesce_batches(batches):
        doc_ids, positions, max_depths = columns(
            bucket, "doc_id", "position", "max_depth"
        )
        data, offsets = to_byte_array(bucket["context"])
        anchors = offsets[:-1] + max_depths
        min_depths = anchors + window - offsets[1:]
        depths = np.arange(window - anchor_length(window) + 1)[:, None]
        has_window = (min_depths <= depths) & (depths <= max_depths)
        is_repeat = _repeated_windows(
            data, anchors, has_window, (doc_ids, positions), window
        )

        # An anchor's windows all overlap, so its repeated windows form a single span.
        rows = np.flatnonzero(is_repeat.any(axis=0))
        first_starts = positions[rows] - (
            len(depths) - 1 - is_repeat[::-1, rows].argmax(axis=0)
        )
        last_starts = positions[rows] - is_repeat[:, rows].argmax(axis=0)
        unique_ids, doc_indices = np.unique(doc_ids[rows], return_inverse=True)
        doc_indices, starts, ends = merge_spans_by_row(
            doc_indices, first_starts, last_starts + window
        )
        yield _build_findings_batch(
            unique_ids[doc_indices], starts, ends, pa.nulls(len(starts), pa.binary())
        )

        prefixes = _gather_byte_windows(data, anchors, _prefix_length(window))
        is_boundary = (prefixes == prefixes[0]).all(axis=1) | (
            prefixes == prefixes[-1]
        ).all(axis=1)
        unmatched = np.argwhere(has_window & ~is_repeat & is_boundary)
        for chunk_start in range(0, len(unmatched), 2**16):
            depth, rows = unmatched[chunk_start : chunk_start + 2**16].T
            windows = _gather_byte_windows(data, anchors[rows] - depth, window)
            windows = _binary_array(windows, np.arange(len(rows) + 1) * window)
            starts = positions[rows] - depth
            yield _build_findings_batch(doc_ids[rows], starts, starts + window, windows)


def _build_findings_batch(*fields) -> pa.RecordBatch:
    return pa.record_batch(list(fields), names=["doc_id", "start", "end", "unmatched"])


def _repeated_windows(
    data: np.ndarray,
    anchors: np.ndarray,
    has_window: np.ndarray,
    corpus_order: tuple[np.ndarray, ...],
    window: int,
) -> np.ndarray:
    """Return a (depth, anchor) mask of the windows that have an earlier occurrence in the bucket.

    Two windows at depth d are equal if their suffixes share a prefix of `window - d` bytes and
    their reversed left contexts share a prefix of d bytes. In both cases, the matching entries
    form a contiguous run in sorted order.
    """
    suffix_ranks, suffix_lcp = sort_strings(_gather_byte_windows(data, anchors, window))
    n_depths = len(has_window)
    left_ranks, left_lcp = sort_strings(
        _gather_byte_windows(data, anchors - n_depths, n_depths)[:, ::-1]
    )
    order = np.lexsort(corpus_order[::-1])
    corpus_ranks = offsets_to_row_indices(
        run_offsets(*(key[order] for key in corpus_order))
    )
    suffix_ranks = suffix_ranks[order]
    left_ranks = left_ranks[order]

    is_repeat = np.zeros_like(has_window)
    for depth, is_present in enumerate(has_window):
        rows = np.flatnonzero(is_present[order])
        group_keys = np.cumsum(suffix_lcp < window - depth)[suffix_ranks[rows]] << 32
        group_keys |= np.cumsum(left_lcp < depth)[left_ranks[rows]]
        # Arrow assigns dictionary codes in order of first appearance, which is corpus order here.
        codes = pa.array(group_keys).dictionary_encode().indices.to_numpy()
        first_rows = rows[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
        is_repeat[depth, order[rows]] = (
            corpus_ranks[rows] > corpus_ranks[first_rows[codes]]
        )
    return is_repeat


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    data, text_starts = to_byte_array(texts)
    (starts, offsets), (ends, _) = from_lists(starts), from_lists(ends)
    text_indices, starts, ends = merge_spans_by_row(
        offsets_to_row_indices(offsets), starts, ends
    )
    offsets = text_indices.searchsorted(np.arange(len(text_starts)))

    boundaries = (
        np.column_stack([starts, ends]) + text_starts[text_indices, None]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return to_structs(
        spans=to_lists(to_structs(start=starts, end=ends), offsets),
        kept=_binary_array(
            data[keep_mask], text_starts - offsets_of(ends - starts)[offsets]
        ),
    )
