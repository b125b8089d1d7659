"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010), with b = 8."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from crosswake.llm.arrays import (
    mix64,
    offsets_of,
    concat_ranges,
    reduce_rows,
    sorted_unique,
    to_structs,
    window_hashes,
)
from crosswake.llm.batches import map_texts
from crosswake.llm.words import Words


def shingle_set(text: Column | str, size: int) -> Column:
    """Return a text's distinct shingles as sorted 64-bit hashes, packed into one binary value."""

    def pack_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in _shingle_sets(texts, size)], pa.binary()
        )

    return map_texts(text, pack_shingles, "binary")


def minhash_sketch(text: Column | str, size: int, length: int) -> Column:
    """Compute a shingle set's `n_shingles`, 128-bit `fingerprint` and `length`-byte `signature`."""
    return_type = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
    return map_texts(
        text, partial(_compute_sketches, size=size, length=length), return_type
    )


def are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sorted sets is at least `min_percent`."""
    if not len(left) or not len(right):
        return False
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Word hashes are zero-padded, so a text shorter than `size` yields one shingle of all its words.
    """
    words = Words.split(pc.ascii_lower(texts))
    starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + size * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    hashes = window_hashes(padded, size)
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return [
        sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _compute_sketches(texts: pa.Array, size: int, length: int) -> pa.Array:
    shingle_sets = _shingle_sets(texts, size)
    offsets = offsets_of([len(hashes) for hashes in shingle_sets])
    elements = np.concatenate(shingle_sets).astype(np.uint32)
    # The elements are already hashed, so an odd multiplier is enough to produce a new permutation.
    multipliers = mix64(np.arange(1, length + 1)).astype(np.uint32) | 1
    min_hashes = [
        reduce_rows(elements * factor, offsets, np.minimum) for factor in multipliers
    ]
    return to_structs(
        n_shingles=np.diff(offsets),
        fingerprint=[xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        signature=[
            row.tobytes() for row in mix64(np.column_stack(min_hashes)).astype(np.uint8)
        ],
    )
