"""Hamming-distance self-join of byte signatures using multi-index hashing.

If two signatures of m chunks differ in fewer than m * (e + 1) positions, then by the pigeonhole
principle one chunk differs in at most e (Norouzi et al., 2012). Each chunk is therefore indexed
once for each way of masking e of its positions, which guarantees that such a pair shares a bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from crosswake.llm.arrays import (
    bounded_slices,
    columns,
    concat_ranges,
    run_offsets,
    to_lists,
)
from crosswake.llm.batches import coalesce_batches
from crosswake.llm.frames import tile_bounds
from crosswake.llm.words import to_byte_array


@dataclass(frozen=True)
class MultiIndex:
    """Chunking and probing scheme for signatures of `chunks * chunk_length` bytes.

    A bucket key stores the chunk's unmasked bytes in its low bits and the probe index above them.
    """

    chunks: int = 16
    chunk_length: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or self.chunk_errors < 0 or not 1 <= self._key_bytes <= 6:
            raise ValueError("a probe must keep 1 to 6 bytes of at least one chunk")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in bytes, at which two signatures always share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _key_bytes(self) -> int:
        return self.chunk_length - self.chunk_errors

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return to_byte_array(signatures)[0].reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per signature and one column per probe."""
        probes = np.array(
            [
                unmasked
                for start in range(0, self.length, self.chunk_length)
                for unmasked in combinations(
                    range(start, start + self.chunk_length), self._key_bytes
                )
            ]
        )
        keys = np.tile(np.arange(len(probes)), (len(signatures), 1))
        for positions in probes.T:
            keys = keys << 8 | signatures[:, positions]
        return keys

    def probe_of(self, keys: np.ndarray) -> np.ndarray:
        return keys >> 8 * self._key_bytes


def find_shared_buckets(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Bucket each `node` by `signature` and return the buckets (`group`) it shares with others.

    Entries are range-partitioned by bucket and node to spread skewed buckets across tasks. `mates`
    counts the bucket's other entries in the same batch. A bucket may span batches, so the first
    and last entries of a batch are kept even if they appear to be singletons.
    """

    @arrow_udf("array<long>")
    def compute_bucket_keys(signatures: pa.Array) -> pa.Array:
        keys = index.keys(index.matrix(signatures))
        return to_lists(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    def drop_singleton_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            bucket_sizes = np.diff(run_offsets(*columns(batch, "group")))
            collision_counts = np.repeat(bucket_sizes - 1, bucket_sizes)
            keep_mask = collision_counts > 0
            keep_mask[[0, -1]] = True
            yield batch.append_column("mates", pa.array(collision_counts)).filter(
                keep_mask
            )

    entries = nodes.select(
        "node", explode(compute_bucket_keys("signature")).alias("group")
    )
    sorted_entries = entries.repartitionByRange("group", "node").sortWithinPartitions(
        "group"
    )
    return sorted_entries.mapInArrow(
        drop_singleton_buckets, "node long, group long, mates long"
    )


def find_close_pairs(
    tiles: pa.RecordBatch, index: MultiIndex, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in each tile whose signatures differ in at most `max_distance` bytes.

    The batch must contain complete tiles. To avoid duplicates, a pair that shares several buckets
    is emitted only from the first of them.
    """
    signatures = index.matrix(tiles["signature"])
    keys = index.keys(signatures)
    probes = index.probe_of(tiles["group"].to_numpy())
    starts, splits, ends = tile_bounds(tiles)
    rows = np.arange(len(tiles))
    split = np.repeat(splits, ends - starts)
    end = np.repeat(ends, ends - starts)
    first_candidate = np.where(
        split == end, rows + 1, np.where(rows < split, split, end)
    )
    counts = end - first_candidate

    for row_slice in bounded_slices(counts, 2**14):
        left = np.repeat(rows[row_slice], counts[row_slice])
        right = concat_ranges(first_candidate[row_slice], counts[row_slice])
        is_close = (
            np.count_nonzero(signatures[left] != signatures[right], axis=1)
            <= max_distance
        )
        left, right = left[is_close], right[is_close]
        is_first_shared_bucket = (keys[left] == keys[right]).argmax(axis=1) == probes[
            left
        ]
        yield left[is_first_shared_bucket], right[is_first_shared_bucket]
