"""A size-limited blocked Bloom filter over 64-bit hashes, built page by page in Spark.

All bits for a hash are set in one page, so each page can be built by a single task. At four bytes
per hash, the false positive rate is about six per million. A smaller filter has a higher false
positive rate, but never produces false negatives.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from crosswake.llm.arrays import mix64
from crosswake.llm.batches import MEGABYTE

MAX_BYTES = 128 * MEGABYTE

_PAGE_BYTES = 2**14
_BYTES_PER_HASH = 4
_PROBES = 8


def build_filter(df: DataFrame, max_bytes: int = MAX_BYTES) -> np.ndarray:
    """Build a Bloom filter from the `hash` column as one or more pages, each a row of bytes."""
    hashes_df = df.select("hash").distinct()
    target_pages = math.ceil(hashes_df.count() * _BYTES_PER_HASH / _PAGE_BYTES)
    pages = np.zeros(
        (max(min(target_pages, max_bytes // _PAGE_BYTES), 1), _PAGE_BYTES), np.uint8
    )
    by_page = hashes_df.withColumn("page", pmod("hash", lit(len(pages)))).groupBy(
        "page"
    )
    for page, bits in by_page.applyInArrow(
        _fill_page, "page long, bits binary"
    ).collect():
        pages[page] = np.frombuffer(bits, np.uint8)
    return pages


def probe_filter(pages: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed `hashes` that the filter may contain."""
    candidate_indices = np.arange(len(hashes))
    for probe in range(_PROBES):
        byte, bit = np.divmod(_bit_index(hashes, probe), 8)
        is_set = (pages[hashes % len(pages), byte] >> bit & 1).astype(bool)
        candidate_indices = candidate_indices[is_set]
        hashes = hashes[is_set]
    return candidate_indices


def _bit_index(hashes: np.ndarray, probe: int) -> np.ndarray:
    return mix64(mix64(hashes) + np.uint64(probe)).view(np.int64) % (8 * _PAGE_BYTES)


def _fill_page(members: pa.Table) -> pa.Table:
    hashes = members["hash"].to_numpy()
    bits = np.zeros(8 * _PAGE_BYTES, bool)
    for probe in range(_PROBES):
        bits[_bit_index(hashes, probe)] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.table({"page": members["page"][:1], "bits": [packed]})
