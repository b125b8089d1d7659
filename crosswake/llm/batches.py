"""Utilities for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crosswake.llm.arrays import bounded_slices, columns, run_offsets

MEGABYTE = 2**20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a limit.

    Each task holds several off-heap copies of a batch. At Spark's default of 64 MB, these use much
    of a small executor's memory. Applications call this; the operators never do.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 8 * MEGABYTE)


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array, max_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield slices of up to `max_bytes` of text. An oversized text gets its own slice, unsplit.

    Unused memory is released to the OS after the last slice. Python workers are reused across
    tasks, so each allocator would otherwise retain the peak memory used by any operator.
    """
    yield from bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply `batch_fn` to slices of non-null texts in an Arrow UDF that returns `return_type`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            batch_fn(texts[rows].cast(pa.string()))
            for rows in text_slices(texts, max_bytes)
        ]
        chunks = [chunk.cast(arrow_type) for chunk in chunks]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], *keys: str, max_bytes: int = 8 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Coalesce record batches into batches of about `max_bytes`.

    Consecutive rows with equal `keys` are never split across batches, so group sizes must be bounded.
    """
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            split_index = (
                int(run_offsets(*columns(batch, *keys))[-2]) if keys else len(batch)
            )
            if split_index:
                yield pa.concat_batches([*buffer, batch[:split_index]])
                batch = batch[split_index:]
                buffer, buffered_bytes = [], batch.nbytes
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)
