"""Pack documents into fixed-length training sequences with as little padding as possible.

Tasks tokenize the documents and split only those longer than a sequence. Pieces of equal length are
interchangeable, so the whole corpus is solved as one bin packing problem over the length histogram
(`bin_patterns`), which has one entry per length. Each piece's global rank then determines its
sequence and its offset within it.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    xxhash64,
)

from crosswake.llm.arrays import offsets_of, concat_ranges, to_lists, to_structs
from crosswake.llm.batches import MEGABYTE, sanitize_text, text_slices
from crosswake.llm.bin_patterns import Pattern, pack
from crosswake.llm.frames import checkpoint, add_global_rank
from crosswake.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, optionally `ids`.

    `end_id` is appended to each document's token ids, so a null or empty text is one token long.
    Each row is a separate document, even if it is a duplicate or has a null id. Other columns are
    ignored regardless of name, and empty input gives empty output.
    """
    split_documents = partial(
        _tokenize_and_split,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        sequence_tokens=sequence_tokens,
        end_id=end_id,
        with_ids=with_ids,
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        split_documents, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id`, consecutive from 0, and an `offset` in that sequence.

    Ties in length are broken by a hash of the piece, which spreads adjacent documents across
    sequences and keeps the packing deterministic.
    """
    pieces = checkpoint(pieces)
    length_counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < length <= sequence_tokens:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {sequence_tokens}"
            )
        length_counts[length] = count
    with_tiebreaker = pieces.withColumn("tie", xxhash64("doc_id", "piece", "ids_crc32"))
    with_position = add_global_rank(with_tiebreaker, "length", "tie").withColumn(
        "slot", _sequence_position("rank", pack(length_counts))
    )
    return with_position.select(*pieces.columns, "slot.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with `ids` into each sequence's `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(sorted_pieces.ids).alias("ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    sequence_tokens: int,
    end_id: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        for row_slice in text_slices(batch["text"], 4 * MEGABYTE):
            ids, offsets = encoder.encode(batch["text"][row_slice].cast(pa.string()))
            ids, token_counts = (
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-token_counts // sequence_tokens)
            doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * sequence_tokens,
                sequence_tokens,
            )
            piece_offsets = offsets_of(lengths)
            pieces = {
                "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * sequence_tokens,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece_tokens)
                    for piece_tokens in np.split(ids, piece_offsets[1:-1])
                ],
            }
            if with_ids:
                pieces["ids"] = to_lists(ids.astype(np.int32), piece_offsets)
            yield pa.record_batch(pieces)


def _sequence_position(rank_col: str, patterns: list[Pattern]) -> Column:
    """Map a piece's global rank by length to its `sequence_id` and `offset`.

    Each length within each pattern is assigned one consecutive run of ranks.
    """
    runs, first_sequence = [], 0
    for piece_lengths, n_sequences in patterns:
        offset = 0
        for length, pieces_per_sequence in Counter(piece_lengths).items():
            runs.append(
                (length, first_sequence, n_sequences, pieces_per_sequence, offset)
            )
            offset += length * pieces_per_sequence
        first_sequence += n_sequences
    lengths, first_sequences, n_sequences, pieces_per_sequence, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = offsets_of(n_sequences * pieces_per_sequence)

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def rank_to_position(ranks: pa.Array) -> pa.Array:
        run = first_ranks.searchsorted(ranks.to_numpy(), "right") - 1
        sequence_index, slot_index = np.divmod(
            ranks.to_numpy() - first_ranks[run], pieces_per_sequence[run]
        )
        return to_structs(
            sequence_id=first_sequences[run] + sequence_index,
            offset=offsets[run] + slot_index * lengths[run],
        )

    return rank_to_position(rank_col)
