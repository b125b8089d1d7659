import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosswake.llm import queries
from crosswake.llm.bin_patterns import best_fit_decreasing, fix_dominant_sets
from crosswake.llm.packing import build_sequences, split_into_pieces, pack_pieces
from crosswake.llm.tokens import Encoder
from tests.compare import assert_same_rows, sample_folder
from tests.llm.corpus import make_documents_df, make_text, read_sample_rows

CAPACITY = 30
FRAGMENTS = [
    *("the", "Fox", "DÉJÀ", "ß", "ΟΔΟΣ", "İ", "é", "́", "말", "😀", "'s", "'", "12"),
    *(".", ",", "!?", "-", " ", "\n", "\x0b", "\x1c", "\xa0", "\0"),
    *("<|endoftext|>", "<|ENDOFTEXT|>"),
]


@cache
def tokenizer_and_encoder(name=queries.TOKENIZER_NAME):
    tokenizer_json = Path(queries.default_tokenizer_file()).with_name(name).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(
        tokenizer_json, max_cached_words=50
    )


def reference_token_ids(text, name=queries.TOKENIZER_NAME):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def reference_chunks(rows):
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def assert_no_gaps(pieces) -> int:
    """Assert that pieces are packed contiguously within capacity and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@cache
def fewest_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    options = [
        (*loads[:i], n + sizes[0], *loads[i + 1 :]) for i, n in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(o))) for o in options if max(o) <= CAPACITY
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder = tokenizer_and_encoder(name)[1]
    assert encoder.works_by_word == (name == queries.TOKENIZER_NAME)
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(7, 14), max_size=10))
def test_reduction_preserves_items_and_optimal_bin_count(sizes):
    fixed, remaining = fix_dominant_sets(np.bincount(sizes, minlength=CAPACITY + 1))
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining).tolist()
    assert Counter(
        remaining_sizes + [size for pattern, bins in fixed for size in pattern * bins]
    ) == Counter(sizes)
    assert all(sum(pattern) <= CAPACITY for pattern, _ in fixed)
    assert sum(bins for _, bins in fixed) + fewest_bins(
        tuple(remaining_sizes)
    ) == fewest_bins(tuple(sizes))


def test_reduction_fixes_singles_pairs_and_triples_in_bulk():
    counts = np.bincount([29, 18, 12, 11, 10, 9], minlength=CAPACITY + 1) * 10**12
    fixed, remaining = fix_dominant_sets(counts)
    assert fixed == [((29,), 10**12), ((18, 12), 10**12), ((9, 11, 10), 10**12)]
    assert not remaining.any()


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.sampled_from([4, 11]), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in loads if load + size <= CAPACITY]:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    patterns = best_fit_decreasing(np.bincount(sizes, minlength=CAPACITY + 1))
    assert sorted(
        sum(pattern) for pattern, bins in patterns for _ in range(bins)
    ) == sorted(loads)


def test_packed_sequences_round_trip_all_documents(scattered):
    rows = [(n, make_text(40 * (n % 30), n)) for n in range(90)] + [
        (n, "same") for n in range(90, 400)
    ]
    rows += [(400, None), (401, ""), (None, "no id"), (402, "twice"), (402, "twice")]
    rows += [(403, make_text(30_000, "long")), (404, "a " * 2047), (405, "a " * 2048)]
    df = make_documents_df(scattered, rows)
    packed = pack_pieces(
        split_into_pieces(df, queries.default_tokenizer_file(), with_ids=True)
    )
    pieces = packed.collect()
    assert_same_rows([piece[:5] for piece in pieces], reference_chunks(rows))
    assert_no_gaps(pieces)

    sequences = {row.sequence_id: row.ids for row in build_sequences(packed).collect()}
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        for p in pieces
    )
    long_doc_pieces = sorted(
        (piece.piece, piece.ids) for piece in pieces if piece.doc_id == 403
    )
    assert [token for _, ids in long_doc_pieces for token in ids] == [
        *reference_token_ids(dict(rows)[403]),
        0,
    ]


def test_empty_table(spark):
    pieces = split_into_pieces(
        make_documents_df(spark, []), queries.default_tokenizer_file()
    )
    assert pack_pieces(pieces).collect() == []


def test_query_packs_within_one_percent_of_lower_bound(spark):
    pieces = queries.packed_pieces(spark, sample_folder("sf0.01")).collect()
    expected = reference_chunks(read_sample_rows("documents", "doc_id", "text"))
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert assert_no_gaps(pieces) <= 1.01 * sum(piece.length for piece in pieces) / 2048
