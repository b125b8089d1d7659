"""Vectorized tokenization, word hashing and character n-grams for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosswake.llm.arrays import GOLDEN, mix64, offsets_of, concat_ranges, reduce_rows

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and their offsets."""
    utf32_bytes = to_byte_array(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), offsets_of(
        pc.utf8_length(texts).to_numpy()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where a word is a maximal run of non-separator bytes.

    Word i is `data[starts[i]:ends[i]]`. Text t begins at byte `text_starts[t]` and has the words
    from `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", separators[:1]
        )
        data, text_starts = to_byte_array(terminated)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(np.zeros_like(n_blocks), n_blocks) * 8
        content = sliding_uint64(self.data)[
            np.repeat(self.starts, n_blocks) + block_offsets
        ]
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        content &= _LOW_BYTES[np.minimum(remaining, 8)]
        return reduce_rows(
            mix64(content + remaining.astype(np.uint64) * GOLDEN), offsets_of(n_blocks)
        )


def distinct_tokens(token_lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode token lists into distinct tokens, each token's index, and list offsets.

    Most words in a text are common ones, so processing only the distinct words is much cheaper.
    """
    encoded = token_lists.flatten().dictionary_encode()
    offsets = offsets_of(token_lists.value_lengths().to_numpy())
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def character_ngrams(
    characters: np.ndarray, offsets: np.ndarray, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the `bits`-bit hashes of every word's n-grams and per-word offsets.

    Words are given as a ragged array of code points and padded with a boundary marker on each side.
    """
    lengths = np.diff(offsets)
    padded_starts = offsets[:-1] + 2 * np.arange(len(lengths))
    padded = np.zeros(len(characters) + 2 * len(lengths) + sizes.stop, np.uint64)
    padded[concat_ranges(padded_starts + 1, lengths)] = characters
    padded = mix64(padded + GOLDEN)
    hashes = np.zeros(len(padded) - sizes.stop, np.uint64)
    for size in range(1, sizes.stop):
        hashes += padded[size - 1 : size - 1 + len(hashes)]
        hashes *= GOLDEN
        if size in sizes:
            counts = np.where(lengths > 0, np.maximum(lengths + 3 - size, 0), 0)
            buckets = hashes[concat_ranges(padded_starts, counts)] >> np.uint64(
                64 - bits
            )
            yield buckets.view(np.int64), offsets_of(counts)
