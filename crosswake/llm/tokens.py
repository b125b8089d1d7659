"""Encode batches of texts as token ids using a `tokenizers` file."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crosswake.llm.arrays import offsets_of
from crosswake.llm.words import to_byte_array, distinct_tokens

_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<punctuation>[.,!?;:]*)$"
_PROBE_TEXT = "The Quick,  brown FOX's\tden;\r\nxqzzyvw Überlänge déjà 1234 a-b (ok)!?  \n 말 end. "


class Encoder:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    Some tokenizers lowercase their input, drop whitespace and never merge tokens across words. For
    those, each distinct word is encoded once and cached, which is several times faster. A probe
    text detects whether the tokenizer behaves this way; otherwise each text is encoded in full.
    """

    def __init__(self, definition: str, max_cached_words: int = 200_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_cached_words = max_cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids_of(text), "<u4") for text in texts.to_pylist()]
        return np.concatenate(ids), offsets_of([len(row) for row in ids])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, offsets = distinct_tokens(pc.ascii_split_whitespace(texts))
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        parts = [pc.coalesce(pc.ascii_lower(letters), words), punctuation.fill_null("")]
        ids = self._look_up(pa.concat_arrays(parts))
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        data, byte_offsets = to_byte_array(ids.take(word_indices))
        return data.view("<u4"), byte_offsets[offsets] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses.

        The cache keeps the first words seen, which tend to be the common ones.
        """
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(encoded.dictionary[n_cached:])]
        )
        self._words = encoded.dictionary[: self._max_cached_words]
        self._ids = ids[: self._max_cached_words]
        return ids.take(encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            # Normalization and pre-tokenization are no-ops for a-z words, so skip them.
            is_ascii_alpha = word.isascii() and word.isalpha()
            ids += (
                [token.id for token in tokenize(word)]
                if is_ascii_alpha
                else self._ids_of(word)
            )
            offsets.append(4 * len(ids))
        buffers = [
            None,
            pa.py_buffer(np.array(offsets, np.int32)),
            pa.py_buffer(np.array(ids, "<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
