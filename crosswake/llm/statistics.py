"""Language-independent document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from crosswake.llm.arrays import (
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
    window_hashes,
)
from crosswake.llm.batches import map_texts
from crosswake.llm.words import Words

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": rb"#$%&*+/<=>@[\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "long_words",
    "unfinished_lines",
    "repeated_lines",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute a text's `STATISTICS` as an array. All values are zero for null or empty text."""
    return map_texts(text, _compute_statistics, "array<double>")


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two repetition ratios per text.

    The first is the fraction of items that repeat any earlier item. The second is the fraction
    that repeat the most frequent item.
    """
    keys = np.sort(
        offsets_to_row_indices(offsets) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    runs = run_offsets(keys)
    repeats = np.diff(runs) - 1
    text_offsets = runs.searchsorted(offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    return (
        reduce_rows(repeats, text_offsets) / sizes,
        reduce_rows(repeats, text_offsets, np.maximum) / sizes,
    )


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(values, offsets) / np.maximum(np.diff(offsets), 1)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    lines = Words.split(texts, b"\n\r")
    content = words.data.tobytes()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_indices = offsets_to_row_indices(words.offsets)
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])

    ratios = {}
    for name, members in _BYTE_CLASSES.items():
        flags = content.translate(bytes(byte in members for byte in range(256)))
        ratios[name] = _row_means(np.frombuffer(flags, bool), words.text_starts)
    ratios["short_words"] = _row_means(lengths <= 3, words.offsets)
    ratios["long_words"] = _row_means(lengths >= 20, words.offsets)
    has_terminal_punctuation = np.isin(lines.data[lines.ends - 1], list(b".!?\"'"))
    ratios["unfinished_lines"] = _row_means(~has_terminal_punctuation, lines.offsets)
    ratios["repeated_lines"], _ = _repetition_ratios(lines.hashes(), lines.offsets)
    ratios["repeated_words"], ratios["commonest_word"] = _repetition_ratios(
        hashes, words.offsets
    )
    ratios["repeated_trigrams"], _ = _repetition_ratios(
        window_hashes(hashes, 3)[trigram_starts],
        trigram_starts.searchsorted(words.offsets),
    )

    # Most texts have small ratios, so apply a square root transform to spread them out.
    features = {name: np.sqrt(ratio) for name, ratio in ratios.items()} | {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(_row_means(lengths, words.offsets)),
        "log_line_length": np.log1p(
            _row_means(lines.ends - lines.starts, lines.offsets)
        ),
    }
    feature_matrix = np.column_stack([features[name] for name in STATISTICS])
    return to_lists(
        feature_matrix.ravel(), np.arange(len(feature_matrix) + 1) * len(STATISTICS)
    )
