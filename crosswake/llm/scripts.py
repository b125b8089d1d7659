"""Unicode script lookup by code point, and word segmentation into single-script letter runs."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosswake.llm.arrays import offsets_to_row_indices, run_offsets

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_LETTER, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MARK = 255


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id.

    Anything other than a letter or combining mark maps to `NO_LETTER`.
    """
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    characters = np.arange(len(table), dtype=np.uint32).view("U1")
    table[~np.strings.isalpha(characters)] = NO_LETTER
    is_mark = pc.match_substring_regex(pa.array(characters[:0xD800]), r"\pM")
    table[np.flatnonzero(is_mark)] = _MARK
    return table


def letter_runs(
    code_points: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and script id of each single-script letter run in a ragged array.

    A combining mark inherits the script of the preceding character.
    """
    scripts = table[code_points]
    token_indices = offsets_to_row_indices(offsets)
    base = np.maximum.accumulate(np.where(scripts == _MARK, 0, np.arange(len(scripts))))
    scripts = np.where(
        (token_indices[base] == token_indices) & (scripts[base] != _MARK),
        scripts[base],
        NO_LETTER,
    )
    runs = run_offsets(scripts, token_indices)
    is_word = scripts[runs[:-1]] != NO_LETTER
    return runs[:-1][is_word], runs[1:][is_word], scripts[runs[:-1][is_word]]
