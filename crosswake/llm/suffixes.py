"""Anchor selection and per-bucket suffix sorting for sparse suffix arrays."""

import numpy as np

from crosswake.llm.arrays import (
    GOLDEN,
    mix64,
    offsets_of,
    concat_ranges,
    reduce_rows,
    run_offsets,
)
from crosswake.llm.words import sliding_uint64


def anchor_length(window: int) -> int:
    """Return the number of bytes hashed per anchor: about a third of a window, in multiples of 8."""
    return 8 * max(window // 24, 1)


def choose_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Select the anchor suffixes that represent all windows in a batch of texts.

    A window's anchor is its leftmost position whose next bytes have the minimum hash (winnowing;
    Schleimer et al., 2003). This depends only on the window's content, so equal windows have their
    anchors at the same depth (offset within the window), and dozens of adjacent windows share one.

    Returns, per anchor: its text index, its position in that text, the hash of its bytes, and its
    minimum and maximum depth across the windows that selected it.
    """
    length = anchor_length(window)
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    words = mix64(sliding_uint64(data))
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for shift in range(0, length, 8):
        hashes += words[shift : shift + len(hashes)]
        hashes *= GOLDEN

    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost hash on ties.
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, n_positions = 1, window - length + 1
    while covered < n_positions:
        step = min(covered, n_positions - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    starts = concat_ranges(offsets[:-1], n_windows)
    window_anchors = minima.astype(np.uint32)[starts]
    runs = run_offsets(window_anchors)
    anchors = window_anchors[runs[:-1]].astype(np.int64)
    text_indices = offsets.searchsorted(anchors, "right") - 1
    depths = anchors - starts[runs[1:] - 1], anchors - starts[runs[:-1]]
    return (
        text_indices,
        anchors - offsets[text_indices],
        hashes[anchors].view(np.int64),
        *depths,
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot on one column, and only rows equal to the
    pivot advance to the next column. Each step is vectorized across all active segments.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        offsets = offsets_of(sizes)
        rows = order[concat_ranges(starts, sizes)]
        values = keys[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(values[offsets[:-1] + rng.integers(sizes)], sizes)

        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = reduce_rows(mask, offsets)
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each row of bytes and the longest common prefix (LCP) array.

    The LCP array is indexed by rank and compares each row with its predecessor in sorted order.
    """
    width = strings.shape[1]
    words = np.pad(strings, ((0, 0), (0, -width % 8))).view(">u8").astype(np.uint64)
    order = multikey_quicksort(words)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return ranks, np.concatenate([[0], lcp])
