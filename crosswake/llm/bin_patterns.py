"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best-fit decreasing.

`counts[size]` is the number of items of each size, and the last index is the bin capacity. A
pattern pairs the item sizes in a bin with the number of bins packed that way. Running time and
output size are bounded by the capacity, not by the number of items.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[tuple[int, ...], int]


def pack(counts: np.ndarray) -> list[Pattern]:
    fixed_patterns, remaining_counts = fix_dominant_sets(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return patterns of up to three items from some optimal packing, and the remaining counts.

    A set dominates another if the other's items can be partitioned into groups that each fit in a
    distinct item of the first (Martello and Toth, 1990). A set that dominates all others containing
    the same item can be fixed permanently. It can be repeated while enough items remain, because
    removing items creates no new feasible sets.
    """
    counts, fixed_patterns, changed = counts.copy(), [], True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (sizes := _find_dominant_set(size, counts)):
                num_bins = min(
                    int(counts[item_size]) // n
                    for item_size, n in Counter(sizes).items()
                )
                np.subtract.at(counts, list(sizes), num_bins)
                fixed_patterns.append((sizes, num_bins))
                changed = True
    return fixed_patterns, counts


def _find_dominant_set(size: int, counts: np.ndarray) -> tuple[int, ...] | None:
    residual = len(counts) - 1 - size
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == size)
    # Only sets with at most three other items are considered.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (size,)
    largest = int(candidates[-1])
    if largest == residual or len(candidates) == 1 or candidates[:2].sum() > residual:
        return size, largest
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that also fits.
    bounds = np.minimum(
        candidates.searchsorted(residual - candidates, "right"),
        np.arange(len(candidates)),
    )
    larger = candidates[bounds > 0]
    smaller = candidates[bounds[bounds > 0] - 1]
    if largest >= (larger + smaller).max():
        return size, largest
    if larger[-1] == largest and smaller[-1] == smaller.max():
        return size, largest, int(smaller[-1])
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Pack items, largest first, into the fullest feasible bin, filling identical bins in bulk."""
    capacity = len(counts) - 1
    patterns_by_residual: dict[int, list[Pattern]] = defaultdict(list)
    patterns_by_residual[capacity].append(((), int(counts.sum())))

    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining_items, residual = int(counts[size]), size
        while remaining_items:
            while not patterns_by_residual[residual]:
                residual += 1
            # Adding an item makes the bin an even tighter fit for the next, until no more fit.
            sizes, num_bins = patterns_by_residual[residual].pop()
            items_per_bin = min(residual // size, remaining_items)
            num_filled = min(num_bins, remaining_items // items_per_bin)
            patterns_by_residual[residual - items_per_bin * size].append(
                (sizes + (size,) * items_per_bin, num_filled)
            )
            if num_filled < num_bins:
                patterns_by_residual[residual].append((sizes, num_bins - num_filled))
            remaining_items -= items_per_bin * num_filled
    return [
        pattern
        for residual in range(capacity)
        for pattern in patterns_by_residual[residual]
    ]
