"""Bin packing within a partition, with a lower bound on the number of bins required."""

from collections import defaultdict

import numpy as np

_MAX_ORDER = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items longest first to the fullest bin with enough space."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = n_bins = (
        0  # Bit r of the mask is set while some bin has exactly r units free.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions.

    Such a function maps any items that fit in one bin to values that sum to at most 1, so its sum
    over all items is a lower bound. This tries the functions of Fekete and Schepers (2001): items
    shorter than a threshold count as zero, and items that leave less free space than the threshold
    count as a full bin. The rest count by their length, or are rounded by a step function of order k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(values: np.ndarray, scale: int) -> int:
        prefix_sums = np.cumsum(counts * values)
        return int(
            (
                n_large_items
                - (prefix_sums[thresholds - 1] - prefix_sums[capacity - thresholds])
                // scale
            ).max()
        )

    best_bound = compute_bound(sizes, capacity)
    for k in range(1, _MAX_ORDER + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        best_bound = max(
            best_bound,
            compute_bound(
                np.where(remainder == 0, sizes * k, steps * capacity), k * capacity
            ),
        )
    return best_bound
