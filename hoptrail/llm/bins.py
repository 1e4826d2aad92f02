"""Best-fit decreasing bin packing within a partition, with a lower bound for evaluating the result."""

import numpy as np

# Evaluate the Fekete-Schepers rounding functions for k = 1 up to this value.
MAX_ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, which is the index of the first item placed in that bin.

    Items are placed longest first, each into the bin with the tightest fit. Ties preserve input order.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has exactly r units left.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        assignments.append(bin_id)
        if remaining := free_space - length:
            bins_by_free_space.setdefault(remaining, []).append(bin_id)
            free_space_mask |= 1 << remaining
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items."""
    return bin_lower_bound_from_counts(
        *np.unique(lengths.astype(np.int64), return_counts=True), capacity
    )


def bin_lower_bound_from_counts(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the number of bins, given distinct ``sizes`` in ascending order and their ``counts``.

    A dual-feasible function maps lengths so that items which fit into one bin still do, which makes the
    mapped total a lower bound. Two families are composed here (Fekete and Schepers, 2001). The first ignores
    items below a threshold, and counts a full bin for any item that can share a bin only with those. The second
    rounds down to multiples of 1/k of a bin.
    """
    steps = np.arange(1, MAX_ROUNDING_STEPS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    # The identity, followed by one row per rounding function, scaled so that all values are integers.
    mapped_sizes = np.vstack(
        [sizes, quotient * np.where(remainder == 0, steps, steps + 1)]
    )
    bin_size = np.vstack([[capacity], steps * (steps + 1)])

    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    prefix_sums = np.pad(np.cumsum(mapped_sizes * counts, axis=1), [(0, 0), (1, 0)])
    suffix_counts = counts.sum() - np.pad(np.cumsum(counts), (1, 0))
    totals = (
        prefix_sums[:, large_start]
        - prefix_sums[:, small_end]
        + bin_size * suffix_counts[large_start]
    )
    return int((-(-totals // bin_size)).max())
