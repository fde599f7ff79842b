"""Bin packing within a single task: best-fit decreasing, followed by swap-based local search.

Each bin is represented as a list of item sizes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, largest first, in the fullest bin with enough remaining capacity."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size,))
        if idx == len(open_bins):
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_idx = open_bins.pop(idx)
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins


def _find_best_swap(
    bin_items: list[int], free_space: int, candidates: list[tuple[int, int]]
):
    """Find the swap of up to two items for one candidate that increases a bin's load the most.

    Returns ``(outgoing_sizes, (incoming_size, source_bin))``, or None if no swap adds load.
    """
    sizes = [
        size for size, count in Counter(bin_items).items() for _ in range(min(count, 2))
    ]
    best_swap, best_gain = None, 0
    for n_outgoing in range(3):
        for outgoing_sizes in combinations(sizes, n_outgoing):
            outgoing_load = sum(outgoing_sizes)
            idx = bisect_left(candidates, (outgoing_load + free_space + 1,)) - 1
            if idx >= 0 and candidates[idx][0] - outgoing_load > best_gain:
                best_swap = (outgoing_sizes, candidates[idx])
                best_gain = candidates[idx][0] - outgoing_load
                if best_gain == free_space:
                    return best_swap
    return best_swap


def _run_swap_pass(bins: Bins, capacity: int) -> bool:
    """Shift load from emptier bins into each underfull bin, fullest first.

    Modifies ``bins`` in place and returns whether any swap was made.
    """
    pending_bins = sorted(
        (sum(sizes), idx) for idx, sizes in enumerate(bins) if 0 < sum(sizes) < capacity
    )
    candidates = sorted((size, idx) for _, idx in pending_bins for size in bins[idx])
    swapped = False
    while pending_bins:
        load, target_bin = pending_bins.pop()
        for size in bins[target_bin]:
            del candidates[bisect_left(candidates, (size, target_bin))]
        while load < capacity and (
            swap := _find_best_swap(bins[target_bin], capacity - load, candidates)
        ):
            outgoing_sizes, (incoming_size, source_bin) = swap
            del pending_bins[
                bisect_left(pending_bins, (sum(bins[source_bin]), source_bin))
            ]
            del candidates[bisect_left(candidates, (incoming_size, source_bin))]
            bins[source_bin].remove(incoming_size)
            for size in outgoing_sizes:
                bins[target_bin].remove(size)
                bins[source_bin].append(size)
                insort(candidates, (size, source_bin))
            bins[target_bin].append(incoming_size)
            insort(pending_bins, (sum(bins[source_bin]), source_bin))
            load, swapped = sum(bins[target_bin]), True
    return swapped


def improve_by_swaps(bins: Bins, capacity: int) -> Bins:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins.

    Every step shifts load from an emptier bin to a fuller one. This increases the sum of squared
    loads, which guarantees termination. Bins that become empty are dropped.
    """
    bins = [list(sizes) for sizes in bins]
    lower_bound = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > lower_bound and _run_swap_pass(bins, capacity):
        bins = [sizes for sizes in bins if sizes]
    return bins
