"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so the plan only records the number of bins for each combination of
sizes. Running time and plan size depend only on the capacity, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping

# The sizes of the items packed into one bin.
Pattern = tuple[int, ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the bin count per pattern, fixing dominant sets first and packing the rest with best-fit decreasing."""
    fixed, remaining = fix_dominant_sets(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Apply the Martello and Toth (1990) reduction, returning bins of an optimal packing and the remaining items.

    Removing items only removes alternatives, so a dominant set stays dominant and is fixed as many times as the
    counts allow. This exhausts a size, which may make other sets dominant.
    """
    remaining, fixed = +Counter(counts), Counter()
    changed = True
    while changed:
        changed = False
        for size in sorted(remaining, reverse=True):
            while size in remaining and (
                pattern := _find_dominant_set(size, remaining, capacity)
            ):
                pattern_counts = Counter(pattern)
                num_bins = min(
                    remaining[item] // count for item, count in pattern_counts.items()
                )
                fixed[tuple(sorted(pattern, reverse=True))] += num_bins
                remaining -= Counter(
                    {item: count * num_bins for item, count in pattern_counts.items()}
                )
                changed = True
    return fixed, remaining


def _find_dominant_set(
    size: int, remaining: Counter[int], capacity: int
) -> Pattern | None:
    """Find a set of up to three items that dominates all other ways to fill a bin holding an item of ``size``."""
    residual = capacity - size
    # The checks below need at most three items of each size.
    candidates = sorted(
        item
        for item, count in remaining.items()
        if item <= residual
        for _ in range(min(3, count - (item == size)))
    )
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == residual:
        return size, largest
    if len(candidates) >= 3 and sum(candidates[:3]) <= residual:
        return None
    pairs = [
        (first, candidates[position - 1])
        for index, first in enumerate(candidates)
        if (position := bisect_right(candidates, residual - first, hi=index))
    ]
    if all(first + second <= largest for first, second in pairs):
        return size, largest
    if pairs[-1] == (largest, max(second for _, second in pairs)):
        return size, *pairs[-1]
    return None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Put each item, largest first, into the fullest bin that has room for it. Identical bins are filled in bulk."""
    bins_by_residual: list[list[tuple[Pattern, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    bins_by_residual[capacity].append(((), sum(counts.values())))
    for size, remaining in sorted(counts.items(), reverse=True):
        for residual in range(size, capacity + 1):
            while remaining and bins_by_residual[residual]:
                pattern, num_bins = bins_by_residual[residual].pop()
                # The bin that received the last item remains the best fit for as long as the next item fits.
                items_per_bin = min(residual // size, remaining)
                filled = min(num_bins, remaining // items_per_bin)
                remaining -= items_per_bin * filled
                bins_by_residual[residual - items_per_bin * size].append(
                    (pattern + (size,) * items_per_bin, filled)
                )
                if filled < num_bins:
                    bins_by_residual[residual].append((pattern, num_bins - filled))
    plan = Counter()
    for groups in bins_by_residual[:capacity]:
        for pattern, num_bins in groups:
            plan[pattern] += num_bins
    return plan
