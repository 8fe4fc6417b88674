"""Bin packing on a histogram of item sizes, using dominance reduction followed by best-fit decreasing.

Sizes are integers bounded by the capacity, so the histogram represents a corpus of any size exactly.
Bins with identical contents are grouped into one pattern, so the running time depends only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins. ``runs`` lists each bin's contents as ordered ``(size, count)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    n_bins: int


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins known to belong to an optimal packing, and the histogram of the remaining items.

    A feasible set A dominates a set B if the items of B can be partitioned into subsets that each
    fit in place of a distinct item of A. A set that dominates all other sets containing a given item can be
    assigned to a bin permanently (Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem", 1990). Removing items only eliminates competing sets, so a dominant set is reused until its items run out.
    """
    items = _RemainingItems(histogram)
    fixed_patterns = []
    while True:
        n_fixed = len(fixed_patterns)
        for size in items.sizes[::-1]:
            while items.counts[size] and (
                dominant_set := _find_dominant_set(items, size, capacity)
            ):
                fixed_patterns.append(items.take_all(Counter(dominant_set)))
        if len(fixed_patterns) == n_fixed:
            return fixed_patterns, {size: items.counts[size] for size in items.sizes}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, in descending size order, to the fullest bin with enough free space."""
    by_free_space: list[tuple[int, BinPattern]] = []
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_index = bisect_left(by_free_space, (size,))
            free_space, pattern = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, BinPattern((), n_remaining))
            )
            # The selected bin remains the best fit until it cannot hold another item of this size.
            copies = min(free_space // size, n_remaining)
            n_filled = min(pattern.n_bins, n_remaining // copies)
            insort(
                by_free_space,
                (
                    free_space - copies * size,
                    BinPattern((*pattern.runs, (size, copies)), n_filled),
                ),
            )
            if pattern.runs and n_filled < pattern.n_bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(pattern.runs, pattern.n_bins - n_filled)),
                )
            n_remaining -= copies * n_filled
    return [pattern for _, pattern in by_free_space]


class _RemainingItems:
    """A multiset of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, *excluded: int) -> int:
        """Return the largest size up to ``max_size``, ignoring ``excluded`` items, or 0 if there is none."""
        return next(
            self._at(reversed(range(bisect_right(self.sizes, max_size))), excluded), 0
        )

    def fit_together(
        self, n_items: int, threshold: int, free_space: int, *excluded: int
    ) -> bool:
        """Check whether any ``n_items`` larger than ``threshold`` fit in ``free_space``, ignoring ``excluded``."""
        smallest = list(
            islice(
                self._at(
                    range(bisect_right(self.sizes, threshold), len(self.sizes)),
                    excluded,
                ),
                n_items,
            )
        )
        return len(smallest) == n_items and sum(smallest) <= free_space

    def take_all(self, contents: Counter[int]) -> BinPattern:
        """Fill as many bins as possible with the given contents and remove the items used."""
        n_bins = min(self.counts[size] // copies for size, copies in contents.items())
        for size, copies in contents.items():
            self.counts[size] -= copies * n_bins
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinPattern(tuple(contents.items()), n_bins)

    def _at(self, indices: Iterator[int], excluded: tuple[int, ...]) -> Iterator[int]:
        for size in map(self.sizes.__getitem__, indices):
            yield from repeat(size, self.counts[size] - excluded.count(size))


def _find_dominant_set(
    items: _RemainingItems, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a set of up to three items that provably dominates all other sets containing this item, or None."""
    free_space = capacity - size
    second = items.largest(free_space, size)
    if not second:
        return (size,)
    if second == free_space or not items.fit_together(2, 0, free_space, size):
        return size, second
    if items.fit_together(3, 0, free_space, size):
        return None
    if third := items.largest(free_space - second, size, second):
        # The second and third items dominate any other pair, unless both of its items are larger than the third.
        return (
            None
            if items.fit_together(2, third, free_space, size)
            else (size, second, third)
        )
    # The second item alone dominates unless a pair of other items fills more of the free space.
    for smaller in items.sizes[: bisect_right(items.sizes, free_space // 2)]:
        is_available = items.counts[smaller] > (smaller == size)
        if (
            is_available
            and smaller + items.largest(free_space - smaller, size, smaller) > second
        ):
            return None
    return size, second
