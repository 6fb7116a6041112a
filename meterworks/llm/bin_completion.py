"""Bin completion (Korf, 2002): a branch-and-bound bin packing algorithm that fills one whole bin at a time.

Best fit decreasing provides the initial solution. The search puts the longest remaining item into a new bin and
branches on its undominated completions, fullest first. A branch is pruned once it wastes too much space to beat the
best solution so far. Sets of lengths and subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    bins_by_space, space_mask = defaultdict(list), 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_space[free_space].pop()
            space_mask ^= (not bins_by_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
        items.append(length)
        bins_by_space[free_space - length].append(items)
        space_mask |= 1 << free_space - length
    return [tuple(items) for bins in bins_by_space.values() for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Each item longer than half the capacity needs its own bin, whose free space is wasted unless another item fits.
    """
    counts = Counter(lengths)
    waste = carry = 0
    for free_space in range((capacity + 1) // 2):
        carry += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _UnpackedItems:
    """Multiset of items not yet assigned to a bin. ``steps`` is the remaining search budget."""

    def __init__(self, lengths: Sequence[int], max_steps: int):
        self.times = Counter(lengths)
        self.present = sum(1 << length for length in self.times)
        self.steps = max_steps

    def add(self, items: Bin, delta: int) -> None:
        for length in items:
            self.times[length] += delta
            self.present = (
                self.present | 1 << length
                if self.times[length]
                else self.present & ~(1 << length)
            )

    def fillings(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions of ``free_space`` that waste at most ``max_waste``, fullest first."""
        self.steps -= 1
        if not free_space or self.present >> free_space & 1:
            yield (free_space,) if free_space else ()
            return
        fit_mask = (2 << free_space) - 1
        lengths = []
        subset_sums = [1]
        remaining = self.present & fit_mask
        while remaining:
            lengths.append(length := (remaining & -remaining).bit_length() - 1)
            remaining &= remaining - 1
            reachable = subset_sums[-1]
            for _ in range(min(self.times[length], free_space // length)):
                if reachable == (
                    reachable := (reachable | reachable << length) & fit_mask
                ):
                    break
            subset_sums.append(reachable)
        self.steps -= len(lengths) // 8
        for total in range(free_space, max(free_space - max_waste, 0) - 1, -1):
            if subset_sums[-1] >> total & 1:
                for items in self._adding_up_to(
                    total, lengths, subset_sums, len(lengths)
                ):
                    if self.steps <= 0:
                        return
                    if not self._is_dominated(items, free_space - total):
                        yield items

    def _adding_up_to(
        self, total: int, lengths: list[int], subset_sums: list[int], n_lengths: int
    ) -> Iterator[Bin]:
        """Yield item combinations that sum to ``total``, using only the ``n_lengths`` shortest lengths.

        ``subset_sums[i]`` is the bitset of totals reachable with the ``i`` shortest lengths.
        """
        self.steps -= 1
        if not total:
            yield ()
            return
        for index in reversed(range(bisect_right(lengths, total, 0, n_lengths))):
            if not subset_sums[index + 1] >> total & 1:
                break
            length = lengths[index]
            for count in range(min(self.times[length], total // length), 0, -1):
                if subset_sums[index] >> total - count * length & 1:
                    for rest in self._adding_up_to(
                        total - count * length, lengths, subset_sums, index
                    ):
                        yield (length,) * count + rest

    def _is_dominated(self, items: Bin, slack: int) -> bool:
        """Return whether one unused item could replace several items, or a subset with a smaller total, in the bin."""
        unused = self.present & ~sum(
            1 << length
            for length, n in Counter(items).items()
            if n == self.times[length]
        )
        subset_sums, multi_item_sums = 1, 0
        for length in items:
            multi_item_sums |= (subset_sums & ~1) << length
            subset_sums |= subset_sums << length
        return bool(multi_item_sums & unused) or any(
            subset_sums << extra & unused for extra in range(1, slack + 1)
        )


def minimize_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with lengths from 1 to ``capacity`` into bins.

    The result is optimal if the search finishes within ``max_steps``, and is never worse than best fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    bound = bin_count_lower_bound(lengths, capacity)
    total = sum(lengths)
    unpacked = _UnpackedItems(lengths, max_steps)
    waste = 0
    bins, branch_indices = [], [0]
    while len(best) > bound and unpacked.steps > 0:
        max_waste = (len(best) - 1) * capacity - total - waste
        completion = None
        if max_waste >= 0 and not unpacked.present:
            best = list(bins)
        elif max_waste >= 0:
            longest = unpacked.present.bit_length() - 1
            unpacked.add((longest,), -1)
            completion = next(
                islice(
                    unpacked.fillings(capacity - longest, max_waste),
                    branch_indices[-1],
                    None,
                ),
                None,
            )
            unpacked.add((longest,), 1)
        if completion is not None:
            bins.append((longest, *completion))
            unpacked.add(bins[-1], -1)
            waste += capacity - sum(bins[-1])
            branch_indices[-1] += 1
            branch_indices.append(0)
        elif bins:
            unpacked.add(bins[-1], 1)
            waste -= capacity - sum(bins.pop())
            branch_indices.pop()
        else:
            break
    return best
