"""Bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
tries only undominated completions and prunes branches with too much waste to beat the incumbent.
Equal-sized items are interchangeable and tracked by count. Sets of sizes and sums are bitmasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

BinContents = tuple[int, ...]


def pack_sizes(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack items with sizes from 1 to ``capacity`` into the fewest bins the search can find.

    The result is optimal unless the search reaches ``max_steps``, and is never worse than
    best-fit decreasing.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        incumbent, bin_count_lower_bound(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[BinContents]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return [tuple(contents) for contents in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Space left by large items counts as waste when there are too few small items to fill it.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    size_values = np.arange(capacity + 1)
    cumulative_waste = (size_values * (counts[::-1] - counts))[
        : (capacity + 1) // 2
    ].cumsum()
    return int(-(-(size_values @ counts + cumulative_waste.max()) // capacity))


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps_left = max_steps
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def improve(
        self, incumbent: list[BinContents], lower_bound: int
    ) -> list[BinContents]:
        """Search depth-first, keeping one open branch per packed bin plus one for the next bin."""
        packed_bins: list[BinContents] = []
        # Maximum waste allowed in the remaining bins to use one fewer bin than the incumbent.
        waste_budget = (len(incumbent) - 1) * self.capacity - self.total
        branches = [self._fillings(waste_budget)]
        while branches and len(incumbent) > lower_bound:
            completion = next(branches[-1], None)
            if self.steps_left <= 0:
                remaining_bins = best_fit_decreasing(
                    list(self.counts.elements()), self.capacity
                )
                return min(incumbent, packed_bins + remaining_bins, key=len)
            if completion and self.capacity - sum(completion) <= waste_budget:
                packed_bins.append(completion)
                waste_budget -= self._restock(completion, -1)
                if not self.present:
                    waste_budget -= (len(incumbent) - len(packed_bins)) * self.capacity
                    incumbent = list(packed_bins)
                branches.append(self._fillings(waste_budget))
            else:
                branches.pop()
                if packed_bins:
                    waste_budget += self._restock(packed_bins.pop(), +1)
        return incumbent

    def _restock(self, completion: BinContents, delta: int) -> int:
        """Add ``delta`` to the remaining count of each item in a bin and return the bin's waste."""
        for size in completion:
            self.counts[size] += delta
            if bool(self.counts[size]) != bool(self.present >> size & 1):
                self.present ^= 1 << size
        return self.capacity - sum(completion)

    def _fillings(self, waste_budget: int) -> Iterator[BinContents]:
        """Yield the largest item's undominated completions within budget, least waste first."""
        self.steps_left -= 1
        if not self.present:
            return
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        if self.counts[free_space] > (free_space == largest):
            # An item that fills the bin exactly dominates all other feasible completions.
            yield largest, free_space
            return
        for waste in range(min(waste_budget, free_space) + 1):
            for completion in self._summing_to(free_space - waste, (largest,)):
                if not self._is_dominated(completion, waste):
                    yield completion

    def _summing_to(self, target: int, prefix: BinContents) -> Iterator[BinContents]:
        """Yield each extension of ``prefix`` by items summing to ``target``, in descending order."""
        stack = [(prefix, target, prefix[-1])]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            selected, remaining, max_size = stack.pop()
            if not remaining:
                yield selected
            elif candidate_mask := self.present & ((2 << min(max_size, remaining)) - 1):
                size = candidate_mask.bit_length() - 1
                stack.append((selected, remaining, size - 1))
                if selected.count(size) < self.counts[size]:
                    stack.append(((*selected, size), remaining - size, size))

    def _is_dominated(self, completion: BinContents, waste: int) -> bool:
        """Check whether an unused item could be added or replace a subset no larger than itself."""
        unused = self.present
        for size, count in Counter(completion).items():
            if count == self.counts[size]:
                unused ^= 1 << size
        single_sums = multi_sums = 0
        for size in completion[1:]:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        sums = 1 | single_sums | multi_sums
        return bool(unused & multi_sums) or any(
            unused & sums << gap for gap in range(1, waste + 1)
        )
