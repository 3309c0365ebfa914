"""Bin packing for a bounded group of items: best-fit decreasing, then a swap-based local search to empty bins."""

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement
from typing import NamedTuple

Bin = list[int]
# The sizes of one or two items that move between bins together.
ItemGroup = tuple[int, ...]


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins = []
    bins_by_space = defaultdict(list)
    free_spaces = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            space = free_spaces[index]
            target_bin = bins_by_space[space].pop()
            if not bins_by_space[space]:
                del free_spaces[index]
        target_bin.append(size)
        if not bins_by_space[space - size]:
            insort(free_spaces, space - size)
        bins_by_space[space - size].append(target_bin)
    return bins


def consolidate_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Repack the items into the same number of bins or fewer.

    An underfull bin may take an item from another bin, swap one for one, or swap two for one in either
    direction. Each move must increase the sum of squared bin loads, which shifts items toward fuller bins
    and empties lighter ones. The search runs until no improving move remains, even if no more bins can be
    eliminated, because free space concentrated in a few bins can still be used by another group.
    """
    search = _LocalSearch(bins, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapCandidate(NamedTuple):
    fill: int
    giver: int
    version: int
    parcel: ItemGroup


class _LocalSearch:
    """Search state: the bins, plus swap candidates from underfull bins.

    Candidates are stored in one min-heap per item count and total size, ordered by the load of the source bin.
    """

    def __init__(self, bins: list[Bin], capacity: int):
        self.bins = [list(items) for items in bins]
        self.fills = [sum(items) for items in bins]
        self._capacity = capacity
        self._versions = [0] * len(bins)
        self._offers = {count: defaultdict(list) for count in (1, 2)}
        self._totals = {count: [] for count in (1, 2)}
        for bin_index in range(len(bins)):
            self._publish(bin_index)

    def sweep(self) -> bool:
        """Apply the best moves for each underfull bin, fullest first. Return whether any move was applied."""
        improved = False
        for target in sorted(
            range(len(self.bins)), key=self.fills.__getitem__, reverse=True
        ):
            while 0 < self.fills[target] < self._capacity and (
                move := self._best_step(target)
            ):
                candidate, outgoing = move
                self._change(target, outgoing, candidate.parcel)
                self._change(candidate.giver, candidate.parcel, outgoing)
                improved = True
        return improved

    def _best_step(self, target: int) -> tuple[_SwapCandidate, ItemGroup] | None:
        """Return the candidate and outgoing items with the highest gain, or None if no move is an improvement."""
        fill = self.fills[target]
        best_move = None
        best_gain = 0
        for outgoing in [(), *self._parcels(target)]:
            freed = sum(outgoing)
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                totals = self._totals[count]
                feasible = slice(
                    bisect_left(totals, freed + 1),
                    bisect_left(totals, freed + self._capacity - fill + 1),
                )
                for total in totals[feasible]:
                    if candidate := self._lightest(self._offers[count][total], target):
                        gain = (total - freed) * (fill + total - freed - candidate.fill)
                        if gain > best_gain:
                            best_move, best_gain = (candidate, outgoing), gain
        return best_move

    def _lightest(
        self, heap: list[_SwapCandidate], target: int
    ) -> _SwapCandidate | None:
        """Return the candidate from the least loaded bin other than ``target``, lazily discarding stale entries."""
        while heap and heap[0].version != self._versions[heap[0].giver]:
            heapq.heappop(heap)
        if not heap or heap[0].giver != target:
            return heap[0] if heap else None
        skipped = heapq.heappop(heap)
        candidate = self._lightest(heap, target)
        heapq.heappush(heap, skipped)
        return candidate

    def _parcels(self, bin_index: int) -> list[ItemGroup]:
        """Return a bin's movable item groups: each distinct size, and one pair per distinct total."""
        items = self.bins[bin_index]
        sizes = sorted(set(items))
        pairs = {
            a + b: (a, b)
            for a, b in combinations_with_replacement(sizes, 2)
            if a != b or items.count(a) > 1
        }
        return [*zip(sizes), *pairs.values()]

    def _change(self, bin_index: int, outgoing: ItemGroup, incoming: ItemGroup) -> None:
        for size in outgoing:
            self.bins[bin_index].remove(size)
        self.bins[bin_index] += incoming
        self.fills[bin_index] += sum(incoming) - sum(outgoing)
        self._versions[bin_index] += 1
        self._publish(bin_index)

    def _publish(self, bin_index: int) -> None:
        for group in (
            self._parcels(bin_index) if self.fills[bin_index] < self._capacity else ()
        ):
            heaps = self._offers[len(group)]
            total = sum(group)
            if total not in heaps:
                insort(self._totals[len(group)], total)
            heapq.heappush(
                heaps[total],
                _SwapCandidate(
                    self.fills[bin_index], bin_index, self._versions[bin_index], group
                ),
            )
