"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of lengths.

Running time depends on the window capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``n_windows`` windows, each holding ``counts[length]`` items of each length."""

    counts: Mapping[int, int]
    n_windows: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.counts.items())


def least_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Pack all items, filling each window with the longest remaining item and the subset that minimises slack.

    A pattern stays optimal until its items run out, so it is computed once for all the windows that use it.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        counts = Counter([max_length])
        counts += solve_subset_sum(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        n_windows = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(counts, n_windows)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the counts per length with the largest total not exceeding ``capacity``, preferring earlier lengths.

    ``reachable`` is a bitset: bit s is set if a subset of the items seen so far sums to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(available, capacity):
        steps.append((length, count, reachable))
        reachable |= reachable << length * count & capacity_mask
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += count
            target -= length * count
    return selected


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count, capped to what fits, into chunks of 1, 2, 4, ... that can form any smaller count."""
    for length, count in available.items():
        count = min(count, capacity // length)
        chunk_size = 1
        while count > 0:
            yield length, min(chunk_size, count)
            count = count - chunk_size
            chunk_size = 2 * chunk_size
