"""Best-fit decreasing bin packing for one bounded group of items, run inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class OpenBins:
    """A segment tree of partially filled bins, indexed by remaining capacity.

    Leaf ``r`` represents the bins with remaining capacity ``r``, and each node stores the maximum
    remaining capacity in its subtree. Adding or removing a bin takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, remaining: int) -> None:
        """Add bin ``bin_id`` with the given ``remaining`` capacity."""
        bin_ids = self._bins.setdefault(remaining, [])
        bin_ids.append(bin_id)
        if len(bin_ids) == 1:
            self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length`` as (id, remaining capacity), or return None."""
        tree = self._largest
        if tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        tree = self._largest
        node = self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Pack items in input order, yielding each item's zero-based bin id and offset in that bin."""
    bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {capacity}"
            )
        bin_id, remaining = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining
