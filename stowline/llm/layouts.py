"""Bin packing of chunks into sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so each step applies a layout as many times as the counts allow. Each step
exhausts a length, so run time and plan size are bounded by the sequence capacity, regardless of the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_MAX_COMPLEMENT_SIZE = 3
_TOLERANCES = (0, 0.03, 0.1, 0.3)


class Layout(NamedTuple):
    """A packing pattern of ``(length, count)`` runs, used ``sequences`` times with ``room`` tokens free in each."""

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that pack exactly ``counts[length]`` chunks of each length.

    The space left by a chunk is filled exactly where possible: first with single chunks across all lengths, which
    is always optimal, then with pairs and triples. The remaining chunks are packed with best-fit decreasing.

    When short chunks are scarce, a near fit with one chunk can be better than an exact fit with several. The planner
    therefore tries several near-fit tolerances and returns the plan with the fewest sequences.
    """
    if not set(counts) <= set(range(1, capacity + 1)):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    plans = (
        _plan_with_tolerance(counts, capacity, tolerance) for tolerance in _TOLERANCES
    )
    return min(plans, key=lambda layouts: sum(layout.sequences for layout in layouts))


def _plan_with_tolerance(
    counts: Mapping[int, int], capacity: int, tolerance: float
) -> list[Layout]:
    inventory, layouts = _PieceInventory(counts), []
    for length in reversed(inventory.lengths):
        layouts += _take_exact_fits(inventory, (length,), capacity, range(2))
    reserved = _take_near_fits(inventory, capacity, tolerance)
    for length in reversed(inventory.lengths):
        # Repeat a short length at the start of the sequence until three chunks can fill the remaining space.
        prefix = (length,) * max(1, -(-capacity // length) - _MAX_COMPLEMENT_SIZE)
        layouts += _take_exact_fits(
            inventory, prefix, capacity, range(2, _MAX_COMPLEMENT_SIZE + 1)
        )
    return layouts + _best_fit_decreasing(inventory.left + reserved, capacity)


class _PieceInventory:
    """Remaining chunk counts, with a hash index from ``(size, sum)`` to matching combinations of lengths.

    An entry lists the largest length of each combination; the rest are looked up recursively by the remaining sum.
    Entries are built lazily, and a length is permanently pruned once it is exhausted or has no complement left.
    """

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.left = +Counter(counts)
        self.lengths = sorted(self.left)
        self._index: dict[tuple[int, int], list[int]] = {}

    def combinations(self, size: int, total: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of ``size`` available lengths summing to ``total``, most balanced first to save short chunks."""
        if size <= 1:
            if self.left[total] if size else total == 0:
                yield (total,) * size
            return
        if (size, total) not in self._index:
            feasible = slice(
                bisect_left(self.lengths, total / size),
                bisect_right(self.lengths, total - size + 1),
            )
            self._index[size, total] = self.lengths[feasible][::-1]
        candidates = self._index[size, total]
        for position in reversed(range(len(candidates))):
            length = candidates[position]
            has_complement = False
            for complement in (
                self.combinations(size - 1, total - length) if self.left[length] else ()
            ):
                has_complement = True
                yield (length, *complement)
            if not has_complement:
                del candidates[position]

    def take(self, lengths: tuple[int, ...]) -> Layout:
        """Consume a combination that fills a sequence as many times as the inventory allows, possibly zero."""
        required = Counter(lengths)
        num_sequences = min(
            self.left[length] // count for length, count in required.items()
        )
        self.left.subtract(
            {length: count * num_sequences for length, count in required.items()}
        )
        return Layout(0, tuple(required.items()), num_sequences)


def _take_exact_fits(
    inventory: _PieceInventory, prefix: tuple[int, ...], capacity: int, sizes: range
) -> Iterator[Layout]:
    complements = (
        lengths
        for size in sizes
        for lengths in inventory.combinations(size, capacity - sum(prefix))
    )
    while (
        inventory.left[prefix[0]] >= len(prefix)
        and (complement := next(complements, None)) is not None
    ):
        if (layout := inventory.take(prefix + complement)).sequences:
            yield layout


def _take_near_fits(
    inventory: _PieceInventory, capacity: int, tolerance: float
) -> Counter[int]:
    """Reserve pairs of a long chunk and a complement that fills its gap to within a relative ``tolerance``."""
    reserved = Counter()
    for length in reversed(
        inventory.lengths[bisect_right(inventory.lengths, capacity / 2) :]
    ):
        gap = capacity - length
        for complement in range(gap - 1, int(gap * (1 - tolerance)), -1):
            if inventory.left[length] and inventory.left[complement]:
                reserved.update(
                    dict.fromkeys(
                        (length, complement),
                        inventory.take((length, complement)).sequences,
                    )
                )
    return reserved


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack chunks with best-fit decreasing, processing identical sequences as a group."""
    layouts = [Layout(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect_left(layouts, (length,)))
            count = min(best_fit.room // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // count)
            remaining -= count * num_sequences
            insort(
                layouts,
                Layout(
                    best_fit.room - count * length,
                    (*best_fit.runs, (length, count)),
                    num_sequences,
                ),
            )
            if num_sequences < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
    return [layout for layout in layouts if layout.runs]
