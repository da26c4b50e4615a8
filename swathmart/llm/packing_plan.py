"""Plan sequence packing from a histogram of chunk lengths, using linear grouping.

Follows the bin packing scheme of Fernandez de la Vega and Lueker (Combinatorica, 1981):

1. Sort the large chunks by length, split them into equal-sized groups, and round each length up
   to its group's maximum.
2. Pack the few resulting sizes optimally (see `configurations`).
3. Replace the rounded chunks with the actual ones.
4. Pack the small chunks with best-fit decreasing, along with the few large ones left over from
   rounding to whole sequences.

Sequences with the same layout are run-length encoded, so the plan size depends on the capacity
and the number of groups rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from swathmart.llm.configurations import solve_fractional_packing

# [length, chunk count] pairs in descending order of length.
Group = deque[list[int]]


class Placement(NamedTuple):
    """`rows` chunks of length `kind` in consecutive sequences, `each` per sequence, at `offset`."""

    kind: int
    first_rank: int
    rows: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_ratio: float
) -> list[Placement]:
    """Pack `histogram[length]` chunks per length. Chunks over `small_ratio * capacity` are large."""
    plan = _PackingPlan(capacity)
    large = {
        n: count
        for n, count in histogram.items()
        if small_ratio * capacity < n < capacity
    }
    groups = _split_into_equal_groups(large, num_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    counts = np.array([sum(count for _, count in group) for group in groups], np.int64)
    for configuration, num_sequences in solve_fractional_packing(
        sizes, counts, capacity
    ):
        slots = np.repeat(np.arange(len(groups)), configuration)
        plan.substitute([_pop_pieces(groups[slot], num_sequences) for slot in slots])
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def _split_into_equal_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[Group]:
    """Split chunks into equal-sized groups, merging groups with the same maximum length."""
    pending = deque(
        [length, histogram[length]] for length in sorted(histogram, reverse=True)
    )
    group_size = -(-sum(histogram.values()) // num_groups)
    by_max_length: dict[int, Group] = {}
    while pending:
        by_max_length.setdefault(pending[0][0], deque()).extend(
            _pop_pieces(pending, group_size)
        )
    return list(by_max_length.values())


def _pop_pieces(group: Group, num_chunks: int) -> Group:
    """Remove and return up to `num_chunks` chunks from the front of a group."""
    popped = deque()
    while num_chunks and group:
        length, available = group[0]
        count = min(num_chunks, available)
        popped.append([length, count])
        num_chunks -= count
        group[0][1] -= count
        if count == available:
            group.popleft()
    return popped


class _PackingPlan:
    """Tracks placements and keeps sequence runs sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def substitute(self, slots: list[Group]) -> None:
        """Open new sequences and fill each with the next chunk from every slot."""
        while slots := [slot for slot in slots if slot]:
            run = self._open(min(slot[0][1] for slot in slots))
            for slot in slots:
                [(length, _)] = _pop_pieces(slot, run.sequences)
                run = self._put(run, length, each=1)
            insort(self._runs, run)

    def best_fit(self, length: int, num_chunks: int) -> None:
        """Place each chunk in the fullest sequence that can hold it, opening a new one if needed."""
        while num_chunks:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-num_chunks // (self._capacity // length)))
            each = min(run.room // length, num_chunks)
            filled = min(run.sequences, num_chunks // each)
            if filled < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(run.room, run.first + filled, run.sequences - filled),
                )
            insort(self._runs, self._put(run._replace(sequences=filled), length, each))
            num_chunks -= filled * each

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(self, run: _SequenceRun, length: int, each: int) -> _SequenceRun:
        num_chunks = run.sequences * each
        offset = self._capacity - run.room
        first_rank = self.placed[length]
        self.placements.append(
            Placement(length, first_rank, num_chunks, run.first, each, offset)
        )
        self.placed[length] += num_chunks
        return run._replace(room=run.room - each * length)
