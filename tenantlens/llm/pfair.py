"""A proportionate-fair (Pfair) schedule in which any slot range can be computed independently.

Each task has a weight and a fixed number of turns (unit-length subtasks). In the ideal fluid
schedule, all unfinished tasks advance at rates proportional to their weights; a *phase* ends
whenever a task finishes. A turn is released in the slot where it would ideally start, and its
deadline is the end of the slot where it would ideally finish. Earliest-deadline-first (EDF)
scheduling meets every deadline, so each task's absolute lag stays below one turn
(Baruah et al., 1996).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tenantlens.llm.support import arrays

# Narrow each window by this fraction of a slot, which exceeds any rounding error. The schedule
# stays feasible because the number of turns required in a range of whole slots is also an integer.
_MARGIN = 1e-3
_COUNT_BATCH_SIZE = 2**18


class Turns(NamedTuple):
    """Turns identified by ``task`` and ``number``, with their windows and starting phases."""

    task: np.ndarray
    number: np.ndarray
    release: np.ndarray
    deadline: np.ndarray
    phase: np.ndarray

    def take(self, indexer: np.ndarray) -> "Turns":
        return Turns(*(column[indexer] for column in self))


class PfairSchedule:
    """A Pfair schedule for tasks with the given positive ``weights`` and numbers of ``turns``."""

    def __init__(self, weights: np.ndarray, turns: np.ndarray):
        self.weights = weights
        self.turns = turns
        self.slots = int(turns.sum())
        # Progress is virtual time: turns per unit of weight, which is equal for all active tasks.
        phase_ends, last_phase = np.unique(turns / weights, return_inverse=True)
        self.phase_weights = np.bincount(last_phase, weights)[::-1].cumsum()[::-1]
        self._progress = np.append(0.0, phase_ends)
        finished_turns = np.append(0.0, np.bincount(last_phase, turns).cumsum())
        self.phase_starts = finished_turns + self._progress * np.append(
            self.phase_weights, 0.0
        )

    def stretch(self, start: int, end: int) -> Turns:
        """Return the turn scheduled in each slot of ``[start, end)``.

        Deadline ties are broken by lowest task index. The cost is that of scheduling the range,
        plus a fast counting pass that looks back over the longest window.
        """
        carried_over = self._open_at(start)
        newly_released = self._released(start, end)
        candidates = Turns(*map(np.concatenate, zip(carried_over, newly_released)))
        releases = candidates.release.tolist()
        priorities = list(zip(candidates.deadline.tolist(), candidates.task.tolist()))
        ready_heap, next_index, scheduled = [], 0, []
        for slot in (*self._spare_slots(carried_over, start), *range(start, end)):
            while next_index < len(releases) and releases[next_index] <= slot:
                heapq.heappush(ready_heap, (priorities[next_index], next_index))
                next_index += 1
            scheduled.append(heapq.heappop(ready_heap)[1])
        return candidates.take(
            np.array(scheduled[len(scheduled) - (end - start) :], int)
        )

    def _spare_slots(self, carried_over: Turns, slot: int) -> Iterator[int]:
        """Yield the earlier slots assigned to turns whose windows are still open at ``slot``.

        All turns due by ``slot`` had higher priority, so it is enough to find, by counting, the
        slots in which none of them was pending.
        """
        n_spare = 0
        for start in range(
            carried_over.release.min(initial=slot), slot, _COUNT_BATCH_SIZE
        ):
            slots = np.arange(start, min(start + _COUNT_BATCH_SIZE, slot))
            n_released = self._released(start, slots[-1] + 1).release.searchsorted(
                slots, "right"
            )
            n_released += self._counts_before(start).sum()
            n_due = n_released - carried_over.release.searchsorted(slots, "right")
            cumulative_spare = np.maximum.accumulate(
                np.maximum(slots + 1 - n_due, n_spare)
            )
            yield from slots[np.diff(cumulative_spare, prepend=n_spare) > 0].tolist()
            n_spare = cumulative_spare[-1]

    def _open_at(self, slot: int) -> Turns:
        """Return turns released before ``slot`` whose windows are still open, sorted by release."""
        counts = self._counts_before(slot)
        latest = self._with_windows(np.flatnonzero(counts), counts[counts > 0] - 1)
        return _sort_by_release(latest.take(latest.deadline > slot))

    def _released(self, start: int, end: int) -> Turns:
        first_numbers = self._counts_before(start)
        counts = self._counts_before(end) - first_numbers
        tasks = np.repeat(np.arange(len(counts)), counts)
        return _sort_by_release(
            self._with_windows(tasks, arrays.expand_ranges(first_numbers, counts))
        )

    def _counts_before(self, slot: int) -> np.ndarray:
        """Count each task's turns released before ``slot``.

        Starts from a lower bound and corrects it using the actual release times.
        """
        ideal_counts = np.interp(slot, self.phase_starts, self._progress) * self.weights
        counts = np.clip(ideal_counts - 1, 0, self.turns).astype(np.int64)
        while True:
            next_turns = self._with_windows(np.arange(len(counts)), counts)
            if not (
                is_released := (next_turns.release < slot) & (counts < self.turns)
            ).any():
                return counts
            counts += is_released

    def _with_windows(self, tasks: np.ndarray, numbers: np.ndarray) -> Turns:
        virtual_start = numbers / self.weights[tasks]
        virtual_end = (numbers + 1) / self.weights[tasks]
        release = np.floor(
            np.interp(virtual_start, self._progress, self.phase_starts) + _MARGIN
        )
        deadline = np.ceil(
            np.interp(virtual_end, self._progress, self.phase_starts) - _MARGIN
        )
        phases = self._progress.searchsorted(virtual_start, "right") - 1
        return Turns(
            tasks, numbers, release.astype(np.int64), deadline.astype(np.int64), phases
        )


def _sort_by_release(turns: Turns) -> Turns:
    return turns.take(np.argsort(turns.release, kind="stable"))
