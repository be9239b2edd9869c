"""Executor-side sweep-line kernels for ``operators.dated``, run by ``operators.day_sets``.

Spark passes in calls sorted by *timeline*: one location, or one line at a location, in one period of dates. Each
call has ``arrives``, ``departs``, a ``weight`` and a ``days`` bitmask. Expanding the bitmask in NumPy
yields each day's events already in order, whereas a window function would have to sort them again.

This module is pickled by value for the executors, so it must not import from the rest of the package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dates are split into periods of this many days, so that a period's day bitmask fits in one integer.
PERIOD_DAYS = 63

# Times stay below 100 hours, so this stride keeps a lookahead from reaching another day's events.
_DAY_STRIDE = 1 << 24


class Events:
    """Arrival or departure events expanded to all their service days, sorted by day, timeline and second."""

    def __init__(self, calls: pa.Table, timeline: np.ndarray, time_col: str):
        seconds = calls[time_col].fill_null(0).to_numpy()
        indices = np.flatnonzero(calls[time_col].is_valid().to_numpy())
        indices = indices[np.lexsort((seconds[indices], timeline[indices]))]
        day_masks = calls["days"].to_numpy()[indices]
        indices_by_day = [
            indices[np.flatnonzero(day_masks & (1 << day) != 0)]
            for day in range(PERIOD_DAYS)
        ]
        self.row = np.concatenate(indices_by_day)
        self.day = np.repeat(np.arange(PERIOD_DAYS), list(map(len, indices_by_day)))
        self.second = seconds[self.row]
        self.weight = calls["weight"].to_numpy()[self.row]
        self.timeline = timeline[self.row]
        self._nb_timelines = timeline[-1] + 1
        self.position = (
            self.day * self._nb_timelines + self.timeline
        ) * _DAY_STRIDE + self.second

    def count_up_to(self, positions: np.ndarray) -> np.ndarray:
        """Return the cumulative weight at or before each position."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.weight)])
        return prefix_sums[np.searchsorted(self.position, positions, side="right")]

    def per_timeline(
        self, reducer: np.ufunc, values: np.ndarray, start: int = 0
    ) -> np.ndarray:
        """Reduce per-event values to one value per timeline."""
        results = np.full(self._nb_timelines, start)
        reducer.at(results, self.timeline, values)
        return results


Kernel = Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]]


def headways(calls: pa.Table, timeline: np.ndarray) -> dict[str, np.ndarray]:
    """Summarize the gaps between consecutive departures. A weight above 1 represents simultaneous departures."""
    departures = Events(calls, timeline, "departs")
    has_previous = np.diff(departures.position - departures.second, prepend=-1) == 0
    gap = np.diff(departures.second, prepend=0) * has_previous
    min_gap = np.where(
        departures.weight > 1, 0, np.where(has_previous, gap, _DAY_STRIDE)
    )
    return {
        "nb_gaps": departures.per_timeline(
            np.add, departures.weight - 1 + has_previous
        ),
        "min_seconds": departures.per_timeline(np.minimum, min_gap, _DAY_STRIDE),
        "total_seconds": departures.per_timeline(np.add, gap),
        "max_seconds": departures.per_timeline(np.maximum, gap),
    }


def occupancy(calls: pa.Table, timeline: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the peak number of concurrent trains and its first occurrence, in seconds from the period start."""
    arrivals = Events(calls, timeline, "arrives")
    departures = Events(calls, timeline, "departs")
    nb_present = np.cumsum(arrivals.weight) - departures.count_up_to(
        arrivals.position - 1
    )
    peak = arrivals.per_timeline(np.maximum, nb_present)
    sentinel = np.iinfo(np.int64).max
    peak_offsets = np.where(
        nb_present == peak[arrivals.timeline],
        arrivals.day * 86400 + arrivals.second,
        sentinel,
    )
    return {
        "nb_visits": arrivals.per_timeline(
            np.add, arrivals.weight * (arrivals.second >= 0)
        ),
        "peak_trains": peak,
        "peak_offset": arrivals.per_timeline(np.minimum, peak_offsets, sentinel),
    }


def connections(
    calls: pa.Table, timeline: np.ndarray, min_wait: int, max_wait: int
) -> dict[str, np.ndarray]:
    """Count departures in each arrival's transfer window, excluding the ``nb_own`` departures of the same trip."""
    arrivals = Events(calls, timeline, "arrives")
    departures = Events(calls, timeline, "departs")
    nb_before_min, nb_up_to_max = (
        departures.count_up_to(arrivals.position + wait)
        for wait in (min_wait - 1, max_wait)
    )
    nb_connections = (
        nb_up_to_max - nb_before_min - calls["nb_own"].to_numpy()[arrivals.row]
    )
    return {
        "nb_arrivals": arrivals.per_timeline(np.add, arrivals.weight),
        "nb_connections": arrivals.per_timeline(
            np.add, arrivals.weight * nb_connections
        ),
        "nb_stranded": arrivals.per_timeline(
            np.add, arrivals.weight * (nb_connections == 0)
        ),
    }


def sweep(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], kernel: Kernel
) -> Iterator[pa.RecordBatch]:
    """Apply a kernel to batches sorted by ``keys``, one batch at a time, yielding one row per timeline."""

    def apply_kernel(calls: pa.Table, is_first: np.ndarray) -> list[pa.RecordBatch]:
        results = kernel(calls, np.cumsum(is_first) - 1)
        return pa.table(
            {key: calls[key].filter(is_first) for key in keys} | results
        ).to_batches()

    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        calls = pa.Table.from_batches([*pending_batches, batch])
        is_first = _flag_timeline_starts(calls, keys)
        last_start = np.flatnonzero(is_first)[-1]
        if last_start:
            yield from apply_kernel(calls[:last_start], is_first[:last_start])
        pending_batches = calls[last_start:].to_batches()
    if pending_batches:
        calls = pa.Table.from_batches(pending_batches)
        yield from apply_kernel(calls, _flag_timeline_starts(calls, keys))


def _flag_timeline_starts(calls: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(calls) - 1, dtype=bool)
    for key in keys:
        prev, curr = calls[key][:-1], calls[key][1:]
        key_changed |= pc.coalesce(
            pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
        ).to_numpy()
    return np.concatenate([[True], key_changed])
