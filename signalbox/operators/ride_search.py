"""Executor-side search for the fastest rides on very long trips, used by ``operators.direct_rides``.

This module is pickled by value for the executors, so it must not import from the rest of the package.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_NEVER = 2**40


def fastest_rides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fastest ride for each station pair, given a trip's boardings and alightings as separate rows."""
    calls = pa.Table.from_batches(batches)
    calls = calls.sort_by(
        [(column, "ascending") for column in ("from_station", "departs", "to_station")]
    )
    boardings, alightings = (
        calls.filter(calls[column].is_valid())
        for column in ("from_station", "to_station")
    )
    departures = boardings["departs"].fill_null(_NEVER).to_numpy()
    boarding_seqs = boardings["sequence"].to_numpy()
    arrivals = alightings["arrives"].fill_null(-1).to_numpy()
    alighting_seqs = alightings["sequence"].to_numpy()
    dest_offsets = _find_group_starts(alightings["to_station"])
    max_alighting_seqs = np.maximum.reduceat(alighting_seqs, dest_offsets)

    for start, end in pairwise(
        [*_find_group_starts(boardings["from_station"]), len(boardings)]
    ):
        times = departures[start:end]
        sequences = boarding_seqs[start:end]
        best_index = _find_last_index_below(
            sequences,
            np.searchsorted(times, arrivals, side="right") - 1,
            alighting_seqs,
        )
        is_reachable = sequences.min() < max_alighting_seqs
        min_seconds = np.minimum.reduceat(
            np.where(best_index >= 0, arrivals - times[best_index], _NEVER),
            dest_offsets,
        )[is_reachable]
        rides = {
            "from_station": boardings["from_station"].take(
                np.full(len(min_seconds), start)
            ),
            "to_station": alightings["to_station"].take(dest_offsets[is_reachable]),
            "seconds": pa.array(min_seconds, mask=min_seconds == _NEVER),
        }
        yield from pa.table(rides).to_batches()


def _find_group_starts(stations: pa.ChunkedArray) -> np.ndarray:
    station_ids = stations.to_numpy()
    return np.flatnonzero(np.concatenate([[True], station_ids[1:] != station_ids[:-1]]))


def _find_last_index_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the last index at or before each start whose value is below the limit, or -1 if there is none.

    Times may decrease along a trip, so the values are not sorted. The search uses a sparse table of range minima
    to skip successively halved ranges that contain no value below the limit.
    """
    range_minima = [values]
    for level in range(len(values).bit_length() - 1):
        previous, length = range_minima[-1], 1 << level
        range_minima.append(
            np.concatenate(
                [previous[:length], np.minimum(previous[length:], previous[:-length])]
            )
        )
    index = starts
    for level in reversed(range(len(range_minima))):
        index = np.where(
            range_minima[level][index] >= limits,
            np.maximum(index - (1 << level), -1),
            index,
        )
    return index
