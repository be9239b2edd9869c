"""Encode many hashes per row, so that shuffling a hash for every word in a corpus costs only a few bytes per word.

Each message stores sorted hashes as delta-encoded varints (seven bits per byte). Encoding and decoding are
vectorized across all messages in a task, so the cost per hash does not depend on the number of receivers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from signalbox.llm.words import run_starts

SCHEMA = "receiver bigint, sender bigint, size bigint, hashes binary, doc_ids binary"

_VARINT_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def build_messages(
    sender: int,
    receivers: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray | None = None,
) -> pa.Table:
    """Build one message per run of hashes with the same receiver, optionally with a document ID for each hash."""
    message_starts = np.flatnonzero(run_starts(receivers))
    deltas = hashes - np.roll(hashes, 1)
    deltas[message_starts] = hashes[message_starts]
    packed_ids = (
        pa.nulls(len(message_starts), pa.binary())
        if doc_ids is None
        else _pack(doc_ids.view(np.uint64), message_starts)
    )
    return pa.table(
        {
            "receiver": receivers[message_starts],
            "sender": np.full(len(message_starts), sender),
            "size": np.diff(message_starts, append=len(hashes)),
            "hashes": _pack(deltas, message_starts),
            "doc_ids": packed_ids,
        }
    )


def unpack_hashes(messages: pa.Table) -> np.ndarray:
    """Decode the hashes from all messages into one flat array."""
    deltas = _unpack(messages["hashes"])
    sizes = messages["size"].to_numpy()
    prefix_sums = np.cumsum(deltas)
    message_starts = np.cumsum(sizes) - sizes
    return prefix_sums - np.repeat(
        prefix_sums[message_starts] - deltas[message_starts], sizes
    )


def unpack_senders(messages: pa.Table) -> np.ndarray:
    """Return the sender of each hash."""
    return np.repeat(messages["sender"].to_numpy(), messages["size"].to_numpy())


def unpack_doc_ids(messages: pa.Table) -> np.ndarray:
    """Decode the document ID of each hash."""
    return _unpack(messages["doc_ids"]).view(np.int64)


def _pack(values: np.ndarray, message_starts: np.ndarray) -> pa.Array:
    offsets = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_THRESHOLDS, values, "right") + 1)
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    message_offsets = np.append(offsets[message_starts], len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(message_starts),
        [None, pa.py_buffer(message_offsets), pa.py_buffer(data)],
    )


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(packed.to_numpy()), np.uint8)
    positions = np.flatnonzero(np.roll(data < 128, 1))
    values = np.zeros(len(positions), np.uint64)
    pending_indices = np.arange(len(positions))
    shift = 0
    while len(positions):
        current_bytes = data[positions]
        values[pending_indices] |= (current_bytes & 127).astype(np.uint64) << shift
        has_more = current_bytes > 127
        positions = positions[has_more] + 1
        pending_indices = pending_indices[has_more]
        shift = shift + 7
    return values
