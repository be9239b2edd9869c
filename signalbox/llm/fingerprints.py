"""Similarity digests from bucket quartiles, based on Oliver, Cheng and Chen, "TLSH" (2013).

Each byte forms six triplets with two of the four bytes before it. The triplets are hashed into 256 buckets,
and the digest records which quartile each bucket's count falls in, preceded by a four-byte header: a checksum,
the logarithm of the length and two quartile ratios. Similar texts differ in few buckets.

All three public functions are row-level column expressions, so they need no shuffle and are unaffected by null ids,
duplicate rows and other columns. Texts of any length are supported; null is treated as empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.llm.words import map_texts, mix64

# Two unrelated texts of the same length have a distance of about 420.
MAX_DISTANCE = 800

_BUCKETS = 256
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_LENGTH_STEP = 1.25
_RATIO_LEVELS = 16
_CHUNK_BYTES = 8192

# Bit masks over a five-byte window read as one integer, each selecting the last byte and two of the other four.
_TRIPLETS = np.array(
    [[255 << 32 | 255 << 8 * a | 255 << 8 * b] for a, b in combinations(range(4), 2)],
    np.uint64,
)
_MULTIPLIERS = mix64(_TRIPLETS) | np.uint64(1)
_QUARTILE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)

# Penalties for buckets 0 to 3 quartiles apart, and for each unit of header byte difference beyond the first.
_QUARTILE_PENALTIES = np.array([0, 1, 2, 6], np.uint8)
_HEADER_PENALTY = 12


def fingerprint(text: Column) -> Column:
    """Return the digest of a text's UTF-8 bytes as 136 hexadecimal digits. Equal texts have equal digests."""
    return map_texts(text, _compute_digests, "string")


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``, or null if either is invalid."""
    return F.arrow_udf(_compute_distances, "int")(left, right)


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (equal)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _bucket_counts(text: bytes) -> np.ndarray:
    windows = np.ndarray(len(text), "<u8", bytes(4) + text + bytes(4), strides=(1,))
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _CHUNK_BYTES):
        buckets = windows[start : start + _CHUNK_BYTES].copy() & _TRIPLETS
        buckets *= _MULTIPLIERS
        buckets >>= 56
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=_BUCKETS)
    return counts


def _compute_digests(texts: Sequence[bytes]) -> pa.Array:
    counts = np.array([_bucket_counts(text) for text in texts]).reshape(-1, _BUCKETS)
    quartiles = np.sort(counts)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    levels = sum(counts > quartile[:, None] for quartile in quartiles.T)
    digests = np.column_stack(
        [
            [zlib.crc32(text) & 255 for text in texts],
            np.log1p([len(text) for text in texts]) // np.log(_LENGTH_STEP),
            quartiles[:, :2] * _RATIO_LEVELS // np.maximum(quartiles[:, 2:], 1),
            (levels.reshape(-1, _BUCKETS // 4, 4) << _QUARTILE_SHIFTS).sum(axis=2),
        ]
    )
    return pa.array(
        [digest.tobytes().hex() for digest in digests.astype(np.uint8)], pa.string()
    )


def _decode_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode digests into a validity mask, header bytes and per-bucket quartile levels."""
    valid = pc.match_substring_regex(
        digests, f"^[0-9a-f]{{{2 * _DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_digits = "".join(pc.if_else(valid, digests, "00" * _DIGEST_BYTES).to_pylist())
    raw = np.frombuffer(bytes.fromhex(hex_digits), np.uint8).reshape(-1, _DIGEST_BYTES)
    levels = (raw[:, _HEADER_BYTES:, None] >> _QUARTILE_SHIFTS & 3).reshape(
        -1, _BUCKETS
    )
    return (
        valid.to_numpy(zero_copy_only=False),
        raw[:, :_HEADER_BYTES].astype(int),
        levels.astype(np.int8),
    )


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_valid, left_header, left_levels), (
        right_valid,
        right_header,
        right_levels,
    ) = _decode_digests(left), _decode_digests(right)
    header_diffs = np.abs(left_header - right_header)
    header_distance = (header_diffs > 0).sum(axis=1) + _HEADER_PENALTY * np.maximum(
        header_diffs[:, 1:] - 1, 0
    ).sum(axis=1)
    body_distance = _QUARTILE_PENALTIES[np.abs(left_levels - right_levels)].sum(
        axis=1, dtype=int
    )
    return pa.array(
        np.minimum(header_distance + body_distance, MAX_DISTANCE),
        pa.int32(),
        mask=~(left_valid & right_valid),
    )
