"""Vectorized word tokenization and hashing with NumPy, for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Translation table that maps word bytes to 1 and whitespace to 0.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_LEAST_TEXT_BYTES = 2048
_CONVERTED_ROWS = 128
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position. Undefined where fewer words remain."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, length - length // 2)
    return mix64(half_hashes * GOLDEN_RATIO + np.roll(half_hashes, -(length // 2)))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


class Words:
    """Tokenized UTF-8 texts, concatenated in ``data``. Word i is ``data[starts[i]:ends[i]]``.

    Text t begins at byte offset ``text_starts[t]`` and has ``counts[t]`` words, starting at word ``bounds[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes = NOT_WHITE_SPACE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_blocks = uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_RATIO)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            if not len(pending_indices):
                break
            remaining_bytes = lengths[pending_indices] - offset
            next_blocks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ next_blocks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index, start in zip(pending_indices, self.starts[pending_indices]):
            hashes[index] = int.from_bytes(
                blake2b(
                    self.data[start : start + lengths[index]], digest_size=8
                ).digest()
            )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts))
        sums[self.counts > 0] = np.add.reduceat(
            values, self.bounds[:-1][self.counts > 0], dtype=float
        )
        return sums

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return [values[start:end] for start, end in zip(self.bounds, self.bounds[1:])]


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting small slices to avoid copying a whole batch at once."""
    for batch in batches:
        for offset in range(0, len(batch), _CONVERTED_ROWS):
            yield from zip(*batch.slice(offset, _CONVERTED_ROWS).to_pydict().values())


def batch_texts(texts: Iterable[bytes]) -> Iterator[Sequence[bytes]]:
    """Group whole texts into batches of about a megabyte to keep intermediate arrays small."""
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text)
        batch_bytes += max(len(text), _LEAST_TEXT_BYTES)
    yield batch


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``SLICE_BYTES`` for actions run inside this context.

    Spark's default batch size is up to 64 MB. A task holds several copies of a batch, mostly off-heap, where Spark
    neither tracks nor spills them. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def map_texts(
    text: Column, batch_fn: Callable[[Sequence[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = (
            utf8(texts.slice(offset, _CONVERTED_ROWS))
            for offset in range(0, len(texts), _CONVERTED_ROWS)
        )
        return pa.concat_arrays(
            [batch_fn(batch) for batch in batch_texts(chain.from_iterable(slices))]
        )

    return F.arrow_udf(process_batch, result_type)(text)


def as_structs(**fields: Sequence | np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def as_lists(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array in which list i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)
