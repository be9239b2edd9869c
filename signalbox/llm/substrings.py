"""Deduplicate substrings by iteratively doubling the window length.

A window of words can be repeated only if all its sub-windows are. The search therefore starts with short windows
and extends only the repeated ones to twice the length, until the target length is reached or no candidates
remain.

The texts are shuffled once, into *blocks* of a few megabytes, and every level reuses that shuffle. At each
level a block sends its candidate hashes to range-partitioned *buckets*, as one packed row per bucket, and
receives the repeated hashes back. A block sends each hash at most twice, which limits skew: a passage that
occurs in a third of all documents costs only two entries per block.

The early levels use truncated hashes, just long enough to prune most windows; a collision there only adds a
false-positive candidate. The final level compares 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm import messages
from signalbox.llm.columns import doc_id, text_or_empty
from signalbox.llm.words import (
    Words,
    as_lists,
    as_structs,
    run_starts,
    utf8,
    window_hashes,
)
from signalbox.sources.scratch import materialize_and_measure

BLOCK_BYTES = 4 << 20

_SHORTEST_LEVEL = 4
_SPARE_HASH_BITS = 5
_MAX_DOC_ID = np.iinfo(np.int64).max
_RANGES_TYPE = "array<struct<start:bigint,end:bigint>>"
_TRIMMED_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, text string, removed {_RANGES_TYPE}"


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id (nulls last), then by position in the document. Ties between rows
    with the same id are broken by a hash of the text, so one of several duplicate rows keeps its words.
    Windows are matched against the original input, not the text left after removal. Longer repeats consist of
    overlapping windows, so doubling stops at this length.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single
    spaces as ``text``, and the ``removed`` ranges of word indices, end exclusive. No words are removed from texts
    shorter than the window, including empty ones.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    lengths = [window]
    while (half := math.ceil(lengths[0] / 2)) >= _SHORTEST_LEVEL:
        lengths.insert(0, half)
    blocks, nb_blocks, short_hash_bits = _partition_into_blocks(docs, block_bytes)
    prev_level, repeated = None, None
    for length in lengths[:-1]:
        level = _WindowLevel(length, short_hash_bits, nb_blocks)
        prev_level, repeated = level, _find_repeated(
            blocks, level, prev_level, repeated
        )
    final_level = _WindowLevel(window, 64, nb_blocks)

    def emit_first_occurrences(
        block_id: int, block: _Block, repeated_hashes: np.ndarray
    ) -> pa.Table:
        starts = block.candidates(window, prev_level, repeated_hashes)
        hashes, first = np.unique(block.hashes(final_level)[starts], return_index=True)
        return messages.build_messages(
            block_id,
            final_level.bucket(hashes),
            hashes,
            block.id_of_word()[starts[first]],
        )

    def remove_duplicates(
        block_id: int, block: _Block, seen_hashes: np.ndarray
    ) -> pa.Table:
        return block.without(block.later_occurrences(final_level, seen_hashes), window)

    occurrences = _map_blocks(blocks, repeated, emit_first_occurrences, messages.SCHEMA)
    return _map_blocks(
        blocks,
        occurrences.groupBy("receiver").applyInArrow(
            _report_seen_earlier, messages.SCHEMA
        ),
        remove_duplicates,
        _TRIMMED_SCHEMA,
    )


def find_longest_repeats(
    docs: DataFrame, min_length: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Measure repeat lengths by doubling the window from ``min_length`` until no repeated windows remain.

    Returns one row per ``doc_id``, where ``repeat_length`` is the largest tested length at which the document has
    a window that also occurs elsewhere, or 0 if it has none. Rows with the same id count as one document.
    """
    blocks, nb_blocks, _ = _partition_into_blocks(docs, block_bytes)
    lengths = docs.select(doc_id(), F.lit(0).cast("bigint").alias("length"))
    level = _WindowLevel(min_length, 64, nb_blocks)
    prev_level = None
    repeated = None
    while True:
        repeated, nb_rows = materialize_and_measure(
            _find_repeated(blocks, level, prev_level, repeated), F.count("*")
        )
        if not nb_rows:
            return lengths.groupBy("doc_id").agg(F.max("length").alias("repeat_length"))
        lengths = lengths.union(
            _find_docs_with_repeats(blocks, level, repeated).withColumn(
                "length", F.lit(level.length)
            )
        )
        level, prev_level = _WindowLevel(2 * level.length, 64, nb_blocks), level


@dataclass(frozen=True)
class _WindowLevel:
    """A search level: windows of ``length`` words, hashed to ``bits`` bits and range-partitioned into equal buckets."""

    length: int
    bits: int
    nb_buckets: int

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> 1) // np.uint64((1 << self.bits - 1) // self.nb_buckets + 1)
        ).astype(np.int64)


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the documents partitioned by block, the block count, and a hash width that avoids most collisions."""
    rows = docs.select(doc_id(), text_or_empty().alias("text"))
    total_bytes = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    nb_blocks = math.ceil(total_bytes / block_bytes)
    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(nb_blocks))
    ).repartition("block")
    return blocks, nb_blocks, min(total_bytes.bit_length() + _SPARE_HASH_BITS, 64)


def _map_blocks(
    blocks: DataFrame,
    replies: DataFrame | None,
    func: Callable[[int, _Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, passing its id, its tokenized documents and the hashes from its replies."""

    def apply_without_replies(key, rows):
        return func(key[0].as_py(), _Block(rows), np.empty(0, np.uint64))

    def apply_with_replies(key, rows, received):
        return func(key[0].as_py(), _Block(rows), messages.unpack_hashes(received))

    if replies is None:
        return blocks.groupBy("block").applyInArrow(apply_without_replies, schema)
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("receiver"))
        .applyInArrow(apply_with_replies, schema)
    )


def _find_repeated(
    blocks: DataFrame,
    level: _WindowLevel,
    prev_level: _WindowLevel | None,
    repeated: DataFrame | None,
) -> DataFrame:
    """Find each block's repeated window hashes at ``level``, given those ``repeated`` at ``prev_level``."""

    def emit_candidates(
        block_id: int, block: _Block, repeated_hashes: np.ndarray
    ) -> pa.Table:
        hashes = np.sort(
            block.hashes(level)[
                block.candidates(level.length, prev_level, repeated_hashes)
            ]
        )
        is_first = run_starts(hashes)
        capped_hashes = hashes[is_first | np.roll(is_first, 1)]
        return messages.build_messages(
            block_id, level.bucket(capped_hashes), capped_hashes
        )

    candidates = _map_blocks(blocks, repeated, emit_candidates, messages.SCHEMA)
    return candidates.groupBy("receiver").applyInArrow(
        _report_repeated, messages.SCHEMA
    )


def _find_docs_with_repeats(
    blocks: DataFrame, level: _WindowLevel, repeated: DataFrame
) -> DataFrame:
    """Return the ids of the documents that contain a repeated window."""

    def select_doc_ids(
        block_id: int, block: _Block, repeated_hashes: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "doc_id": block.ids.filter(
                    block.words.total(block.matches(level, repeated_hashes)) > 0
                )
            }
        )

    return _map_blocks(blocks, repeated, select_doc_ids, "doc_id bigint")


def _report_repeated(key, received):
    """Reply to each block with its hashes that the bucket received more than once."""
    hashes = messages.unpack_hashes(received)
    sorted_hashes = np.sort(hashes)
    is_repeated = _is_in(hashes, sorted_hashes[~run_starts(sorted_hashes)])
    return messages.build_messages(
        key[0].as_py(),
        messages.unpack_senders(received)[is_repeated],
        hashes[is_repeated],
    )


def _report_seen_earlier(key, received):
    """Reply to each block with its hashes that occur in an earlier document in another block."""
    hashes = messages.unpack_hashes(received)
    senders = messages.unpack_senders(received)
    order = np.lexsort((senders, messages.unpack_doc_ids(received), hashes))
    duplicate_idx = np.sort(order[~run_starts(hashes[order])])
    return messages.build_messages(
        key[0].as_py(), senders[duplicate_idx], hashes[duplicate_idx]
    )


class _Block:
    """The tokenized documents of one block, in corpus order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"]
        self.words = Words(utf8(rows["text"]))
        self._word_hashes = self.words.hashes()
        self._remaining = self.words.remaining()

    def hashes(self, level: _WindowLevel) -> np.ndarray:
        return window_hashes(self._word_hashes, level.length) >> 64 - level.bits

    def id_of_word(self) -> np.ndarray:
        return np.repeat(self.ids.fill_null(_MAX_DOC_ID).to_numpy(), self.words.counts)

    def matches(self, level: _WindowLevel, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window whose hash is in ``hashes``."""
        return (self._remaining >= level.length) & _is_in(self.hashes(level), hashes)

    def candidates(
        self, length: int, prev_level: _WindowLevel | None, repeated_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of the windows whose sub-windows at ``prev_level`` are all repeated."""
        in_bounds = self._remaining >= length
        if prev_level is None:
            return np.flatnonzero(in_bounds)
        is_repeated = self.matches(prev_level, repeated_hashes)
        starts = np.flatnonzero(in_bounds & is_repeated)
        prefix_sum = np.cumsum(is_repeated)
        shift = length - prev_level.length
        return starts[prefix_sum[starts + shift] - prefix_sum[starts] == shift]

    def later_occurrences(
        self, level: _WindowLevel, seen_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of the windows that occur earlier in this block or in another (``seen_hashes``)."""
        starts = np.flatnonzero(self._remaining >= level.length)
        hashes = self.hashes(level)[starts]
        sorted_hashes = np.sort(hashes)
        repeated_idx = np.flatnonzero(
            _is_in(hashes, sorted_hashes[~run_starts(sorted_hashes)])
        )
        is_duplicate = _is_in(hashes, seen_hashes)
        is_duplicate[
            np.delete(
                repeated_idx, np.unique(hashes[repeated_idx], return_index=True)[1]
            )
        ] = True
        return starts[is_duplicate]

    def without(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return the documents with the windows at ``starts`` removed."""
        words, nb_words = self.words, len(self._remaining)
        deltas = np.bincount(starts, minlength=nb_words + 1) - np.bincount(
            starts + length, minlength=nb_words + 1
        )
        removed = np.cumsum(deltas[:-1]) > 0
        continues = removed & np.roll(removed, -1) & (self._remaining > 1)
        first_idx = np.flatnonzero(removed & ~np.roll(continues, 1))
        last_idx = np.flatnonzero(removed & ~continues)
        bounds = np.searchsorted(first_idx, words.bounds)
        texts = []
        for text_idx, (low, high) in enumerate(zip(bounds, bounds[1:])):
            begins = [words.text_starts[text_idx], *words.ends[last_idx[low:high]]]
            ends = [*words.starts[first_idx[low:high]], words.text_starts[text_idx + 1]]
            texts.append(
                b" ".join(
                    b"".join(
                        words.data[begin:end] for begin, end in zip(begins, ends)
                    ).split()
                )
            )
        text_offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
        return pa.table(
            {
                "doc_id": self.ids,
                "n_words": words.counts,
                "n_removed": words.total(removed).astype(np.int64),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "removed": as_lists(
                    as_structs(
                        start=first_idx - text_offsets, end=last_idx + 1 - text_offsets
                    ),
                    bounds,
                ),
            }
        )


def _is_in(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes in ``targets``. A low-bits lookup table prefilters to skip most binary searches."""
    low_bits_mask = np.uint64((16 << len(targets).bit_length()) - 1)
    table = np.zeros(low_bits_mask + 1, bool)
    table[(targets & low_bits_mask).view(np.int64)] = True
    found = table[(hashes & low_bits_mask).view(np.int64)]
    candidates = hashes[found]
    targets = np.sort(targets)
    found[np.flatnonzero(found)] = (
        targets.take(np.searchsorted(targets, candidates), mode="clip") == candidates
    )
    return found
