"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum length. The pieces are hash-partitioned into groups of a few
thousand, and each group is packed independently, longest piece first. A piece goes into the open sequence with
the tightest fit, or else into a new sequence of the length with the lowest cost per token. Finally, each sequence
is resized to the cheapest length that holds its contents. Planning shuffles only IDs and sizes.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import (
    doc_id,
    evaluate_once,
    text_or_empty,
    word_count,
    split_words,
)
from signalbox.sources.scratch import materialize_and_measure

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PIECE_KEY = ["doc_id", "text_hash", "copy", "start"]
_PLAN_COLUMNS = [*_PIECE_KEY, "length", "sequence_id", "capacity", "offset"]


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_scale: float = 32_768,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, tokens, and a quadratic attention term."""
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack items in the given order, and return each item's bin ID, bin capacity and offset within the bin."""
    open_bins: list[tuple[int, int]] = []
    bin_loads: list[int] = []
    placements = []
    remaining_size = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_size), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_size -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def plan_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = 4096,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per piece, assigning ``length`` tokens from ``start`` to ``offset`` in ``sequence_id``.

    ``costs`` maps each allowed ``capacity`` to the cost of one sequence. ``size`` is a document's token count and
    defaults to its word count. Every token is assigned exactly once. An empty text yields one row of length 0 with
    no sequence. Duplicate rows are all packed and numbered by ``copy``; ``text_hash`` distinguishes rows with the
    same or a null ID. Pieces of equal length are packed in ID order.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or group_pieces < 1:
        raise ValueError(
            "Packing needs at least one length, and lengths and groups must be positive."
        )
    max_length = max(costs)
    size = F.greatest(
        word_count(text_or_empty()) if size is None else size.cast("bigint"), F.lit(0)
    )
    doc_sizes = docs.select(
        doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"), size.alias("size")
    )
    doc_counts, num_pieces = materialize_and_measure(
        doc_sizes.groupBy(doc_sizes.columns).count(),
        F.sum(F.col("count") * F.ceil(F.col("size") / max_length)),
    )
    pieces = (
        doc_counts.withColumn("copy", F.explode(_range_offsets(F.col("count"), 1)))
        .withColumn("start", F.explode(_range_offsets(F.col("size"), max_length)))
        .select(
            *_PIECE_KEY,
            F.least(F.col("size") - F.col("start"), F.lit(max_length)).alias("length"),
        )
    )

    def pack_group(key, group):
        group = group.sort_by(
            [("length", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        bin_ids, capacities, offsets = zip(
            *pack_best_fit(group["length"].to_pylist(), costs)
        )
        placement_columns = [
            [(key[0].as_py() << 32) + bin_id for bin_id in bin_ids],
            capacities,
            offsets,
        ]
        return pa.table(
            [*group.drop_columns("group").columns, *map(pa.array, placement_columns)],
            _PLAN_COLUMNS,
        )

    num_groups = math.ceil((num_pieces or 1) / group_pieces)
    bucketed = pieces.filter("length > 0").withColumn(
        "group", F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_groups))
    )
    packed = bucketed.groupBy("group").applyInArrow(
        pack_group, ", ".join(f"{name} bigint" for name in _PLAN_COLUMNS)
    )
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)


def pack_texts(
    docs: DataFrame, costs: Mapping[int, float] | None = None, group_pieces: int = 4096
) -> DataFrame:
    """Pack texts by word count, returning one row per sequence.

    The columns are ``sequence_id``, ``capacity``, ``n_tokens``, ``doc_ids`` and ``texts``. The arrays hold each
    piece's document ID and text, in order. Texts within the maximum length are unchanged; longer texts are split
    into pieces whose words are joined by single spaces. Empty texts are omitted.
    """
    costs = training_costs() if costs is None else costs
    plan = plan_sequences(docs, costs, group_pieces).filter("length > 0")
    max_length, text = max(costs), text_or_empty()

    def split_into_chunks(words: Column) -> Column:
        chunks = F.transform(
            _range_offsets(F.size(words), max_length),
            lambda start: F.slice(words, start + 1, max_length),
        )
        return F.when(
            F.size(words) > max_length,
            F.transform(chunks, lambda chunk: F.array_join(chunk, " ")),
        )

    # A word and its separator take at least two bytes, so most texts do not need to be tokenized again.
    chunks = F.coalesce(
        F.when(
            F.octet_length(text) > 2 * max_length,
            evaluate_once(split_words(text), split_into_chunks),
        ),
        F.array(text),
    )
    indexed_chunks = docs.select(
        doc_id(), F.xxhash64(text).alias("text_hash"), chunks.alias("parts")
    ).select("doc_id", "text_hash", F.posexplode("parts").alias("number", "text"))
    join_key = F.struct("doc_id", "text_hash", "start").alias("piece")
    texts = indexed_chunks.withColumn(
        "start", F.col("number").cast("bigint") * max_length
    ).select(join_key, "text")
    placements = plan.select(join_key, "sequence_id", "capacity", "offset", "length")
    by_sequence = placements.join(texts.dropDuplicates(["piece"]), "piece").groupBy(
        "sequence_id", "capacity"
    )
    sequences = by_sequence.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "piece.doc_id", "text"))).alias(
            "pieces"
        ),
    )
    return sequences.withColumns(
        {"doc_ids": F.col("pieces.doc_id"), "texts": F.col("pieces.text")}
    ).drop("pieces")


def _range_offsets(stop: Column, step: int) -> Column:
    """Return ``range(0, stop, step)`` as an array column that always includes 0."""
    return F.sequence(F.lit(0), F.greatest(stop - 1, F.lit(0)), F.lit(step))
