"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded shuffle order, once per epoch, and split into fixed-size
blocks. Block b of a source has the quotient ``target / (2b + 1)``. The blocks with the highest quotients are
selected and assigned to shards in rank (``seat``) order. Every shard therefore has a whole number of blocks from
each source, and any prefix of the shards is itself a Sainte-Lague apportionment, so rounding errors do not
accumulate.

Both orderings (documents within a source, and all candidate blocks) are scanned in about sqrt(n) chunks of
about sqrt(n) rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import (
    doc_id,
    floor_div,
    unique_column_name,
    text_or_empty,
    word_count,
)
from signalbox.operators.ordered import Ordering, sum_before
from signalbox.operators.relational import join_lookup
from signalbox.sources.scratch import materialize, materialize_and_measure


def _shuffle_key(seed: int) -> Column:
    """Return the seeded sort key that shuffles documents within a source."""
    return F.xxhash64(F.lit(seed), doc_id(), text_or_empty())


@dataclass(frozen=True, eq=False)
class MixPlan:
    """Sampling and sharding plan for a data mix.

    ``documents`` has one row per input row. ``pieces`` has one row per piece of a document in a selected block,
    with its ``shard``, ``seat``, ``source``, ``doc_id``, ``epoch``, and its ``offset`` and ``length`` in tokens.
    """

    documents: DataFrame
    pieces: DataFrame
    seed: int

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.pieces.groupBy("shard", "source").agg(
            F.count_if("opens_block").alias("blocks")
        )

    def taken(self) -> DataFrame:
        """Return the number of tokens sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        token_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        joined = self.documents.join(token_counts, "row", "left").fillna(0, "taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Resample the rows the plan was built from, returning each once per selection with all its columns.

        Texts are never truncated: the document at a source's quota boundary is included if at least half of it
        is selected. Duplicate rows are kept or dropped together. An empty text is kept if its shuffle key is
        within the cutoff. Each epoch selects a prefix of the shuffle order, so the join needs only one cutoff
        per source and epoch.
        """
        midpoint = floor_div(F.col("size") - 1, 2)
        midpoint_pieces = self.pieces.filter(
            midpoint.between(F.col("offset"), F.col("offset") + F.col("length") - 1)
        )
        source_col = unique_column_name(docs, "mixed_source")
        cutoff_col = unique_column_name(docs, "last_draw")
        cutoffs = (
            midpoint_pieces.groupBy("source", "epoch")
            .agg(F.max("draw"))
            .drop("epoch")
            .toDF(source_col, cutoff_col)
        )
        within_cutoff = F.col("source").cast("string").eqNullSafe(F.col(source_col)) & (
            _shuffle_key(self.seed) <= F.col(cutoff_col)
        )
        return docs.join(materialize(cutoffs), within_cutoff).drop(
            source_col, cutoff_col
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source = F.col("source").cast("string")
    sources = docs.select(
        source.alias("source"), source.isNull().alias("unnamed")
    ).distinct()
    name_window = Ordering(
        [],
        ["unnamed", "source"],
        F.struct("unnamed", F.substring("source", 1, 4).alias("initials")),
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return name_window.number(sources, "place").select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def allocate_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, capped at ``max_epochs`` times its size.

    Excess budget from capped sources is redistributed among the others until no source exceeds its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 256,
    blocks_per_shard: int = 4096,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus size from documents with a ``source`` column.

    ``weights`` has ``source`` and ``weight`` columns. Weights for the same source are summed, and sources without
    a positive weight are not sampled. Null is treated as a regular source. ``size`` is a document's token count
    and defaults to its word count; empty texts contribute no tokens. Duplicate rows are separate documents. Ties
    between quotients are broken by ascending source. Only the block in which a source reaches ``max_epochs`` may
    be partial.
    """
    if min(block_tokens, blocks_per_shard, max_epochs) <= 0 or volume < 0:
        raise ValueError(
            "Blocks, shards and epochs must be positive, and the volume must not be negative."
        )
    doc_sizes, total_size = materialize_and_measure(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            doc_id(),
            F.col("source").cast("string"),
            F.greatest(
                word_count(text_or_empty()) if size is None else size.cast("bigint"),
                F.lit(0),
            ).alias("size"),
            _shuffle_key(seed).alias("draw"),
        ),
        F.sum("size"),
    )
    sources = join_lookup(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
        ),
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "source",
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    sources = allocate_capped_targets(sources, volume * (total_size or 0), max_epochs)
    total_target, num_sources = sources.agg(
        F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")
    ).first()
    num_blocks = round(total_target / block_tokens)

    documents = materialize(
        _add_token_offsets(join_lookup(doc_sizes, sources, "source"))
    )
    # Rounding shifts each source by at most half a block, so candidates beyond this bound cannot be selected.
    candidates = _split_into_candidate_blocks(
        documents, total_target, max_epochs, block_tokens
    ).filter(F.col("due") <= num_blocks + num_sources)
    quotient_window = Ordering(
        [],
        ["due", "source", "position"],
        F.floor(F.col("due") / math.sqrt(num_blocks + 1)),
    )
    selected = quotient_window.number(candidates, "seat", F.col("opens_block")).filter(
        F.col("seat") <= num_blocks
    )
    pieces = selected.withColumn(
        "shard", floor_div(F.col("seat") - 1, blocks_per_shard)
    ).drop("due", "position")
    return MixPlan(documents, pieces, seed)


def _add_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add ``start``, each document's token offset in the shuffle order of its source."""
    chunk = F.floor(F.col("draw") / 2.0**64 * F.sqrt("source_rows"))
    with_offsets = Ordering(["source"], ["draw", "row"], chunk).scan(
        doc_sizes, start=sum_before(F.col("size"))
    )
    return with_offsets.fillna(0, "start").drop("source_rows", "weight")


def _split_into_candidate_blocks(
    documents: DataFrame, total_target: float, max_epochs: float, block_tokens: int
) -> DataFrame:
    """Repeat each document once per epoch and split it at block boundaries.

    ``due`` is the inverse of the block's quotient, scaled to the rank it would have under fractional allocation.
    """
    doc_start = F.col("epoch") * F.col("source_size") + F.col("start")
    doc_end = F.least(
        doc_start + F.col("size"), F.floor(F.col("source_size") * max_epochs)
    )
    doc_epochs = documents.withColumn(
        "epoch", F.explode(F.lit(list(range(math.ceil(max_epochs)))))
    )
    blocks = F.sequence(
        floor_div(doc_start, block_tokens), floor_div(doc_end - 1, block_tokens)
    )
    pieces = doc_epochs.filter(
        (F.col("target") > 0) & (doc_end > doc_start)
    ).withColumn("block", F.explode(blocks))
    block_start = F.col("block") * block_tokens
    position = F.greatest(doc_start, block_start)
    return pieces.select(
        *("row", "doc_id", "source", "size", "draw", "epoch"),
        position.alias("position"),
        (position - doc_start).alias("offset"),
        (F.least(doc_end, block_start + block_tokens) - position).alias("length"),
        (position == block_start).alias("opens_block"),
        F.try_divide(
            F.lit(total_target / 2), F.col("target") / (2 * F.col("block") + 1)
        ).alias("due"),
    )
