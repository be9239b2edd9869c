"""Cluster near-duplicates using SetSketch LSH, likelihood-based Jaccard estimates and exact verification.

1. Documents with identical shingle sets are collapsed into one representative, the one with the smallest ID.
2. Representatives that match on a band of registers share an LSH bucket. Buckets with the same smallest member,
   the *pivot*, form a *candidate group*. They overlap heavily, so comparing per group avoids redundant work.
3. Each representative is first compared only within the group with its lowest pivot. This connects nearly
   every near-duplicate cluster, however large, in time linear in its size.
4. Groups that still span several connected components are then searched exhaustively. The search skips pairs
   within the largest component, and representatives with too many shingles that occur in no other component,
   such as pages that only share a long footer.

Groups are partitioned into tiles of bounded size, and each task processes at most two tiles. Instead of listing
pairs, a task emits one edge from each merged component to the lowest component it was merged with. Bucket sizes
are not capped, so the result is the connected components of all similar pairs that share a band.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilter, bloom_anti_join
from signalbox.llm.columns import doc_id, text_or_empty
from signalbox.llm.set_sketch import band_keys, estimate_jaccard, compute_sketches
from signalbox.llm.words import (
    Words,
    as_lists,
    as_structs,
    distinct,
    batch_texts,
    map_texts,
    rows_in,
    small_batches,
    window_hashes,
)
from signalbox.operators.graphs import compute_component_mapping
from signalbox.operators.relational import join_lookup
from signalbox.sources.scratch import materialize, materialize_and_measure

TILE_SHINGLES = 1 << 18

_ESTIMATE_SIGMAS = 5
_SKETCH_WEIGHT = 512
_ANY_SIDE = -1

# When little data is replicated to each tile, tiles can shrink by this factor for better load balancing.
_FINER = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are compared by their distinct shingles of ``shingle_words`` words after ASCII lowercasing; a shorter
    text is a single shingle. Two texts match if their Jaccard similarity is at least ``min_percent``. With the
    default bands, the LSH false negative rate is 8 in a million at exactly 80% similarity and 2 in a billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    nb_bands: int = 64
    band_registers: int = 8

    def __post_init__(self):
        if (
            min(self.shingle_words, self.nb_bands, self.band_registers) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Counts must be positive, and a percentage at most 100: {self}"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words([text.lower() for text in texts])
        hashes, width = words.hashes(), self.shingle_words
        return [
            (
                distinct(shingles[: len(word_hashes) - width + 1])
                if len(word_hashes) >= width
                else window_hashes(word_hashes, len(word_hashes) or 1)[:1]
            )
            for word_hashes, shingles in zip(
                words.per_text(hashes), words.per_text(window_hashes(hashes, width))
            )
        ]

    def sketches(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        return compute_sketches(shingle_sets, self.nb_bands * self.band_registers)

    def least_estimate(self) -> float:
        """Return the minimum Jaccard estimate at which a pair is worth verifying exactly."""
        threshold = self.min_percent / 100
        std_error = math.sqrt(
            threshold * (1 - threshold) / (self.nb_bands * self.band_registers)
        )
        return threshold - _ESTIMATE_SIGMAS * std_error


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the connected component, and that document is kept. Texts without
    words never match. Neither do rows with a null ID, which are kept with a null component. Rows that contain
    words and share an ID are treated as one document with the matches of all its texts, and get the same result.
    """
    signatures = docs.select(
        doc_id(), _compute_signature(text_or_empty(), config).alias("set")
    ).select("doc_id", "set.*")
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with small_batches(docs.sparkSession):
        signatures = materialize(signatures)
        by_digest = signatures.filter(is_matchable).groupBy("digest")
        representatives = by_digest.agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "bands"))
        )
        groups, num_members = materialize_and_measure(
            _build_candidate_groups(representatives), F.count("*")
        )
        members = materialize(_load_member_texts(groups, num_members, docs, config))

        initial_mapping = compute_component_mapping(
            _find_component_edges(
                _assign_initial_tiles(groups, tile_shingles), members, config
            )
        )
        groups = _find_unresolved_members(groups, initial_mapping, members, config)
        remaining_mapping = compute_component_mapping(
            _find_component_edges(
                _pair_remaining_tiles(groups, tile_shingles), members, config
            )
        )

    components = _relabel_components(
        _relabel_components(
            by_digest.agg(F.min("doc_id").alias("component_id")), initial_mapping
        ),
        remaining_mapping,
    )
    component_id = F.when(is_matchable, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return join_lookup(signatures, components, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster. Rows sharing an ID are kept or dropped together."""
    return bloom_anti_join(
        docs,
        [doc_id()],
        find_near_duplicates(docs, config).filter("NOT kept").select("doc_id"),
    )


def _compute_signature(text: Column, config: SimilarityConfig) -> Column:
    """Compute the size, digest and LSH band keys of a text's shingle set."""

    def compute_batch_signatures(texts: Sequence[bytes]) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        keys = band_keys(config.sketches(shingle_sets), config.nb_bands)
        return as_structs(
            n_shingles=pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            digest=pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            bands=as_lists(
                keys.ravel(), np.arange(len(shingle_sets) + 1) * config.nb_bands
            ),
        )

    return map_texts(
        text,
        compute_batch_signatures,
        "n_shingles bigint, digest binary, bands array<bigint>",
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``doc_id`` and ``weight`` of every member of its buckets, including itself."""
    weight = (F.col("n_shingles") + _SKETCH_WEIGHT).alias("weight")
    entries = representatives.select(
        "doc_id", weight, F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("count")
    )
    return (
        join_lookup(entries, buckets.filter("count > 1"), "bucket", "inner")
        .select("pivot", "doc_id", "weight")
        .distinct()
    )


def _load_member_texts(
    groups: DataFrame, num_members: int, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each group member's text and sketch registers. A Bloom filter avoids shuffling most other texts."""

    def compute_registers(texts: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [
                sketch.tobytes()
                for sketch in config.sketches(config.shingle_sets(texts))
            ],
            pa.binary(),
        )

    id_hash = F.xxhash64("doc_id")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    candidates, _ = BloomFilter.of(groups, id_hash, num_members).split(texts, id_hash)
    return candidates.withColumn(
        "registers", map_texts(F.col("text"), compute_registers, "binary")
    )


def _relabel_components(rows: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with the ID of the component it was merged into."""
    joined = join_lookup(
        rows, component_mapping.toDF("component_id", "merged_into"), "component_id"
    )
    return joined.withColumn(
        "component_id", F.coalesce("merged_into", "component_id")
    ).drop("merged_into")


def _tile_index(num_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_tiles_col))


def _assign_initial_tiles(groups: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash each member to one tile of its lowest-pivot group, and replicate the pivot to all of the group's tiles."""
    non_pivots = groups.filter("doc_id != pivot").groupBy("doc_id")
    non_pivots = non_pivots.agg(
        F.min("pivot").alias("pivot"), F.max("weight").alias("weight")
    )
    tile_counts = non_pivots.groupBy("pivot").agg(
        F.ceil(F.sum("weight") * _FINER / tile_shingles).alias("nb_tiles")
    )
    member_tiles = join_lookup(non_pivots, tile_counts, "pivot").select(
        "pivot", "doc_id", _tile_index("nb_tiles").alias("tile")
    )
    pivot_tiles = tile_counts.select(
        "pivot",
        F.col("pivot").alias("doc_id"),
        F.explode(F.expr("sequence(0, nb_tiles - 1)")),
    )
    return member_tiles.union(pivot_tiles).select(
        F.xxhash64("pivot", "tile").alias("task"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
        F.lit(_ANY_SIDE).alias("side"),
    )


def _find_unresolved_members(
    groups: DataFrame,
    component_mapping: DataFrame,
    members: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the group members that could still match a document outside their current component.

    Such a match requires at least ``min_percent`` of a member's shingles to occur in other components. Counting
    them is linear in the size of the texts, regardless of bucket size.
    """
    has_multiple_components = (F.min("component_id") < F.max("component_id")).alias(
        "is_mixed"
    )

    def filter_multi_component(rows: DataFrame, group_col: str) -> DataFrame:
        return join_lookup(
            rows,
            rows.groupBy(group_col).agg(has_multiple_components).filter("is_mixed"),
            group_col,
            "left_semi",
        )

    def compute_shingles(texts: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in config.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def add_component_id(rows: DataFrame) -> DataFrame:
        labelled = rows.join(
            component_mapping.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    groups = materialize(filter_multi_component(add_component_id(groups), "pivot"))
    texts = add_component_id(members.join(groups, "doc_id", "left_semi"))
    shingle_set = map_texts(F.col("text"), compute_shingles, "array<bigint>")
    doc_shingles = materialize(
        texts.select("doc_id", "component_id", shingle_set.alias("set"))
    )
    entries = doc_shingles.select(
        "doc_id",
        "component_id",
        F.size("set").alias("size"),
        F.explode("set").alias("shingle"),
    )
    has_min_overlap = (
        100 * F.count("*") >= config.min_percent * F.min("size").cast("bigint")
    ).alias("enough")
    candidates = (
        filter_multi_component(entries, "shingle")
        .groupBy("doc_id")
        .agg(has_min_overlap)
        .filter("enough")
    )
    return materialize(groups.join(candidates, "doc_id", "left_semi"))


def _pair_remaining_tiles(groups: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair the tiles of each unresolved group, skipping pairs within its main (largest) component.

    The other components use tiles 0 to ``nb_other - 1``, and the main component uses the rest. Comparisons within
    a tile run when it is paired with the first main tile, so a small group needs only one task.
    """
    component_weights = groups.groupBy("pivot", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    other_weight = F.sum("weight") - F.max("weight")
    main_tile_size = F.least(
        F.greatest(other_weight, F.lit(tile_shingles / _FINER)), F.lit(tile_shingles)
    )
    tile_counts = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("main"),
        F.ceil(F.max("weight") / main_tile_size).alias("nb_main"),
        F.ceil(other_weight / tile_shingles).alias("nb_other"),
    )
    in_main = F.col("component_id") == F.col("main")
    num_other_tiles = F.col("nb_other")
    tile = F.when(in_main, num_other_tiles + _tile_index("nb_main")).otherwise(
        _tile_index("nb_other")
    )
    num_partners = F.when(in_main, num_other_tiles).otherwise(
        num_other_tiles + F.col("nb_main")
    )
    member_tiles = join_lookup(
        groups, tile_counts.filter(num_other_tiles > 0), "pivot", "inner"
    ).withColumn("tile", tile)
    tile_pairs = member_tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    ).filter("tile != partner")
    low_tile = F.least("tile", "partner")
    high_tile = F.greatest("tile", "partner")
    side = F.when(high_tile == num_other_tiles, _ANY_SIDE).otherwise(F.col("tile"))
    return tile_pairs.select(
        F.xxhash64("pivot", low_tile, high_tile).alias("task"),
        "doc_id",
        "component_id",
        side.alias("side"),
    )


def _find_component_edges(
    tiles: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components in each ``task``, comparing members whose ``side`` differs or is ``_ANY_SIDE``."""

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, task_rows in groupby(rows_in(batches), lambda row: row[0]):
            _, *columns = zip(*task_rows)
            component_mapping = dict(
                zip(columns[0], _merge_components(config, *columns).tolist())
            )
            if edges := [
                (src, dst) for src, dst in component_mapping.items() if src != dst
            ]:
                yield pa.record_batch(list(np.array(edges).T), ["one", "other"])

    partitioned = (
        tiles.join(members, "doc_id")
        .repartition("task")
        .sortWithinPartitions("task", "doc_id")
    )
    partitioned = partitioned.select(
        "task", "component_id", "side", "text", "registers"
    )
    return partitioned.mapInArrow(find_partition_edges, "one bigint, other bigint")


def _merge_components(
    config: SimilarityConfig,
    component_ids: Sequence[int],
    tile_sides: Sequence[int],
    texts: Sequence[bytes],
    registers: Sequence[bytes],
) -> np.ndarray:
    """Return the lowest component ID that each member of a task is connected to, directly or transitively.

    Each member is compared with all pending members of other components, cheapest check first. One member of the
    largest component is processed first. The rest of that component is skipped but stays pending, because all
    other members are compared against it.
    """
    components = np.array(component_ids)
    sides = np.array(tile_sides)
    shingle_sets = [
        shingles
        for batch in batch_texts(texts)
        for shingles in config.shingle_sets(batch)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.frombuffer(b"".join(registers), np.uint16).reshape(
        len(shingle_sets), -1
    )
    bands = band_keys(sketches, config.nb_bands)
    min_percent = config.min_percent
    first_index = component_ids.index(mode(component_ids))
    is_pending = sizes > 0
    for i in [first_index, *range(len(shingle_sets))]:
        if not is_pending[i] or (
            i != first_index and components[i] == components[first_index]
        ):
            continue
        is_pending[i], size = False, sizes[i]
        is_comparable = (components != components[i]) & (
            (sides != sides[i]) | (sides[i] == _ANY_SIDE)
        )
        has_similar_size = 100 * np.minimum(sizes, size) >= min_percent * np.maximum(
            sizes, size
        )
        candidates = np.flatnonzero(is_pending & is_comparable & has_similar_size)
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            estimates = estimate_jaccard(
                sketches[i], size, sketches[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= config.least_estimate()]
        if len(candidates):
            candidate_shingles = np.concatenate([shingle_sets[j] for j in candidates])
            is_shared = (
                shingle_sets[i].take(
                    np.searchsorted(shingle_sets[i], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                100 * intersection_sizes
                >= min_percent * (size + sizes[candidates] - intersection_sizes)
            ]
            merged_ids = distinct(components[np.append(matches, i)])
            components[np.isin(components, merged_ids)] = merged_ids[0]
    return components
