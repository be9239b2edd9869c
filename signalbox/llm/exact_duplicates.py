"""Two-pass exact deduplication using only DataFrame operations.

The first pass builds a Bloom filter of potentially duplicated text hashes. In the second, rows that the
filter rules out are guaranteed unique and skip the shuffle; only the remaining candidates are shuffled and
compared by SHA-256. A false positive just forms a group of one.

Texts are compared without normalisation, except that null equals empty. Among duplicates, the row with the
largest ``doc_id`` is kept, and null ids rank lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import MAX_WORDS, BloomFilter
from signalbox.llm.columns import doc_id, text_or_empty
from signalbox.operators.relational import join_lookup
from signalbox.sources.scratch import materialize


def exact_duplicates(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Identical rows each count towards the group size and get the same result. The texts are scanned once; both
    passes run over their materialized digests.
    """
    digests = materialize(
        docs.select(doc_id(), F.sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    hash_col = F.xxhash64("text_sha256")
    candidates, unique = BloomFilter.of_repeats(
        digests, hash_col, max_filter_words
    ).split(digests, hash_col)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    grouped = join_lookup(candidates, groups, "text_sha256")
    return grouped.unionByName(singletons).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep exactly one full row per text, even among identical rows. Ties on ``doc_id`` are broken by row hash."""
    hash_col = F.xxhash64(text_or_empty())
    candidates, unique = BloomFilter.of_repeats(docs, hash_col, max_filter_words).split(
        docs, hash_col
    )
    keyed_rows = candidates.select(
        F.sha2(text_or_empty(), 256).alias("digest"), F.struct("*").alias("row")
    )
    sort_key = F.struct(
        "row.doc_id",
        F.xxhash64(F.to_json(F.col("row").withField("text", F.isnull("row.text")))),
    )
    return unique.union(
        keyed_rows.groupBy("digest")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
