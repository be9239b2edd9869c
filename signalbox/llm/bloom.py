"""DataFrame-based Bloom filters for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import unique_column_name
from signalbox.sources.scratch import materialize_and_measure

# Maximum filter size in 64-bit words, which also caps the number of rows broadcast.
MAX_WORDS = 1 << 23

_NUM_HASHES = 3
_SET_BITS_PER_WORD = 8
_COUNTING_WORDS = 1 << 36


def _bit_positions(hash_col: Column) -> list[Column]:
    """Return the bit positions a hash sets in its word. High bits select the positions; low bits select the word."""
    return [
        F.shiftrightunsigned(hash_col, 58 - 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_HASHES)
    ]


def _mask(bits: Sequence[Column]) -> Column:
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits),
    )


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. ``words`` has one row per non-zero word.

    The filter is sized from the data, up to ``max_words``. Beyond that, the false positive rate increases,
    but there are never false negatives.
    """

    words: DataFrame
    nb_words: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, nb_rows: int, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter over ``hash_col``, sized for approximately ``nb_rows`` rows."""
        masks = df.select(
            hash_col.alias("word"), _mask(_bit_positions(hash_col)).alias("mask")
        )
        return cls._folded(masks, nb_rows * _NUM_HASHES, max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of the hashes that may occur more than once.

        Each row increments its counters in a sparse, distributed counting filter. Map-side aggregation handles
        skew: even a hash shared by a third of the rows costs only three counters per task. Counters that reach
        two become the set bits of the result.
        """
        value = F.col("value")
        cells = df.select(hash_col.alias("value")).select(
            value.bitwiseAND(_COUNTING_WORDS - 1).alias("word"),
            F.explode(F.array_distinct(F.array(*_bit_positions(value)))).alias("bit"),
        )
        repeated = cells.groupBy("word", "bit").count().filter("count > 1")
        masks, nb_bits = materialize_and_measure(
            repeated.select("word", _mask([repeated.bit]).alias("mask")), F.count("*")
        )
        return cls._folded(masks, nb_bits, max_words)

    @classmethod
    def _folded(cls, masks: DataFrame, nb_bits: int, max_words: int) -> BloomFilter:
        nb_words = 1 << min(
            (nb_bits // _SET_BITS_PER_WORD).bit_length(), max_words.bit_length() - 1
        )
        return cls(
            masks.groupBy(F.col("word").bitwiseAND(nb_words - 1)).agg(F.bit_or("mask")),
            nb_words,
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        value, word, set_bits = (
            unique_column_name(df, name)
            for name in ("bloom_hash", "bloom_word", "bloom_bits")
        )
        join_condition = F.col(value).bitwiseAND(self.nb_words - 1) == F.col(word)
        probed = df.withColumn(value, hash_col).join(
            F.broadcast(self.words.toDF(word, set_bits)), join_condition, "left"
        )
        mask = _mask(_bit_positions(F.col(value)))
        may_match = F.coalesce(set_bits, F.lit(0)).bitwiseAND(mask) == mask
        return probed.filter(may_match).drop(value, word, set_bits), probed.filter(
            ~may_match
        ).drop(value, word, set_bits)


def bloom_anti_join(
    df: DataFrame, keys: Sequence[Column], excluded: DataFrame
) -> DataFrame:
    """Drop rows whose ``keys`` match a row of ``excluded``, using null-safe equality. Key types must also match.

    A Bloom filter of the excluded keys limits the anti join to possible matches.
    """
    names = [unique_column_name(df, f"unwanted_{index}") for index in range(len(keys))]
    excluded, count = materialize_and_measure(excluded.toDF(*names), F.count("*"))
    candidates, unmatched = BloomFilter.of(excluded, F.xxhash64(*names), count).split(
        df, F.xxhash64(*keys)
    )
    join_conditions = [key.eqNullSafe(F.col(name)) for key, name in zip(keys, names)]
    return unmatched.union(candidates.join(excluded, join_conditions, "left_anti"))
