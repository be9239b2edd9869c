"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally. Added to every test corpus to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "bloom_hash",
        "BLOOM_WORD",
        "unwanted_0",
        "row",
        "size",
        "count",
        "word",
        "digest",
        "label",
        "weight",
        "score",
    ),
    *(
        "kept",
        "spans",
        "block",
        "group",
        "start",
        "draw",
        "last_draw",
        "mixed_source",
        "component_id",
        "odd.name",
    ),
)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional source and language."""
    string = pa.string()
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=string, source=string, lang=string)
    )


def labels(spark: SparkSession, label_column: str, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})
    )


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    """Return distinct space-separated words numbered from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def random_prose(rng: Random, nb_words: int) -> str:
    """Generate sentence-like text from random synthetic words."""
    syllables = [
        "an",
        "er",
        "the",
        "lo",
        "mi",
        "stu",
        "é",
        "ka",
        "ri",
        "no",
        "ve",
        "du",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(nb_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)
