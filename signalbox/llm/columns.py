"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return ``doc_id`` as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.size(split_words(text)).cast("bigint")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers without losing precision by casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers, with a leading 0.

    Appending to an array copies it, so n numbers are scanned in about sqrt(n) chunks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        start = F.array(initial).cast("array<int>")
        return F.aggregate(
            values,
            start,
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 16
        return F.transform(
            F.sequence(F.lit(1), F.size(values) + 1, chunk_size),
            lambda pos: F.slice(values, pos, chunk_size),
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_prefixes = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        return evaluate_once(
            chunk_prefixes,
            lambda prefixes: F.transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, F.size(chunk)),
            ),
        )

    return F.concat(
        F.array(F.lit(0)),
        F.flatten(evaluate_once(evaluate_once(numbers, split_chunks), scan_chunks)),
    )
