"""Relational helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import percentage

TASK_KEYS_SETTING = "spark.signalbox.keysPerTask"
DEFAULT_TASK_KEYS = 500_000

_KEY_BUCKETS = 4096
_KEY_SKEW_FACTOR = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on potentially skewed keys, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on their partitioning, which rules out a join adjacent to an
    aggregation on the same key. A null-safe join is partitioned on its own derived expressions, so it always
    qualifies. Spark still broadcasts ``lookup_df`` when its measured size is small enough.
    """
    aliases = {
        key: f"_lookup_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_cols`` values of the row that sorts highest by them for each key. Nulls sort lowest.

    Unlike a ranking window, this partially aggregates each key to one row per task before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_best"), *aggregates
    )
    return max_rows.select("*", "_best.*").drop("_best")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def count_by(df: DataFrame, keys: Sequence[Column | str], count_col: str) -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def count_row_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    """Count occurrences of each row in mostly unique data, bounding the number of distinct rows per task.

    Map-side partial aggregation would buffer every row of a split without shrinking the shuffle. Instead, a first
    pass measures hash bucket sizes, and rows are repartitioned before counting. Only skewed buckets, which contain
    a heavily duplicated row, are aggregated before the shuffle.
    """
    spark, keys = df.sparkSession, df.columns
    keys_per_task = int(spark.conf.get(TASK_KEYS_SETTING, str(DEFAULT_TASK_KEYS)))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    if total <= keys_per_task:
        return count_by(df, keys, count_col)

    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(keys_per_task, _KEY_SKEW_FACTOR * total / _KEY_BUCKETS)
    ]
    nb_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(total / keys_per_task)
    )
    subsets = df.filter(~bucket.isin(skewed_buckets)).repartition(
        nb_partitions, *keys
    ), df.filter(bucket.isin(skewed_buckets))
    return union_all(count_by(subset, keys, count_col) for subset in subsets)


def with_share_of_total(
    counts: DataFrame, column: str, output_col: str = "pct_of_total"
) -> DataFrame:
    """Add each row's percentage of the column total, without shuffling all rows to a single partition."""
    return counts.withColumn(
        output_col, percentage(F.col(column), counts.agg(F.sum(column)).scalar())
    )


def sort_by_count(df: DataFrame, metric: str, tie: str) -> DataFrame:
    """Sort by ``metric`` descending, breaking ties by ``tie`` ascending with nulls first."""
    return df.orderBy(F.desc(metric), tie)


def top_k(df: DataFrame, metric: str, k: int, tie: str) -> DataFrame:
    """Return the ``k`` rows with the highest metric."""
    return sort_by_count(df, metric, tie).limit(k)


def bottom_k(df: DataFrame, metric: str, k: int, tie: str) -> DataFrame:
    """Return the ``k`` rows with the lowest metric."""
    return df.orderBy(metric, tie).limit(k)
