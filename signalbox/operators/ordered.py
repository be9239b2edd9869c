"""Skew-resistant running aggregates over ordered groups.

A window function sorts each group in a single task. A ``Ordering`` can instead split groups into chunks of
consecutive rows: each chunk is scanned independently, and a second window, over one summary row per chunk,
provides the aggregate of the preceding chunks. Both strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOT_GROUP_SETTING = "spark.signalbox.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

_PROBE_BUCKETS = 16_384
_PROBE_SKEW_FACTOR = 4
_CHUNK_BITS = 14


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group should be split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key is both large and heavily skewed. Reads the key columns and shuffles only counts."""
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_PROBE_BUCKETS))
    ).count()
    max_count, total = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    if total is None:
        return False
    return max_count > max(
        hot_group_rows(rows.sparkSession), _PROBE_SKEW_FACTOR * total / _PROBE_BUCKETS
    )


def integer_chunk_id(column: str) -> Column:
    """Return a chunk ID for an integer sort column. Each chunk holds at most 16,384 distinct values."""
    return F.shiftright(column, _CHUNK_BITS)


class RunningAggregate(NamedTuple):
    """An associative aggregate, with functions to evaluate a window, summarize a chunk and merge partial results."""

    value: Column
    over_window: Callable[[Column], Column]
    over_chunk: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = -1

    def along(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate over a window frame from the group's first row to ``last_row``, relative to the current row."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return self.over_window(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding rows, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda _: F.sum(value), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def sum_of_group(value: Column) -> RunningAggregate:
    """Build a sum over the whole group, derived from the chunk summaries at no extra cost."""
    return RunningAggregate(
        value,
        F.sum,
        lambda _: F.sum(value),
        lambda total, _: total,
        Window.unboundedFollowing,
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding rows."""
    return RunningAggregate(value, F.max, lambda _: F.max(value), F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum of the preceding rows."""
    return RunningAggregate(value, F.min, lambda _: F.min(value), F.least)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last preceding non-null value. Pass a struct to get the previous row's value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda acc, x: F.coalesce(x, acc),
    )


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, optionally split into chunks.

    ``chunk`` must be non-decreasing in the sort order. If it is None, each group is scanned as one partition.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column | None = None

    def fitted_to(self, rows: DataFrame) -> Ordering:
        """Disable chunking, which costs a second pass, unless ``rows`` has a hot key."""
        return self if has_hot_key(rows, self.keys) else replace(self, chunk=None)

    def per(self, *keys: str) -> Ordering:
        """Return a copy with additional partition keys."""
        return replace(self, keys=[*self.keys, *keys])

    def then(self, *order_by: str) -> Ordering:
        """Return a copy with additional sort columns as tiebreakers."""
        return replace(self, order=[*self.order, *order_by])

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one running aggregate column per keyword argument, computed within each group."""

        def add_aggregates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return df.withColumns(
                {
                    name: agg.along(agg.value, keys, self.order)
                    for name, agg in aggregates.items()
                }
            )

        if self.chunk is None:
            return add_aggregates(rows, self.keys)

        # Use one struct as both the window partition key and the join key, so the rows are shuffled only once.
        rows = rows.withColumn(
            "_chunk", F.struct(*self.keys, self.chunk.alias("_number"))
        )
        summary_spec = [f"_chunk.{key}" for key in self.keys], ["_chunk._number"]
        summaries = rows.groupBy("_chunk").agg(
            *(
                agg.over_chunk(F.struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry = F.struct(
            *(
                agg.along(F.col(name), *summary_spec).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return (
            add_aggregates(rows, ["_chunk"])
            .join(summaries.select("_chunk", carry.alias("_carried")), "_chunk", "left")
            .withColumns(
                {
                    name: agg.combine(F.col("_carried")[name], F.col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_chunk", "_carried")
        )

    def number(
        self, rows: DataFrame, output_col: str, condition: Column | None = None
    ) -> DataFrame:
        """Add a 1-based row number per group or, given ``condition``, an inclusive running count of matching rows."""
        increment = (F.lit(1) if condition is None else condition).cast("bigint")
        prefix_counts = self.scan(rows, **{output_col: sum_before(increment)})
        return prefix_counts.withColumn(
            output_col, F.coalesce(output_col, F.lit(0)) + increment
        )

    def number_stretches(
        self, rows: DataFrame, output_col: str, state_cols: Sequence[str]
    ) -> DataFrame:
        """Assign a 1-based ID to each run of consecutive rows with equal ``state_cols``, using null-safe equality."""
        current = F.struct(*state_cols)
        with_previous = self.scan(rows, _previous=last_before(current))
        return self.number(
            with_previous, output_col, ~current.eqNullSafe(F.col("_previous"))
        ).drop("_previous")


def summarize_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
    few_values: bool = False,
) -> DataFrame:
    """Compute exact quantiles of an integer column per key, using the nearest-rank method.

    Rows are first counted per value, so only a histogram is sorted. ``aggregates`` are evaluated on the same
    histogram, whose ``weight`` column holds the row counts. Set ``few_values`` to skip chunking when the range
    of values is known to be bounded.
    """
    histogram = rows.groupBy(*keys, value).agg(F.count("*").alias("weight"))
    window = Ordering(keys, [value], None if few_values else integer_chunk_id(value))
    ranked = window.scan(
        histogram,
        _below=sum_before(F.col("weight")),
        _total=sum_of_group(F.col("weight")),
    )
    scaled_rank = (F.coalesce("_below", F.lit(0)) + F.col("weight")) * 100
    quantiles = [
        F.min(F.when(scaled_rank >= F.col("_total") * percentile, F.col(value))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(*aggregates, *quantiles)
