"""Encode service dates as bitmasks, so each call is shuffled once per nine-week period instead of once per date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import MINUTE
from signalbox.operators import sweeps
from signalbox.operators.calls import running_dates
from signalbox.operators.ordered import hot_group_rows
from signalbox.operators.relational import count_by, join_lookup
from signalbox.operators.sweeps import PERIOD_DAYS
from signalbox.sources.scratch import materialize_and_measure

_SUM_SLOT = 30 * MINUTE

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sweeps)


def with_day_bitmasks(df: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Expand each row to one row per ``period`` in which its service runs, with a ``days`` bitmask.

    Bit n of ``days`` is set if the service runs on epoch day ``period`` + n.
    """
    epoch_day = F.unix_date("service_date")
    day_bitmasks = (
        running_dates(calendar_dates)
        .withColumn("bit", F.pmod(epoch_day, F.lit(PERIOD_DAYS)))
        .groupBy("service_id", (epoch_day - F.col("bit")).alias("period"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("days"))
    )
    return join_lookup(df, day_bitmasks, "service_id", "inner")


def first_day_offset(day_bitmask: Column) -> Column:
    """Return the offset of the earliest day in a bitmask (its lowest set bit)."""
    return F.bit_count(day_bitmask.bitwiseXOR(day_bitmask - 1)) - 1


def find_hot_groups(calls: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the groups with too many calls for a single task, with their counts as ``nb_calls``."""
    return count_by(calls, group_keys, "nb_calls").filter(
        F.col("nb_calls") > hot_group_rows(calls.sparkSession)
    )


def _sum_by_day(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls to one weighted row per day and arrival second, and one per day and departure second.

    Each day is summed in a separate column, so only the aggregates are exploded by day, not the input calls.
    """
    group_keys = [
        column
        for column in calls.columns
        if column not in ("days", "arrives", "departs")
    ]
    # Co-locate calls by time slot first. Otherwise every task holds and shuffles partial sums for the whole day.
    slot_hash = F.xxhash64(
        *group_keys, floor_div(F.coalesce("arrives", "departs"), _SUM_SLOT)
    )
    daily_sums_sql = ", ".join(
        f"sum(getbit(days, {bit}))" for bit in range(PERIOD_DAYS)
    )
    daily_counts = (
        calls.withColumn("slot", slot_hash)
        .hint("rebalance", "slot")
        .selectExpr(
            *group_keys,
            "days",
            "posexplode(array(arrives, departs)) AS (leaves, second)",
        )
        .filter("second IS NOT NULL")
        .groupBy(*group_keys, "leaves", "second")
        .agg(F.expr(f"array({daily_sums_sql}) AS weights"))
        .selectExpr("*", "posexplode(weights) AS (bit, weight)")
    )
    return daily_counts.filter("weight > 0").selectExpr(
        *group_keys,
        "shiftleft(1L, bit) AS days",
        "if(leaves = 0, second, NULL) AS arrives",
        "if(leaves = 1, second, NULL) AS departs",
        "weight",
    )


def sweep_timelines(
    calls: DataFrame,
    hot_groups: DataFrame,
    add_days: Callable[[DataFrame], DataFrame],
    kernel: sweeps.Kernel,
    result_columns: Sequence[str],
) -> DataFrame:
    """Apply an ``operators.sweeps`` kernel to each group's dated calls, returning a few rows per group.

    ``add_days`` transforms calls into the kernel's input rows. Calls in non-skewed groups are shuffled with
    their bitmasks. Calls in hot groups are pre-aggregated per day and second, then partitioned by day, so no
    task receives an unbounded timeline.
    """
    group_keys = hot_groups.drop("nb_calls").columns
    hot_keys, nb_hot_keys = materialize_and_measure(hot_groups, F.count("*"))
    non_skewed_calls = (
        join_lookup(calls, hot_keys, group_keys, "left_anti") if nb_hot_keys else calls
    )
    kernel_input = add_days(non_skewed_calls).selectExpr(
        "*", "1L AS weight", "0L AS shard"
    )
    if nb_hot_keys:
        hot_aggregates = _sum_by_day(
            add_days(join_lookup(calls, hot_keys, group_keys, "left_semi"))
        )
        kernel_input = kernel_input.unionByName(
            hot_aggregates.withColumn("shard", F.col("days"))
        )

    timeline_keys = [*group_keys, "period", "shard"]
    schema = StructType(
        [
            *(kernel_input.schema[key] for key in timeline_keys),
            *(StructField(name, LongType()) for name in result_columns),
        ]
    )
    # Sorting by a hash first lets the sort distinguish timelines without comparing their full keys.
    return (
        kernel_input.repartition(*timeline_keys)
        .sortWithinPartitions(F.xxhash64(*timeline_keys), *timeline_keys)
        .mapInArrow(
            partial(sweeps.sweep, keys=timeline_keys, kernel=kernel),
            schema.toNullable(),
        )
    )
