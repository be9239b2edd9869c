"""Tables derived from the timetable or the history, updated incrementally by daily partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import service_date
from signalbox.operators.history import RUN_KEY, latest_stop_updates
from signalbox.session import cached, integer_timestamps
from signalbox.sources.store import Transaction, Store

DATED_DEPARTURES = "dated_departures"
LATEST_STOP_UPDATES = "latest_stop_updates"

DAY_PARTITION_COLUMN = "day"

_UNDATED_BUCKETS = 64


def run_partition_date() -> Column:
    """Return a run's partition date: its service date if valid, otherwise an early-1970 date hashed from its key."""
    bucket = F.pmod(F.hash(*RUN_KEY), F.lit(_UNDATED_BUCKETS))
    return F.coalesce(service_date("trip_start_date"), F.date_from_unix_date(bucket))


def list_day_partitions(df: DataFrame, day: Column) -> list[str]:
    """Return the distinct values of ``day`` in ``df`` as partition names."""
    return [
        row.day
        for row in df.select(day.cast("string").alias("day")).distinct().collect()
    ]


def upsert(
    txn: Transaction,
    name: str,
    df: DataFrame,
    day: Column,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``df`` into a table partitioned by ``day``, rewriting only the affected partitions.

    ``merge`` must reduce its input to one row per key, preserve its columns, and give the same result however
    the input is batched. ``day`` must be determined by the key.
    """

    def write_partitions(merged_df: DataFrame) -> None:
        txn.replace_partitions(
            name, merged_df.withColumn(DAY_PARTITION_COLUMN, day), DAY_PARTITION_COLUMN
        )

    if not txn.base.partitions(name):
        write_partitions(merge(df))
        return
    with cached(merge(df)) as updates_df:
        existing_df = txn.read(name, list_day_partitions(updates_df, day)).drop(
            DAY_PARTITION_COLUMN
        )
        write_partitions(merge(updates_df.unionByName(existing_df)))


def merge_latest_stop_updates(store: Store, stop_updates_df: DataFrame) -> DataFrame:
    """Upsert stop updates into the table holding the latest state per run and stop, and return that table.

    An older poll never overwrites a newer one, so polls may arrive late, duplicated or batched in any way.
    """
    with store.change() as txn:
        upsert(
            txn,
            LATEST_STOP_UPDATES,
            stop_updates_df,
            run_partition_date(),
            latest_stop_updates,
        )
    return store.read(LATEST_STOP_UPDATES).drop(DAY_PARTITION_COLUMN)


def store_dated_departures(store: Store, departures_df: DataFrame) -> DataFrame:
    """Write and return dated departures, overwriting only the service date partitions present in the input.

    The data is too large to shuffle, so it is written with the partitioning produced by ``dated_departures``.
    """
    # Trip and stop ids rarely repeat within a file, so dictionary encoding would cost a lookup per row and save little.
    options = {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{col}": "false" for col in ("trip_id", "stop_id")
    }
    with integer_timestamps(store.spark), store.change() as txn:
        return txn.replace_partitions(
            DATED_DEPARTURES,
            departures_df,
            "service_date",
            options=options,
            arranged=True,
        )
