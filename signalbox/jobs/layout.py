"""Cluster tables for data skipping, so that a lookup reads only a few files.

A Parquet file is skipped when its min/max range excludes the lookup value. Sorting gives narrow ranges for only
one column. To cluster on several, each column after the first is split into quantile buckets, and the rows in
each combination of buckets are sorted by the first column. With two columns, a lookup on either reads about the
square root of the number of files. Bloom filters then prune most of the remaining files.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.operators.relational import count_by, union_all
from signalbox.operators.snapshots import RealtimeFeed
from signalbox.schemas import FETCH_DATE
from signalbox.session import run_concurrently
from signalbox.sources.store import Transaction, Store, Version

# Lookup columns for each table, in priority order.
LOOKUP_COLUMNS = {
    "stop_times": ("trip_id", "stop_id"),
    "trips": ("route_id", "service_id"),
    "calendar_dates": ("service_id", "date"),
    "stops": ("stop_name",),
    "stop_update_history": ("trip_id", "stop_id", "snapshot_id"),
    "alert_texts": ("alert_id",),
    "alert_entities": ("route_id", "stop_id"),
    "realtime_stop_updates": ("trip_id", "stop_id", "snapshot_id"),
    "realtime_alert_texts": ("alert_id",),
    "realtime_alert_entities": ("route_id", "stop_id"),
    "realtime_snapshots": ("snapshot_id",),
    "realtime_alert_snapshots": ("snapshot_id",),
    "realtime_alerts": ("snapshot_id",),
    "realtime_alert_periods": ("snapshot_id",),
    "rejected_trip_update_polls": ("poll_id",),
    "rejected_alert_polls": ("poll_id",),
}

_SAMPLE_ROWS_PER_BUCKET = 200
_MIN_FILES = 32
_MIN_ROWS_PER_FILE = 16_000
_MAX_ROWS_PER_FILE = 8_000_000


def cluster(
    df: DataFrame,
    columns: Sequence[str],
    rows_per_file: int | None = None,
    group_columns: Sequence[str] = (),
    num_groups: int = 1,
) -> DataFrame:
    """Range-partition and sort ``df`` so that each partition covers a narrow range of all ``columns``.

    If ``group_columns`` is given, each of the ``num_groups`` groups is clustered separately.
    """
    num_rows = df.count()
    rows_per_file = rows_per_file or min(
        max(num_rows // _MIN_FILES, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
    num_files = max(1, math.ceil(num_rows / rows_per_file))
    num_buckets = math.floor((num_files / num_groups) ** (1 / len(columns)) + 1e-9)

    bucket_exprs = []
    if num_buckets > 1 and len(columns) > 1:
        # The sample is only used to pick bucket boundaries, and its size is determined by the number of buckets.
        fraction = min(1.0, _SAMPLE_ROWS_PER_BUCKET * num_buckets / num_rows)
        sample = df.select(*columns[1:]).sample(fraction, seed=0).collect()
        for column in columns[1:]:
            values = sorted(row[column] for row in sample if row[column] is not None)
            boundaries = sorted(
                {
                    values[len(values) * i // num_buckets]
                    for i in range(1, num_buckets)
                    if values
                }
            )
            bucket_exprs.append(_range_bucket(F.col(column), boundaries))

    # The trailing salt key lets skewed values and heavily duplicated rows spread across multiple files.
    salted_df = df.withColumn("_salt", F.monotonically_increasing_id() % num_files)
    partitioned_df = salted_df.repartitionByRange(
        num_files, *group_columns, *bucket_exprs, *columns, "_salt"
    )
    return partitioned_df.drop("_salt").sortWithinPartitions(
        *group_columns, *bucket_exprs, *columns
    )


def _range_bucket(
    value: Column, boundaries: Sequence[object], offset: int = 0
) -> Column:
    """Find the bucket index (the number of boundaries <= ``value``) by binary search. Nulls go in the lowest bucket."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_bucket = _range_bucket(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value >= boundaries[mid], upper_bucket).otherwise(
        _range_bucket(value, boundaries[:mid], offset)
    )


def write_clustered(
    store: Store,
    tables: Mapping[str, DataFrame] | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write tables clustered by their lookup columns, atomically replacing the stored versions.

    If ``tables`` is omitted, the store's existing tables are rewritten. For realtime tables, only daily partitions
    with new rows are rewritten, which also compacts the small files left by streaming. Streams may keep running.
    """
    with store.change() as txn:

        def rewrite_table(name: str) -> None:
            if tables is None and txn.base.tables[name].partition_by:
                _compact_partitions(
                    txn, name, txn.base.uncompacted_partitions(name), rows_per_file
                )
            else:
                df = txn.read(name) if tables is None else tables[name]
                txn.replace(
                    name,
                    cluster(df, LOOKUP_COLUMNS[name], rows_per_file),
                    options=_bloom_filter_options(name),
                )

        run_concurrently(
            store.spark,
            rewrite_table,
            txn.base.tables.keys() & LOOKUP_COLUMNS if tables is None else tables,
        )


def compact_closed_days(
    store: Store, feed: RealtimeFeed, rows_per_file: int | None = None
) -> None:
    """Compact each uncompacted daily partition before the feed's latest into a single clustered folder.

    Rows are unchanged, and polls may be ingested concurrently. A partition that receives a late poll is
    compacted again on the next run.
    """
    with store.change() as txn:
        latest_day = max(txn.base.partitions(feed.header_table), default=None)

        def compact_table(name: str) -> None:
            closed_days = {
                day for day in txn.base.uncompacted_partitions(name) if day < latest_day
            }
            _compact_partitions(txn, name, closed_days, rows_per_file)

        if latest_day:
            run_concurrently(
                store.spark,
                compact_table,
                txn.base.tables.keys() & {*feed.tables, feed.quarantine_table},
            )


def _compact_partitions(
    txn: Transaction, name: str, partitions: Collection[str], rows_per_file: int | None
) -> None:
    if partitions:
        df = txn.read(name, partitions)
        partition_by = txn.base.tables[name].partition_by
        clustered_df = cluster(
            df, LOOKUP_COLUMNS[name], rows_per_file, [partition_by], len(partitions)
        )
        txn.compact(name, clustered_df, _bloom_filter_options(name))


def _bloom_filter_options(name: str) -> dict[str, str]:
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in LOOKUP_COLUMNS[name]
    }
    return options | {"parquet.bloom.filter.adaptive.enabled": "true"}


def _count_rows_per_lookup_value(
    version: Version, table_names: Sequence[str], *group_columns: str
) -> DataFrame:
    """Count the rows for each ``value`` of each table's lookup columns, returning the count as ``weight``."""
    values_df = union_all(
        version.read(name)
        .select(
            *group_columns,
            *(F.col(column).cast("string") for column in LOOKUP_COLUMNS[name]),
        )
        .unpivot(list(group_columns), None, "lookup_column", "value")
        .withColumn("table_name", F.lit(name))
        for name in table_names
    )
    return count_by(values_df, values_df.columns, "weight")


def build_daily_lookup_report(
    version: Version, table_names: Sequence[str]
) -> DataFrame:
    """Report the row count, distinct count and most frequent value per realtime table, lookup column and day."""
    most_frequent = F.min(
        F.when(
            F.col("value").isNotNull(),
            F.struct((-F.col("weight")).alias("rank"), "value"),
        )
    )
    return (
        _count_rows_per_lookup_value(version, table_names, FETCH_DATE)
        .groupBy("table_name", "lookup_column", FETCH_DATE)
        .agg(
            F.sum("weight").alias("nb_rows"),
            F.count("value").alias("nb_values"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_rows"),
        )
    )


def build_lookup_report(version: Version, table_names: Sequence[str]) -> DataFrame:
    """Report the row count, distinct count and maximum rows per lookup for each table and lookup column."""
    key_columns = ["table_name", "lookup_column"]
    pairs = [(name, column) for name in table_names for column in LOOKUP_COLUMNS[name]]
    stats_df = (
        _count_rows_per_lookup_value(version, table_names)
        .groupBy(key_columns)
        .agg(
            F.sum("weight").alias("nb_rows"),
            F.count("value").alias("nb_values"),
            F.max(F.when(F.col("value").isNotNull(), F.col("weight"))).alias(
                "largest_lookup"
            ),
        )
    )
    stacked_pairs = F.stack(
        F.lit(len(pairs)), *(F.lit(item) for pair in pairs for item in pair)
    )
    return (
        version.store.spark.range(1)
        .select(stacked_pairs.alias(*key_columns))
        .join(stats_df, key_columns, "left")
        .fillna(0)
    )
