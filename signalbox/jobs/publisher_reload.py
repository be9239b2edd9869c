"""Maintain each publisher's current timetable as deliveries arrive, either separately or merged into one network."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.operators.calls import with_station
from signalbox.operators.constraints import check_files
from signalbox.operators.relational import (
    count_by,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from signalbox.schemas import FEED_TABLES
from signalbox.session import cached, run_concurrently
from signalbox.sources.feed_csv import (
    cast_to_schema,
    get_delivery_metadata,
    parse_feed_records,
)
from signalbox.sources.scratch import materialize
from signalbox.sources.store import Store, Version, bucket_name
from signalbox.sources.tables import CURRENT_DELIVERIES

# Columns whose ids are scoped to a single delivery.
LOCAL_ID_COLUMNS = (
    *(
        "agency_id",
        "service_id",
        "route_id",
        "stop_id",
        "parent_station",
        "zone_id",
        "trip_id",
        "block_id",
    ),
    *(
        "shape_id",
        "record_id",
        "from_stop_id",
        "to_stop_id",
        "from_trip_id",
        "to_trip_id",
    ),
)

# Stored rows are looked up by bucket, so a store must be rebuilt if this number changes.
PUBLISHER_BUCKETS = 32

_RECENCY_COLUMNS = ["published_at", "delivery_id"]
_PREFIX_ESCAPES = {"%": "%25", ":": "%3A"}


def reload_deliveries(store: Store, feed_files: DataFrame) -> None:
    """Replace each publisher's rows in all ten tables with its latest valid delivery, if newer than the stored one.

    Deliveries that are outdated or contain an invalid file are ignored, so arrival order doesn't matter.

    While a store has no more publishers than buckets, each delivery gets its own partitions, and a replacement
    touches no other publisher's files. Beyond that, new deliveries share a fixed number of buckets to bound the
    partition count. A replacement then rewrites one bucket, preserving the other publishers' rows in it.
    """
    with store.change() as txn:
        txn.create(
            CURRENT_DELIVERIES,
            "publisher string, published_at timestamp, delivery_id bigint",
        )
        for table in FEED_TABLES.values():
            txn.create(
                table.name,
                f"delivery_id bigint, publisher string, {table.ddl}",
                "delivery_id",
            )

        current = txn.read(CURRENT_DELIVERIES)
        with _select_latest_valid_deliveries(
            feed_files, _filter_newer_deliveries(feed_files, current)
        ) as (updates, records):
            if updates.isEmpty():
                return
            latest = get_max_row_per_key(
                union_all([current, updates]), ["publisher"], _RECENCY_COLUMNS
            )
            use_buckets = (
                txn.replace(CURRENT_DELIVERIES, latest).count() > PUBLISHER_BUCKETS
            )
            outdated = _list_unbucketed_deliveries(
                txn.base, join_lookup(current, updates, "publisher", "left_semi")
            )
            bucket = bucket_name("publisher", PUBLISHER_BUCKETS)
            affected_buckets = (
                [row[0] for row in updates.select(bucket).distinct().collect()]
                if use_buckets
                else []
            )

            def reload_table(name: str) -> None:
                new_rows = cast_to_schema(records, FEED_TABLES[name])
                if use_buckets:
                    unchanged = join_lookup(
                        txn.read(name, affected_buckets),
                        updates,
                        "publisher",
                        "left_anti",
                    )
                    txn.replace_buckets(
                        name,
                        union_all([new_rows, unchanged]),
                        bucket,
                        [*outdated, *affected_buckets],
                    )
                else:
                    txn.replace_partitions(name, new_rows, "delivery_id", outdated)

            run_concurrently(store.spark, reload_table, FEED_TABLES)


def summarize_current_timetables(version: Version) -> DataFrame:
    """Return each publisher's current ``delivery_id`` and row count (``nb_rows``) for each of the ten tables."""
    stored = union_all(
        version.read(name).select("publisher", F.lit(name).alias("table_name"))
        for name in FEED_TABLES
    )
    return (
        version.read(CURRENT_DELIVERIES)
        .select(
            "publisher",
            F.explode(F.lit(list(FEED_TABLES))).alias("table_name"),
            "delivery_id",
        )
        .join(count_by(stored, stored.columns, "nb_rows"), stored.columns, "left")
        .fillna(0, "nb_rows")
    )


def merge_deliveries(store: Store, feed_files: DataFrame) -> None:
    """Overwrite the store's timetable with a network merged from every publisher's latest valid delivery.

    Each id is prefixed with its publisher and a colon, so keys stay unique, joins never match across publishers,
    and every timetable analysis works on the store. Other values are unchanged, and orphan rows are kept.
    """
    prefix = F.col("publisher")
    for char, escaped in _PREFIX_ESCAPES.items():
        prefix = F.replace(prefix, F.lit(char), F.lit(escaped))

    def prefix_local_id(column: str) -> Column:
        return (
            F.concat(prefix, F.lit(":"), column).alias(column)
            if column in LOCAL_ID_COLUMNS
            else F.col(column)
        )

    with store.change() as txn, _select_latest_valid_deliveries(
        feed_files, get_delivery_metadata(feed_files)
    ) as (_, records):

        def overwrite_table(name: str) -> None:
            table = FEED_TABLES[name]
            txn.replace(
                name,
                cast_to_schema(records, table).select(
                    *map(prefix_local_id, table.columns)
                ),
            )

        run_concurrently(store.spark, overwrite_table, FEED_TABLES)


def summarize_merged_trips(version: Version) -> DataFrame:
    """Return each merged trip's publisher, agency and counts of calls, stations, calendar exceptions and transfers."""
    names = ("trips", "routes", "stop_times", "stops", "calendar_dates", "transfers")
    trips, routes, stop_times, stops, calendar_dates, transfers = map(
        version.read, names
    )
    publisher = F.substring_index("trip_id", ":", 1)
    for char, escaped in reversed(_PREFIX_ESCAPES.items()):
        publisher = F.replace(publisher, F.lit(escaped), F.lit(char))

    station_calls = count_by(
        with_station(stop_times, stops, "left"), ["trip_id", "station_id"], "nb_calls"
    )
    transfer_trips = transfers.select(
        F.explode(F.array_distinct(F.array("from_trip_id", "to_trip_id"))).alias(
            "trip_id"
        )
    )
    counts = (
        union_all([station_calls, transfer_trips])
        .groupBy("trip_id")
        .agg(
            F.sum("nb_calls").alias("nb_calls"),
            F.count("station_id").alias("nb_stations"),
            F.count_if(F.col("nb_calls").isNull()).alias("nb_transfers"),
        )
    )
    enriched = join_lookup(
        trips.join(counts, "trip_id", "left"),
        routes.select("route_id", "agency_id"),
        "route_id",
    )
    enriched = join_lookup(
        enriched,
        count_by(calendar_dates, ["service_id"], "nb_exceptions"),
        "service_id",
    )
    return enriched.select(
        publisher.alias("publisher"),
        *("trip_id", "route_id", "service_id", "block_id", "agency_id"),
        *("nb_calls", "nb_stations", "nb_exceptions", "nb_transfers"),
    ).fillna(0)


@contextmanager
def _select_latest_valid_deliveries(
    feed_files: DataFrame, offered: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the latest valid delivery per publisher in ``offered``, and their records with ``publisher`` added."""
    files = join_lookup(
        feed_files, offered, "delivery_id", "left_semi"
    ).sortWithinPartitions("file_name")
    with cached(parse_feed_records(files)) as records:
        valid = join_lookup(
            offered,
            check_files(records).filter("fault IS NOT NULL"),
            "delivery_id",
            "left_anti",
        )
        latest = materialize(
            get_max_row_per_key(valid, ["publisher"], _RECENCY_COLUMNS)
        )
        yield latest, join_lookup(
            records, latest.select("delivery_id", "publisher"), "delivery_id", "inner"
        )


def _filter_newer_deliveries(feed_files: DataFrame, current: DataFrame) -> DataFrame:
    stored = current.select("publisher", F.struct(*_RECENCY_COLUMNS).alias("stored"))
    is_newer = F.col("stored").isNull() | (
        F.struct(*_RECENCY_COLUMNS) > F.col("stored")
    )
    return (
        join_lookup(get_delivery_metadata(feed_files), stored, "publisher")
        .filter(is_newer)
        .drop("stored")
    )


def _list_unbucketed_deliveries(version: Version, deliveries: DataFrame) -> list[str]:
    """Return the ids of the given deliveries that are stored in their own partitions rather than in buckets."""
    partitions = {
        partition for name in FEED_TABLES for partition in version.partitions(name)
    }
    ids = deliveries.select(F.col("delivery_id").cast("string").alias("id"))
    return [row.id for row in ids.filter(F.col("id").isin(partitions)).collect()]
