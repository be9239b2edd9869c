"""Append realtime polls to the snapshot tables, which are partitioned by the UTC date of the poll."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import utc_date
from signalbox.jobs.tables import create_tables
from signalbox.operators.relational import union_all
from signalbox.operators.snapshots import (
    ALERTS,
    RealtimeFeed,
    extract_snapshot_headers,
    count_snapshot_rows,
)
from signalbox.schemas import FETCH_DATE, REALTIME_TABLES
from signalbox.session import cached
from signalbox.sources.polls import STATUS_STORED, is_accepted
from signalbox.sources.store import Transaction, Store, Version


def stage_polls(txn: Transaction, feed: RealtimeFeed, polls: DataFrame) -> None:
    """Stage new polls in a transaction, writing accepted polls as snapshots and quarantining the rest.

    ``poll_id`` must be unique in ``polls``.
    """
    create_feed_tables(txn, feed)
    scanned = feed.scan(_filter_new_polls(polls, txn.base, feed))
    with cached(
        scanned.withColumn("body", F.when(~is_accepted(), F.col("body")))
    ) as documents:
        if not _update_id_ranges(txn, feed, documents):
            return
        flattened = {detail.table: detail.flatten(documents) for detail in feed.details}
        flattened[feed.header_table] = extract_snapshot_headers(documents)
        tables = {
            name: df.select(*REALTIME_TABLES[name].columns, _fetch_date())
            for name, df in flattened.items()
        }
        rejected = documents.filter(~is_accepted()).withColumnRenamed(
            "status", "reason"
        )
        tables[feed.quarantine_table] = rejected.select(
            "poll_id", "fetched_at", "reason", "body", _fetch_date()
        )
        txn.append_all(tables, FETCH_DATE)


def stage_snapshots(
    txn: Transaction, feed: RealtimeFeed, tables: Mapping[str, DataFrame]
) -> None:
    """Stage already flattened rows for a feed's tables, partitioned by their snapshot header's fetch date."""
    if feed.header_table in tables:
        headers = tables[feed.header_table]
        txn.append(feed.header_table, headers.select("*", _fetch_date()), FETCH_DATE)
        _update_id_ranges(
            txn, feed, headers.withColumnRenamed("snapshot_id", "poll_id")
        )
    for name in tables.keys() & {detail.table for detail in feed.details}:
        with_headers = tables[name].join(
            txn.read(feed.header_table), "snapshot_id", "left"
        )
        txn.append(
            name, with_headers.select(*tables[name].columns, _fetch_date()), FETCH_DATE
        )


def _fetch_date() -> Column:
    """Return a poll's partition date, defaulting to 1970-01-01 if ``fetched_at`` is null."""
    return utc_date(F.coalesce("fetched_at", F.timestamp_seconds(F.lit(0)))).alias(
        FETCH_DATE
    )


def _id_ranges_property(feed: RealtimeFeed) -> str:
    """Return the key of the store property that tracks the min and max poll id per day."""
    return f"polls.{feed.name}.ids_by_day"


def _update_id_ranges(txn: Transaction, feed: RealtimeFeed, polls: DataFrame) -> bool:
    """Extend the per-day id ranges to cover ``polls``. Return False if ``polls`` is empty."""
    id_ranges = dict(txn.base.properties.get(_id_ranges_property(feed), {}))
    daily_bounds = (
        polls.groupBy(_fetch_date().cast("string"))
        .agg(F.min("poll_id"), F.max("poll_id"))
        .collect()
    )
    for day, *ids in daily_bounds:
        ids += id_ranges.get(day, [])
        id_ranges[day] = [min(ids), max(ids)]
        txn.properties[_id_ranges_property(feed)] = id_ranges
    return bool(daily_bounds)


def _filter_new_polls(
    polls: DataFrame, version: Version, feed: RealtimeFeed
) -> DataFrame:
    """Drop polls that are already stored or quarantined, using the per-day id ranges to prune partitions."""
    id_ranges = version.properties.get(_id_ranges_property(feed))
    if not id_ranges:
        return polls
    map_entries = ", ".join(
        f"'{day}', array({low}L, {high}L)" for day, (low, high) in id_ranges.items()
    )
    matching_days_sql = f"map_keys(map_filter(map({map_entries}), (day, ids) -> poll_id BETWEEN ids[0] AND ids[1]))"
    days = [
        day
        for (day,) in polls.selectExpr(f"explode({matching_days_sql})")
        .distinct()
        .collect()
    ]
    stored = version.read(feed.header_table, days).select(
        F.col("snapshot_id").alias("poll_id")
    )
    return polls.join(
        stored.union(version.read(feed.quarantine_table, days).select("poll_id")),
        "poll_id",
        "left_anti",
    )


def create_feed_tables(txn: Transaction, feed: RealtimeFeed) -> None:
    """Create a feed's snapshot and quarantine tables if they don't exist."""
    create_tables(txn, feed.tables)
    quarantine_ddl = f"poll_id bigint, fetched_at timestamp, reason string, body string, {FETCH_DATE} date"
    txn.create(feed.quarantine_table, quarantine_ddl, FETCH_DATE)


def ingest_polls(store: Store, feed: RealtimeFeed, polls: DataFrame) -> None:
    """Ingest a batch of polls atomically across a feed's tables, skipping polls that are already stored."""
    with store.change() as txn:
        stage_polls(txn, feed, polls)


def build_poll_report(version: Version, feed: RealtimeFeed) -> DataFrame:
    """Return one row per ingested poll with its status and, for accepted polls, its row count per table."""
    headers = version.read(feed.header_table).select(
        "snapshot_id",
        "fetched_at",
        F.lit(STATUS_STORED).alias("status"),
        "feed_timestamp",
    )
    stored = count_snapshot_rows(
        headers, {detail.counter: version.read(detail.table) for detail in feed.details}
    )
    rejected = version.read(feed.quarantine_table).select(
        "poll_id", "fetched_at", F.col("reason").alias("status")
    )
    return union_all([stored.withColumnRenamed("snapshot_id", "poll_id"), rejected])


def build_alert_report(version: Version) -> DataFrame:
    """Return one row per stored alert and snapshot, with the snapshot timestamps and child table row counts."""
    alerts, *details = ALERTS.details
    with_headers = (
        version.read(ALERTS.header_table)
        .join(version.read(alerts.table), "snapshot_id")
        .drop(FETCH_DATE)
    )
    children = {detail.counter: version.read(detail.table) for detail in details}
    return count_snapshot_rows(
        with_headers, children, REALTIME_TABLES[alerts.table].key
    )
