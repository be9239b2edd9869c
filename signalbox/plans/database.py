"""Build the database, optimize its file layout and compact its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs import (
    derived,
    feed_export,
    layout,
    poll_load,
    rebuild,
    run_mart,
    tables,
)
from signalbox.operators import history
from signalbox.operators.snapshots import FEEDS, flatten_stop_updates
from signalbox.schemas import FEED_TABLES, TABLES
from signalbox.sources.polls import scan_trip_update_feed
from signalbox.sources.store import open_store
from signalbox.sources.tables import (
    read_all_tables,
    read_tables_by_name,
    read_table,
    read_tables,
)

STOP_UPDATE_CHANGES = "stop_update_changes"


def rebuild_database(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build all 17 tables from raw deliveries and polls, register them as SQL views and return row counts."""
    inputs = read_tables(
        spark, location, "feed_files", "trip_update_polls", "alert_polls"
    )
    return rebuild.rebuild_database(open_store(spark, output), *inputs)


def create_tables(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create any of the 17 tables missing from the store, seeding each from its Parquet table if one exists."""
    store = open_store(spark, output)
    with store.change() as transaction:
        missing_names = TABLES.keys() - transaction.base.tables.keys()
        tables.create_tables(transaction)
        source_tables = read_all_tables(spark, location)
        seed_tables = {
            name: source_tables[name].select(TABLES[name].columns)
            for name in missing_names & source_tables.keys()
        }
        transaction.append_all(
            {name: source_tables[name] for name in seed_tables.keys() & FEED_TABLES}
        )
        for feed in FEEDS.values():
            poll_load.stage_snapshots(transaction, feed, seed_tables)
    return tables.count_table_rows(store.current())


def write_table(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    table: str = "stop_times",
) -> DataFrame:
    """Copy a table into the store, atomically overwriting any existing data, and return the stored rows."""
    store = open_store(spark, output)
    with store.change() as transaction:
        transaction.replace(table, read_table(spark, location, table))
    return store.read(table)


def write_clustered(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Cluster the large tables so that common lookups scan few files, and return a lookup report."""
    table_names = [
        "stop_times",
        "trips",
        "calendar_dates",
        "stops",
        "stop_update_history",
        "alert_history",
    ]
    inputs = read_tables_by_name(spark, location, table_names)
    alerts = inputs.pop("alert_history")
    for array_column in ("texts", "entities"):
        inputs[f"alert_{array_column}"] = alerts.select(
            "snapshot_id", "alert_id", F.inline(array_column)
        )
    store = open_store(spark, output)
    layout.write_clustered(store, inputs)
    return layout.build_lookup_report(store.current(), list(inputs))


def merge_latest_stop_updates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert each call's latest state, first from the history and then from the landed polls."""
    store = open_store(spark, output)
    stop_updates, polls = read_tables(
        spark, location, "stop_update_history", "trip_update_polls"
    )
    derived.merge_latest_stop_updates(store, stop_updates)
    return derived.merge_latest_stop_updates(
        store, flatten_stop_updates(scan_trip_update_feed(polls))
    )


def compact_stop_updates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store the history as a change log, collapsing consecutive duplicate updates."""
    change_log = history.compact_stop_updates(
        read_table(spark, location, "stop_update_history")
    )
    with open_store(spark, output).change() as transaction:
        return transaction.replace(STOP_UPDATE_CHANGES, change_log)


def run_performance_mart(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Refresh and return the data mart of schedule, delay and alert metrics per train run."""
    table_names = (
        "stop_update_history",
        "alert_history",
        "trips",
        "calendar_dates",
        "stop_times",
    )
    return run_mart.refresh_run_mart(
        open_store(spark, output), *read_tables(spark, location, *table_names)
    )


def export_consistent_feed(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the timetable as a CSV feed without orphan rows, and count the exported and excluded rows."""
    store = open_store(spark, output)
    feed_export.export_feed(
        store,
        read_tables_by_name(spark, location, list(feed_export.EXPORT_FOREIGN_KEYS)),
    )
    return feed_export.build_export_report(store.current())
