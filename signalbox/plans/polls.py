"""Parse, monitor and ingest raw realtime polls from ``trip_update_polls`` and ``alert_polls``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.jobs.poll_load import ingest_polls, build_poll_report
from signalbox.operators import snapshots
from signalbox.sources import polls
from signalbox.sources.store import open_store
from signalbox.sources.tables import read_table, read_tables


def _read_trip_update_documents(spark: SparkSession, location: str) -> DataFrame:
    return polls.scan_trip_update_feed(read_table(spark, location, "trip_update_polls"))


def _read_alert_documents(spark: SparkSession, location: str) -> DataFrame:
    return polls.scan_alert_feed(read_table(spark, location, "alert_polls"))


def _select_poll_status(documents: DataFrame) -> DataFrame:
    entity_count = F.array_size("entities").cast("bigint").alias("nb_entities")
    return documents.select("poll_id", "fetched_at", "status", entity_count)


def scan_trip_update_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return the validation status and entity count of each trip-update poll."""
    return _select_poll_status(_read_trip_update_documents(spark, location))


def scan_alert_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return the validation status and entity count of each alert poll."""
    return _select_poll_status(_read_alert_documents(spark, location))


def resolve_entities(spark: SparkSession, location: str) -> DataFrame:
    """Explode accepted trip-update polls into one row per entity, including entities without stop updates."""
    entities = _read_trip_update_documents(spark, location).select(
        "poll_id", F.posexplode("entities.tripUpdate")
    )
    return entities.select(
        "poll_id",
        (F.col("pos") + 1).cast("bigint").alias("entity_no"),
        F.col("col.trip.tripId").alias("trip_id"),
        F.coalesce(F.array_size("col.stopTimeUpdate"), F.lit(0))
        .cast("bigint")
        .alias("nb_stop_updates"),
    )


def trip_snapshot_headers(spark: SparkSession, location: str) -> DataFrame:
    """Extract the snapshot header of each accepted trip-update poll."""
    return snapshots.extract_snapshot_headers(
        _read_trip_update_documents(spark, location)
    )


def flatten_stop_updates(spark: SparkSession, location: str) -> DataFrame:
    """Flatten accepted trip-update polls into one row per stop update."""
    return snapshots.flatten_stop_updates(_read_trip_update_documents(spark, location))


def alert_snapshot_headers(spark: SparkSession, location: str) -> DataFrame:
    """Extract the snapshot header of each accepted alert poll."""
    return snapshots.extract_snapshot_headers(_read_alert_documents(spark, location))


def flatten_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Flatten accepted alert polls into alert rows with their cause and effect."""
    return snapshots.flatten_alerts(_read_alert_documents(spark, location)).drop(
        "fetched_at"
    )


def flatten_alert_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return the header, description and URL of each polled alert, per language."""
    return snapshots.flatten_alert_texts(_read_alert_documents(spark, location)).drop(
        "fetched_at"
    )


def flatten_alert_entities(spark: SparkSession, location: str) -> DataFrame:
    """Return the agencies, routes, stops and trips affected by each polled alert."""
    return snapshots.flatten_alert_entities(
        _read_alert_documents(spark, location)
    ).drop("fetched_at")


def flatten_alert_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the active periods of each polled alert."""
    return snapshots.flatten_alert_periods(_read_alert_documents(spark, location)).drop(
        "fetched_at"
    )


def snapshot_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the stop updates in each trip-update snapshot, including empty snapshots."""
    return snapshots.count_stop_updates(_read_trip_update_documents(spark, location))


def assign_snapshot_ids(spark: SparkSession, location: str) -> DataFrame:
    """Assign sequential IDs to each feed's accepted polls in fetch order, starting at 1."""
    return snapshots.assign_snapshot_ids(
        *read_tables(spark, location, "trip_update_polls", "alert_polls")
    )


def feed_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Report data age and the number of rejected, empty and repeated polls per feed and hour."""
    return snapshots.compute_feed_freshness(
        *read_tables(spark, location, "trip_update_polls", "alert_polls")
    )


def cancelled_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find fully cancelled runs and flag whether the feed later reinstated them."""
    return snapshots.find_cancelled_runs(
        _read_trip_update_documents(spark, location),
        read_table(spark, location, "trips"),
    )


def ingest_trip_updates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append the trip-update polls to their two tables and return a per-poll ingestion report."""
    store = open_store(spark, output)
    ingest_polls(
        store, snapshots.TRIP_UPDATES, read_table(spark, location, "trip_update_polls")
    )
    return build_poll_report(store.current(), snapshots.TRIP_UPDATES)


def ingest_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append the alert polls to their five tables and return a per-poll ingestion report."""
    store = open_store(spark, output)
    ingest_polls(store, snapshots.ALERTS, read_table(spark, location, "alert_polls"))
    return build_poll_report(store.current(), snapshots.ALERTS)
