"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same ``output`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs.derived import DAY_PARTITION_COLUMN
from signalbox.jobs.layout import build_daily_lookup_report
from signalbox.jobs.poll_load import build_alert_report
from signalbox.operators.snapshots import ALERTS, TRIP_UPDATES
from signalbox.session import run_concurrently
from signalbox.sources.store import open_store
from signalbox.sources.tables import read_table, stop_update_history, stream_table
from signalbox.streaming import alerts, delays
from signalbox.streaming.snapshots import stream_polls


def stream_trip_updates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append landed polls to the trip-update history and return the history."""
    store = open_store(spark, output)
    stream_polls(
        store, TRIP_UPDATES, stream_table(spark, location, "trip_update_polls")
    )
    return stop_update_history(store.current())


def stream_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append landed polls to the five alert tables and summarize every stored alert."""
    store = open_store(spark, output)
    stream_polls(store, ALERTS, stream_table(spark, location, "alert_polls"))
    return build_alert_report(store.current())


def maintain_live_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Ingest both feeds while compacting completed day partitions, and return a daily lookup report."""
    store = open_store(spark, output)
    feeds_by_table = {"trip_update_polls": TRIP_UPDATES, "alert_polls": ALERTS}

    def ingest_feed(table_name: str) -> None:
        stream_polls(
            store,
            feeds_by_table[table_name],
            stream_table(spark, location, table_name),
            compact=True,
        )

    run_concurrently(spark, ingest_feed, feeds_by_table)
    table_names = [
        "realtime_stop_updates",
        "realtime_alert_texts",
        "realtime_alert_entities",
    ]
    return build_daily_lookup_report(store.current(), table_names)


def stream_current_delays(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each run's next stop and current delay."""
    store = open_store(spark, output)
    delays.stream_current_delays(
        store, stream_table(spark, location, "stop_update_history")
    )
    return store.read(delays.CURRENT_DELAYS).drop(DAY_PARTITION_COLUMN, "snapshot_id")


def stream_delay_windows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Aggregate network-wide delays over 30-minute windows that slide every 10 minutes."""
    store = open_store(spark, output)
    delays.stream_delay_windows(
        store, stream_table(spark, location, "stop_update_history")
    )
    return store.read(delays.DELAY_WINDOWS).drop(DAY_PARTITION_COLUMN, "total_delay")


def stream_route_delays(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Compute hourly delay metrics per route directly from landed polls."""
    store = open_store(spark, output)
    polls = stream_table(spark, location, "trip_update_polls")
    delays.stream_route_delays(store, polls, read_table(spark, location, "trips"))
    return store.read(delays.ROUTE_DELAYS).drop(DAY_PARTITION_COLUMN)


def stream_distinct_updates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each call's stop updates across polls."""
    store = open_store(spark, output)
    delays.stream_distinct_updates(
        store, stream_table(spark, location, "stop_update_history")
    )
    return store.read(delays.DISTINCT_UPDATES).drop(DAY_PARTITION_COLUMN)


def stream_alert_episodes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Sessionize each alert's history into episodes with first-seen and last-seen times."""
    store = open_store(spark, output)
    alerts.stream_alert_episodes(store, stream_table(spark, location, "alert_history"))
    return store.read(alerts.ALERT_EPISODES).drop(
        DAY_PARTITION_COLUMN, "last_snapshot_id"
    )


def stream_delays_with_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Join the stop-update and alert streams to match late runs with alerts that may explain them."""
    store = open_store(spark, output)
    history_streams = (
        stream_table(spark, location, name)
        for name in ("stop_update_history", "alert_history")
    )
    alerts.stream_delays_with_alerts(
        store, *history_streams, read_table(spark, location, "trips")
    )
    return store.read(alerts.DELAYS_WITH_ALERTS).drop(DAY_PARTITION_COLUMN)
