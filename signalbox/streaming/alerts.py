"""Streaming alert tables. Like the delay tables, they keep their state in the store, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.functions.codes import is_late
from signalbox.functions.times import MICROS, MINUTE, time_slot, utc_date
from signalbox.jobs.derived import (
    DAY_PARTITION_COLUMN,
    list_day_partitions,
    run_partition_date,
    upsert,
)
from signalbox.operators.alerts import match_alert_observations, route_sightings
from signalbox.operators.calls import with_trip
from signalbox.operators.history import RUN_KEY
from signalbox.operators.relational import filter_not_null, union_all
from signalbox.session import cached, run_concurrently
from signalbox.sources.store import Transaction, Store, Version
from signalbox.streaming.runner import start_stream

ALERT_EPISODES = "alert_episodes"
DELAYS_WITH_ALERTS = "delays_with_alerts"
LATE_REPORTS = "late_reports"
ROUTE_SIGHTINGS = "route_sightings"


def merge_episodes(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each alert's intervals into episodes where they overlap or are at most ``gap_seconds`` apart.

    Intervals that start in the same ``gap_seconds`` time bucket always belong to the same episode, so they are
    pre-aggregated and the window function sorts at most one row per bucket for each alert.
    """
    episode_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("nb_snapshots").alias("nb_snapshots"),
        *(
            F.max(F.struct("last_seen", "last_snapshot_id", "last_effect"))[
                column
            ].alias(column)
            for column in ("last_snapshot_id", "last_effect")
        ),
    ]
    alert_window = Window.partitionBy("alert_id").orderBy("first_seen")
    prev_max_end = F.max(F.unix_micros("last_seen")).over(
        alert_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("alert_id", time_slot("first_seen", gap_seconds))
        .agg(*episode_aggs)
        .withColumn(
            "after_gap",
            F.unix_micros("first_seen") - prev_max_end > gap_seconds * MICROS,
        )
        .withColumn("episode", F.count_if("after_gap").over(alert_window))
        .groupBy("alert_id", "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )


def stream_alert_episodes(
    store: Store,
    alerts: DataFrame,
    gap_seconds: int = 150 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each alert's appearances in the feed into episodes. A late-arriving row can merge two episodes.

    The table is partitioned by last-seen date, so days too old for a batch to affect are not rewritten.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        affected_days = []
        if stored_days := txn.base.partitions(ALERT_EPISODES):
            lookback_start = F.timestamp_micros(
                F.unix_micros("first_seen") - gap_seconds * MICROS
            )
            first_day = batch.agg(
                F.min(utc_date(lookback_start)).cast("string")
            ).first()[0]
            affected_days = [
                day for day in stored_days if first_day and day >= first_day
            ]
            batch = union_all([batch, txn.read(ALERT_EPISODES, affected_days)])
        episodes = merge_episodes(batch, gap_seconds).withColumn(
            DAY_PARTITION_COLUMN, utc_date("last_seen")
        )
        txn.replace_partitions(
            ALERT_EPISODES, episodes, DAY_PARTITION_COLUMN, emptied=affected_days
        )

    intervals = alerts.select(
        "alert_id",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(1).alias("nb_snapshots"),
        F.col("snapshot_id").alias("last_snapshot_id"),
        F.col("effect").alias("last_effect"),
    )
    return start_stream(store, ALERT_EPISODES, intervals, process_batch, every)


def stream_delays_with_alerts(
    store: Store,
    stop_updates: DataFrame,
    alerts: DataFrame,
    trips: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of delayed runs joined to alerts seen on their route within an hour of a delay report.

    Either side of the join may arrive first, with unbounded lag. Both are stored partitioned by day, and new
    rows on each side are joined to the same and adjacent day partitions of the other.
    """
    delays = (
        filter_not_null(stop_updates, *RUN_KEY)
        .filter(is_late())
        .select(*RUN_KEY, "fetched_at", "arrival_delay")
    )
    route_alerts = route_sightings(alerts)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_delays, new_alerts = (
            filter_not_null(batch.select(df.columns), *df.columns)
            for df in (delays, route_alerts)
        )
        max_delays = new_delays.groupBy(*RUN_KEY, "fetched_at").agg(
            F.max("arrival_delay").alias("arrival_delay")
        )
        rows_by_table = {
            LATE_REPORTS: with_trip(max_delays, trips, "route_id"),
            ROUTE_SIGHTINGS: new_alerts.distinct(),
        }

        def append_to_table(name: str) -> DataFrame:
            return txn.append(
                name,
                rows_by_table[name].withColumn(
                    DAY_PARTITION_COLUMN, utc_date("fetched_at")
                ),
                DAY_PARTITION_COLUMN,
            )

        with cached(batch):
            reports, observations = run_concurrently(
                store.spark, append_to_table, rows_by_table
            )
        upsert(
            txn,
            DELAYS_WITH_ALERTS,
            _find_new_matches(txn.base, reports, observations),
            run_partition_date(),
            _aggregate_by_run_and_alert,
        )

    return start_stream(
        store,
        DELAYS_WITH_ALERTS,
        union_all([delays, route_alerts]),
        process_batch,
        every,
    )


def _find_new_matches(
    base_version: Version, reports: DataFrame, observations: DataFrame
) -> DataFrame:
    join_pairs = [(reports, observations)]
    if DELAYS_WITH_ALERTS in base_version.tables:
        join_pairs.append(
            (reports, base_version.read(ROUTE_SIGHTINGS, _get_adjacent_days(reports)))
        )
        join_pairs.append(
            (
                base_version.read(LATE_REPORTS, _get_adjacent_days(observations)),
                observations,
            )
        )
    matches = union_all(
        match_alert_observations(*pair, per=["alert_id"]) for pair in join_pairs
    ).filter("under_alert")
    return matches.withColumnsRenamed(
        {"fetched_at": "first_late_at", "arrival_delay": "max_delay"}
    )


def _get_adjacent_days(df: DataFrame) -> list[str]:
    with_offsets = df.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
    return list_day_partitions(
        with_offsets, F.date_add(DAY_PARTITION_COLUMN, F.col("shift"))
    )


def _aggregate_by_run_and_alert(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*RUN_KEY, "alert_id", "route_id").agg(
        F.min("first_late_at").alias("first_late_at"),
        F.max("max_delay").alias("max_delay"),
    )
