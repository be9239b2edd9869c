"""Flatten poll documents (see ``sources.polls``) into snapshot tables and build polling reports.

A snapshot reuses its poll's id, so ids are stable across replays. Rejected polls produce no rows. Duplicates
and ids missing from the timetable are kept, because the history records the feed as received. Every row
includes the ``fetched_at`` of its poll.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.codes import TRIP_CANCELLED
from signalbox.functions.text import digest
from signalbox.functions.times import HOUR, decode_epoch, time_slot, utc_hour
from signalbox.operators.calls import with_trip
from signalbox.operators.ordered import Ordering
from signalbox.operators.relational import filter_not_null, union_all
from signalbox.sources.polls import is_accepted, scan_alert_feed, scan_trip_update_feed
from signalbox.sources.scratch import materialize

# Maps each multilingual alert field to its stored name.
TEXT_FIELDS = {"headerText": "header", "descriptionText": "description", "url": "url"}

_ALERT_BASE_COLUMNS = ("snapshot_id", "fetched_at", "alert_id")


def extract_snapshot_headers(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per accepted poll of either feed, including empty polls."""
    accepted = documents.filter(is_accepted())
    return accepted.select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        "feed_timestamp",
        *extra_columns,
    )


def flatten_stop_updates(documents: DataFrame) -> DataFrame:
    """Flatten trip-update polls to one row per stop update."""
    trips = documents.select(
        "poll_id", "fetched_at", F.inline(F.col("entities.tripUpdate"))
    )
    return trips.select(
        "poll_id", "fetched_at", "trip", F.inline("stopTimeUpdate")
    ).select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        F.col("trip.tripId").alias("trip_id"),
        F.col("trip.startTime").alias("trip_start_time"),
        F.col("trip.startDate").alias("trip_start_date"),
        F.col("stopId").alias("stop_id"),
        F.col("stopSequence").alias("stop_sequence"),
        F.col("scheduleRelationship").alias("schedule_relationship"),
        decode_epoch(F.col("arrival.time")).alias("arrival_time"),
        F.col("arrival.delay").alias("arrival_delay"),
        decode_epoch(F.col("departure.time")).alias("departure_time"),
        F.col("departure.delay").alias("departure_delay"),
    )


def _explode_alerts(documents: DataFrame, *columns: Column | str) -> DataFrame:
    alerts = documents.select(
        F.col("poll_id").alias("snapshot_id"), "fetched_at", F.inline("entities")
    )
    return alerts.withColumnRenamed("id", "alert_id").select(
        *_ALERT_BASE_COLUMNS, *columns
    )


def flatten_alerts(documents: DataFrame) -> DataFrame:
    """Return the raw cause and effect of each entity in an alert poll, including entities with no alert."""
    return _explode_alerts(documents, "alert.cause", "alert.effect")


def flatten_alert_texts(documents: DataFrame) -> DataFrame:
    """Return one row per translation of an alert's header, description or URL."""
    fields = [
        F.struct(F.lit(name).alias("field_name"), F.col(f"alert.{field}.translation"))
        for field, name in TEXT_FIELDS.items()
    ]
    return (
        _explode_alerts(documents, F.inline(F.array(*fields)))
        .select(*_ALERT_BASE_COLUMNS, "field_name", F.inline("translation"))
        .withColumnRenamed("text", "text_value")
    )


def flatten_alert_entities(documents: DataFrame) -> DataFrame:
    """Return one row per informed entity of an alert: an agency, route, stop, trip or combination of these."""
    return _explode_alerts(documents, F.inline("alert.informedEntity")).select(
        *_ALERT_BASE_COLUMNS,
        F.col("agencyId").alias("agency_id"),
        F.col("routeId").alias("route_id"),
        F.col("stopId").alias("stop_id"),
        F.col("trip.tripId").alias("trip_id"),
    )


def flatten_alert_periods(documents: DataFrame) -> DataFrame:
    """Return one row per active period of an alert, in epoch seconds. A null bound means open-ended."""
    return _explode_alerts(documents, F.inline("alert.activePeriod")).select(
        *_ALERT_BASE_COLUMNS,
        decode_epoch(F.col("start")).alias("start_time"),
        decode_epoch(F.col("end")).alias("end_time"),
    )


@dataclass(frozen=True)
class DetailTable:
    """A feed's detail table: its name, flatten function and row count column in reports."""

    table: str
    flatten: Callable[[DataFrame], DataFrame]
    counter: str


@dataclass(frozen=True)
class RealtimeFeed:
    """A realtime feed's poll reader and target tables."""

    name: str
    scan: Callable[[DataFrame], DataFrame]
    header_table: str
    details: tuple[DetailTable, ...]
    quarantine_table: str

    @property
    def tables(self) -> list[str]:
        return [self.header_table, *(detail.table for detail in self.details)]


TRIP_UPDATES = RealtimeFeed(
    "trip_updates",
    scan_trip_update_feed,
    header_table="realtime_snapshots",
    details=(
        DetailTable("realtime_stop_updates", flatten_stop_updates, "nb_stop_updates"),
    ),
    quarantine_table="rejected_trip_update_polls",
)
ALERTS = RealtimeFeed(
    "alerts",
    scan_alert_feed,
    header_table="realtime_alert_snapshots",
    details=(
        DetailTable("realtime_alerts", flatten_alerts, "nb_alerts"),
        DetailTable("realtime_alert_texts", flatten_alert_texts, "nb_texts"),
        DetailTable("realtime_alert_entities", flatten_alert_entities, "nb_entities"),
        DetailTable("realtime_alert_periods", flatten_alert_periods, "nb_periods"),
    ),
    quarantine_table="rejected_alert_polls",
)
FEEDS = {feed.name: feed for feed in (TRIP_UPDATES, ALERTS)}


def count_snapshot_rows(
    parent_df: DataFrame,
    child_dfs: Mapping[str, DataFrame],
    join_keys: tuple[str, ...] = ("snapshot_id",),
) -> DataFrame:
    """Add one column per child table with its row count for each parent row, defaulting to 0."""
    tagged = union_all(
        df.select(*join_keys, F.lit(name).alias("counter"))
        for name, df in child_dfs.items()
    )
    counts = tagged.groupBy(*join_keys).agg(
        *(F.count_if(F.col("counter") == name).alias(name) for name in child_dfs)
    )
    return parent_df.join(counts, list(join_keys), "left").fillna(0, list(child_dfs))


def count_stop_updates(documents: DataFrame) -> DataFrame:
    """Return each accepted trip-update poll's header with ``nb_stop_updates``, without exploding the updates."""
    sizes = F.transform(
        "entities.tripUpdate.stopTimeUpdate",
        lambda updates: F.greatest(F.array_size(updates), F.lit(0)),
    )
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, size: acc + size)
    return extract_snapshot_headers(documents, total.alias("nb_stop_updates"))


def _union_feed_polls(
    trip_update_polls: DataFrame, alert_polls: DataFrame
) -> DataFrame:
    def summarize_polls(feed: RealtimeFeed, polls: DataFrame) -> DataFrame:
        summary_cols = {
            "feed": F.lit(feed.name),
            "nb_entities": F.array_size("entities"),
        }
        return feed.scan(polls).withColumns(summary_cols).drop("entities")

    return summarize_polls(TRIP_UPDATES, trip_update_polls).unionByName(
        summarize_polls(ALERTS, alert_polls)
    )


def assign_snapshot_ids(
    trip_update_polls: DataFrame, alert_polls: DataFrame
) -> DataFrame:
    """Number each feed's accepted polls from 1 in fetch order, partitioning the work by hour."""
    documents = _union_feed_polls(trip_update_polls, alert_polls)
    accepted = materialize(
        documents.filter(is_accepted()).select("feed", "poll_id", "fetched_at")
    )
    fetch_window = Ordering(
        ["feed"], ["fetched_at", "poll_id"], time_slot("fetched_at", HOUR)
    )
    return fetch_window.number(accepted, "snapshot_no")


def compute_feed_freshness(
    trip_update_polls: DataFrame, alert_polls: DataFrame
) -> DataFrame:
    """Return total, rejected, empty and duplicate poll counts and the maximum data age per feed and UTC hour."""
    age = F.try_subtract(F.unix_seconds("fetched_at"), "feed_timestamp")
    body_hash = F.when(is_accepted(), digest("body"))
    body_stats = (
        _union_feed_polls(trip_update_polls, alert_polls)
        .groupBy(
            "feed",
            utc_hour("fetched_at").alias("hour_start"),
            body_hash.alias("accepted_body"),
        )
        .agg(
            F.count("*").alias("nb_polls"),
            F.count_if(F.col("nb_entities") == 0).alias("nb_empty"),
            F.max(age).alias("age"),
        )
    )
    # Duplicate bodies are now reduced to one row per hour. Each body counts as new once, in its first hour.
    first_hour = F.min("hour_start").over(Window.partitionBy("feed", "accepted_body"))
    nb_new = (F.col("hour_start") == first_hour).cast("bigint")
    is_rejected = F.col("accepted_body").isNull()
    return (
        body_stats.withColumn(
            "nb_repeated", F.when(is_rejected, 0).otherwise(F.col("nb_polls") - nb_new)
        )
        .groupBy("feed", "hour_start")
        .agg(
            F.sum("nb_polls").alias("nb_polls"),
            F.sum(F.when(is_rejected, F.col("nb_polls")).otherwise(0)).alias(
                "nb_rejected"
            ),
            F.sum("nb_empty").alias("nb_empty"),
            F.sum("nb_repeated").alias("nb_repeated"),
            F.max("age").alias("max_age_seconds"),
        )
    )


def find_cancelled_runs(documents: DataFrame, trips: DataFrame) -> DataFrame:
    """Return cancelled runs, when they were first and last reported cancelled, and whether they were reinstated.

    A cancelled trip usually has no stop updates, so it does not appear in the snapshot tables.
    """
    is_cancelled = F.coalesce(
        F.col("scheduleRelationship").isin(*TRIP_CANCELLED), F.lit(False)
    )
    cancelled_at, running_at = (
        F.when(condition, F.col("fetched_at"))
        for condition in (is_cancelled, ~is_cancelled)
    )
    runs = (
        documents.select("fetched_at", F.inline("entities.tripUpdate.trip"))
        .groupBy(
            F.col("tripId").alias("trip_id"),
            F.col("startDate").alias("trip_start_date"),
        )
        .agg(
            F.min(cancelled_at).alias("first_cancelled_at"),
            F.max(cancelled_at).alias("last_cancelled_at"),
            F.coalesce(F.max(running_at) > F.max(cancelled_at), F.lit(False)).alias(
                "is_reinstated"
            ),
        )
    )
    return with_trip(
        filter_not_null(runs, "trip_id", "first_cancelled_at"),
        trips,
        "route_id",
        how="left",
    )
