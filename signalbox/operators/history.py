"""Maintain the append-only realtime histories: compaction, latest state and polling gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import MICROS, MINUTE, time_slot
from signalbox.operators.ordered import Ordering, integer_chunk_id, last_before
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    get_max_row_per_key,
    union_all,
)

RUN_KEY = ["trip_id", "trip_start_date"]
CALL_KEY = [*RUN_KEY, "stop_sequence"]

_CALL_STATE_COLUMNS = [
    "stop_id",
    "schedule_relationship",
    "arrival_time",
    "arrival_delay",
    "departure_time",
    "departure_delay",
]

# The latest poll takes precedence. The remaining columns are deterministic tie-breakers within a poll.
_RECENCY_ORDER = [
    "fetched_at",
    "snapshot_id",
    "arrival_delay",
    "departure_delay",
    "arrival_time",
    "departure_time",
    "schedule_relationship",
    "stop_id",
    "trip_start_time",
]


def latest_stop_updates(stop_updates: DataFrame) -> DataFrame:
    """Return the latest full row for each call. Reapplying it to its output plus new rows upserts those rows."""
    return get_max_row_per_key(
        filter_not_null(stop_updates, *CALL_KEY), CALL_KEY, _RECENCY_ORDER
    ).select(stop_updates.columns)


def compact_stop_updates(stop_updates: DataFrame) -> DataFrame:
    """Build a change log by collapsing consecutive polls that report the same state for a call into one row."""
    order_columns = ["fetched_at", "snapshot_id", *_CALL_STATE_COLUMNS]
    updates = filter_not_null(stop_updates, *CALL_KEY)
    call_window = Ordering(
        CALL_KEY, order_columns, time_slot("fetched_at", MINUTE)
    ).fitted_to(updates)
    # Chunking cannot split identical rows, so pre-aggregate duplicates into counts when a call key is skewed.
    is_balanced = call_window.chunk is None
    reports = (
        updates.withColumn("copies", F.lit(1))
        if is_balanced
        else count_by(updates, [*CALL_KEY, *order_columns], "copies")
    )
    return (
        call_window.number_stretches(reports, "version_no", _CALL_STATE_COLUMNS)
        .groupBy(*CALL_KEY, "version_no", *_CALL_STATE_COLUMNS)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.sum("copies").alias("nb_rows"),
        )
    )


def find_polling_gaps(
    stop_updates: DataFrame,
    alerts: DataFrame,
    trip_update_limit: int = 900,
    alert_limit: int = 5400,
) -> DataFrame:
    """Find gaps between consecutive fetches in each feed's history that exceed its limit, given in seconds."""

    # Slots are as long as the limit, so no gap fits inside one and only each slot's first and last fetch matter.
    def aggregate_by_slot(
        feed: str, history: DataFrame, limit_seconds: int
    ) -> DataFrame:
        return (
            history.groupBy(time_slot("fetched_at", limit_seconds).alias("slot"))
            .agg(
                F.min("fetched_at").alias("gap_end"),
                F.max("fetched_at").alias("last_fetch"),
            )
            .withColumns({"feed": F.lit(feed), "limit": F.lit(limit_seconds * MICROS)})
        )

    slots = union_all(
        [
            aggregate_by_slot("trip_updates", stop_updates, trip_update_limit),
            aggregate_by_slot("alerts", alerts, alert_limit),
        ]
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        Ordering(["feed"], ["slot"], integer_chunk_id("slot"))
        .scan(slots, gap_start=last_before(F.col("last_fetch")))
        .filter(gap_micros > F.col("limit"))
        .select(
            "feed",
            "gap_start",
            "gap_end",
            floor_div(gap_micros, MICROS).alias("gap_seconds"),
        )
    )
