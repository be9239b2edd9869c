"""Streaming delay tables.

Polls can arrive days late and none may be dropped, so there is no watermark that would let Spark evict
streaming state. The state is kept in the tables instead: each micro-batch is aggregated and upserted into the
affected day partitions. Memory use stays constant however long a stream runs, and a late-arriving row costs
one partition rewrite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.functions.codes import is_late
from signalbox.functions.numbers import invert_sort_order
from signalbox.functions.times import utc_date, utc_hour
from signalbox.jobs.derived import (
    DAY_PARTITION_COLUMN,
    list_day_partitions,
    run_partition_date,
    upsert,
)
from signalbox.operators.calls import with_trip
from signalbox.operators.history import CALL_KEY, RUN_KEY
from signalbox.operators.relational import (
    filter_not_null,
    get_max_row_per_key,
    join_lookup,
)
from signalbox.operators.snapshots import flatten_stop_updates
from signalbox.session import cached
from signalbox.sources.polls import scan_trip_update_feed
from signalbox.sources.store import Transaction, Store
from signalbox.sources.tables import repartition_small_scan
from signalbox.streaming.runner import start_stream

CURRENT_DELAYS = "current_delays"
DELAY_WINDOWS = "delay_windows"
ROUTE_DELAYS = "route_delays"
DISTINCT_UPDATES = "distinct_updates"

_DEDUP_COLUMNS = [
    *CALL_KEY,
    "stop_id",
    "schedule_relationship",
    "arrival_delay",
    "departure_delay",
]


def _delay() -> Column:
    return F.coalesce("arrival_delay", "departure_delay")


def _aggregate_columns(
    agg_func: Callable[[str], Column], *columns: str
) -> list[Column]:
    return [agg_func(column).alias(column) for column in columns]


def stream_current_delays(
    store: Store, stop_updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per run with the next stop and delay from its latest poll, and its maximum delay so far."""

    def get_latest_per_run(df: DataFrame) -> DataFrame:
        order_by = [
            "fetched_at",
            "snapshot_id",
            "stop_sequence",
            "delay_seconds",
            "stop_id",
        ]
        inverted_sequence = {"stop_sequence": invert_sort_order("stop_sequence")}
        latest = get_max_row_per_key(
            df.withColumns(inverted_sequence),
            RUN_KEY,
            order_by,
            *_aggregate_columns(F.max, "worst_delay"),
        )
        return latest.withColumns(inverted_sequence).select(df.columns)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        upsert(txn, CURRENT_DELAYS, batch, run_partition_date(), get_latest_per_run)

    reports = stop_updates.select(
        *RUN_KEY,
        "fetched_at",
        "snapshot_id",
        "stop_sequence",
        "stop_id",
        _delay().alias("delay_seconds"),
        _delay().alias("worst_delay"),
    )
    return start_stream(
        store,
        CURRENT_DELAYS,
        filter_not_null(reports, *CALL_KEY, "delay_seconds"),
        process_batch,
        every,
    )


def stream_delay_windows(
    store: Store,
    stop_updates: DataFrame,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain network-wide metrics of reported arrival delays over sliding windows of fetch time."""

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "window_end").agg(
            *_aggregate_columns(F.sum, "nb_updates", "nb_late", "total_delay"),
            (F.sum("total_delay") / F.sum("nb_updates")).alias("mean_delay"),
            *_aggregate_columns(F.max, "max_delay"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        per_fetch = batch.groupBy("fetched_at").agg(
            F.count("*").alias("nb_updates"),
            F.count_if(is_late()).alias("nb_late"),
            F.sum(F.col("arrival_delay").cast("double")).alias("total_delay"),
            F.max("arrival_delay").alias("max_delay"),
        )
        windows = per_fetch.select(
            "*", F.window("fetched_at", window_duration, slide_duration)
        ).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        upsert(
            txn, DELAY_WINDOWS, windows, utc_date("window_start"), aggregate_by_window
        )

    reports = filter_not_null(stop_updates, "arrival_delay").select(
        "fetched_at", "arrival_delay"
    )
    return start_stream(store, DELAY_WINDOWS, reports, process_batch, every)


def stream_route_delays(
    store: Store, polls: DataFrame, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain delay metrics per route and UTC hour directly from raw polls. Unknown trips have a null route."""

    def aggregate_by_route_and_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("route_id", "hour_start").agg(
            *_aggregate_columns(F.sum, "nb_updates", "nb_with_delay", "nb_late"),
            *_aggregate_columns(F.max, "max_delay"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        per_trip = (
            flatten_stop_updates(scan_trip_update_feed(repartition_small_scan(batch)))
            .withColumn("delay", _delay())
            .groupBy("trip_id", utc_hour("fetched_at").alias("hour_start"))
            .agg(
                F.count("*").alias("nb_updates"),
                F.count("delay").alias("nb_with_delay"),
                F.count_if(is_late("delay")).alias("nb_late"),
                F.max("delay").alias("max_delay"),
            )
        )
        upsert(
            txn,
            ROUTE_DELAYS,
            with_trip(per_trip, trips, "route_id", how="left"),
            utc_date("hour_start"),
            aggregate_by_route_and_hour,
        )

    return start_stream(store, ROUTE_DELAYS, polls, process_batch, every)


def stream_distinct_updates(
    store: Store, stop_updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct stop update once, deduplicating across batches with no time limit."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updates = batch.distinct().withColumn(
            DAY_PARTITION_COLUMN, run_partition_date()
        )
        if not txn.base.partitions(DISTINCT_UPDATES):
            txn.append(DISTINCT_UPDATES, updates, DAY_PARTITION_COLUMN)
            return
        with cached(updates):
            existing = txn.read(
                DISTINCT_UPDATES,
                list_day_partitions(updates, F.col(DAY_PARTITION_COLUMN)),
            )
            txn.append(
                DISTINCT_UPDATES,
                join_lookup(updates, existing, _DEDUP_COLUMNS, "left_anti"),
                DAY_PARTITION_COLUMN,
            )

    return start_stream(
        store,
        DISTINCT_UPDATES,
        stop_updates.select(_DEDUP_COLUMNS),
        process_batch,
        every,
    )
