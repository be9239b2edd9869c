"""An operations data mart with one row per train run, covering its schedule, performance and alerts.

Two state tables, partitioned by service date, hold what the mart needs from the histories: the latest state of each
call and the targets of each alert. Upserts into them are idempotent and order-independent, so any sequence of
incremental refreshes gives the same result as a full build.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import TIMETABLE_ZONE, service_date, utc_date
from signalbox.jobs.derived import list_day_partitions
from signalbox.operators.calls import running_dates, with_trip
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from signalbox.session import cached, run_concurrently
from signalbox.sources.store import Transaction, Store

RUN_PERFORMANCE = "run_performance"
CALL_STATES = "run_call_states"
ALERT_TARGETS = "run_alert_targets"

_PARTITION_COLUMN = "service_date"
_RUN_KEY = [_PARTITION_COLUMN, "trip_id"]
_RECENCY_COLUMNS = [
    "fetched_at",
    "snapshot_id",
    "schedule_relationship",
    "arrival_delay",
    "departure_delay",
]


def refresh_run_mart(
    store: Store,
    stop_updates: DataFrame,
    alerts: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
    zone: str = TIMETABLE_ZONE,
) -> DataFrame:
    """Upsert new or replayed stop update and alert snapshots, and return the stored mart.

    Only service dates whose state changes are rewritten, using the timetable passed to this call.
    """
    reports = stop_updates.select(
        service_date("trip_start_date").alias(_PARTITION_COLUMN),
        "trip_id",
        "stop_sequence",
        *_RECENCY_COLUMNS,
    )
    local_date = utc_date(F.from_utc_timestamp("fetched_at", zone))
    targets = alerts.select(
        local_date.alias(_PARTITION_COLUMN), "alert_id", F.inline("entities")
    )
    targets = targets.selectExpr(
        _PARTITION_COLUMN,
        "alert_id",
        "trip_id",
        "if(trip_id IS NULL, route_id, NULL) AS route_id",
    )
    sources = [
        (
            CALL_STATES,
            filter_not_null(reports, _PARTITION_COLUMN),
            _get_latest_call_states,
        ),
        (
            ALERT_TARGETS,
            targets.filter("coalesce(trip_id, route_id) IS NOT NULL"),
            lambda df: df.distinct(),
        ),
    ]
    with store.change() as txn:
        call_days, alert_days = run_concurrently(
            store.spark,
            lambda source: _upsert_changed_partitions(txn, *source),
            sources,
        )
        changed_days = call_days | alert_days & txn.base.partitions(CALL_STATES)
        if changed_days or RUN_PERFORMANCE not in txn.base.tables:
            states = (
                txn.read(name, changed_days) for name in (CALL_STATES, ALERT_TARGETS)
            )
            txn.replace_partitions(
                RUN_PERFORMANCE,
                summarize_runs(*states, trips, calendar_dates, stop_times),
                _PARTITION_COLUMN,
            )
    return store.read(RUN_PERFORMANCE)


def summarize_runs(
    calls: DataFrame,
    alert_targets: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Return one row per reported or scheduled run on the service dates present in ``calls``."""
    dates = running_dates(calendar_dates).join(
        calls.select(_PARTITION_COLUMN).distinct(), _PARTITION_COLUMN
    )
    scheduled = join_lookup(trips, dates, "service_id", "inner").select(
        *_RUN_KEY, F.lit(True).alias("is_scheduled")
    )
    sequence = F.col("stop_sequence")
    delay = F.when(sequence.isNotNull(), F.coalesce("arrival_delay", "departure_delay"))
    runs = (
        union_all([calls, scheduled])
        .groupBy(_RUN_KEY)
        .agg(
            (F.count("is_scheduled") > 0).alias("is_scheduled"),
            F.count(sequence).alias("nb_reported"),
            F.count(F.when(F.col("schedule_relationship") != 0, sequence)).alias(
                "nb_irregular"
            ),
            F.min_by(delay, F.when(delay.isNotNull(), sequence)).alias("first_delay"),
            F.max_by(delay, F.when(delay.isNotNull(), sequence)).alias("last_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    runs = runs.join(trips.select("trip_id", "route_id"), "trip_id", "left")
    runs = runs.join(count_by(stop_times, ["trip_id"], "nb_planned"), "trip_id", "left")

    # Count route-level alerts once per route and date, and exclude them from trip-level counts to avoid double counting.
    route_key = [_PARTITION_COLUMN, "route_id"]
    route_alerts = filter_not_null(alert_targets, "route_id")
    trip_alerts = with_trip(
        filter_not_null(alert_targets, "trip_id").drop("route_id"),
        trips,
        "route_id",
        how="left",
    )
    trip_alert_counts = count_by(
        trip_alerts.join(route_alerts, [*route_key, "alert_id"], "left_anti"),
        _RUN_KEY,
        "nb_own",
    )
    runs = join_lookup(
        runs.join(trip_alert_counts, _RUN_KEY, "left"),
        count_by(route_alerts, route_key, "nb_shared"),
        route_key,
    )
    return runs.fillna(0, ["nb_planned", "nb_own", "nb_shared"]).selectExpr(
        *(
            *_RUN_KEY,
            "route_id",
            "is_scheduled",
            "nb_planned",
            "nb_reported",
            "nb_irregular",
        ),
        *("first_delay", "last_delay", "max_delay", "nb_own + nb_shared AS nb_alerts"),
    )


def _get_latest_call_states(reports: DataFrame) -> DataFrame:
    """Return the latest report per call. Null stop sequences collapse to one row, so their run is still recorded."""
    return get_max_row_per_key(reports, [*_RUN_KEY, "stop_sequence"], _RECENCY_COLUMNS)


def _upsert_changed_partitions(
    txn: Transaction,
    name: str,
    updates: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Upsert rows into a table, rewriting only the partitions that change, and return their dates."""
    if not txn.base.partitions(name):
        return set(
            list_day_partitions(
                txn.replace_partitions(name, deduplicate(updates), _PARTITION_COLUMN),
                F.col(_PARTITION_COLUMN),
            )
        )
    stored = txn.read(name, list_day_partitions(updates, F.col(_PARTITION_COLUMN)))
    with cached(deduplicate(updates.unionByName(stored))) as merged:
        if changed_days := list_day_partitions(
            merged.subtract(stored), F.col(_PARTITION_COLUMN)
        ):
            txn.replace_partitions(
                name,
                merged.filter(
                    F.col(_PARTITION_COLUMN).cast("string").isin(changed_days)
                ),
                _PARTITION_COLUMN,
            )
    return set(changed_days)
