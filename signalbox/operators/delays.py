"""Delay and punctuality analyses based on the stop update history.

A *run* is a trip on one date, and a *call* is one stop of a run. Successive polls report each call many
times, initially as a forecast, so most analyses start from its final report. Delays are used as reported,
including negative values and outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.codes import is_late
from signalbox.functions.numbers import floor_div, percentage
from signalbox.functions.times import (
    HOUR,
    MINUTE,
    TIMETABLE_ZONE,
    service_date,
    service_day_start,
    service_seconds,
)
from signalbox.operators.calls import (
    CONNECTION_KEY,
    planned_connections,
    running_dates,
    trip_call_ordering,
    trip_spans,
    with_station,
    with_trip,
)
from signalbox.operators.history import CALL_KEY, RUN_KEY
from signalbox.operators.ordered import (
    Ordering,
    integer_chunk_id,
    last_before,
    summarize_with_quantiles,
)
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from signalbox.sources.scratch import materialize

_REPORT_ORDER = ["fetched_at", "snapshot_id", "arrival_delay", "stop_id"]


def _filter_complete_reports(stop_updates: DataFrame) -> DataFrame:
    return filter_not_null(stop_updates, *CALL_KEY, *_REPORT_ORDER)


def final_reports(stop_updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each call's latest update with a stop and an arrival delay, breaking ties by largest delay."""
    return get_max_row_per_key(
        _filter_complete_reports(stop_updates),
        CALL_KEY,
        [*_REPORT_ORDER, "arrival_time", *extra_columns],
    )


def run_call_ordering(stop_updates: DataFrame) -> Ordering:
    """Return a window partitioned by run and ordered by stop sequence."""
    return Ordering(
        RUN_KEY, ["stop_sequence"], integer_chunk_id("stop_sequence")
    ).fitted_to(stop_updates)


def with_planned_call(
    calls: DataFrame, stop_times: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``planned_stop_id``, the scheduled arrival as ``planned_seconds``, and ``in_timetable`` (true or null)."""
    planned_calls = stop_times.select(
        "trip_id",
        "stop_sequence",
        F.col("stop_id").alias("planned_stop_id"),
        F.col("arrival_time").alias("planned_seconds"),
        F.lit(True).alias("in_timetable"),
    )
    joined = join_lookup(calls, planned_calls, ["trip_id", "stop_sequence"], how)
    return joined.withColumn("planned_seconds", service_seconds("planned_seconds"))


def planned_hour() -> Column:
    """Return the hour of day of a call's scheduled arrival."""
    return (floor_div(F.col("planned_seconds"), HOUR) % 24).alias("hour_of_day")


def punctuality_aggregates() -> list[Column]:
    """Return the ``nb_calls``, ``nb_late`` and ``mean_delay`` aggregate expressions for final reports."""
    return [
        F.count("*").alias("nb_calls"),
        F.count_if(is_late()).alias("nb_late"),
        F.avg("arrival_delay").alias("mean_delay"),
    ]


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def compare_realtime_to_schedule(
    stop_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    zone: str = TIMETABLE_ZONE,
) -> DataFrame:
    """Join each final report to its scheduled stop and arrival, and compute the delay from the two arrival times."""
    calls = with_trip(final_reports(stop_updates), trips, "route_id", how="left")
    return (
        with_planned_call(calls, stop_times, "left")
        .withColumn("day", service_date("trip_start_date"))
        .withColumn(
            "planned_arrival", service_day_start("day", zone) + F.col("planned_seconds")
        )
        .select(
            *CALL_KEY,
            "stop_id",
            "arrival_time",
            "arrival_delay",
            "route_id",
            F.col("in_timetable").isNotNull().alias("in_timetable"),
            "planned_stop_id",
            "planned_arrival",
            F.try_subtract("arrival_time", "planned_arrival").alias("computed_delay"),
        )
    )


def compute_route_punctuality(stop_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the on-time percentage and exact delay quantiles per route. Unknown trips have a null route."""
    nb_calls = F.sum("weight")
    nb_late = _sum_weight_where(is_late())
    return summarize_with_quantiles(
        with_trip(final_reports(stop_updates), trips, "route_id", how="left"),
        ["route_id"],
        "arrival_delay",
        {"median_delay": 50, "p90_delay": 90},
        nb_calls.alias("nb_calls"),
        nb_late.alias("nb_late"),
        percentage(nb_calls - nb_late, nb_calls).alias("pct_on_time"),
        (
            F.sum(F.col("arrival_delay").cast("double") * F.col("weight")) / nb_calls
        ).alias("mean_delay"),
    )


def aggregate_delays_by_station_hour(
    stop_updates: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Aggregate delays by reported station and scheduled hour of day."""
    calls = with_planned_call(
        with_station(final_reports(stop_updates), stops), stop_times
    )
    return (
        filter_not_null(calls, "planned_seconds")
        .groupBy("station_id", planned_hour())
        .agg(*punctuality_aggregates(), F.max("arrival_delay").alias("max_delay"))
    )


def compute_segment_delay_gain(stop_updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Summarize the delay gained or recovered between consecutive reported stations of a run."""
    calls = with_station(final_reports(stop_updates), stops, "left")
    gain = F.col("gain")
    segments = (
        run_call_ordering(stop_updates)
        .scan(calls, previous=last_before(F.struct("station_id", "arrival_delay")))
        .select(
            F.col("previous.station_id").alias("from_station"),
            F.col("station_id").alias("to_station"),
            F.try_subtract("arrival_delay", "previous.arrival_delay").alias("gain"),
        )
    )
    return summarize_with_quantiles(
        filter_not_null(segments, "from_station", "to_station"),
        ["from_station", "to_station"],
        "gain",
        {"median_gain": 50},
        F.sum("weight").alias("nb_legs"),
        _sum_weight_where(gain > 0).alias("nb_losing"),
        _sum_weight_where(gain < 0).alias("nb_recovering"),
        F.sum(gain.cast("decimal(20)") * F.col("weight"))
        .try_cast("bigint")
        .alias("total_gain"),
    )


def count_calls_by_status(stop_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Count calls by route, date and latest raw status code, and the runs where some or all calls have that code."""
    updates = filter_not_null(stop_updates, *CALL_KEY).withColumn(
        "code", F.coalesce("schedule_relationship", F.lit(0))
    )
    calls = get_max_row_per_key(
        updates, CALL_KEY, ["fetched_at", "snapshot_id", "code"]
    )
    run_window = Window.partitionBy(RUN_KEY)
    counts_per_run = count_by(calls, [*RUN_KEY, "code"], "nb_calls").withColumn(
        "nb_codes", F.count("*").over(run_window)
    )
    return (
        with_trip(counts_per_run, trips, "route_id", how="left")
        .groupBy("route_id", "trip_start_date", "code")
        .agg(
            F.sum("nb_calls").alias("nb_calls"),
            F.count("*").alias("nb_runs"),
            F.count_if(F.col("nb_codes") == 1).alias("nb_whole_runs"),
        )
    )


def compute_realtime_coverage(
    stop_updates: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Count scheduled, covered and unscheduled runs per route, for each date present in the history."""
    runs = (
        stop_updates.select(RUN_KEY)
        .distinct()
        .withColumn("service_date", service_date("trip_start_date"))
    )
    runs = filter_not_null(runs, "service_date")
    dates = join_lookup(
        running_dates(calendar_dates),
        runs.select("service_date").distinct(),
        "service_date",
        "left_semi",
    )
    scheduled = join_lookup(
        count_by(trips, ["service_id", "route_id"], "nb_scheduled"),
        dates,
        "service_id",
        "inner",
    )
    observed = join_lookup(
        with_trip(runs, trips, "route_id", "service_id"),
        dates.withColumn("is_due", F.lit(True)),
        ["service_id", "service_date"],
    ).fillna(False, "is_due")
    return (
        union_all([scheduled, observed])
        .groupBy("service_date", "route_id")
        .agg(
            F.coalesce(F.sum("nb_scheduled"), F.lit(0)).alias("nb_scheduled"),
            F.count_if("is_due").alias("nb_covered"),
            F.count_if(~F.col("is_due")).alias("nb_unscheduled"),
        )
        .withColumn(
            "pct_covered", percentage(F.col("nb_covered"), F.col("nb_scheduled"))
        )
    )


def compute_forecast_error_by_horizon(
    stop_updates: DataFrame, bucket_minutes: int = 10, max_bucket: int = 12
) -> DataFrame:
    """Compute the error of earlier delay forecasts against the final report, by horizon (time until arrival).

    Horizons are bucketed by ``bucket_minutes``; the last bucket also includes all longer horizons.
    """
    actuals = filter_not_null(final_reports(stop_updates), "arrival_time").select(
        *CALL_KEY,
        F.struct("fetched_at", "arrival_time", "arrival_delay").alias("final"),
    )
    forecasts = filter_not_null(stop_updates, *CALL_KEY, "arrival_delay").select(
        *CALL_KEY, "fetched_at", "arrival_delay"
    )
    horizon = F.try_subtract("final.arrival_time", F.unix_seconds("fetched_at"))
    bucket = F.least(floor_div(horizon, bucket_minutes * MINUTE), F.lit(max_bucket))
    error = F.col("arrival_delay").cast("double") - F.col("final.arrival_delay")
    return (
        join_lookup(forecasts.distinct(), actuals, CALL_KEY, "inner")
        .filter((F.col("fetched_at") < F.col("final.fetched_at")) & (horizon >= 0))
        .groupBy((bucket * bucket_minutes).alias("horizon_minutes"))
        .agg(
            F.count("*").alias("nb_forecasts"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.count_if(F.abs(error) <= MINUTE).alias("nb_within_minute"),
        )
    )


def propagate_delays(stop_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return every scheduled call of each reported run, forward-filling the last reported delay."""
    report = F.struct(
        F.col("stop_sequence").alias("source_sequence"),
        F.col("arrival_delay").alias("delay_seconds"),
    )
    matched_reports = join_lookup(
        final_reports(stop_updates),
        stop_times,
        ["trip_id", "stop_sequence"],
        "left_semi",
    )
    reports = materialize(matched_reports.select(*CALL_KEY, report.alias("report")))
    calls = join_lookup(
        stop_times, reports.select(RUN_KEY).distinct(), "trip_id", "inner"
    ).join(reports, CALL_KEY, "left")
    return (
        trip_call_ordering(stop_times)
        .per("trip_start_date")
        .scan(calls, earlier=last_before(F.col("report")))
        .withColumn("last_known", F.coalesce("report", "earlier"))
        .select(*CALL_KEY, "stop_id", "last_known.*")
    )


def flag_missed_transfers(transfers: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Compute the slack per planned connection and date from the latest reported times, and flag missed ones."""

    def get_latest_times(time_column: str, prefix: str) -> DataFrame:
        visit_keys = ["trip_id", "stop_id", "trip_start_date"]
        latest = get_max_row_per_key(
            filter_not_null(stop_updates, *visit_keys, time_column),
            visit_keys,
            ["fetched_at", "snapshot_id", time_column],
        )
        return latest.select(*visit_keys, time_column).toDF(
            f"{prefix}_trip_id", f"{prefix}_stop_id", "trip_start_date", time_column
        )

    arrivals = get_latest_times("arrival_time", "from")
    departures = get_latest_times("departure_time", "to")
    with_arrivals = join_lookup(
        planned_connections(transfers),
        arrivals,
        ["from_trip_id", "from_stop_id"],
        "inner",
    )
    connection_times = join_lookup(
        with_arrivals,
        departures,
        ["to_trip_id", "to_stop_id", "trip_start_date"],
        "inner",
    )
    slack = F.try_subtract(
        F.try_subtract("departure_time", "arrival_time"), "needed_seconds"
    )
    return connection_times.select(
        *CONNECTION_KEY,
        "trip_start_date",
        slack.alias("slack_seconds"),
        (slack < 0).alias("is_missed"),
    )


def find_chronic_late_trips(stop_updates: DataFrame, min_streak: int = 2) -> DataFrame:
    """Find trips that end late on consecutive runs, with their longest late streak (the earliest on ties)."""
    runs = get_max_row_per_key(
        _filter_complete_reports(stop_updates),
        RUN_KEY,
        ["stop_sequence", *_REPORT_ORDER],
    ).select(
        "trip_id", service_date("trip_start_date").alias("day"), is_late().alias("late")
    )
    # A trip has one run per day, and each on-time run starts a new streak.
    trip_window = Window.partitionBy("trip_id").orderBy("day")
    late_day = F.when(F.col("late"), F.col("day"))
    streaks = (
        filter_not_null(runs, "day")
        .withColumn("streak", F.count_if(~F.col("late")).over(trip_window))
        .groupBy("trip_id", "streak")
        .agg(
            F.count("*").alias("nb_runs"),
            F.count(late_day).alias("length"),
            F.min(late_day).alias("streak_start"),
            F.max(late_day).alias("streak_end"),
        )
    )
    longest_streak = F.max(
        F.struct("length", -F.col("streak"), "streak_start", "streak_end")
    )
    return (
        streaks.groupBy("trip_id")
        .agg(
            F.sum("nb_runs").alias("nb_runs"),
            F.sum("length").alias("nb_late_runs"),
            longest_streak["length"].alias("longest_streak"),
            longest_streak["streak_start"].alias("streak_start"),
            longest_streak["streak_end"].alias("streak_end"),
        )
        .filter(F.col("longest_streak") >= min_streak)
    )


def count_platform_changes(
    stop_updates: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count arrivals at a different platform than scheduled within the same station."""
    changed_calls = with_planned_call(final_reports(stop_updates), stop_times).filter(
        "stop_id != planned_stop_id"
    )
    calls_with_stations = with_station(
        with_station(changed_calls, stops),
        stops,
        stop="planned_stop_id",
        name="planned_station",
    )
    return (
        calls_with_stations.filter("station_id = planned_station")
        .groupBy(
            "station_id", "planned_stop_id", F.col("stop_id").alias("actual_stop_id")
        )
        .agg(
            F.count("*").alias("nb_changes"),
            F.count_distinct("trip_id").alias("nb_trips"),
            F.count_if(is_late()).alias("nb_late"),
        )
    )


def compute_knock_on_delays(
    stop_updates: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Measure delay propagation between consecutive trips of the same vehicle, per trip pair.

    A block's trips running on a date are ordered by start time, whether reported or not. A day is included
    only if both trips were reported. Overlapping trips are excluded because they are schedule conflicts rather
    than turnarounds; ``dated.block_overlaps`` lists those.

    The incoming delay is taken at the first trip's last reported call, and the outgoing delay at the second
    trip's first. ``nb_overruns`` counts the days on which the incoming delay exceeded the scheduled layover.
    """
    runs = (
        final_reports(stop_updates)
        .groupBy("trip_id", service_date("trip_start_date").alias("service_date"))
        .agg(
            F.min_by("arrival_delay", "stop_sequence").alias("first_delay"),
            F.max_by("arrival_delay", "stop_sequence").alias("last_delay"),
        )
    )
    reported_dates = stop_updates.select("trip_start_date").distinct().toDF("date")
    dates = running_dates(calendar_dates.join(reported_dates, "date", "left_semi"))
    block_trips = filter_not_null(trips, "block_id")
    block_runs = join_lookup(
        block_trips.join(trip_spans(stop_times), "trip_id"),
        dates,
        "service_id",
        "inner",
    )
    block_runs = block_runs.join(runs, ["trip_id", "service_date"], "left")
    layover = F.col("start") - F.col("previous.end")
    return (
        Ordering(["block_id"], ["start", "trip_id"], chunk=F.col("start"))
        .fitted_to(block_trips)
        .per("service_date")
        .scan(
            block_runs, previous=last_before(F.struct("trip_id", "end", "last_delay"))
        )
        .filter(
            F.col("previous.last_delay").isNotNull()
            & F.col("first_delay").isNotNull()
            & (layover >= 0)
        )
        .groupBy(
            "block_id",
            F.col("previous.trip_id").alias("from_trip_id"),
            F.col("trip_id").alias("to_trip_id"),
            layover.alias("layover_seconds"),
        )
        .agg(
            F.count("*").alias("nb_days"),
            F.count_if(F.col("previous.last_delay") > layover).alias("nb_overruns"),
            F.avg("previous.last_delay").alias("mean_incoming_delay"),
            F.avg("first_delay").alias("mean_outgoing_delay"),
        )
    )
