"""Analyses of the timetable expanded by service date.

A call runs on dozens of dates, so the expanded timetable is far larger than any stored table. These operators
either aggregate before joining the dates, or shuffle the dates as bitmasks and
expand them only inside the task that needs them.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.codes import may_board
from signalbox.functions.numbers import floor_div
from signalbox.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    TIMETABLE_ZONE,
    service_day_start,
)
from signalbox.operators import sweeps
from signalbox.operators.calls import (
    running_dates,
    timed_departures,
    trip_spans,
    with_passenger_times,
    with_seconds,
    with_station,
    with_trip,
)
from signalbox.operators.day_sets import (
    find_hot_groups,
    first_day_offset,
    sweep_timelines,
    with_day_bitmasks,
)
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    join_lookup,
    union_all,
)
from signalbox.operators.sweeps import PERIOD_DAYS
from signalbox.sources.scratch import materialize

_OVERLAP_SLOT = 30 * MINUTE
_DEPARTURES_PER_TASK = 3_000_000
_DATE_SPLITS = 4
_DAYS_PER_BITMASK = 32


def daily_trip_runs(
    trips: DataFrame,
    routes: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Count trips, routes and calls by service date and route type. Unknown routes have a null route type."""
    service_counts = (
        trips.join(count_by(stop_times, ["trip_id"], "nb_calls"), "trip_id", "left")
        .groupBy("route_id", "service_id")
        .agg(
            F.count("*").alias("nb_runs"),
            F.sum(F.coalesce("nb_calls", F.lit(0))).alias("nb_calls"),
        )
    )
    with_route_type = join_lookup(
        service_counts, routes.select("route_id", "route_type"), "route_id"
    )
    return (
        join_lookup(
            with_route_type, running_dates(calendar_dates), "service_id", "inner"
        )
        .groupBy("service_date", "route_type")
        .agg(
            F.sum("nb_runs").alias("nb_runs"),
            F.count_distinct("route_id").alias("nb_routes"),
            F.sum("nb_calls").alias("nb_calls"),
        )
    )


def dated_peak_hours(
    trips: DataFrame, calendar_dates: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count departures by calendar date and hour, flagging each day's peak. Hours past 23 roll over to later days."""
    departures = with_trip(timed_departures(stop_times), trips, "service_id")
    service_counts = count_by(
        departures,
        ["service_id", floor_div(F.col("departs"), HOUR).alias("hour")],
        "weight",
    )
    calendar_date = F.date_add("service_date", floor_div(F.col("hour"), 24).cast("int"))
    peak_window = Window.partitionBy("calendar_date").orderBy(
        F.desc("nb_departures"), "hour_of_day"
    )
    return (
        join_lookup(
            service_counts, running_dates(calendar_dates), "service_id", "inner"
        )
        .groupBy(
            calendar_date.alias("calendar_date"),
            (F.col("hour") % 24).alias("hour_of_day"),
        )
        .agg(F.sum("weight").alias("nb_departures"))
        .withColumn("is_peak", F.row_number().over(peak_window) == 1)
    )


def _boardable_departures(stop_times: DataFrame) -> DataFrame:
    return timed_departures(stop_times.filter(may_board()))


def dated_departures(
    trips: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    timezone: str = TIMETABLE_ZONE,
) -> DataFrame:
    """Return one row per boardable call and service date, with a ``departs_at`` timestamp.

    Calls are exploded only after their last shuffle. Each task handles a range of stations, or part of a busy one, for
    a subset of dates. This yields few files per date, good compression and effective map-side aggregation by station.
    """
    dates = running_dates(calendar_dates)
    services = materialize(_build_date_bitmasks(dates))
    dated_trips = join_lookup(
        trips.select("trip_id", "service_id"), services, "service_id", "inner"
    )
    calls = with_station(
        with_trip(_boardable_departures(stop_times), dated_trips, "date_sets"),
        stops,
        "left",
    )
    partition_key = ["station_id", "stop_id", "departs", "trip_id"]
    nb_partitions = ceil(
        _estimate_departure_tasks(trips, services, stop_times) / _DATE_SPLITS
    )
    calls = calls.select(
        *partition_key, "stop_sequence", "date_sets"
    ).repartitionByRange(nb_partitions, *partition_key)
    calls = calls.withColumn("date_set", F.explode("date_sets"))

    # The calendar is safe to broadcast: it has one row per date, regardless of network size.
    calendar = (
        dates.select("service_date")
        .distinct()
        .withColumn("day_start", service_day_start("service_date", timezone))
    )
    epoch_day = F.shiftright("date_set", _DAYS_PER_BITMASK) + F.col("bit")
    departs_at = F.timestamp_seconds(F.col("day_start") + F.col("departs"))
    return union_all(
        calls.withColumn(
            "bit",
            F.explode(F.lit(list(range(split_index, _DAYS_PER_BITMASK, _DATE_SPLITS)))),
        )
        .filter("getbit(date_set, bit) = 1")
        .withColumn("service_date", F.date_from_unix_date(epoch_day.cast("int")))
        .join(F.broadcast(calendar), "service_date")
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "station_id",
            departs_at.alias("departs_at"),
            "service_date",
        )
        for split_index in range(_DATE_SPLITS)
    )


def _build_date_bitmasks(dates: DataFrame) -> DataFrame:
    """Return each service's ``nb_dates`` and ``date_sets`` (start day in the high bits, day bitmask in the low bits)."""
    epoch_day = F.unix_date("service_date").cast("bigint")
    bit = F.pmod(epoch_day, F.lit(_DAYS_PER_BITMASK)).cast("int")
    day_mask = F.shiftleft(epoch_day - bit, _DAYS_PER_BITMASK) + F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit
    )
    day_masks = F.collect_list(day_mask)
    # A bitmask cannot represent duplicates, so a period with a duplicate date keeps its masks unmerged.
    period_masks = F.when(
        F.size(F.array_distinct(day_masks)) == F.count("*"), F.array(F.bit_or(day_mask))
    ).otherwise(day_masks)
    periods = dates.groupBy("service_id", epoch_day - bit).agg(
        period_masks.alias("sets"), F.count("*").alias("nb_dates")
    )
    return periods.groupBy("service_id").agg(
        F.sort_array(F.flatten(F.collect_list("sets"))).alias("date_sets"),
        *_sum_columns("nb_dates"),
    )


def _estimate_departure_tasks(
    trips: DataFrame, services: DataFrame, stop_times: DataFrame
) -> int:
    """Estimate the tasks needed to sort dated departures in memory, assuming calls run as often as the average trip."""
    used_services = join_lookup(
        services, count_by(trips, ["service_id"], "nb_trips"), "service_id", "inner"
    )
    avg_dates_per_trip = (
        used_services.selectExpr("sum(nb_trips * nb_dates) / sum(nb_trips)").first()[0]
        or 0
    )
    nb_tasks = ceil(stop_times.count() * avg_dates_per_trip / _DEPARTURES_PER_TASK)
    return max(nb_tasks, trips.sparkSession.sparkContext.defaultParallelism)


def service_spans(departures: DataFrame) -> DataFrame:
    """Return the departure count and the first and last departure for each station and service date."""
    return (
        filter_not_null(departures, "station_id")
        .groupBy("station_id", "service_date")
        .agg(
            F.count("*").alias("nb_departures"),
            F.min("departs_at").alias("first_departure"),
            F.max("departs_at").alias("last_departure"),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def stop_headways(
    trips: DataFrame, calendar_dates: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Aggregate headways (gaps between consecutive departures within a service date) by stop, route and direction."""
    group_key = ["stop_id", "route_id", "direction_id"]

    def with_trip_columns(calls: DataFrame) -> DataFrame:
        return with_trip(
            filter_not_null(calls, "stop_id"),
            trips,
            "route_id",
            "direction_id",
            "service_id",
        )

    def build_sweep_input(calls: DataFrame) -> DataFrame:
        dated_calls = with_day_bitmasks(_boardable_departures(calls), calendar_dates)
        return dated_calls.selectExpr(
            *group_key, "period", "days", "bigint(NULL) AS arrives", "departs"
        )

    hot_stop_calls = join_lookup(
        stop_times,
        materialize(find_hot_groups(stop_times, ["stop_id"])),
        "stop_id",
        "left_semi",
    )
    hot_groups = find_hot_groups(with_trip_columns(hot_stop_calls), group_key)
    result_columns = ["nb_gaps", "min_seconds", "total_seconds", "max_seconds"]
    return (
        sweep_timelines(
            with_trip_columns(stop_times),
            hot_groups,
            build_sweep_input,
            sweeps.headways,
            result_columns,
        )
        .filter("nb_gaps > 0")
        .groupBy(group_key)
        .agg(
            *_sum_columns("nb_gaps"),
            F.min("min_seconds").alias("min_seconds"),
            (F.sum("total_seconds") / F.sum("nb_gaps")).alias("mean_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )
    )


def platform_occupancy(
    trips: DataFrame, calendar_dates: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the peak number of concurrent trains at each stop and when that peak first occurs.

    A train occupies the stop from arrival to departure, inclusive. Visits are split at midnight so that each
    calendar day can be swept independently; a visit carried over from the previous day arrives at second -1.
    """
    # Add the bitmasks to trips rather than calls, so that far fewer rows are shuffled by service.
    dated_trips = with_day_bitmasks(trips, calendar_dates)

    def build_sweep_input(calls: DataFrame) -> DataFrame:
        valid_calls = with_seconds(calls).filter("arrives <= departs")
        visits = with_trip(valid_calls, dated_trips, "period", "days")
        segments = visits.selectExpr(
            "*",
            f"explode(sequence(int(arrives div {DAY}), int(departs div {DAY}))) AS later",
        )
        # Shifting a day bitmask forward overflows its last days into the next period.
        return segments.selectExpr(
            "stop_id",
            f"greatest(arrives - later * {DAY}, -1) AS arrives",
            f"least(departs - later * {DAY}, {DAY - 1}) AS departs",
            f"""stack(2,
                period, shiftleft(days, later) & {(1 << PERIOD_DAYS) - 1},
                period + {PERIOD_DAYS}, shiftright(days, {PERIOD_DAYS} - later)) AS (period, days)""",
        ).filter("days != 0")

    stop_calls = filter_not_null(stop_times, "stop_id")
    result_columns = ["nb_visits", "peak_trains", "peak_offset"]
    peak_time = F.col("period").cast("bigint") * DAY + F.col("peak_offset")
    first_peak = F.min(F.struct(-F.col("peak_trains"), peak_time.alias("moment")))[
        "moment"
    ]
    return (
        sweep_timelines(
            stop_calls,
            find_hot_groups(stop_calls, ["stop_id"]),
            build_sweep_input,
            sweeps.occupancy,
            result_columns,
        )
        .groupBy("stop_id")
        .agg(
            *_sum_columns("nb_visits"),
            F.max("peak_trains").alias("peak_trains"),
            F.date_from_unix_date(floor_div(first_peak, DAY).cast("int")).alias(
                "peak_date"
            ),
            F.pmod(first_peak, F.lit(DAY)).alias("peak_second"),
        )
    )


def _count_same_trip_departures(
    calls: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """For trips that revisit a station, count same-trip departures in each arrival's transfer window as ``nb_own``."""
    visit_key = ["trip_id", "station_id"]
    revisits = join_lookup(
        calls,
        count_by(calls, visit_key, "nb_calls").filter("nb_calls > 1"),
        visit_key,
        "left_semi",
    )
    visit_window = Window.partitionBy(visit_key).orderBy("second")
    nb_before_min_wait, nb_up_to_max_wait = (
        F.coalesce(
            F.sum("nb_departures").over(
                visit_window.rangeBetween(Window.unboundedPreceding, wait)
            ),
            F.lit(0),
        )
        for wait in (min_wait - 1, max_wait)
    )
    return (
        with_passenger_times(revisits)
        .selectExpr(
            *visit_key, "posexplode(array(arrives, departs)) AS (leaves, second)"
        )
        .filter("second IS NOT NULL")
        .groupBy(*visit_key, "second")
        .agg(F.sum("leaves").alias("nb_departures"))
        .select(
            *visit_key,
            F.col("second").alias("arrives"),
            (nb_up_to_max_wait - nb_before_min_wait).alias("nb_own"),
        )
    )


def onward_connections(
    trips: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    min_wait: int = 5 * MINUTE,
    max_wait: int = 30 * MINUTE,
) -> DataFrame:
    """Count each station's arrivals, their connections to other trips, and the arrivals with no connection.

    Arrivals are never joined to departures. The number of departures in an arrival's transfer window is the
    difference between two running counts, minus the departures of the same trip.
    """
    station_calls = with_station(stop_times, stops)
    same_trip_counts = materialize(
        _count_same_trip_departures(station_calls, min_wait, max_wait).filter(
            "nb_own > 0"
        )
    )

    def build_sweep_input(calls: DataFrame) -> DataFrame:
        dwell_in_window = (
            (F.col("departs") - F.col("arrives"))
            .between(min_wait, max_wait)
            .cast("bigint")
        )
        nb_same_trip = F.coalesce("nb_own", dwell_in_window, F.lit(0)).alias("nb_own")
        with_counts = join_lookup(
            with_passenger_times(calls),
            same_trip_counts,
            ["trip_id", "station_id", "arrives"],
        )
        dated_calls = with_day_bitmasks(
            with_trip(with_counts, trips, "service_id"), calendar_dates
        )
        return dated_calls.select(
            "station_id", "period", "days", "arrives", "departs", nb_same_trip
        )

    kernel = partial(sweeps.connections, min_wait=min_wait, max_wait=max_wait)
    result_columns = ["nb_arrivals", "nb_connections", "nb_stranded"]
    return (
        sweep_timelines(
            station_calls,
            find_hot_groups(station_calls, ["station_id"]),
            build_sweep_input,
            kernel,
            result_columns,
        )
        .filter("nb_arrivals > 0")
        .groupBy("station_id")
        .agg(*_sum_columns(*result_columns))
    )


def block_overlaps(
    trips: DataFrame, calendar_dates: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Find pairs of overlapping trips in the same vehicle block, with the count and earliest of their shared dates.

    A trip is joined only to trips in the same block and date period that start in a half-hour bucket it spans.
    The cost therefore scales with the number of conflicts rather than quadratically with block size.
    """
    spans = trip_spans(stop_times).filter("start < end")
    block_trips = with_day_bitmasks(
        spans.join(filter_not_null(trips, "block_id"), "trip_id"), calendar_dates
    ).select(
        "block_id", "period", F.struct("start", "trip_id", "end", "days").alias("duty")
    )
    first_bucket, last_bucket = (
        floor_div(time, _OVERLAP_SLOT)
        for time in (F.col("duty.start"), F.col("duty.end") - 1)
    )
    active_trips = block_trips.withColumn(
        "slot", F.explode(F.sequence(first_bucket, last_bucket))
    )
    starting_trips = block_trips.withColumn("slot", first_bucket).withColumnRenamed(
        "duty", "next"
    )
    trip, next_trip = F.col("duty"), F.col("next")
    shared_days = trip["days"].bitwiseAND(next_trip["days"])
    return (
        join_lookup(
            active_trips, starting_trips, ["block_id", "period", "slot"], "inner"
        )
        .filter(
            (trip < next_trip) & (next_trip["start"] < trip["end"]) & (shared_days != 0)
        )
        .groupBy(
            "block_id",
            F.least(trip["trip_id"], next_trip["trip_id"]).alias("first_trip_id"),
            F.greatest(trip["trip_id"], next_trip["trip_id"]).alias("second_trip_id"),
            (F.least(trip["end"], next_trip["end"]) - next_trip["start"]).alias(
                "overlap_seconds"
            ),
        )
        .agg(
            F.sum(F.bit_count(shared_days)).alias("nb_dates"),
            F.date_from_unix_date(
                F.min(F.col("period") + first_day_offset(shared_days))
            ).alias("first_date"),
        )
    )
