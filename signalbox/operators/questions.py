"""Queries for the five standard timetable questions and the transformations they are built from.

They count timetable rows, not train runs: a one-off trip counts the same as a daily one. For counts by
date, see ``operators.dated``. Where accepted, ``by`` lists additional grouping columns, such as the delivery,
and ``weight`` names a column holding the number of calls that each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.codes import (
    DATE_ADDED,
    HIGH_FREQUENCY,
    LOW_FREQUENCY,
    MEDIUM_FREQUENCY,
    classify_frequency,
    flag_accessible,
    flag_accessibility_unknown,
)
from signalbox.functions.numbers import percentage
from signalbox.functions.text import ascii_lower
from signalbox.functions.times import (
    days_per_week,
    hour_of_day,
    service_date,
    span_days,
)
from signalbox.operators.relational import (
    bottom_k,
    count_by,
    filter_not_null,
    join_lookup,
    sort_by_count,
    top_k,
    union_all,
)
from signalbox.sources.scratch import materialize

NOON = "12:00:00"
MIN_ROUTE_TRIPS = 10

# Maximum number of report rows per question.
REPORT_TOP_K = {
    "peak_hours": 5,
    "busiest_platforms": 3,
    "morning_destinations": 3,
    "service_frequency": 3,
    "accessibility_audit": 10,
}


def _count_calls(
    calls: DataFrame, keys: Sequence[Column | str], output_col: str, weight: str | None
) -> DataFrame:
    return (
        calls.groupBy(*keys).agg(F.sum(weight).alias(output_col))
        if weight
        else count_by(calls, keys, output_col)
    )


def count_departures_per_hour(
    stop_times: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count calls with a departure time per hour of day, including buses and final stops."""
    departures = filter_not_null(stop_times, "departure_time")
    return _count_calls(
        departures,
        [*by, hour_of_day("departure_time").alias("hour_of_day")],
        "nb_departures",
        weight,
    )


def peak_hours(stop_times: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hours of the day with the most scheduled departures."""
    return top_k(
        count_departures_per_hour(stop_times), "nb_departures", k, tie="hour_of_day"
    )


def filter_station_name(stops: DataFrame, station_names: Sequence[str]) -> DataFrame:
    """Keep stops whose name contains any of ``station_names``, ignoring ASCII case."""
    conditions = [
        ascii_lower("stop_name").contains(ascii_lower(F.lit(name)))
        for name in station_names
    ]
    return stops.filter(reduce(or_, conditions, F.lit(False)))


def join_stop_events(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the stop name and platform code to each call, dropping calls with no match in ``stops``."""
    return stop_times.join(
        stops.select("stop_id", "stop_name", "platform_code"), "stop_id"
    )


def count_events_per_platform(
    stop_times: DataFrame, stops: DataFrame, station_names: Sequence[str]
) -> DataFrame:
    """Count calls per platform code at the given station. Null codes form their own group."""
    stop_counts = count_by(stop_times, ["stop_id"], "nb_events")
    events = join_stop_events(stop_counts, filter_station_name(stops, station_names))
    return events.groupBy("platform_code").agg(F.sum("nb_events").alias("nb_events"))


def busiest_platforms(
    stop_times: DataFrame, stops: DataFrame, station_names: Sequence[str], k: int = 3
) -> DataFrame:
    """Return the ``k`` platforms with the most scheduled calls at the given station."""
    return top_k(
        count_events_per_platform(stop_times, stops, station_names),
        "nb_events",
        k,
        tie="platform_code",
    )


def filter_origin_stops(stop_times: DataFrame) -> DataFrame:
    """Keep calls with ``stop_sequence`` 1. Trips whose sequence skips 1 are treated as having no origin."""
    return stop_times.filter(F.col("stop_sequence") == 1)


def filter_departs_before(stop_times: DataFrame, cutoff: str = NOON) -> DataFrame:
    """Keep calls departing before ``cutoff``. Times compare as strings, so '7:05:00' and '24:10:00' sort after noon."""
    return stop_times.filter(F.col("departure_time") < cutoff)


def join_trip_origins(
    trips: DataFrame, stop_times: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the origin's ``stop_id`` and ``departure_time`` to each trip, dropping trips with no origin."""
    origins = filter_origin_stops(stop_times).select(
        *by, "trip_id", "stop_id", "departure_time"
    )
    return trips.join(origins, [*by, "trip_id"])


def count_trips_per_destination(
    trips: DataFrame, stop_times: DataFrame, cutoff: str = NOON, by: Sequence[str] = ()
) -> DataFrame:
    """Count trips that depart from their origin before ``cutoff``, per headsign."""
    trips_with_headsign = filter_not_null(trips, "trip_headsign")
    early_trips = join_trip_origins(
        trips_with_headsign, filter_departs_before(stop_times, cutoff), by
    )
    return count_by(early_trips, [*by, "trip_headsign"], "nb_trips")


def morning_destinations(
    trips: DataFrame, stop_times: DataFrame, cutoff: str = NOON, k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent destinations of trips departing before ``cutoff``."""
    return top_k(
        count_trips_per_destination(trips, stop_times, cutoff),
        "nb_trips",
        k,
        tie="trip_headsign",
    )


def filter_added_dates(calendar_dates: DataFrame) -> DataFrame:
    """Keep the dates that are added to a service, not those removed from it."""
    return calendar_dates.filter(F.col("exception_type") == DATE_ADDED)


def compute_service_stats(
    calendar_dates: DataFrame,
    high_threshold: float = 5,
    medium_threshold: float = 2,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each service's active days, date span, days per week and frequency category from its added dates.

    Invalid dates count as active days but do not affect the span. A single date yields seven days per week.
    """
    return (
        filter_added_dates(calendar_dates)
        .withColumn("day", service_date("date"))
        .groupBy(*by, "service_id")
        .agg(
            F.count("*").alias("active_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .withColumn("span_days", span_days("first_date", "last_date"))
        .withColumn(
            "days_per_week", days_per_week(F.col("active_days"), F.col("span_days"))
        )
        .withColumn(
            "frequency_category",
            classify_frequency(
                F.col("days_per_week"), high_threshold, medium_threshold
            ),
        )
    )


def with_trip_counts(services: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``nb_trips``, the number of trips that reference each service."""
    return services.join(
        count_by(trips, ["service_id"], "nb_trips"), "service_id", "left"
    ).fillna(0, "nb_trips")


def service_frequency(
    calendar_dates: DataFrame, high_threshold: float = 5, medium_threshold: float = 2
) -> DataFrame:
    """Return the count and percentage of services in each frequency category."""

    def summarize_category(category: str) -> Column:
        nb_services = F.count_if(F.col("frequency_category") == category)
        return F.struct(
            F.lit(category).alias("frequency_category"),
            nb_services.alias("nb_services"),
            percentage(nb_services, F.count("*")).alias("pct_of_total"),
        )

    summaries = F.array(
        *map(summarize_category, (HIGH_FREQUENCY, MEDIUM_FREQUENCY, LOW_FREQUENCY))
    )
    totals = (
        compute_service_stats(calendar_dates, high_threshold, medium_threshold)
        .agg(summaries.alias("bands"))
        .select(F.inline("bands"))
    )
    return sort_by_count(
        totals.filter("nb_services > 0"), "nb_services", tie="frequency_category"
    )


def count_accessible_trips(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total trips, wheelchair- or bike-accessible trips, and trips with unknown accessibility per route."""
    return trips.groupBy(*by, "route_id").agg(
        F.count("*").alias("total_trips"),
        F.count_if(flag_accessible()).alias("accessible_trips"),
        F.count_if(flag_accessibility_unknown()).alias("unknown_trips"),
    )


def join_trip_routes(
    trips: DataFrame, routes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add route names and type to trips or trip aggregates, dropping rows with no matching route."""
    join_keys = [*by, "route_id"]
    return routes.select(
        *join_keys, "route_short_name", "route_long_name", "route_type"
    ).join(trips, join_keys)


def compute_route_totals(
    trips: DataFrame, routes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accessibility metrics for each route with trips. Routes that share a name are not merged."""
    totals = join_trip_routes(count_accessible_trips(trips, by), routes, by)
    return totals.withColumn(
        "pct_accessible", percentage(F.col("accessible_trips"), F.col("total_trips"))
    )


def filter_min_trips(totals: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Keep routes with at least ``min_trips`` trips, so that their percentages are meaningful."""
    return totals.filter(F.col("total_trips") >= min_trips)


def accessibility_audit(
    trips: DataFrame, routes: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, k: int = 10
) -> DataFrame:
    """Return the ``k`` routes with the lowest percentage of wheelchair- or bike-accessible trips."""
    totals = filter_min_trips(compute_route_totals(trips, routes), min_trips)
    return bottom_k(totals, "pct_accessible", k, tie="route_id").select(
        "route_short_name",
        "route_long_name",
        "total_trips",
        "accessible_trips",
        "pct_accessible",
    )


def build_feed_scorecard(
    deliveries: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Return the top result of four of the questions for each ``delivery_id`` in ``deliveries``."""
    by = ["delivery_id"]
    candidates = union_all(
        [
            count_departures_per_hour(stop_times, by).select(
                *by, F.struct(-F.col("nb_departures"), "hour_of_day").alias("hour")
            ),
            count_trips_per_destination(trips, stop_times, by=by).select(
                *by, F.struct(-F.col("nb_trips"), "trip_headsign").alias("destination")
            ),
            compute_service_stats(calendar_dates, by=by).select(
                *by, "frequency_category"
            ),
            filter_min_trips(compute_route_totals(trips, routes, by)).select(
                *by, F.struct("pct_accessible", "route_id").alias("route")
            ),
        ]
    )
    metrics = candidates.groupBy(by).agg(
        F.min("hour")["hour_of_day"].alias("peak_hour"),
        F.min("destination")["trip_headsign"].alias("morning_destination"),
        F.count_if(F.col("frequency_category") == HIGH_FREQUENCY).alias(
            "nb_high_frequency"
        ),
        F.min("route")["route_id"].alias("least_accessible_route"),
        F.min("route")["pct_accessible"].alias("pct_accessible"),
    )
    return (
        deliveries.select(by).join(metrics, by, "left").fillna(0, "nb_high_frequency")
    )


def count_events_at_busiest_station(
    stop_times: DataFrame,
    stops: DataFrame,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count calls per platform code at stops whose name contains the busiest stop name (the lowest name on ties)."""
    stop_counts = _count_calls(stop_times, [*by, "stop_id"], "nb_events", weight).join(
        stops, [*by, "stop_id"]
    )
    nb_events = F.sum("nb_events").alias("nb_events")
    platform_counts = (
        filter_not_null(stop_counts, "stop_name")
        .groupBy(*by, "stop_name", "platform_code")
        .agg(nb_events)
    )
    busiest_name = F.min(F.struct(-F.col("nb_events"), "stop_name"))["stop_name"].alias(
        "station_name"
    )
    busiest_station = (
        platform_counts.groupBy(*by, "stop_name")
        .agg(nb_events)
        .groupBy(*by)
        .agg(busiest_name)
    )
    station_platforms = join_lookup(platform_counts, busiest_station, by).filter(
        ascii_lower("stop_name").contains(ascii_lower("station_name"))
    )
    return station_platforms.groupBy(*by, "platform_code").agg(nb_events)


def _count_calls_per_stop_and_per_hour(
    stop_times: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``nb_calls`` per stop and per hour in a single scan.

    Each row has at most one of ``stop_id`` and ``departure_time``. Times are truncated to their two-character hour.
    """
    calls = stop_times.select(
        *by, "stop_id", F.substring("departure_time", 1, 2).alias("departure_time")
    )
    grouped = calls.groupingSets(
        [[*by, "stop_id"], [*by, "departure_time"]], *calls.columns
    )
    return grouped.agg(F.count("*").alias("nb_calls"))


def build_delivery_report(
    deliveries: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Return ranked results for all five questions, computed independently for each of the ``deliveries``.

    Platforms are ranked for the delivery's busiest station. ``is_current`` flags each publisher's latest delivery.
    """
    by = ["delivery_id"]

    def to_report_rows(
        question: str,
        rows: DataFrame,
        label_col: str,
        amount_col: str,
        *rank_exprs: str,
    ) -> DataFrame:
        columns = (
            f"'{question}' AS question",
            f"string({label_col}) AS label",
            f"{amount_col} AS amount",
        )
        return rows.selectExpr(
            *by,
            *columns,
            *(rank_exprs or [f"-{amount_col} AS score", f"{label_col} AS tie"]),
        )

    hour_order = "-nb_departures AS score", "lpad(hour_of_day, 2, '0') AS tie"
    route_order = "pct_accessible AS score", "route_id AS tie", "pct_accessible AS pct"
    call_counts = materialize(_count_calls_per_stop_and_per_hour(stop_times, by))
    hours = count_departures_per_hour(call_counts, by, weight="nb_calls")
    # Force a sort-merge join: the counts have a row per stop, but compress so well that Spark would broadcast them.
    platforms = count_events_at_busiest_station(
        call_counts.hint("merge"), stops, by, weight="nb_calls"
    )
    categories = count_by(
        compute_service_stats(calendar_dates, by=by),
        [*by, "frequency_category"],
        "nb_services",
    )
    destinations = count_trips_per_destination(trips, stop_times, by=by)
    route_totals = filter_min_trips(compute_route_totals(trips, routes, by))
    pct = percentage(F.col("amount"), F.sum("amount").over(Window.partitionBy(by)))
    candidates = union_all(
        [
            to_report_rows(
                "peak_hours", hours, "hour_of_day", "nb_departures", *hour_order
            ),
            to_report_rows(
                "busiest_platforms", platforms, "platform_code", "nb_events"
            ),
            to_report_rows(
                "morning_destinations", destinations, "trip_headsign", "nb_trips"
            ),
            to_report_rows(
                "service_frequency", categories, "frequency_category", "nb_services"
            ).withColumn("pct", pct),
            to_report_rows(
                "accessibility_audit",
                route_totals,
                "route_long_name",
                "total_trips",
                *route_order,
            ),
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy(*by, "question").orderBy("score", "tie")
    )
    rank_limits = F.create_map(
        *(F.lit(item) for pair in REPORT_TOP_K.items() for item in pair)
    )
    # A constant rank limit lets each task keep only its local top-k rows before the shuffle.
    top_rows = candidates.withColumn("place", rank).filter(
        F.col("place") <= max(REPORT_TOP_K.values())
    )
    publisher_window = Window.partitionBy("publisher").orderBy(
        F.desc("published_at"), F.desc("delivery_id")
    )
    return (
        deliveries.withColumn("is_current", F.row_number().over(publisher_window) == 1)
        .join(top_rows.filter(F.col("place") <= rank_limits[F.col("question")]), by)
        .select(
            *by,
            "publisher",
            "is_current",
            "question",
            F.col("place").cast("bigint"),
            "label",
            "amount",
            "pct",
        )
    )
