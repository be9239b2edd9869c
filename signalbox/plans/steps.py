"""Intermediate steps of the five standard queries, run on full tables to trace results back to source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions import codes, numbers, times
from signalbox.operators import questions, relational
from signalbox.plans.questions import CENTRAL_STATION
from signalbox.sources.tables import read_table, read_tables

_DEPARTURE = ["trip_id", "stop_sequence", "stop_id", "departure_time"]


def filter_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Return stop events with a non-null departure time."""
    return relational.filter_not_null(
        read_table(spark, location, "stop_times"), "departure_time"
    ).select(_DEPARTURE)


def hour_of_day(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct departure time with its stop event count and hour of day."""
    departure_counts = relational.count_by(
        filter_not_null(spark, location), ["departure_time"], "nb_calls"
    )
    return departure_counts.withColumn(
        "hour_of_day", times.hour_of_day("departure_time")
    )


def count_by(spark: SparkSession, location: str) -> DataFrame:
    """Count departures per hour of day."""
    return questions.count_departures_per_hour(
        read_table(spark, location, "stop_times")
    )


def share_of_total(spark: SparkSession, location: str) -> DataFrame:
    """Compute each hour's percentage of all departures."""
    return relational.with_share_of_total(count_by(spark, location), "nb_departures")


def filter_station_name(
    spark: SparkSession, location: str, names: Sequence[str] = CENTRAL_STATION
) -> DataFrame:
    """Return stops whose name matches any of ``names`` (the central station by default)."""
    stops = questions.filter_station_name(read_table(spark, location, "stops"), names)
    return stops.select("stop_id", "stop_name", "parent_station", "platform_code")


def join_stop_events(spark: SparkSession, location: str) -> DataFrame:
    """Add the stop name and platform to each stop event, dropping events with no matching stop."""
    stop_times, stops = read_tables(spark, location, "stop_times", "stops")
    return questions.join_stop_events(stop_times.select(_DEPARTURE), stops)


def top_k(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Return the ``k`` stops with the most stop events across the network."""
    stop_events = relational.filter_not_null(
        read_table(spark, location, "stop_times"), "stop_id"
    )
    return relational.top_k(
        relational.count_by(stop_events, ["stop_id"], "nb_events"),
        "nb_events",
        k,
        tie="stop_id",
    )


def filter_origin_stops(spark: SparkSession, location: str) -> DataFrame:
    """Return trip origins, defined as stop events with ``stop_sequence`` 1."""
    return questions.filter_origin_stops(
        read_table(spark, location, "stop_times")
    ).select(_DEPARTURE)


def filter_departs_before(
    spark: SparkSession, location: str, cutoff: str = questions.NOON
) -> DataFrame:
    """Return stop events whose departure time sorts lexicographically before ``cutoff`` (noon by default)."""
    return questions.filter_departs_before(
        read_table(spark, location, "stop_times"), cutoff
    ).select(_DEPARTURE)


def join_trip_origins(spark: SparkSession, location: str) -> DataFrame:
    """Return each trip's destination with its origin stop and departure time."""
    trips, stop_times = read_tables(spark, location, "trips", "stop_times")
    return questions.join_trip_origins(
        trips.select("trip_id", "trip_headsign"), stop_times
    )


def sort_by_count(spark: SparkSession, location: str) -> DataFrame:
    """Return all morning trip destinations, sorted by descending trip count."""
    destinations = questions.count_trips_per_destination(
        *read_tables(spark, location, "trips", "stop_times")
    )
    return relational.sort_by_count(destinations, "nb_trips", tie="trip_headsign")


def filter_added_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the calendar exceptions that add a date to a service."""
    return questions.filter_added_dates(read_table(spark, location, "calendar_dates"))


def service_date(spark: SparkSession, location: str) -> DataFrame:
    """Return each added date string with its service count and parsed date (null if invalid)."""
    dates = relational.count_by(
        filter_added_dates(spark, location), ["date"], "nb_services"
    )
    return dates.withColumn("service_date", times.service_date("date"))


def _read_service_stats(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    return questions.compute_service_stats(
        read_table(spark, location, "calendar_dates")
    ).select("service_id", *columns)


def span_days(spark: SparkSession, location: str) -> DataFrame:
    """Return each service's first date, last date and inclusive span in days."""
    return _read_service_stats(spark, location, "first_date", "last_date", "span_days")


def days_per_week(spark: SparkSession, location: str) -> DataFrame:
    """Compute each service's average active days per week over its date range."""
    return _read_service_stats(
        spark, location, "active_days", "span_days", "days_per_week"
    )


def classify_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Return each service's frequency category."""
    return _read_service_stats(spark, location, "days_per_week", "frequency_category")


def flag_accessible(spark: SparkSession, location: str) -> DataFrame:
    """Return each trip's wheelchair and bike flags with the derived ``is_accessible`` flag."""
    trips = read_table(spark, location, "trips").select(
        "trip_id", "wheelchair_accessible", "bikes_allowed"
    )
    return trips.withColumn("is_accessible", codes.flag_accessible())


def join_trip_routes(spark: SparkSession, location: str) -> DataFrame:
    """Add the route names and type to each trip, dropping trips with no matching route."""
    trips, routes = read_tables(spark, location, "trips", "routes")
    return questions.join_trip_routes(trips.select("route_id", "trip_id"), routes)


def count_accessible_trips(spark: SparkSession, location: str) -> DataFrame:
    """Count total, accessible and unknown-accessibility trips per route ID, including IDs not in ``routes``."""
    return questions.count_accessible_trips(read_table(spark, location, "trips"))


def having_min_trips(
    spark: SparkSession, location: str, n: int = questions.MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return trip counts for route IDs with at least ``n`` trips, the threshold for ranking."""
    return questions.filter_min_trips(count_accessible_trips(spark, location), n)


def bottom_k(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Return the ``k`` least accessible routes, including their counts of trips with unknown accessibility."""
    totals = questions.filter_min_trips(
        questions.compute_route_totals(*read_tables(spark, location, "trips", "routes"))
    )
    least_accessible = relational.bottom_k(totals, "pct_accessible", k, tie="route_id")
    return least_accessible.select(
        "route_id", "total_trips", "unknown_trips", "pct_accessible"
    )


def percentage(spark: SparkSession, location: str) -> DataFrame:
    """Compute the percentages of accessible and unknown-accessibility trips per route ID."""
    total = F.col("total_trips")
    return count_accessible_trips(spark, location).select(
        "route_id",
        numbers.percentage(F.col("accessible_trips"), total).alias("pct_accessible"),
        numbers.percentage(F.col("unknown_trips"), total).alias("pct_unknown"),
    )
