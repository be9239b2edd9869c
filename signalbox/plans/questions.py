"""The five standard timetable queries and their underlying detail tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs.sql import register_views, standard_report
from signalbox.operators import questions
from signalbox.sources.tables import read_table, read_tables

# Both spellings of the central station's name, used as the default station filter.
CENTRAL_STATION = ("Valdorme-Central", "Valdorm-Centraal")


def peak_hours(spark: SparkSession, location: str) -> DataFrame:
    """Return the five hours of the day with the most scheduled departures."""
    return questions.peak_hours(read_table(spark, location, "stop_times"))


def busiest_platforms(
    spark: SparkSession, location: str, names: Sequence[str] = CENTRAL_STATION
) -> DataFrame:
    """Return the three platforms with the most scheduled calls at the given station."""
    return questions.busiest_platforms(
        *read_tables(spark, location, "stop_times", "stops"), names
    )


def morning_destinations(spark: SparkSession, location: str) -> DataFrame:
    """Return the three most frequent destinations of trips that depart before noon."""
    return questions.morning_destinations(
        *read_tables(spark, location, "trips", "stop_times")
    )


def service_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of services in each frequency band: most days, some days or rarely."""
    return questions.service_frequency(read_table(spark, location, "calendar_dates"))


def accessibility_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten routes with the lowest share of trips that accommodate wheelchairs or bikes."""
    return questions.accessibility_audit(
        *read_tables(spark, location, "trips", "routes")
    )


def sql_views(
    spark: SparkSession, location: str, names: Sequence[str] = CENTRAL_STATION
) -> DataFrame:
    """Register all tables as SQL views and combine the five standard queries into one report."""
    register_views(spark, location)
    return standard_report(spark, names)


def service_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute each service's dates, weekly frequency, frequency band and trip count."""
    calendar_dates, trips = read_tables(spark, location, "calendar_dates", "trips")
    return questions.with_trip_counts(
        questions.compute_service_stats(calendar_dates), trips
    )


def route_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute accessibility metrics per route, distinguishing unspecified from explicitly inaccessible trips."""
    return questions.compute_route_totals(
        *read_tables(spark, location, "trips", "routes")
    )
