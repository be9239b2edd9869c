"""Queries over the static timetable and its expansion by service date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs.derived import store_dated_departures
from signalbox.operators import dated, timetable
from signalbox.sources.store import open_store
from signalbox.sources.tables import read_tables, repartition_small_scan

_DATED_CALLS = ("trips", "calendar_dates", "stop_times")


def _read_repartitioned_inputs(
    spark: SparkSession, location: str, *more: str
) -> list[DataFrame]:
    """Read the inputs and repartition ``stop_times``, since expanding even a small file by date is expensive."""
    trips, calendar_dates, stop_times, *extra_dfs = read_tables(
        spark, location, *_DATED_CALLS, *more
    )
    return [trips, calendar_dates, repartition_small_scan(stop_times), *extra_dfs]


def station_totals(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate platform traffic by station and identify each station's busiest platform."""
    return timetable.compute_station_totals(
        *read_tables(spark, location, "stop_times", "stops")
    )


def translated_stop_names(spark: SparkSession, location: str) -> DataFrame:
    """Return each stop's name in French, Dutch, German and English, falling back to the original."""
    return timetable.translate_stop_names(
        *read_tables(spark, location, "stops", "translations")
    )


def trip_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per trip with its route, first and last stops, stop count, duration and service day count."""
    return timetable.summarize_trips(
        *read_tables(spark, location, "trips", "stop_times", "calendar_dates")
    )


def route_stop_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Rank stop patterns by trip count within each route and direction."""
    return timetable.rank_route_stop_patterns(
        *read_tables(spark, location, "trips", "stop_times")
    )


def segment_run_times(spark: SparkSession, location: str) -> DataFrame:
    """Compute scheduled run times and distances between consecutive stations."""
    return timetable.compute_segment_run_times(
        *read_tables(spark, location, "stop_times", "stops")
    )


def transfer_feasibility(spark: SparkSession, location: str) -> DataFrame:
    """Classify each planned transfer by whether the scheduled wait meets its minimum transfer time."""
    return timetable.classify_transfer_feasibility(
        *read_tables(spark, location, "transfers", "stop_times")
    )


def daily_trip_runs(spark: SparkSession, location: str) -> DataFrame:
    """Count scheduled trips, routes and stop events per service date and route type."""
    return dated.daily_trip_runs(
        *read_tables(spark, location, "trips", "routes", "calendar_dates", "stop_times")
    )


def dated_peak_hours(spark: SparkSession, location: str) -> DataFrame:
    """Count departures per calendar date and hour, and flag each date's peak hour."""
    return dated.dated_peak_hours(*read_tables(spark, location, *_DATED_CALLS))


def dated_departures(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all departure timestamps to the store and return each station's first and last per service date."""
    departures = dated.dated_departures(
        *read_tables(spark, location, *_DATED_CALLS, "stops")
    )
    return dated.service_spans(
        store_dated_departures(open_store(spark, output), departures)
    )


def stop_headways(spark: SparkSession, location: str) -> DataFrame:
    """Compute scheduled headways between consecutive departures per stop, route and direction."""
    return dated.stop_headways(*_read_repartitioned_inputs(spark, location))


def platform_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Compute the peak number of trains scheduled to occupy each stop simultaneously."""
    return dated.platform_occupancy(*_read_repartitioned_inputs(spark, location))


def onward_connections(spark: SparkSession, location: str) -> DataFrame:
    """Count each station's onward connections and its arrivals with no connection."""
    return dated.onward_connections(
        *_read_repartitioned_inputs(spark, location, "stops")
    )


def block_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of trips in the same vehicle block that overlap in time."""
    return dated.block_overlaps(*read_tables(spark, location, *_DATED_CALLS))
