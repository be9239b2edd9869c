"""Delay and punctuality analysis based on the ``stop_update_history`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import delays
from signalbox.sources.tables import read_tables


def _read_history_and_tables(
    spark: SparkSession, location: str, *names: str
) -> list[DataFrame]:
    return read_tables(spark, location, "stop_update_history", *names)


def realtime_vs_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Compare each call's latest reported arrival with its scheduled stop and time."""
    return delays.compare_realtime_to_schedule(
        *_read_history_and_tables(spark, location, "stop_times", "trips")
    )


def route_punctuality(spark: SparkSession, location: str) -> DataFrame:
    """Compute each route's punctuality and delay distribution, counting every call once."""
    return delays.compute_route_punctuality(
        *_read_history_and_tables(spark, location, "trips")
    )


def station_hour_delays(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delays by station and scheduled hour of day."""
    return delays.aggregate_delays_by_station_hour(
        *_read_history_and_tables(spark, location, "stop_times", "stops")
    )


def segment_delay_gain(spark: SparkSession, location: str) -> DataFrame:
    """Compute the delay gained or recovered on each segment between stations."""
    return delays.compute_segment_delay_gain(
        *_read_history_and_tables(spark, location, "stops")
    )


def call_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count calls by route, day and status (e.g. skipped), and the runs whose calls all have that status."""
    return delays.count_calls_by_status(
        *_read_history_and_tables(spark, location, "trips")
    )


def realtime_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Compute the realtime feed's coverage of scheduled runs per route and day."""
    return delays.compute_realtime_coverage(
        *_read_history_and_tables(spark, location, "trips", "calendar_dates")
    )


def forecast_error_by_horizon(spark: SparkSession, location: str) -> DataFrame:
    """Compute forecast error against the final reported delay, grouped by time until arrival."""
    return delays.compute_forecast_error_by_horizon(
        *_read_history_and_tables(spark, location)
    )


def propagate_delays(spark: SparkSession, location: str) -> DataFrame:
    """Return a delay for every scheduled call of a reported run, forward-filling unreported calls."""
    return delays.propagate_delays(
        *_read_history_and_tables(spark, location, "stop_times")
    )


def missed_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each planned transfer was missed on each day."""
    return delays.flag_missed_transfers(
        *read_tables(spark, location, "transfers", "stop_update_history")
    )


def chronic_late_trips(spark: SparkSession, location: str) -> DataFrame:
    """Find trips that finish late on consecutive runs, as candidates for retiming."""
    return delays.find_chronic_late_trips(*_read_history_and_tables(spark, location))


def platform_changes(spark: SparkSession, location: str) -> DataFrame:
    """Count arrivals at a platform other than the scheduled one."""
    return delays.count_platform_changes(
        *_read_history_and_tables(spark, location, "stop_times", "stops")
    )


def knock_on_delays(spark: SparkSession, location: str) -> DataFrame:
    """Measure the delay a vehicle carries into its next trip, to identify layovers that are too short."""
    return delays.compute_knock_on_delays(
        *_read_history_and_tables(
            spark, location, "trips", "stop_times", "calendar_dates"
        )
    )
