"""Network connectivity analysis and journey planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalbox.functions.times import HOUR
from signalbox.operators import direct_rides, journeys, network
from signalbox.sources.tables import read_table, read_tables

# Default date for journey planning: a typical Wednesday.
TRAVEL_DATE = "20260114"


def direct_connections(spark: SparkSession, location: str) -> DataFrame:
    """Build the origin-destination table of stations connected without a transfer."""
    return direct_rides.direct_connections(
        *read_tables(spark, location, "stop_times", "stops")
    )


def earliest_arrivals(
    spark: SparkSession,
    location: str,
    date: str = TRAVEL_DATE,
    start_seconds: int = 8 * HOUR,
) -> DataFrame:
    """Compute each station's earliest arrival from the main hub for a given start time, with unlimited transfers."""
    stop_times, stops, *service_tables = read_tables(
        spark, location, "stop_times", "stops", "trips", "calendar_dates"
    )
    calls = network.get_calls_on_date(stop_times, stops, *service_tables, date)
    return network.compute_earliest_arrivals(
        calls, network.find_main_hub(stop_times, stops), start_seconds
    )


def journeys_from_origins(
    spark: SparkSession,
    location: str,
    date: str = TRAVEL_DATE,
    origins: Sequence[str] = (),
) -> DataFrame:
    """Find the journeys to all stations on ``date`` that are Pareto-optimal in departure, arrival and transfers.

    ``origins`` holds the starting station IDs; if it is empty, journeys start at the main hub.
    """
    table_names = "stop_times", "stops", "trips", "calendar_dates", "transfers"
    stop_times, stops, *service_tables, transfers = read_tables(
        spark, location, *table_names
    )
    calls = network.get_calls_on_date(stop_times, stops, *service_tables, date)
    origins_df = (
        calls.filter(calls.station_id.isin(*origins))
        if origins
        else network.find_main_hub(stop_times, stops)
    )
    return journeys.find_pareto_journeys(calls, transfers, origins_df)


def fewest_rides(spark: SparkSession, location: str) -> DataFrame:
    """Compute the minimum number of rides from the main hub to each station, identifying unreachable ones."""
    stop_times, stops = read_tables(spark, location, "stop_times", "stops")
    return network.compute_min_rides(
        stop_times, stops, network.find_main_hub(stop_times, stops)
    )


def network_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of the served network, to detect isolated lines."""
    return network.find_network_components(
        *read_tables(spark, location, "stop_times", "stops")
    )


def station_centrality(spark: SparkSession, location: str) -> DataFrame:
    """Score each station's centrality by how much network traffic flows through it."""
    return network.compute_station_centrality(
        *read_tables(spark, location, "stop_times", "stops")
    )


def through_service_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group trips that continue into, join or split from one another, so that each train is counted once."""
    return network.group_through_services(
        *read_tables(spark, location, "transfers", "trips")
    )


def stop_hierarchy_roots(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each stop to its root station, identifying missing parents and cycles."""
    return network.find_stop_hierarchy_roots(read_table(spark, location, "stops"))
