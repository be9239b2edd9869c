"""Graph analysis of the timetable's stations and trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import TRANSFER_STAY_SEATED, may_alight, may_board
from signalbox.functions.times import MINUTE
from signalbox.operators.calls import (
    station_legs,
    trip_call_ordering,
    with_seconds,
    with_station,
)
from signalbox.operators.graphs import connected_components, find_roots, page_rank
from signalbox.operators.ordered import min_before
from signalbox.operators.questions import filter_added_dates
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    join_lookup,
    top_k,
    union_all,
)
from signalbox.sources.scratch import materialize, materialize_and_measure

DEFAULT_TRANSFER_SECONDS = 5 * MINUTE


def get_served_stations(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each served ``station_id`` with its call count."""
    stop_counts = with_station(count_by(stop_times, ["stop_id"], "nb_calls"), stops)
    return stop_counts.groupBy("station_id").agg(F.sum("nb_calls").alias("nb_calls"))


def find_main_hub(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the ``station_id`` with the most calls, breaking ties by lowest ID."""
    return top_k(
        get_served_stations(stop_times, stops), "nb_calls", 1, tie="station_id"
    ).select("station_id")


def _compute_min_costs(
    origins: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum ``cost`` per ``station_id`` by expanding from improved stations until convergence."""
    min_costs = materialize(origins.withColumn("improved", F.lit(True)))
    nb_improved = 1
    while nb_improved:
        candidates = expand_frontier(
            min_costs.filter("improved").drop("improved")
        ).toDF("station_id", "offer")
        cost, new_cost = F.min("cost"), F.min("offer")
        merged = (
            union_all([min_costs, candidates])
            .groupBy("station_id")
            .agg(
                F.least(cost, new_cost).alias("cost"),
                (cost.isNull() | (new_cost < cost)).alias("improved"),
            )
        )
        min_costs, nb_improved = materialize_and_measure(merged, F.count_if("improved"))
    return min_costs


def _build_boarding_flags() -> list[Column]:
    return [may_board().alias("boards"), may_alight().alias("alights")]


def get_calls_on_date(
    stop_times: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    date: str,
) -> DataFrame:
    """Return the station calls on a ``YYYYMMDD`` date. ``boards`` and ``alights`` flag allowed pickup and drop-off."""
    services = filter_added_dates(calendar_dates).filter(F.col("date") == date)
    active_calls = join_lookup(
        stop_times,
        join_lookup(trips, services, "service_id", "left_semi"),
        "trip_id",
        "left_semi",
    )
    calls = with_station(with_seconds(active_calls), stops)
    return calls.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "station_id",
        "arrives",
        "departs",
        *_build_boarding_flags(),
    )


def compute_earliest_arrivals(
    calls: DataFrame,
    origins: DataFrame,
    start_seconds: int,
    transfer_seconds: int = DEFAULT_TRANSFER_SECONDS,
) -> DataFrame:
    """Compute the earliest arrival at each station from ``origins``, with no limit on transfers.

    ``calls`` is the output of ``get_calls_on_date``. Each iteration scans only trips leaving newly improved stations.
    """
    calls = materialize(calls.drop("stop_id"))
    # Alighting rows have a null departure time, so they sort before the boardings at the same call.
    trip_window = trip_call_ordering(calls).then("departs")

    # A station's cost is the earliest time a passenger can depart from it.
    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = join_lookup(
            calls.filter("boards"), frontier, "station_id", "inner"
        ).filter("departs >= cost")
        boardings = boardings.select("trip_id", "stop_sequence", "departs")
        alightings = (
            calls.filter("alights")
            .drop("departs")
            .join(boardings, "trip_id", "left_semi")
        )
        return (
            trip_window.scan(
                union_all([alightings, boardings]), boarded=min_before(F.col("departs"))
            )
            .filter("arrives >= boarded")
            .select("station_id", F.col("arrives") + transfer_seconds)
        )

    start = F.lit(start_seconds).cast("bigint")
    min_costs = _compute_min_costs(origins.withColumn("cost", start), expand_frontier)
    return min_costs.select(
        "station_id",
        F.greatest(F.col("cost") - transfer_seconds, start).alias("arrival_seconds"),
    )


def compute_min_rides(
    stop_times: DataFrame, stops: DataFrame, origins: DataFrame
) -> DataFrame:
    """Compute the minimum number of rides from ``origins`` to each served station, or null if unreachable."""
    station_calls = with_station(stop_times, stops)
    calls = materialize(
        station_calls.select(
            "trip_id", "stop_sequence", "station_id", *_build_boarding_flags()
        )
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = (
            join_lookup(calls.filter("boards"), frontier, "station_id", "inner")
            .groupBy("trip_id")
            .agg(
                F.min("stop_sequence").alias("boarded_at"), F.min("cost").alias("cost")
            )
        )
        alightings = join_lookup(
            calls.filter("alights"), boardings, "trip_id", "inner"
        ).filter("stop_sequence > boarded_at")
        return alightings.select("station_id", F.col("cost") + 1)

    min_costs = _compute_min_costs(
        origins.withColumn("cost", F.lit(0).cast("bigint")), expand_frontier
    )
    stations = calls.select("station_id").distinct()
    return stations.join(min_costs, "station_id", "left").select(
        "station_id", F.col("cost").alias("nb_rides")
    )


def find_network_components(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Find the connected components of the served network, each labeled with its lowest station ID."""
    trip_stations = with_station(stop_times, stops).select("trip_id", "station_id")
    # Linking each station to its trip's lowest station ID yields the same components as linking every pair.
    anchors = trip_stations.groupBy("trip_id").agg(F.min("station_id").alias("anchor"))
    edges = materialize(
        join_lookup(trip_stations, anchors, "trip_id")
        .select("station_id", "anchor")
        .distinct()
    )
    stations = (
        edges.select("station_id")
        .distinct()
        .join(
            connected_components(edges).toDF("station_id", "component_id"),
            "station_id",
            "left",
        )
        .withColumn("component_id", F.coalesce("component_id", "station_id"))
    )
    return join_lookup(
        stations, count_by(stations, ["component_id"], "component_size"), "component_id"
    )


def compute_station_centrality(
    stop_times: DataFrame, stops: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each served station, weighting edges between consecutive stations by leg count."""
    legs = count_by(
        station_legs(stop_times, stops), ["from_station", "to_station"], "weight"
    )
    edges = materialize(legs.toDF("source", "target", "weight"))
    nodes = materialize(
        get_served_stations(stop_times, stops).select(F.col("station_id").alias("node"))
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("nb_legs_out")
    )
    return (
        page_rank(nodes, edges, damping)
        .join(out_degrees, "node", "left")
        .fillna(0, "nb_legs_out")
        .select(F.col("node").alias("station_id"), "nb_legs_out", "score")
    )


def group_through_services(transfers: DataFrame, trips: DataFrame) -> DataFrame:
    """Group trips connected by in-seat transfers, labeling each group with its lowest trip ID."""
    edges = transfers.filter(F.col("transfer_type") == TRANSFER_STAY_SEATED).select(
        "from_trip_id", "to_trip_id"
    )
    for key in edges.columns:
        edges = join_lookup(
            filter_not_null(edges, key),
            trips.select(F.col("trip_id").alias(key)),
            key,
            "left_semi",
        )
    members = connected_components(edges).toDF("trip_id", "group_id")
    groups = (
        members.join(trips, "trip_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.count_distinct("route_id").alias("nb_routes"),
        )
    )
    return join_lookup(members, groups, "group_id")


def find_stop_hierarchy_roots(stops: DataFrame) -> DataFrame:
    """Resolve each stop to its root station, reporting missing parents and cycles in ``status``."""
    parents = stops.select("stop_id", "parent_station").toDF("node", "parent")
    return find_roots(parents).toDF("stop_id", "status", "root_id", "depth")
