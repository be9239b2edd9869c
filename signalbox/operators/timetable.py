"""Date-independent timetable analysis: stations, trips, patterns, segments and connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.geo import great_circle_km, position
from signalbox.functions.numbers import percentage
from signalbox.functions.text import ascii_lower
from signalbox.functions.times import service_seconds
from signalbox.operators.calls import (
    CONNECTION_KEY,
    planned_connections,
    running_dates,
    station_legs,
    trip_call_ordering,
    with_seconds,
    with_station,
)
from signalbox.operators.ordered import Ordering, summarize_with_quantiles
from signalbox.operators.relational import count_by, join_lookup
from signalbox.sources.scratch import materialize

LANGUAGES = ("fr", "nl", "de", "en")


def compute_station_totals(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return call, trip and platform counts per station, with the busiest platform's share of calls."""
    platforms = with_station(count_by(stop_times, ["stop_id"], "nb_calls"), stops)
    stations = platforms.groupBy("station_id").agg(
        F.sum("nb_calls").alias("nb_events"),
        F.count("*").alias("nb_platforms"),
        F.min(F.struct(-F.col("nb_calls"), "stop_id"))["stop_id"].alias(
            "busiest_stop_id"
        ),
        percentage(F.max("nb_calls"), F.sum("nb_calls")).alias("busiest_pct"),
    )
    trip_counts = (
        with_station(stop_times, stops)
        .groupBy("station_id")
        .agg(F.count_distinct("trip_id").alias("nb_trips"))
    )
    station_names = stops.select(
        F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name")
    )
    return (
        stations.join(trip_counts, "station_id")
        .join(station_names, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "nb_events",
            "nb_trips",
            "nb_platforms",
            "busiest_stop_id",
            "busiest_pct",
        )
    )


def translate_stop_names(
    stops: DataFrame, translations: DataFrame, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """Translate stop names into each language, matching by id, then by text, and falling back to the original."""
    name_translations = translations.filter(
        "table_name = 'stops' AND field_name = 'stop_name'"
    )
    min_per_language = F.array(
        *(
            F.min(F.when(ascii_lower("language") == language, F.col("translation")))
            for language in languages
        )
    )
    by_id = (
        name_translations.filter("record_id IS NOT NULL")
        .groupBy(F.col("record_id").alias("stop_id"))
        .agg(min_per_language.alias("by_id"))
    )
    by_text = (
        name_translations.filter("record_id IS NULL AND field_value IS NOT NULL")
        .groupBy(F.col("field_value").alias("stop_name"))
        .agg(min_per_language.alias("by_text"))
    )
    id_match = F.get("by_id", "index")
    text_match = F.get("by_text", "index")
    matched_by = F.when(id_match.isNotNull(), "record_id").when(
        text_match.isNotNull(), "field_value"
    )
    return (
        join_lookup(stops.join(by_id, "stop_id", "left"), by_text, "stop_name")
        .select("*", F.posexplode(F.lit(list(languages))).alias("index", "language"))
        .select(
            "stop_id",
            "language",
            F.coalesce(id_match, text_match, "stop_name").alias("display_name"),
            matched_by.otherwise("none").alias("matched_by"),
        )
    )


def get_trip_endpoints(stop_times: DataFrame) -> DataFrame:
    """Return the call count and the first and last stop and time for each trip that has calls."""
    first_call = F.min(F.struct("stop_sequence", "stop_id", "departure_time"))
    last_call = F.max(F.struct("stop_sequence", "stop_id", "arrival_time"))
    return stop_times.groupBy("trip_id").agg(
        F.count("*").alias("nb_calls"),
        first_call["stop_id"].alias("origin_stop_id"),
        first_call["departure_time"].alias("origin_departure"),
        last_call["stop_id"].alias("final_stop_id"),
        last_call["arrival_time"].alias("final_arrival"),
    )


def summarize_trips(
    trips: DataFrame, stop_times: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Return one row per trip with its route, endpoints, call count, duration and number of service days."""
    trip_summaries = (
        trips.select("trip_id", "route_id", "service_id")
        .join(get_trip_endpoints(stop_times), "trip_id", "left")
        .withColumn(
            "duration_seconds",
            service_seconds("final_arrival") - service_seconds("origin_departure"),
        )
    )
    day_counts = count_by(running_dates(calendar_dates), ["service_id"], "nb_days")
    return (
        join_lookup(trip_summaries, day_counts, "service_id")
        .drop("service_id")
        .fillna(0, ["nb_calls", "nb_days"])
    )


def _concat_ordered(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ">"
    ).alias(text_col)


def rank_route_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Rank the stop patterns of each route and direction by trip count. '?' marks a null stop id."""
    fragments = stop_times.select(
        "trip_id",
        "stop_sequence",
        F.coalesce("stop_id", F.lit("?")).alias("stop_pattern"),
    )
    chunk = trip_call_ordering(stop_times).chunk
    if chunk is not None:
        fragments = fragments.groupBy("trip_id", chunk).agg(
            F.min("stop_sequence").alias("stop_sequence"),
            _concat_ordered("stop_sequence", "stop_pattern"),
        )
    trip_patterns = fragments.groupBy("trip_id").agg(
        _concat_ordered("stop_sequence", "stop_pattern")
    )

    line_keys = ["route_id", "direction_id"]
    patterns = count_by(
        trips.join(trip_patterns, "trip_id"), [*line_keys, "stop_pattern"], "nb_trips"
    )
    patterns = patterns.withColumn("rank_key", -F.col("nb_trips"))
    rank_window = Ordering(
        line_keys, ["rank_key", "stop_pattern"], chunk=F.col("range")
    ).fitted_to(trips)
    if rank_window.chunk is not None:
        # Sampled range partitions stay balanced even when the patterns of a skewed route share a long prefix.
        partitioned = materialize(patterns).repartitionByRange(
            *line_keys, *rank_window.order
        )
        patterns = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    return rank_window.number(patterns, "place").drop("rank_key", "range")


def compute_segment_run_times(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute scheduled run times and the great-circle distance between consecutive stations."""
    segments = summarize_with_quantiles(
        station_legs(stop_times, stops).filter("seconds >= 0"),
        ["from_station", "to_station"],
        "seconds",
        {"min_seconds": 0, "median_seconds": 50, "max_seconds": 100},
        F.sum("weight").alias("nb_legs"),
        few_values=True,
    )
    positions = stops.select("stop_id", position(F.col("stop_lat"), F.col("stop_lon")))
    for side in ("from", "to"):
        segments = join_lookup(
            segments,
            positions.toDF(f"{side}_station", f"{side}_position"),
            f"{side}_station",
        )
    distance = great_circle_km(F.col("from_position"), F.col("to_position"))
    return segments.withColumn("distance_km", distance).drop(
        "from_position", "to_position"
    )


def classify_transfer_feasibility(
    transfers: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Classify the scheduled wait of each planned connection as 'feasible', 'too_short' or 'unknown'.

    If a trip calls at a stop more than once, the latest arrival and the earliest departure are used.
    """
    connections = planned_connections(transfers)
    endpoints = connections.select(
        F.stack(F.lit(2), *CONNECTION_KEY).alias("trip_id", "stop_id")
    )
    transfer_calls = join_lookup(
        stop_times, endpoints, ["trip_id", "stop_id"], "left_semi"
    )
    visits = (
        with_seconds(transfer_calls)
        .groupBy("trip_id", "stop_id")
        .agg(
            F.struct(
                F.max("arrives").alias("arrives"), F.min("departs").alias("departs")
            )
        )
    )
    for side in ("from", "to"):
        join_keys = [f"{side}_trip_id", f"{side}_stop_id"]
        connections = join_lookup(
            connections, visits.toDF(*join_keys, f"{side}_visit"), join_keys
        )
    wait = F.col("to_visit.departs") - F.col("from_visit.arrives")
    status = (
        F.when(wait.isNull(), "unknown")
        .when(wait < F.col("needed_seconds"), "too_short")
        .otherwise("feasible")
    )
    return connections.select(
        *CONNECTION_KEY,
        "needed_seconds",
        wait.alias("wait_seconds"),
        status.alias("status"),
    )
