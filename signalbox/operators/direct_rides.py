"""Find station pairs connected without a transfer."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import may_alight, may_board
from signalbox.operators import ride_search
from signalbox.operators.calls import with_seconds, with_station
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    join_lookup,
    union_all,
)
from signalbox.sources.scratch import materialize

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(ride_search)

_STATION_PAIR_KEY = ["from_station", "to_station"]


def direct_connections(
    stop_times: DataFrame,
    stops: DataFrame,
    max_pattern_calls: int = 256,
    calls_per_block: int = 16_384,
) -> DataFrame:
    """Return directly connected station pairs with their trip count and shortest travel time.

    Trips that repeat the same calls at different times of day are deduplicated into one pattern, so rides are
    enumerated once per pattern and aggregated before the shuffle. Trips with more than ``max_pattern_calls``
    calls use an equivalent binary search instead, in blocks of about ``calls_per_block`` calls.
    """
    calls = with_station(with_seconds(stop_times), stops).select(
        "trip_id",
        "stop_sequence",
        F.when(may_board(), F.col("station_id")).alias("from_station"),
        F.when(may_alight(), F.col("station_id")).alias("to_station"),
        "departs",
        "arrives",
    )
    long_trips = count_by(stop_times, ["trip_id"], "nb_calls").filter(
        F.col("nb_calls") > max_pattern_calls
    )
    if long_trips.isEmpty():
        rides = _find_rides_by_pattern(calls)
    else:
        short_trip_calls = join_lookup(calls, long_trips, "trip_id", "left_anti")
        long_trip_calls = materialize(
            join_lookup(calls, long_trips, "trip_id", "inner")
        )
        rides = union_all(
            [
                _find_rides_by_pattern(short_trip_calls),
                _find_rides_by_block_search(long_trip_calls, calls_per_block),
            ]
        )
    return (
        rides.filter("from_station != to_station")
        .groupBy(_STATION_PAIR_KEY)
        .agg(
            F.sum("nb_trips").alias("nb_trips"),
            F.min("seconds").alias("fastest_seconds"),
        )
    )


def _find_rides_by_pattern(calls: DataFrame) -> DataFrame:
    def to_relative_times(call: Column) -> Column:
        return F.struct(
            *(call[field].alias(field) for field in _STATION_PAIR_KEY),
            *(
                (call[field] - F.col("start")).alias(field)
                for field in ("departs", "arrives")
            ),
        )

    sorted_calls = F.sort_array(
        F.collect_list(
            F.struct("stop_sequence", *_STATION_PAIR_KEY, "departs", "arrives")
        )
    )
    trips = calls.groupBy("trip_id").agg(
        sorted_calls.alias("calls"), F.min("departs").alias("start")
    )
    patterns = count_by(
        trips, [F.transform("calls", to_relative_times).alias("calls")], "nb_trips"
    )

    # A loop route repeats station pairs. Count trips only for the first occurrence to avoid double counting.
    def trip_count_if_first(array_column: str, station_column: str) -> Column:
        return F.when(
            F.array_position(array_column, F.col(station_column)) == F.col("index") + 1,
            F.col("nb_trips"),
        )

    travel_seconds = F.col("off.arrives") - F.col("on.departs")
    return (
        patterns.select("*", F.posexplode("calls").alias("index", "on"))
        .filter(F.col("on.from_station").isNotNull())
        .select(
            "on",
            trip_count_if_first("calls.from_station", "on.from_station").alias(
                "nb_trips"
            ),
            F.slice("calls", F.col("index") + 2, F.array_size("calls")).alias("later"),
        )
        .select("*", F.posexplode("later").alias("index", "off"))
        .select(
            "on.from_station",
            "off.to_station",
            trip_count_if_first("later.to_station", "off.to_station").alias("nb_trips"),
            F.when(travel_seconds >= 0, travel_seconds).alias("seconds"),
        )
    )


def _find_rides_by_block_search(calls: DataFrame, calls_per_block: int) -> DataFrame:
    """Hash-partition each trip's stations into blocks and search each pair of blocks independently."""
    nb_blocks = F.ceil(F.col("nb_calls") / calls_per_block)

    def aggregate_endpoint(
        prefix: str, time_column: str, sequence_agg: Column
    ) -> DataFrame:
        station_column = f"{prefix}_station"
        block = F.pmod(F.hash(station_column), nb_blocks).alias(f"{prefix}_block")
        return (
            filter_not_null(calls, station_column)
            .groupBy("trip_id", block, station_column, time_column)
            .agg(sequence_agg.alias("sequence"))
        )

    # For calls at the same station and second, only the first matters for boarding and the last for alighting.
    boardings = aggregate_endpoint("from", "departs", F.min("stop_sequence"))
    alightings = aggregate_endpoint("to", "arrives", F.max("stop_sequence"))
    replicated_endpoints = [
        join_lookup(
            boardings,
            alightings.select("trip_id", "to_block").distinct(),
            "trip_id",
            "inner",
        ),
        join_lookup(
            alightings,
            boardings.select("trip_id", "from_block").distinct(),
            "trip_id",
            "inner",
        ),
    ]
    return (
        union_all(replicated_endpoints)
        .groupBy("trip_id", "from_block", "to_block")
        .applyInArrow(
            ride_search.fastest_rides,
            "from_station string, to_station string, seconds bigint",
        )
        .withColumn("nb_trips", F.lit(1))
    )
