"""Shared transformations for timetable calls (``stop_times`` rows): times, stations, ordering and service dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import (
    TRANSFER_MINIMUM_TIME,
    TRANSFER_TIMED,
    may_alight,
    may_board,
)
from signalbox.functions.times import service_date, service_seconds
from signalbox.operators.ordered import Ordering, integer_chunk_id, last_before
from signalbox.operators.questions import filter_added_dates
from signalbox.operators.relational import filter_not_null, join_lookup

CONNECTION_KEY = ["from_trip_id", "from_stop_id", "to_trip_id", "to_stop_id"]


def with_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrives`` and ``departs`` in seconds since the start of the service day, or null for invalid times."""
    parsed_times = F.struct(
        service_seconds("arrival_time").alias("arrives"),
        service_seconds("departure_time").alias("departs"),
    )
    # The generator blocks predicate pushdown, so each time is parsed once however many filters use it.
    return stop_times.select("*", F.inline(F.array(parsed_times)))


def timed_departures(stop_times: DataFrame) -> DataFrame:
    """Keep calls with a valid departure time and add it as ``departs``, in seconds. Arrival times are not read."""
    departs = F.explode(F.array(service_seconds("departure_time")))
    return filter_not_null(
        filter_not_null(stop_times, "departure_time").withColumn("departs", departs),
        "departs",
    )


def with_passenger_times(stop_times: DataFrame) -> DataFrame:
    """Add ``arrives`` and ``departs``, null unless the time is valid and drop-off or pickup is allowed."""
    return with_seconds(stop_times).withColumns(
        {
            "arrives": F.when(may_alight(), F.col("arrives")),
            "departs": F.when(may_board(), F.col("departs")),
        }
    )


def with_station(
    df: DataFrame,
    stops: DataFrame,
    how: str = "inner",
    stop: str = "stop_id",
    name: str = "station_id",
) -> DataFrame:
    """Add each row's station: the stop's parent, or the stop itself if it has none. Unknown stops have no station."""
    stations = stops.select(
        F.col("stop_id").alias(stop),
        F.coalesce("parent_station", "stop_id").alias(name),
    )
    return join_lookup(df, stations, stop, how)


def with_trip(
    df: DataFrame, trips: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given columns from ``trips``, joining on ``trip_id``."""
    return join_lookup(df, trips.select("trip_id", *columns), "trip_id", how)


def trip_call_ordering(stop_times: DataFrame) -> Ordering:
    """Return a chunked window partitioned by ``trip_id`` and ordered by ``stop_sequence``."""
    return Ordering(
        ["trip_id"], ["stop_sequence"], integer_chunk_id("stop_sequence")
    ).fitted_to(stop_times)


def trip_spans(stop_times: DataFrame) -> DataFrame:
    """Return each trip's earliest and latest times as ``start`` and ``end``, dropping trips with no valid time."""
    start = F.min(F.least("arrives", "departs"))
    end = F.max(F.greatest("arrives", "departs"))
    spans = (
        with_seconds(stop_times)
        .groupBy("trip_id")
        .agg(start.alias("start"), end.alias("end"))
    )
    return filter_not_null(spans, "start")


def station_legs(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Pair a trip's consecutive calls at different stations as ``from_station``, ``to_station`` and ``seconds``.

    A leg never skips over a call without a station. ``seconds`` is null unless both times are valid.
    """
    calls = with_station(with_seconds(stop_times), stops, "left")
    return (
        trip_call_ordering(stop_times)
        .scan(calls, previous=last_before(F.struct("station_id", "departs")))
        .select(
            F.col("previous.station_id").alias("from_station"),
            F.col("station_id").alias("to_station"),
            (F.col("arrives") - F.col("previous.departs")).alias("seconds"),
        )
        .filter("from_station != to_station")
    )


def running_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return each ``service_id`` with every valid ``service_date`` on which it runs."""
    added_dates = filter_added_dates(calendar_dates)
    dates = added_dates.select(
        "service_id", F.explode(F.array(service_date("date"))).alias("service_date")
    )
    return filter_not_null(dates, "service_date")


def planned_connections(transfers: DataFrame) -> DataFrame:
    """Deduplicate timed trip-to-trip connections, keeping the largest minimum transfer time as ``needed_seconds``."""
    timed_transfers = transfers.filter(
        F.col("transfer_type").isin(TRANSFER_TIMED, TRANSFER_MINIMUM_TIME)
    )
    needed_seconds = F.coalesce(F.max("min_transfer_time"), F.lit(0))
    return (
        filter_not_null(timed_transfers, *CONNECTION_KEY)
        .groupBy(CONNECTION_KEY)
        .agg(needed_seconds.alias("needed_seconds"))
    )
