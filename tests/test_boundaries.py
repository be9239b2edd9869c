"""Boundary tests for time thresholds and flags, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime

from signalbox.operators import (
    alerts,
    audits,
    dated,
    delays,
    direct_rides,
    journeys,
    network,
    timetable,
)
from tests.support import make_dataframe, sorted_rows

NOON = datetime(2026, 1, 14, 12, tzinfo=UTC)
TRANSFER_COLUMNS = (
    "from_trip_id from_stop_id to_trip_id to_stop_id transfer_type min_transfer_time"
)


def at(time_str: str) -> int:
    hours, minutes = time_str.split(":")
    return int(hours) * 3600 + int(minutes) * 60


class TimetableBuilder:
    """Build a timetable for one service date from calls written as ``STOP@time`` or ``STOP@arrival-departure``.

    A ``<`` before the stop disables drop-off, and a ``>`` after it disables pickup.
    """

    def __init__(self, spark, service_date: str = "20260114", **trips: str):
        rows = []
        for trip_id, calls in trips.items():
            for stop_sequence, call in enumerate(calls.split()):
                stop, times = call.split("@")
                gtfs_times = [
                    time + ":00" * (time.count(":") == 1) for time in times.split("-")
                ]
                rows.append(
                    (
                        trip_id,
                        stop_sequence,
                        stop.strip("<>"),
                        gtfs_times[0],
                        gtfs_times[-1],
                        *map(stop.count, "><"),
                    )
                )
        columns = "trip_id stop_sequence stop_id arrival_time departure_time pickup_type drop_off_type"
        self.stop_times = make_dataframe(spark, "stop_times", columns, rows)
        self.stops = make_dataframe(
            spark, "stops", "stop_id", {(row[2],) for row in rows}
        )
        self.trips = make_dataframe(
            spark,
            "trips",
            "trip_id route_id service_id",
            [(trip, "R", "C") for trip in trips],
        )
        self.dates = make_dataframe(
            spark,
            "calendar_dates",
            "service_id date exception_type",
            [("C", service_date, 1)],
        )
        self.calls = network.get_calls_on_date(
            self.stop_times, self.stops, self.trips, self.dates, service_date
        )
        self.origin = self.stops.filter("stop_id = 'A'").selectExpr(
            "stop_id AS station_id"
        )


def test_earliest_arrivals_respect_min_transfer_time_and_boarding_rules(spark):
    feed = TimetableBuilder(
        spark,
        too_early="A@7:59:59 B@8:01",
        first="A@8:00 B@8:10 <X@8:20",
        too_tight="B@8:14:59 C@8:20",
        just_enough="B@8:15 C@8:30",
        no_boarding="C>@9:00 Y@9:10",
        backwards="C@9:00 Z@8:59 D@9:00",
    )
    arrivals = network.compute_earliest_arrivals(feed.calls, feed.origin, at("8:00"))
    assert sorted_rows(arrivals) == [
        ("A", at("8:00")),
        ("B", at("8:10")),
        ("C", at("8:30")),
        ("D", at("9:00")),
    ]


def test_min_rides_respect_direction_and_boarding_rules(spark):
    feed = TimetableBuilder(
        spark,
        express="W@7:00 A@8:00 <B@8:10 C@8:20",
        back="C@6:00 B@6:10",
        closed="C>@9:00 X@9:10",
    )
    rides = network.compute_min_rides(feed.stop_times, feed.stops, feed.origin)
    assert sorted_rows(rides) == [
        ("A", 0),
        ("B", 2),
        ("C", 1),
        ("W", None),
        ("X", None),
    ]


def test_pareto_journeys_respect_transfer_rules(spark):
    feed = TimetableBuilder(
        spark,
        slow="A@8:00 C@10:00",
        beaten="A@7:00 C@10:00",
        feeder="A@8:00 B@8:30",
        timed="B@8:31 D@9:00",
        barred="B@8:40 C@9:00",
        allowed="B@8:38 C@9:30",
        continued="B>@8:32 E@9:10",
    )
    rules = [
        ("feeder", "B", trip, "B", transfer_type, None)
        for trip, transfer_type in [("timed", 1), ("barred", 3), ("continued", 4)]
    ]
    result = journeys.find_pareto_journeys(
        feed.calls,
        make_dataframe(spark, "transfers", TRANSFER_COLUMNS, rules),
        feed.origin,
    )
    assert sorted_rows(result) == [
        ("A", "B", at("8:00"), at("8:30"), 0),
        ("A", "C", at("8:00"), at("9:30"), 1),
        ("A", "C", at("8:00"), at("10:00"), 0),
        ("A", "D", at("8:00"), at("9:00"), 1),
        ("A", "E", at("8:00"), at("9:10"), 0),
    ]


def test_direct_connections_count_loop_trip_once_with_min_duration(spark):
    feed = TimetableBuilder(spark, loop="A@8:00 B@8:10 A@8:20 B@8:25")
    connections = direct_rides.direct_connections(feed.stop_times, feed.stops)
    assert sorted_rows(connections) == [("A", "B", 1, 300), ("B", "A", 1, 600)]


def test_platform_occupancy_spans_midnight_and_includes_departure_time(spark):
    # This midnight is also a date bitset boundary.
    feed = TimetableBuilder(
        spark,
        "20260325",
        late="A@23:50-24:10",
        later="A@24:10-24:20",
        last="A@24:20:01",
    )
    occupancy = dated.platform_occupancy(feed.trips, feed.dates, feed.stop_times)
    assert sorted_rows(occupancy) == [("A", 3, 2, date(2026, 3, 26), 600)]


def test_onward_connections_require_another_trip_within_five_to_thirty_minutes(spark):
    onward_trips = {
        f"after_{i}": f"<A@{time}"
        for i, time in enumerate(["8:04:59", "8:05", "8:30", "8:30:01"])
    }
    feed = TimetableBuilder(
        spark, arriving="A@8:00-8:10", lonely="A@20:00-20:10 <A@20:20", **onward_trips
    )
    connections = dated.onward_connections(
        feed.trips, feed.dates, feed.stop_times, feed.stops
    )
    assert sorted_rows(connections) == [("A", 2, 2, 1)]


def test_transfer_is_feasible_at_exactly_min_transfer_time(spark):
    feed = TimetableBuilder(spark, feeder="A@8:00", exact="A@8:02", short="A@8:01:59")
    transfers = make_dataframe(
        spark,
        "transfers",
        TRANSFER_COLUMNS,
        [("feeder", "A", trip, "A", 2, 120) for trip in ("exact", "short")],
    )
    planned = timetable.classify_transfer_feasibility(transfers, feed.stop_times)
    assert sorted_rows(planned.select("to_trip_id", "status")) == [
        ("exact", "feasible"),
        ("short", "too_short"),
    ]

    times = {"feeder": 1000, "exact": 1120, "short": 1119}
    columns = "snapshot_id fetched_at trip_id trip_start_date stop_id arrival_time departure_time"
    updates = [
        (1, NOON, trip, "20260114", "A", time, time) for trip, time in times.items()
    ]
    actual = delays.flag_missed_transfers(
        transfers, make_dataframe(spark, "stop_update_history", columns, updates)
    )
    assert sorted_rows(actual.select("to_trip_id", "is_missed")) == [
        ("exact", False),
        ("short", True),
    ]


def test_adjacent_and_nested_alert_periods_are_merged(spark):
    periods = {
        "a": [(0, 100), (201, 210)],
        "nested": [(10, 20)],
        "touching": [(100, 200)],
        "inverted": [(900, 800)],
    }
    rows = [
        (
            1,
            NOON,
            alert_id,
            [{"route_id": "R"}] * 2,
            [{"start_time": start, "end_time": end} for start, end in intervals],
        )
        for alert_id, intervals in periods.items()
    ]
    history = make_dataframe(
        spark, "alert_history", "snapshot_id fetched_at alert_id entities periods", rows
    )
    assert sorted_rows(alerts.route_disruption_time(history)) == [("R", 3, 2, 209, 200)]


def test_in_seat_transfers_allow_null_stops_and_chain_across_trips(spark):
    feed = TimetableBuilder(
        spark,
        one="A@8:00 B@8:30",
        two="B>@8:31 <C@9:00",
        three="C>@9:00 D@9:20",
        other="B>@8:31 X@9:00",
    )
    rules = [("one", None, "two", None, 4, None), ("two", "C", "three", None, 4, None)]
    rules += [("one", None, "other", None, 1, 0)]
    result = journeys.find_pareto_journeys(
        feed.calls,
        make_dataframe(spark, "transfers", TRANSFER_COLUMNS, rules),
        feed.origin,
    )
    assert sorted_rows(result) == [
        ("A", "B", at("8:00"), at("8:30"), 0),
        ("A", "D", at("8:00"), at("9:20"), 0),
    ]


def test_knock_on_delay_applies_only_to_next_active_trip_in_block(spark):
    intervals = {"A": "8:00-8:30", "B": "8:40-9:00", "C": "9:10-9:40"}
    intervals |= {"X": "9:41-9:44", "D": "9:45-10:20", "E": "10:19-11:00"}
    feed = TimetableBuilder(
        spark, **{trip: f"S@{interval}" for trip, interval in intervals.items()}
    )
    trip_rows = [(trip, "V", "never" if trip == "X" else "C") for trip in intervals]
    updates = [(1, NOON, trip, "20260114", 0, "S", 301) for trip in "ACDE"]
    columns = "snapshot_id fetched_at trip_id trip_start_date stop_sequence stop_id arrival_delay"
    history = make_dataframe(spark, "stop_update_history", columns, updates)
    trips = make_dataframe(spark, "trips", "trip_id block_id service_id", trip_rows)
    turnarounds = delays.compute_knock_on_delays(
        history, trips, feed.stop_times, feed.dates
    )
    assert sorted_rows(turnarounds) == [("V", "C", "D", 300, 1, 1, 301.0, 301.0)]


def test_services_without_trips_are_unused_even_if_they_never_run(spark):
    feed = TimetableBuilder(spark, one="A@8:00")
    dates = [
        ("C", "20260114", 1),
        ("removed", "20260114", 2),
        ("misdated", "20260231", 1),
    ]
    calendar_dates = make_dataframe(
        spark, "calendar_dates", "service_id date exception_type", dates
    )
    routes = make_dataframe(spark, "routes", "route_id", [("R",)])
    unused = audits.unused_records(
        feed.stops, routes, feed.trips, feed.stop_times, calendar_dates
    )
    assert sorted_rows(unused) == [
        ("service_without_trips", "misdated"),
        ("service_without_trips", "removed"),
    ]
