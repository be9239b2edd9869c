"""Brute-force Python reference implementations of queries not expressible in SQL. Each takes the tables' location."""

from __future__ import annotations

import csv
import heapq
import io
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations, pairwise, product
from operator import itemgetter, le
from typing import NamedTuple

import numpy as np

from signalbox.schemas import FEED_TABLES, REALTIME_TABLES, TABLES, WEEKDAYS
from tests.support import load_rows

BRUTE_FORCE: dict[str, Callable[[str], Iterable[tuple]]] = {}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def query(function):
    BRUTE_FORCE[function.__name__] = function
    return function


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def parse_time_seconds(text: str | None) -> int | None:
    parts = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", text or "")
    return int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3]) if parts else None


def convert(text: str | None, type_name: str):
    if text is None or type_name == "string":
        return text
    if type_name == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
            else None
        )
    digits = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", text)
    return int(digits[1]) if digits and -(2**63) <= int(digits[1]) < 2**63 else None


class File:
    """A feed file parsed with Python's built-in CSV module."""

    def __init__(self, name: str, content: str | None):
        self.table = table = FEED_TABLES[name]
        self.exists = content is not None
        lines = [
            line
            for line in csv.reader(
                io.StringIO((content or "").removeprefix(BOM), newline="")
            )
            if line
        ]
        self.header = lines[0] if lines else []
        self.raw = [
            {name: dict(zip(self.header, line)).get(name) for name in table.columns}
            for line in lines[1:]
        ]
        self.cleaned = [
            {name: (text or "").strip() or None for name, text in row.items()}
            for row in self.raw
        ]
        self.typed = [
            {name: convert(text, table.types[name]) for name, text in row.items()}
            for row in self.cleaned
        ]
        self.keys = Counter(
            tuple(row[name] for name in table.key) for row in self.typed if table.key
        )
        self.nulls = Counter(
            name for row in self.typed for name in table.required if row[name] is None
        )
        self.fails = bool(self.nulls) or any(count > 1 for count in self.keys.values())


class Delivery(NamedTuple):
    published_at: datetime
    id: int
    publisher: str
    files: dict[str, File]

    @property
    def is_sound(self) -> bool:
        return not any(file.fails for file in self.files.values())


@cache
def deliveries(location: str) -> list[Delivery]:
    parsed = []
    for delivery_id, rows in group_by(
        load_rows(location, "feed_files"), lambda row: row["delivery_id"]
    ).items():
        contents = {row["file_name"]: row["content"] for row in rows}
        files = {name: File(name, contents.get(f"{name}.txt")) for name in FEED_TABLES}
        parsed.append(
            Delivery(rows[0]["published_at"], delivery_id, rows[0]["publisher"], files)
        )
    return sorted(parsed)


def all_files(location: str) -> list[tuple[int, str, File]]:
    return [
        (delivery.id, name, file)
        for delivery in deliveries(location)
        for name, file in delivery.files.items()
    ]


def records(location: str, name: str, stage: str = "typed") -> list[tuple]:
    return [
        (d.id, *row.values())
        for d in deliveries(location)
        for row in getattr(d.files[name], stage)
    ]


BRUTE_FORCE |= {
    "align_columns": lambda location: records(location, "trips", "raw"),
    "clean_strings": lambda location: records(location, "trips", "cleaned"),
    "cast_to_schema": lambda location: records(location, "trips"),
    "clean_stop_times": lambda location: records(location, "stop_times"),
    "clean_stops": lambda location: records(location, "stops"),
}


@query
def scan_feed_csv(location):
    for delivery_id, name, file in all_files(location):
        expected = set(file.table.columns)
        actual = set(file.header)
        missing = ",".join(sorted(expected - actual))
        unknown = ",".join(sorted(actual - expected))
        yield delivery_id, name, file.exists, len(file.raw), missing, unknown


@query
def primary_key_violations(location):
    for delivery_id, name, file in all_files(location):
        for key, count in file.keys.items():
            if count > 1 and None not in key:
                yield delivery_id, name, key[0], "".join(map(str, key[1:])), count


@query
def not_null_violations(location):
    for delivery_id, name, file in all_files(location):
        yield from (
            (delivery_id, name, column, count, len(file.raw))
            for column, count in file.nulls.items()
        )


@query
def cast_failures(location):
    for delivery_id, name, file in all_files(location):
        for column in file.table.columns:
            failed = [
                src[column]
                for src, row in zip(file.cleaned, file.typed)
                if src[column] and row[column] is None
            ]
            if failed:
                yield delivery_id, name, column, len(failed), min(failed)


def orphans(files: dict[str, File]):
    for name, file in files.items():
        for (column,), parent in file.table.foreign_keys.items():
            for value, count in Counter(row[column] for row in file.typed).items():
                if value is not None and (value,) not in files[parent].keys:
                    yield name, column, value, parent, count


@query
def foreign_key_violations(location):
    return [
        (delivery.id, *orphan)
        for delivery in deliveries(location)
        for orphan in orphans(delivery.files)
    ]


@query
def load_static_feed(location):
    for delivery in deliveries(location):
        aborted = False
        for name, file in delivery.files.items():
            status = (
                "not_reached"
                if aborted
                else "failed" if file.fails else "loaded" if file.exists else "missing"
            )
            aborted |= file.fails
            yield delivery.id, name, status, len(file.raw) if status == "loaded" else 0


@query
def reload_static_feed(location):
    current = _current_deliveries(location)
    return [
        (d.publisher, name, d.id, len(file.raw))
        for d in current
        for name, file in d.files.items()
    ]


def _mode(values: Iterable):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


@query
def feed_scorecard(location):
    for delivery in filter(lambda delivery: delivery.is_sound, deliveries(location)):
        calls, trips, dates = (
            delivery.files[name].typed
            for name in ("stop_times", "trips", "calendar_dates")
        )
        calls = [call for call in calls if call["departure_time"]]
        hours = [
            int(re.match(r"[0-9]*", call["departure_time"][:2])[0] or 0) % 24
            for call in calls
        ]
        origins = [call for call in calls if call["stop_sequence"] == 1]
        morning = {
            call["trip_id"] for call in origins if call["departure_time"] < "12:00:00"
        }
        headsigns = [
            trip["trip_headsign"]
            for trip in trips
            if trip["trip_id"] in morning and trip["trip_headsign"]
        ]

        nb_high_frequency = 0
        for rows in group_by(
            (row for row in dates if row["exception_type"] == 1),
            lambda r: r["service_id"],
        ).values():
            days = [day for row in rows if (day := parse_date(row["date"]))]
            nb_high_frequency += bool(days) and 7 * len(rows) >= 5 * (
                (max(days) - min(days)).days + 1
            )

        shares = []
        for route_id, rows in group_by(trips, lambda trip: trip["route_id"]).items():
            accessible = sum(
                "1" in (trip["wheelchair_accessible"], trip["bikes_allowed"])
                for trip in rows
            )
            if len(rows) >= 10 and (route_id,) in delivery.files["routes"].keys:
                shares.append(
                    (int(10000 * accessible / len(rows) + 0.5) / 100, route_id)
                )
        share, route_id = min(shares, default=(None, None))
        yield delivery.id, _mode(hours), _mode(
            headsigns
        ), nb_high_frequency, route_id, share


def _percent(count: int, total: int) -> float:
    return (20000 * count + total) // (2 * total) / 100


def _top_k_counts(values: Iterable, k: int) -> list[tuple]:
    return sorted(
        Counter(values).items(),
        key=lambda item: (-item[1], item[0] is not None, item[0]),
    )[:k]


def _standard_answers(tables: dict[str, list[dict]]) -> dict[str, list[tuple]]:
    """Return (label, count, percentage) rows per question. Platforms are counted for the busiest stop name."""
    timed = [call for call in tables["stop_times"] if call["departure_time"]]
    hours = [
        int(re.match(r"[0-9]*", call["departure_time"][:2])[0] or 0) % 24
        for call in timed
    ]
    morning = {
        call["trip_id"]
        for call in timed
        if call["stop_sequence"] == 1 and call["departure_time"] < "12:00:00"
    }
    headsigns = [
        row["trip_headsign"]
        for row in tables["trips"]
        if row["trip_id"] in morning and row["trip_headsign"]
    ]

    stops = {stop["stop_id"]: stop for stop in tables["stops"] if stop["stop_name"]}
    visited = [
        stops[call["stop_id"]]
        for call in tables["stop_times"]
        if call["stop_id"] in stops
    ]
    name = _mode(stop["stop_name"] for stop in visited)
    codes = [
        stop["platform_code"]
        for stop in visited
        if name.encode().lower() in stop["stop_name"].encode().lower()
    ]

    bands = []
    added = (row for row in tables["calendar_dates"] if row["exception_type"] == 1)
    for rows in group_by(added, itemgetter("service_id")).values():
        days = [day for row in rows if (day := parse_date(row["date"]))]
        rate = 7 * len(rows) / ((max(days) - min(days)).days + 1) if days else 0
        bands.append(
            "High Frequency"
            if rate >= 5
            else "Medium Frequency" if rate >= 2 else "Low Frequency/Special"
        )

    stats = []
    by_route = group_by(tables["trips"], itemgetter("route_id"))
    for route in tables["routes"]:
        if len(rows := by_route[route["route_id"]]) >= 10:
            accessible = sum(
                "1" in (trip["wheelchair_accessible"], trip["bikes_allowed"])
                for trip in rows
            )
            stats.append(
                (
                    _percent(accessible, len(rows)),
                    route["route_id"],
                    route["route_long_name"],
                    len(rows),
                )
            )
    return {
        "peak_hours": [
            (str(hour), count, None) for hour, count in _top_k_counts(hours, 5)
        ],
        "busiest_platforms": [(*entry, None) for entry in _top_k_counts(codes, 3)],
        "morning_destinations": [
            (*entry, None) for entry in _top_k_counts(headsigns, 3)
        ],
        "service_frequency": [
            (band, count, _percent(count, len(bands)))
            for band, count in _top_k_counts(bands, 3)
        ],
        "accessibility_audit": [
            (label, count, share) for share, _, label, count in sorted(stats)[:10]
        ],
    }


def _current_deliveries(location: str) -> list[Delivery]:
    return list(
        {
            delivery.publisher: delivery
            for delivery in deliveries(location)
            if delivery.is_sound
        }.values()
    )


@query
def query_built_database(location):
    current_ids = {delivery.id for delivery in _current_deliveries(location)}
    for delivery in filter(lambda delivery: delivery.is_sound, deliveries(location)):
        for question, rows in _standard_answers(
            {name: file.typed for name, file in delivery.files.items()}
        ).items():
            for rank, row in enumerate(rows, 1):
                yield delivery.id, delivery.publisher, delivery.id in current_ids, question, rank, *row


@query
def merge_publisher_feeds(location):
    for delivery in _current_deliveries(location):
        tables = {name: file.typed for name, file in delivery.files.items()}
        prefix = delivery.publisher.replace("%", "%25").replace(":", "%3A") + ":"
        agencies = {route["route_id"]: route["agency_id"] for route in tables["routes"]}
        stations = {
            stop["stop_id"]: stop["parent_station"] or stop["stop_id"]
            for stop in tables["stops"]
        }
        calls_by_trip = group_by(tables["stop_times"], itemgetter("trip_id"))
        exceptions = Counter(row["service_id"] for row in tables["calendar_dates"])
        rules = Counter(
            trip
            for row in tables["transfers"]
            for trip in {row["from_trip_id"], row["to_trip_id"]}
        )
        for trip in tables["trips"]:
            ids = *itemgetter("trip_id", "route_id", "service_id", "block_id")(
                trip
            ), agencies.get(trip["route_id"])
            calls = calls_by_trip[trip["trip_id"]]
            nb_stations = len(
                {
                    stations[call["stop_id"]]
                    for call in calls
                    if call["stop_id"] in stations
                }
            )
            counts = (
                len(calls),
                nb_stations,
                exceptions[trip["service_id"]],
                rules[trip["trip_id"]],
            )
            yield delivery.publisher, *(
                local_id and prefix + local_id for local_id in ids
            ), *counts


@query
def export_consistent_feed(location):
    names = (
        "calendar_dates",
        "routes",
        "stops",
        "trips",
        "stop_times",
        "transfers",
        "translations",
    )
    source = {name: load_rows(location, name) for name in names}
    fks = {
        name: {
            column: parent for (column,), parent in TABLES[name].foreign_keys.items()
        }
        for name in names
    }
    fks |= {
        "calendar_dates": {},
        "routes": {},
        "trips": {"route_id": "routes", "service_id": "calendar_dates"},
    }

    def drop_orphans(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
        ids = {
            name: {None, *(row[TABLES[name].columns[0]] for row in rows)}
            for name, rows in tables.items()
        }
        return {
            name: [
                row
                for row in rows
                if all(
                    row[column] in ids[parent] for column, parent in fks[name].items()
                )
            ]
            for name, rows in tables.items()
        }

    def count_rows_and_values(rows: list[dict]) -> np.ndarray:
        return np.array(
            [
                len(rows),
                sum(value not in (None, "") for row in rows for value in row.values()),
            ]
        )

    valid = without_orphans = drop_orphans(source)
    while (pruned := drop_orphans(valid)) != valid:
        valid = pruned
    for name in names:
        counts = pairwise(
            map(
                count_rows_and_values,
                (source[name], without_orphans[name], valid[name], []),
            )
        )
        for outcome, (before, after) in zip(
            ("orphan", "dependent", "exported"), counts
        ):
            if before[0] > after[0]:
                yield name, outcome, *(before - after).tolist()


@query
def feed_version_diff(location):
    with_trips = [
        delivery for delivery in deliveries(location) if delivery.files["trips"].exists
    ]
    for publisher, versions in group_by(
        with_trips, lambda delivery: delivery.publisher
    ).items():
        for older, newer in pairwise(versions):
            old, new = (
                {tuple(row.values()) for row in version.files["trips"].typed}
                for version in (older, newer)
            )
            for trip_id in {row[0] for row in old ^ new} - {None}:
                in_old, in_new = (
                    any(row[0] == trip_id for row in rows) for rows in (old, new)
                )
                change_type = (
                    "changed" if in_old and in_new else "added" if in_new else "removed"
                )
                yield publisher, newer.id, older.id, trip_id, change_type


@query
def expand_service_calendar(location):
    for delivery in deliveries(location):
        exceptions = group_by(
            delivery.files["calendar_dates"].typed, lambda row: row["exception_type"]
        )
        added, removed = (
            {(row["service_id"], parse_date(row["date"])) for row in exceptions[n]}
            for n in (1, 2)
        )
        weekly = set()
        for row in delivery.files["calendar"].typed:
            day = parse_date(row["start_date"])
            end_date = parse_date(row["end_date"])
            while day and end_date and day <= end_date:
                if row[WEEKDAYS[day.weekday()]] == 1:
                    weekly.add((row["service_id"], day))
                day += timedelta(days=1)
        for key in (weekly | added) - removed:
            if None not in key:
                yield delivery.id, *key, "weekly" if key in weekly else "added"


_EVENT = {"time": "epoch", "delay": int}
_STOP_UPDATE = {
    "stopId": str,
    "stopSequence": int,
    "scheduleRelationship": int,
    "arrival": _EVENT,
    "departure": _EVENT,
}
_TRIP = {"tripId": str, "startTime": str, "startDate": str, "scheduleRelationship": str}
_TRIP_ENTITY = {
    "tripUpdate": {
        "trip": _TRIP,
        "timestamp": "epoch",
        "stopTimeUpdate": [_STOP_UPDATE],
    }
}
_TEXT = {"translation": [{"language": str, "text": str}]}
_ALERT = {
    "cause": int,
    "effect": int,
    "headerText": _TEXT,
    "descriptionText": _TEXT,
    "url": _TEXT,
    "informedEntity": [
        {"agencyId": str, "routeId": str, "stopId": str, "trip": {"tripId": str}}
    ],
    "activePeriod": [{"start": "epoch", "end": "epoch"}],
}


def _conform_to_schema(value, schema):
    """Return a JSON value with every schema field filled in. Raise ``ValueError`` on a type mismatch."""
    if schema == "epoch":
        value = value.get("low") if isinstance(value, dict) else value
        return convert(str(value), "bigint") if "." not in str(value) else None
    if schema is str:
        return value if value is None else str(value)
    value = 0 if isinstance(value, _MinusZero) else value
    if value is not None and type(value) is not (
        int if schema is int else type(schema)
    ):
        raise ValueError(value)
    if schema is int and not -(2**63) <= (value or 0) < 2**63:
        raise ValueError(value)
    if isinstance(schema, dict):
        return {
            name: _conform_to_schema((value or {}).get(name), subschema)
            for name, subschema in schema.items()
        }
    return (
        value
        if schema is int
        else [_conform_to_schema(item, schema[0]) for item in value or []]
    )


class _MinusZero(int):
    def __str__(self) -> str:
        return "-0"


def _parse_json_object(body: str | None) -> dict:
    def parse_int(text: str) -> int:
        return _MinusZero() if text == "-0" else int(text)

    document = json.loads(
        (body or "").removeprefix(BOM),
        parse_constant=int,
        parse_float=str,
        parse_int=parse_int,
    )
    if not isinstance(document, dict):
        raise ValueError(body)
    return document


def _read_trip_poll(body):
    raw = _parse_json_object(body)
    document = _conform_to_schema(
        raw, {"entity": [_TRIP_ENTITY], "entities": [_TRIP_ENTITY]}
    )
    updates = [
        entity["tripUpdate"]
        for entity in document["entities" if raw.get("entity") is None else "entity"]
    ]
    if any(
        update["stopTimeUpdate"] and update["trip"]["tripId"] is None
        for update in updates
    ):
        return "missing_trip_id", None, None
    return "stored", updates[0]["timestamp"] if updates else None, updates


def _read_alert_poll(body):
    document = _conform_to_schema(
        _parse_json_object(body),
        {"header": {"timestamp": "epoch"}, "entity": [{"id": str, "alert": _ALERT}]},
    )
    ids = [entity["id"] for entity in document["entity"]]
    if None in ids or len(set(ids)) < len(ids):
        return "missing_alert_id" if None in ids else "repeated_alert_id", None, None
    return "stored", document["header"]["timestamp"], document["entity"]


class Poll(NamedTuple):
    fetched_at: datetime
    id: int
    body: str | None
    status: str
    timestamp: int | None
    entities: list[dict] | None


@cache
def polls(location: str, feed: str) -> list[Poll]:
    table, parse = (
        ("alert_polls", _read_alert_poll)
        if feed == "alerts"
        else ("trip_update_polls", _read_trip_poll)
    )
    parsed = []
    for row in load_rows(location, table):
        try:
            result = parse(row["body"])
        except ValueError:
            result = "malformed", None, None
        parsed.append(Poll(row["fetched_at"], row["poll_id"], row["body"], *result))
    return sorted(parsed)


def accepted_polls(location: str, feed: str) -> list[Poll]:
    return [poll for poll in polls(location, feed) if poll.status == "stored"]


def _poll_statuses(location, feed):
    for poll in polls(location, feed):
        yield poll.id, poll.fetched_at, poll.status, (
            None if poll.entities is None else len(poll.entities)
        )


def _headers(location, feed):
    return [
        (poll.id, poll.fetched_at, poll.timestamp)
        for poll in accepted_polls(location, feed)
    ]


@query
def flatten_stop_updates(location):
    for poll in accepted_polls(location, "trip_updates"):
        for update in poll.entities:
            *trip_fields, _status = update["trip"].values()
            for stop in update["stopTimeUpdate"]:
                *stop_fields, arrival, departure = stop.values()
                yield poll.id, poll.fetched_at, *trip_fields, *stop_fields, *arrival.values(), *departure.values()


BRUTE_FORCE |= {
    "scan_trip_update_feed": lambda location: _poll_statuses(location, "trip_updates"),
    "scan_alert_feed": lambda location: _poll_statuses(location, "alerts"),
    "trip_snapshot_headers": lambda location: _headers(location, "trip_updates"),
    "alert_snapshot_headers": lambda location: _headers(location, "alerts"),
    "stream_trip_updates": flatten_stop_updates,
}


@query
def resolve_entities(location):
    for poll in accepted_polls(location, "trip_updates"):
        for position, update in enumerate(poll.entities, 1):
            yield poll.id, position, update["trip"]["tripId"], len(
                update["stopTimeUpdate"]
            )


@query
def cancelled_runs(location):
    route_by_trip = {
        trip["trip_id"]: trip["route_id"] for trip in load_rows(location, "trips")
    }
    cancelled = defaultdict(list)
    running = defaultdict(list)
    for poll in accepted_polls(location, "trip_updates"):
        for trip_id, _, day, status in (
            update["trip"].values() for update in poll.entities
        ):
            (cancelled if status in ("3", "CANCELED") else running)[
                trip_id, day
            ].append(poll.fetched_at)
    for run, times in cancelled.items():
        if run[0] is not None:
            yield *run, times[0], times[-1], any(
                time > times[-1] for time in running[run]
            ), route_by_trip.get(run[0])


def _alerts(location):
    for poll in accepted_polls(location, "alerts"):
        yield from (
            (poll.id, entity["id"], entity["alert"]) for entity in poll.entities
        )


@query
def flatten_alerts(location):
    return [
        (*key, alert["cause"], alert["effect"]) for *key, alert in _alerts(location)
    ]


@query
def flatten_alert_texts(location):
    for *key, alert in _alerts(location):
        for field in ("headerText", "descriptionText", "url"):
            yield from (
                (*key, field.removesuffix("Text"), *text.values())
                for text in alert[field]["translation"]
            )


@query
def flatten_alert_entities(location):
    for *key, alert in _alerts(location):
        for *ids, trip in map(dict.values, alert["informedEntity"]):
            yield *key, *ids, trip["tripId"]


@query
def flatten_alert_periods(location):
    return [
        (*key, *period.values())
        for *key, alert in _alerts(location)
        for period in alert["activePeriod"]
    ]


_ALERT_DETAILS = (
    flatten_alerts,
    flatten_alert_texts,
    flatten_alert_entities,
    flatten_alert_periods,
)


def _poll_report(location, feed, detail_queries):
    counts = [
        Counter(row[0] for row in detail_query(location))
        for detail_query in detail_queries
    ]
    for poll in polls(location, feed):
        stored_counts = [
            count[poll.id] if poll.status == "stored" else None for count in counts
        ]
        yield poll.id, poll.fetched_at, poll.status, poll.timestamp, *stored_counts


@query
def ingest_trip_updates(location):
    return _poll_report(location, "trip_updates", [flatten_stop_updates])


@query
def ingest_alerts(location):
    return _poll_report(location, "alerts", _ALERT_DETAILS)


@query
def snapshot_row_counts(location):
    return [
        row[:2] + row[3:] for row in ingest_trip_updates(location) if row[2] == "stored"
    ]


@query
def stream_alerts(location):
    headers = {poll_id: rest for poll_id, *rest in _headers(location, "alerts")}
    counts = [
        Counter(row[:2] for row in detail_query(location))
        for detail_query in _ALERT_DETAILS[1:]
    ]
    for row in flatten_alerts(location):
        yield *row[:2], *headers[row[0]], *row[2:], *(
            count[row[:2]] for count in counts
        )


def database(location: str) -> dict[str, list[tuple]]:
    """Return the rows of all 17 tables after loading every delivery and poll."""
    loaded = {row[:2] for row in load_static_feed(location) if row[2] == "loaded"}
    tables = {
        name: [row for row in records(location, name) if (row[0], name) in loaded]
        for name in FEED_TABLES
    }
    realtime = [
        _headers(location, "trip_updates"),
        [row[:1] + row[2:] for row in flatten_stop_updates(location)],
        _headers(location, "alerts"),
        *(list(detail_query(location)) for detail_query in _ALERT_DETAILS),
    ]
    for name, rows in zip(REALTIME_TABLES, realtime):
        feed = "alerts" if "alert" in name else "trip_updates"
        fetch_dates = {
            poll.id: poll.fetched_at.date() for poll in polls(location, feed)
        }
        tables[name] = [(*row, fetch_dates[row[0]]) for row in rows]
    return tables


@query
def maintain_live_history(location):
    lookup_columns = {
        "realtime_stop_updates": ("trip_id", "stop_id", "snapshot_id"),
        "realtime_alert_texts": ("alert_id",),
        "realtime_alert_entities": ("route_id", "stop_id"),
    }
    tables = database(location)
    for name, columns in lookup_columns.items():
        for column, (day, rows) in product(
            columns, group_by(tables[name], itemgetter(-1)).items()
        ):
            values = [
                str(value)
                for row in rows
                if (value := row[TABLES[name].columns.index(column)]) is not None
            ]
            yield name, column, day, len(rows), len(set(values)), *(
                _top_k_counts(values, 1) or [(None, 0)]
            )[0]


@query
def rebuild_database(location):
    return [(name, len(rows)) for name, rows in database(location).items()]


@query
def create_tables(location):
    source_tables = FEED_TABLES.keys() - {"agency", "feed_info", "calendar"}
    return [
        (name, len(load_rows(location, name)) if name in source_tables else 0)
        for name in TABLES
    ]


@query
def assign_snapshot_ids(location):
    for feed in ("trip_updates", "alerts"):
        yield from (
            (feed, poll.id, poll.fetched_at, n)
            for n, poll in enumerate(accepted_polls(location, feed), 1)
        )


def _hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


@query
def feed_freshness(location):
    for feed in ("trip_updates", "alerts"):
        first_id_by_body = {
            poll.body: poll.id for poll in reversed(polls(location, feed))
        }
        for hour, fetched in group_by(
            polls(location, feed), lambda poll: _hour(poll.fetched_at)
        ).items():
            valid = [poll for poll in fetched if poll.status == "stored"]
            ages = [
                int(poll.fetched_at.timestamp()) - poll.timestamp
                for poll in valid
                if poll.timestamp is not None
            ]
            nb_empty = sum(not poll.entities for poll in valid)
            nb_duplicates = sum(
                first_id_by_body[poll.body] != poll.id for poll in valid
            )
            yield feed, hour, len(fetched), len(fetched) - len(
                valid
            ), nb_empty, nb_duplicates, max(ages, default=None)


@query
def merge_latest_stop_updates(location):
    history = [
        tuple(row.values()) for row in load_rows(location, "stop_update_history")
    ]
    updates_by_key = group_by(
        [*history, *flatten_stop_updates(location)],
        lambda row: (row[2], row[4], row[6]),
    )

    def recency_key(row):
        return [
            (row[index] is not None, row[index])
            for index in (1, 0, 9, 11, 8, 10, 7, 5, 3)
        ]

    return [
        max(rows, key=recency_key)
        for merge_key, rows in updates_by_key.items()
        if None not in merge_key
    ]


@query
def stream_route_delays(location):
    routes = {
        trip["trip_id"]: trip["route_id"] for trip in load_rows(location, "trips")
    }
    for key, rows in group_by(
        flatten_stop_updates(location), lambda row: (routes.get(row[2]), _hour(row[1]))
    ).items():
        delays = [
            delay
            for row in rows
            if (delay := row[11] if row[9] is None else row[9]) is not None
        ]
        yield *key, len(rows), len(delays), sum(delay >= 300 for delay in delays), max(
            delays, default=None
        )


class Call(NamedTuple):
    trip: str
    sequence: int
    stop: str | None
    station: str | None
    boards: bool
    alights: bool
    arrives: int | None
    departs: int | None


@cache
def trip_calls(location: str) -> dict[str, list[Call]]:
    parents = {
        stop["stop_id"]: stop["parent_station"] for stop in load_rows(location, "stops")
    }
    station_by_stop = {
        stop: stop if parent is None else parent for stop, parent in parents.items()
    }
    calls = [
        Call(
            *(
                row["trip_id"],
                row["stop_sequence"],
                row["stop_id"],
                station_by_stop.get(row["stop_id"]),
            ),
            *(row["pickup_type"] != 1, row["drop_off_type"] != 1),
            *(
                parse_time_seconds(row["arrival_time"]),
                parse_time_seconds(row["departure_time"]),
            ),
        )
        for row in load_rows(location, "stop_times")
    ]
    return dict(group_by(sorted(calls), lambda call: call.trip))


def station_sizes(location: str) -> Counter:
    stations = (
        call.station for calls in trip_calls(location).values() for call in calls
    )
    return Counter(station for station in stations if station is not None)


def rides(location: str) -> list[tuple[Call, Call]]:
    pairs = (
        pair
        for calls in trip_calls(location).values()
        for pair in combinations(calls, 2)
    )
    return [
        (src, dst)
        for src, dst in pairs
        if src.boards and dst.alights and None not in (src.station, dst.station)
    ]


def running_trips(location: str, service_date: str = "20260114") -> set[str]:
    dates = load_rows(location, "calendar_dates")
    services = {
        row["service_id"]
        for row in dates
        if (row["date"], row["exception_type"]) == (service_date, 1)
    }
    return {
        trip["trip_id"]
        for trip in load_rows(location, "trips")
        if trip["service_id"] in services
    }


def timed_rides(location: str) -> list[tuple[Call, Call]]:
    active = running_trips(location)
    timed = [
        (src, dst)
        for src, dst in rides(location)
        if src.trip in active and None not in (src.departs, dst.arrives)
    ]
    return [(src, dst) for src, dst in timed if src.departs <= dst.arrives]


def _hub(location: str) -> list[str]:
    call_counts = station_sizes(location)
    return sorted(call_counts, key=lambda station: (-call_counts[station], station))[:1]


@query
def earliest_arrivals(location):
    hub = _hub(location)
    valid_rides = timed_rides(location)
    earliest = dict.fromkeys(hub, 28800)
    previous = None
    while earliest != previous:
        previous = dict(earliest)
        for src, dst in valid_rides:
            if src.station in earliest and src.departs >= earliest[src.station] + (
                0 if src.station in hub else 300
            ):
                earliest[dst.station] = min(
                    earliest.get(dst.station, dst.arrives), dst.arrives
                )
    return earliest.items()


def _transfer_cost(
    rules: dict[tuple, list[dict]], calls: dict[str, list[Call]], src: Call, dst: Call
) -> int | None:
    """Return 0 for an in-seat transfer between two calls, 1 for a vehicle change, or None if infeasible."""
    applicable = [((-1, 0), 300 if src.station == dst.station else math.inf, True)]
    endpoint_ids = {src.stop, src.station}, {dst.stop, dst.station}
    for stop_ids, is_terminus in zip(
        endpoint_ids, (src == calls[src.trip][-1], dst == calls[dst.trip][0])
    ):
        stop_ids.update([None] * is_terminus)
    for trips, from_stop, to_stop in product(
        [(None, None), (src.trip, dst.trip)], *endpoint_ids
    ):
        for rule in rules.get((*trips, from_stop, to_stop), []):
            kind = rule["transfer_type"]
            minimum = rule["min_transfer_time"]
            seconds = {3: math.inf, 4: 0}.get(
                kind, (0 if kind == 1 else 300) if minimum is None else max(minimum, 0)
            )
            specificity = (
                trips[0] is not None,
                (from_stop == src.stop) + (to_stop == dst.stop),
            )
            is_change = kind != 4 or trips[0] is None
            if not is_change or None not in (from_stop, to_stop):
                applicable.append((specificity, seconds, is_change))
    _, seconds, is_change = max(applicable)
    has_enough_time = dst.departs >= src.arrives + seconds
    return (
        int(is_change)
        if has_enough_time and (not is_change or (src.alights and dst.boards))
        else None
    )


def _nullify_out_of_order_arrivals(calls: list[Call]) -> Iterable[Call]:
    latest_departure = 0
    for call in calls:
        if call.station is not None:
            yield (
                call
                if (call.arrives or 0) >= latest_departure
                else call._replace(arrives=None)
            )
            latest_departure = max(latest_departure, call.departs or 0)


@query
def journeys_from_origins(location, origins=()):
    origins = origins or _hub(location)
    active = running_trips(location) & trip_calls(location).keys()
    trips = {
        trip: list(_nullify_out_of_order_arrivals(trip_calls(location)[trip]))
        for trip in active
    }
    departures = [
        call for calls in trips.values() for call in calls if call.departs is not None
    ]
    rule_key = itemgetter("from_trip_id", "to_trip_id", "from_stop_id", "to_stop_id")
    rules = group_by(load_rows(location, "transfers"), rule_key)

    @cache
    def find_transfers(src: Call) -> list[tuple[int, Call]]:
        return [
            (cost, dst)
            for dst in departures
            if (cost := _transfer_cost(rules, trips, src, dst)) is not None
        ]

    journeys = defaultdict(set)
    for origin in (
        call for call in departures if call.boards and call.station in origins
    ):
        queue, visited = [(0, origin)], set()
        while queue:
            nb_changes, src = heapq.heappop(queue)
            for dst in trips[src.trip]:
                is_later = (
                    dst.sequence > src.sequence
                    and dst.arrives is not None
                    and dst.arrives >= src.departs
                )
                if is_later and dst not in visited:
                    visited.add(dst)
                    if dst.alights and dst.station != origin.station:
                        journeys[origin.station, dst.station].add(
                            (-origin.departs, dst.arrives, nb_changes)
                        )
                    for cost, next_call in find_transfers(dst):
                        heapq.heappush(queue, (nb_changes + cost, next_call))
    for endpoints, candidates in journeys.items():
        pareto_front = []
        for candidate in sorted(candidates):
            if not any(all(map(le, other, candidate)) for other in pareto_front):
                pareto_front.append(candidate)
                yield *endpoints, -candidate[0], *candidate[1:]


@query
def fewest_rides(location):
    edges = {(src.station, dst.station) for src, dst in rides(location)}
    min_rides = dict.fromkeys(_hub(location), 0)
    while frontier := {
        dst: min_rides[src] + 1
        for src, dst in edges
        if src in min_rides and dst not in min_rides
    }:
        min_rides |= frontier
    return [(station, min_rides.get(station)) for station in station_sizes(location)]


def connected_components(groups: Iterable[set]) -> dict[object, set]:
    """Merge overlapping sets, and map each member to its merged set."""
    component_by_member = {}
    for group in groups:
        merged = group.union(*(component_by_member.get(member, ()) for member in group))
        component_by_member |= dict.fromkeys(merged, merged)
    return component_by_member


@query
def network_components(location):
    components = connected_components(
        {c.station for c in calls} - {None} for calls in trip_calls(location).values()
    )
    return [
        (station, min(component), len(component))
        for station, component in components.items()
    ]


@query
def through_service_groups(location):
    route_by_trip = {
        trip["trip_id"]: trip["route_id"] for trip in load_rows(location, "trips")
    }
    in_seat_transfers = [
        row for row in load_rows(location, "transfers") if row["transfer_type"] == 4
    ]
    edges = [
        {row["from_trip_id"], row["to_trip_id"]} & route_by_trip.keys()
        for row in in_seat_transfers
    ]
    groups = connected_components(edge for edge in edges if len(edge) == 2)
    return [
        (trip, min(group), len(group), len({route_by_trip[t] for t in group}))
        for trip, group in groups.items()
    ]


@query
def stop_hierarchy_roots(location):
    parents = {
        stop["stop_id"]: stop["parent_station"] for stop in load_rows(location, "stops")
    }
    for stop in parents:
        path = [stop]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        if parents.get(path[-1]) is not None:
            yield stop, "cycle", None, None
        else:
            yield stop, "rooted" if path[-1] in parents else "orphan", path[-1], len(
                path
            ) - 1


def exact_page_rank(nodes: list, weights: Counter) -> list[float]:
    size = len(nodes)
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((size, size))
    for (source, target), weight in weights.items():
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    return np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(size, 0.15) / size,
    ).tolist()


@query
def station_centrality(location):
    pairs = (
        (a.station, b.station)
        for calls in trip_calls(location).values()
        for a, b in pairwise(calls)
    )
    edges = Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])
    stations = list(station_sizes(location))
    out_degree = Counter(source for source, _ in edges.elements())
    return [
        (station, out_degree[station], score)
        for station, score in zip(stations, exact_page_rank(stations, edges))
    ]
