"""A small railway dataset dominated by edge cases: nulls, duplicates, ties, orphan records and boundary values.

All data is synthetic, including the deliberately malformed CSV and JSON text.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from signalbox.schemas import FEED_TABLES, Table
from tests.support import arrow_table

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
PADDING = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\x1f", "\N{IDEOGRAPHIC SPACE}"]

STATIONS = [f"S{number}" for number in range(12)]
PLATFORMS = [f"{station}_{platform}" for station in STATIONS for platform in (1, 2)]
TRIPS = [f"T{number}" for number in range(150)]
ROUTES = [f"R{number}" for number in range(6)]

# Covers the model training cutoff (15 January), a date bitset boundary (26 March) and the DST change (29 March).
DATES = [
    "20260112",
    "20260113",
    "20260114",
    "20260115",
    "20260116",
    "20260325",
    "20260326",
    "20260328",
    "20260329",
]
BAD_DATES = ["20260230", "2026-01-14", "00000000", "20260114\n", "2026011", ""]
BAD_TIMES = [
    None,
    None,
    "tbd",
    "",
    "12:61:00",
    "08:15",
    "100:00:00",
    "08:00:00\n",
    " 8:00:00",
    "-1:00:00",
]
BAD_CELLS = [
    "",
    " ",
    "north",
    "2.5",
    "-21,4",
    "1e3",
    "NaN",
    "1d",
    "K0",
    "9" * 20,
    "\N{ARABIC-INDIC DIGIT THREE}",
]
START = datetime(2026, 1, 14, 21, tzinfo=UTC)


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    generators = (
        stops,
        routes,
        trips,
        stop_times,
        calendar_dates,
        translations,
        alert_history,
        trip_update_polls,
        alert_polls,
        feed_files,
    )
    tables = {
        generator.__name__: list(generator(Random(f"{seed} {generator.__name__}")))
        for generator in generators
    }
    for generator in (transfers, stop_update_history):
        tables[generator.__name__] = list(generator(Random(seed), tables["stop_times"]))
    for name, rows in turnaround_tables().items():
        tables[name] += rows
    for rows in tables.values():
        Random(seed).shuffle(rows)
    return tables


def turnaround_tables() -> dict[str, list[dict]]:
    """Return two trips of one vehicle that both have realtime updates, a case the random data rarely produces."""
    calls = [
        {"trip_id": f"leg{hour}", "stop_sequence": 1, "stop_id": "S0_1"}
        for hour in (8, 9)
    ]
    base_trip = {"route_id": "R1", "service_id": "two", "block_id": "B3"}
    base_update = {
        "snapshot_id": 1000,
        "fetched_at": START,
        "trip_start_date": "20260105",
        "arrival_delay": 4000,
    }
    return {
        "trips": [base_trip | {"trip_id": call["trip_id"]} for call in calls],
        "stop_times": [
            call | {"departure_time": f"{call['trip_id'][-1]}:00:00"} for call in calls
        ],
        "stop_update_history": [call | base_update for call in calls],
    }


def stops(random: Random):
    names = [
        "Valdorme-Central",
        "VALDORM-CENTRAAL Oost",
        "Valdorme-Central Valdorm-Centraal",
        "Écluse",
        "écluse",
        None,
    ]
    parents = {stop: None for stop in STATIONS[:-1]} | {
        stop: stop.partition("_")[0] for stop in PLATFORMS
    }
    parents |= {
        "loop": "loop",
        "ring_a": "ring_b",
        "ring_b": "ring_a",
        "tail": "ring_a",
        "Z0": "S1_1",
        "Y0": "gone",
    }
    parents |= {
        f"{prefix}{depth + 1}": f"{prefix}{depth}"
        for prefix in "YZ"
        for depth in range(11)
    }
    for stop_id, parent in parents.items():
        edge_case_coords = [
            (0.0, 0.0),
            (None, 4.0),
            (float("nan"), 4.0),
            (91.0, 4.0),
            (0.0, 180.0),
        ]
        coords = random.choice(
            edge_case_coords + [(random.uniform(49, 51), random.uniform(3, 6))] * 12
        )
        yield {
            "stop_id": stop_id,
            "stop_name": random.choice(names),
            "parent_station": parent,
            "platform_code": random.choice([None, "1", "10", "2", "a", "A"]),
            "stop_lat": coords[0],
            "stop_lon": coords[1],
            "zone_id": random.choice([None, ""]),
        }


def routes(random: Random):
    for route_id in [*ROUTES, "unused"]:
        yield {
            "route_id": route_id,
            "agency_id": random.choice(["A1", "A1", "A2", None]),
            "route_short_name": random.choice(["IC", None]),
            "route_long_name": random.choice(["Coast", "Hills", None]),
            "route_type": random.choice([2, 3]),
        }


def trips(random: Random):
    flags = [None, None, "1", "2", "yes", "0", " 1"]
    for trip_id in TRIPS:
        yield {
            "trip_id": trip_id,
            "route_id": random.choice([*ROUTES, "R0", "R0", "unknown"]),
            "service_id": random.choice(["01", "1", "2", "3", "3", "4", "none"]),
            "trip_headsign": random.choice(
                [None, "Écluse", "ECLUSE", "Zoo", "Zoo ", "", "\N{TRAIN}"]
            ),
            "direction_id": random.choice([None, 0, 1]),
            "block_id": random.choice([None, "B1", "B1", "B2"]),
            "wheelchair_accessible": random.choice(flags),
            "bikes_allowed": random.choice(flags),
        }


def _format_gtfs_time(random: Random, seconds: int) -> str | None:
    if random.random() < 0.08:
        return random.choice(BAD_TIMES)
    return f"{seconds // 3600:0{random.choice([1, 2])}}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def stop_times(random: Random):
    for trip_id in [*TRIPS[:-4], "ghost"]:
        stop_ids = random.choice(
            [[*PLATFORMS[:18], *["S0_1"] * 8, "S1", None, "nowhere"]] * 12
            + [PLATFORMS[18:]]
        )
        sequence = random.choice([1, 1, 1, 0, 3, -40_000])
        seconds = (
            random.choice([0, 8, 8, 8, 9, 12, 23, 47]) * 3600
            + random.randrange(12) * 300
        )
        for _ in range(random.randint(1, 7)):
            dwell = random.choice([0, 0, 60, 300, 300, 1800, -60] * 4 + [90_000])
            yield {
                "trip_id": trip_id,
                "stop_sequence": sequence,
                "stop_id": random.choice(stop_ids),
                "arrival_time": _format_gtfs_time(random, seconds),
                "departure_time": _format_gtfs_time(random, max(0, seconds + dwell)),
                "pickup_type": random.choice([None, 0, 0, 1, 2]),
                "drop_off_type": random.choice([None, 0, 0, 1, 3]),
            }
            sequence += random.choice([1, 1, 1, 7, 20_000])
            seconds = max(
                0, seconds + random.choice([0, 299, 300, 300, 600, 901, -300])
            )


def calendar_dates(random: Random):
    for service_id in ["01", "1", "2", "3", "4"]:
        for date in random.sample(DATES, 7) + random.sample(BAD_DATES, 2):
            yield {
                "service_id": service_id,
                "date": date,
                "exception_type": random.choice([1] * 8 + [2, 3]),
            }
    added_dates = {
        "five": ["20260105", "20260106", "20260107", "20260108", "20260111"],
        "two": ["20260105", "20260111"],
        "once": ["19691231"],
        "undated": BAD_DATES,
    }
    for service_id, dates in added_dates.items():
        yield from (
            {"service_id": service_id, "date": date, "exception_type": 1}
            for date in dates
        )
    yield {"service_id": "removed", "date": "20260105", "exception_type": 2}


def transfers(random: Random, calls: list[dict]):
    for _ in range(400):
        arrival = random.choice(calls[: random.choice([40, None])])
        nearby_calls = [
            call
            for call in calls
            if str(call["stop_id"])[:2] == str(arrival["stop_id"])[:2]
        ]
        departure = random.choice(
            random.choice([calls[:40], nearby_calls, nearby_calls])
        )
        rule = {"transfer_type": random.choice([None, 0, 1, 2, 2, 3, 4])}
        applies_to_all_trips = random.random() < 0.15
        for side, call in (("from", arrival), ("to", departure)):
            rule[f"{side}_stop_id"] = random.choice(
                [call["stop_id"]] * 5 + [str(call["stop_id"]).partition("_")[0]]
            )
            rule[f"{side}_trip_id"] = (
                None
                if applies_to_all_trips or random.random() < 0.1
                else call["trip_id"]
            )
        for _ in range(random.choice([1, 1, 2])):
            yield rule | {"min_transfer_time": random.choice([None, -60, 0, 300, 600])}


def translations(random: Random):
    for _ in range(120):
        yield {
            "table_name": random.choice(["stops"] * 5 + ["routes"]),
            "field_name": random.choice(["stop_name"] * 5 + ["stop_desc"]),
            "record_id": random.choice([None, None, "nowhere", *STATIONS[:5]]),
            "field_value": random.choice([None, "Écluse", "Valdorme-Central"]),
            "language": random.choice(["fr", "FR", "nl", "De", "en", "it", "fr "]),
            "translation": random.choice(["Sluis", "sluis", "Écluse", "", "Lock"]),
        }


def _fetch_times(random: Random, count: int) -> dict[int, datetime]:
    """Map unordered snapshot IDs to fetch times, with gaps at and just above the analysis thresholds."""
    gaps = [
        0,
        1,
        600,
        600,
        900,
        900.000001,
        1800,
        3600,
        3600.000001,
        5400,
        5400.000001,
        9000,
        9000.000001,
    ]
    fetch_times, fetched_at = {}, START
    for snapshot_id in random.sample(range(1000), count):
        fetch_times[snapshot_id] = fetched_at
        fetched_at += timedelta(seconds=random.choice(gaps))
    return fetch_times


def stop_update_history(random: Random, calls: list[dict]):
    delays = [None, None, -30, 0, 60, 299, 300, 300, 900, 900, 900, 86_400]
    reported_calls = [
        *calls[:40],
        {"trip_id": "extra", "stop_sequence": 1, "stop_id": "S0_1"},
    ]
    for snapshot_id, fetched_at in _fetch_times(random, 45).items():
        event_times = [
            None,
            *(
                int(fetched_at.timestamp()) + offset
                for offset in (-900, 0, 599, 600, 9000)
            ),
        ]
        for call in random.choices(reported_calls, k=25):
            update = {
                "snapshot_id": snapshot_id,
                "fetched_at": fetched_at,
                "trip_id": call["trip_id"],
                "trip_start_time": random.choice([None, "08:00:00"]),
                "trip_start_date": random.choice(
                    [*DATES[:5], *DATES[1:4], "20260329", "20260230", "", None]
                ),
                "stop_id": random.choice(
                    [call["stop_id"]] * 3
                    + [None, "nowhere", f"{str(call['stop_id'])[:-1]}2"]
                ),
                "stop_sequence": random.choice(
                    [call["stop_sequence"]] * 8 + [None, 99]
                ),
                "schedule_relationship": random.choice([None, 0, 1, 2]),
                "arrival_time": random.choice(event_times),
                "arrival_delay": random.choice(delays),
                "departure_time": random.choice(event_times),
                "departure_delay": random.choice(delays),
            }
            yield update
            yield from random.choice(
                [[], [], [update], [update | {"arrival_delay": random.choice(delays)}]]
            )
        hot_key = {
            "trip_id": "T0",
            "trip_start_date": "20260110",
            "stop_sequence": 500,
            "stop_id": "S0_1",
        }
        yield hot_key | {
            "snapshot_id": snapshot_id,
            "fetched_at": fetched_at,
            "arrival_delay": random.choice([0, None]),
        }


def _random_list(random: Random, make_item) -> list | None:
    """Generate a list that may be null or empty and may contain null or duplicate elements."""
    items = [
        None if random.random() < 0.1 else make_item()
        for _ in range(random.randrange(4))
    ]
    return None if random.random() < 0.1 else items + items[: random.randrange(2)]


def alert_history(random: Random):
    fetch_times = _fetch_times(random, 40)
    bounds = [None] * 8 + [int(time.timestamp()) for time in fetch_times.values()]

    def make_text() -> dict:
        return {
            "field_name": random.choice(["header", "header", "description", None]),
            "language": random.choice(["fr", "FR", "nl", "de", None]),
            "text_value": random.choice(
                [None, "", "Travaux", "travaux", "Größe Störung"]
            ),
        }

    def make_entity() -> dict:
        return {
            "agency_id": random.choice([None] * 4 + ["A1", "A9"]),
            "route_id": random.choice([None, None, None, "unknown", *ROUTES[:3]]),
            "stop_id": random.choice([None] * 5 + ["S0", "S0_1", "S11", "nowhere"]),
            "trip_id": random.choice([None] * 9 + ["T1", "T2", "ghost"]),
        }

    def make_content() -> dict:
        return {
            "cause": random.choice([None, 0, 1, 3, 9, 12, 13, 2**40]),
            "effect": random.choice([None, -1, 1, 11, 12]),
            "texts": _random_list(random, make_text),
            "entities": _random_list(random, make_entity),
            "periods": _random_list(
                random,
                lambda: {
                    "start_time": random.choice(bounds),
                    "end_time": random.choice(bounds),
                },
            ),
        }

    for index in range(50):
        versions = [make_content(), make_content()]
        for snapshot_id in random.sample(list(fetch_times), random.randint(1, 16)):
            row = dict(random.choices(versions, weights=[3, 1])[0])
            for column in ("texts", "entities", "periods"):
                items = [
                    item or random.choice([None, {}]) for item in row[column] or []
                ]
                row[column] = random.sample(items, len(items)) or random.choice(
                    [None, []]
                )
            yield row | {
                "snapshot_id": snapshot_id,
                "fetched_at": fetch_times[snapshot_id],
                "alert_id": f"AL{index}",
            }


def _random_sparse_object(random: Random, **fields) -> dict:
    """Generate a JSON object in which any field may be missing or null."""
    present_fields = {
        name: value for name, value in fields.items() if random.random() > 0.04
    }
    return {
        name: None if random.random() < 0.03 else value
        for name, value in present_fields.items()
    }


def _random_epoch(random: Random):
    seconds = int(START.timestamp()) + random.randrange(-5000, 5000)
    edge_cases = [
        "soon",
        1.5,
        True,
        {"high": 0},
        [seconds],
        f" {seconds}",
        f"{seconds}.0",
        "",
        -5,
        2**70,
    ]
    return random.choice(
        [seconds, str(seconds), {"low": seconds, "high": 0}, random.choice(edge_cases)]
    )


def _generate_polls(random: Random, make_document):
    malformed = [
        None,
        "",
        " \n",
        "null",
        "[]",
        "7",
        '"text"',
        "<html>Bad gateway</html>",
        "{'entity': []}",
    ]
    malformed += [
        '{"entity": {}}',
        '{"entity": [7]}',
        '{"entity": ""}',
        '{"x": NaN}',
        "{} {}",
        "{},{}",
        "{}]}",
        "[{}]",
    ]
    bodies = [
        *malformed,
        "{}",
        "{}",
        f"{BOM} {{}}\n",
        '{"_end": 1, "corrupt": "x", "values": 3}',
    ]
    for _ in range(70):
        body = json.dumps(
            make_document(),
            ensure_ascii=random.random() < 0.5,
            indent=random.choice([None, 1]),
        )
        bodies += random.choice(
            [[body]] * 12 + [[body, body], [BOM + body], [body[:-1]], [body + "x"]]
        )
    random.shuffle(bodies)
    for (poll_id, fetched_at), body in zip(
        _fetch_times(random, len(bodies)).items(), bodies
    ):
        yield {"poll_id": poll_id, "fetched_at": fetched_at, "body": body}


def _random_enum_code(random: Random):
    return random.choice([0, 1, 2, 9] * 25 + ["SKIPPED", "1", 1.5])


def trip_update_polls(random: Random):
    def make_event() -> dict:
        return _random_sparse_object(
            random, time=_random_epoch(random), delay=random.choice([-30, 0, 299, 300])
        )

    def make_stop_update() -> dict:
        return _random_sparse_object(
            random,
            stopId=random.choice(["S0_1", " padded ", "", 17]),
            stopSequence=random.randint(1, 3),
            scheduleRelationship=_random_enum_code(random),
            arrival=make_event(),
            departure=make_event(),
        )

    def make_entity() -> dict:
        trip_id = random.choice(["T0", "T1", "extra", "", 12])
        date = random.choice(["20260114", "bad"])
        status = random.choice([0, 0, 1, 3, "CANCELED"])
        trip = _random_sparse_object(
            random,
            tripId=trip_id,
            startTime="08:00:00",
            startDate=date,
            scheduleRelationship=status,
        )
        update = _random_sparse_object(
            random,
            trip=trip,
            timestamp=_random_epoch(random),
            stopTimeUpdate=_random_list(random, make_stop_update),
        )
        return _random_sparse_object(random, id="ignored", tripUpdate=update)

    def make_document() -> dict:
        entity_keys = random.choice(
            [["entity"], ["entity"], ["entities"], ["entity", "entities"]]
        )
        return {"header": random.choice([{"timestamp": 1}, 5])} | {
            key: _random_list(random, make_entity) for key in entity_keys
        }

    return _generate_polls(random, make_document)


def alert_polls(random: Random):
    def make_text() -> dict:
        texts = ["", ' "Grève" \\ \n', "\N{WARNING SIGN}\N{TRAIN}", 5]
        translation = _random_list(
            random,
            lambda: _random_sparse_object(
                random, language="fr", text=random.choice(texts)
            ),
        )
        return _random_sparse_object(random, translation=translation)

    def make_informed_entity() -> dict:
        route_id = random.choice(ROUTES)
        return _random_sparse_object(
            random,
            agencyId="A1",
            routeId=route_id,
            stopId=4,
            trip=_random_sparse_object(random, tripId="T1"),
        )

    def make_entity() -> dict:
        alert = _random_sparse_object(
            random,
            cause=_random_enum_code(random),
            effect=_random_enum_code(random),
            headerText=make_text(),
            descriptionText=make_text(),
            url=make_text(),
            informedEntity=_random_list(random, make_informed_entity),
            activePeriod=_random_list(
                random,
                lambda: _random_sparse_object(
                    random, start=_random_epoch(random), end=_random_epoch(random)
                ),
            ),
        )
        return _random_sparse_object(
            random, id=random.choice([*"abcdefgABCDEFG", "", 1, "1"]), alert=alert
        )

    def make_document() -> dict:
        entities = [make_entity() for _ in range(random.randrange(4))] + random.choice(
            [[]] * 20 + [[None]]
        )
        return _random_sparse_object(
            random,
            header=_random_sparse_object(random, timestamp=_random_epoch(random)),
            entity=entities,
            entities="ignored",
        )

    return _generate_polls(random, make_document)


def _random_cell(
    random: Random, table: Table, column: str, row_index: int, flaw_rate: float
) -> str:
    if random.random() < flaw_rate:
        return random.choice(BAD_CELLS)
    if column == "stop_sequence":
        return random.choice(["{}", "{}.0", "+{}", "0{}"]).format(row_index // 20 + 1)
    if column == "date":
        return [*DATES, "20260230"][row_index // 3 % 10]
    if column.endswith("_date"):
        return random.choice([*DATES, "20260230"])
    if column in table.key:
        return f"K{row_index % {'stop_times': 20, 'calendar_dates': 3}.get(table.name, 1000)}"
    if (column,) in table.foreign_keys:
        return random.choice(["K0", "K0", "K0", "K1", "k1"])
    if table.types[column] != "string":
        values_by_type = {
            "bigint": ["0", "1", "1", "1.0", "2"],
            "double": ["4.25", "-.5", "5.", "1E-2", "7"],
        }
        return random.choice(values_by_type[table.types[column]])
    if column.endswith("_time"):
        return random.choice(
            ["07:05:00", "7:05:00", "11:59:59", "12:00:00", "25:10:00", "tbd", ""]
        )
    texts = [
        "1",
        "1",
        "2",
        "NULL",
        'a "b", c',
        "two\nlines",
        "two\r\n\r\nlines",
        "back\\slash\\",
        '"',
        "é",
        "#x",
    ]
    return (
        texts[(row_index + len(column)) % len(texts)]
        if random.random() < 0.95
        else "other"
    )


def generate_feed_file(
    random: Random, table: Table, flaw_rate: float, nb_records: int
) -> str:
    header = [
        column
        for column in table.columns
        if column in table.required or random.random() > 0.05
    ]
    header += random.sample(["note", "Stop_Id", " stop_id", "a,b"], random.randrange(3))
    header = [
        name
        for name in random.sample(header, len(header))
        if random.random() >= flaw_rate / 2
    ]
    line_terminator = random.choice(["\n", "\r\n"])
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    for row_index in range(nb_records):
        cells = [
            (
                _random_cell(random, table, name, row_index, flaw_rate)
                if name in table.types
                else "x"
            )
            for name in header
        ]
        record = [
            random.choice(PADDING) + cell + random.choice(PADDING) for cell in cells
        ]
        if random.random() < flaw_rate:
            writer.writerows(
                random.choice(
                    [[record[:2]], [record, record], [[" "]], [[""]], [header]]
                )
            )
        else:
            writer.writerows(
                random.choice([[record]] * 8 + [[record + ["surplus"]], [record, []]])
            )
    return random.choice(["", BOM]) + buffer.getvalue().removesuffix(
        random.choice(["", line_terminator])
    )


def feed_files(random: Random):
    for delivery_id in range(24):
        delivery = {
            "delivery_id": delivery_id,
            "publisher": random.choice(
                ["North", "north", "", "South/East=1", f"Only {delivery_id}"]
            ),
            "published_at": START + timedelta(days=random.randrange(3)),
        }
        yield delivery | {
            "file_name": random.choice(["notes.md", "stops.txt.bak", "Stops.txt"]),
            "content": "a\n1",
        }
        for table in FEED_TABLES.values() if delivery_id else []:
            if random.random() < 0.9:
                flaw_rate = 0.1 if delivery_id % 2 and random.random() < 0.3 else 0.0
                content = generate_feed_file(
                    random, table, flaw_rate, random.choice([0, 3, 24, 30])
                )
                yield delivery | {
                    "file_name": table.file_name,
                    "content": random.choice([content] * 20 + ["", BOM]),
                }
