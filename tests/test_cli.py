"""End-to-end CLI tests, using a small synthetic feed with hand-computed expected results."""

from __future__ import annotations

import json

import pytest

from signalbox.cli import main
from signalbox.jobs.sql import run_script
from signalbox.operators import questions as operators
from signalbox.plans import alerts, delays, questions
from signalbox.sources.tables import read_tables
from tests.messy import BOM
from tests.support import sorted_rows

FEED = {
    "calendar_dates": """service_id,date,exception_type
        five,20260105,1 five,20260106,1 five,20260107,1 five,20260108,1 five,20260111,1
        two,20260105,1 two,20260111,1 rare,20260105,1 rare,20260112,1
        once,20260105,1 once,20260301,2 never,20260105,2""",
    "routes": """route_id,route_short_name,route_long_name,route_type
        R1,IC,Coast,2 R2,BUS,Coast,3 R3,IC,Coast,2""",
    "stops": """stop_id,stop_name,parent_station,platform_code
        P1,Harbour,S1,1 P2,HAVEN,S1,2 P0,Harbour,S1, S1,Harbour,, P9,Hill,S9,1""",
    "trips": """route_id,trip_id,service_id,trip_headsign,wheelchair_accessible,bikes_allowed
        R1,T1,five,Hill,,1 R1,T2,five,Hill,1,2 R1,T3,two,Dale,,2 R2,T4,rare,,, R2,T5,once,Dale,, R3,T6,once,Dale,,1""",
    "stop_times": """trip_id,stop_sequence,stop_id,departure_time,arrival_time
        T1,1,P1,10:00:00 T1,2,P9,10:30:00,10:29:00 T2,1,P1,11:59:59 T2,2,P2,12:20:00 T3,1,P2,12:00:00 T3,2,P0,
        T4,1,P1,10:15:00 T5,1,P9,24:10:00 T5,2,PX,25:05:00 T6,0,P9,00:20:00""",
}
TRIP_UPDATE = {
    "trip": {"tripId": "T1", "startDate": "20260105"},
    "stopTimeUpdate": [
        {
            "stopId": "P9",
            "stopSequence": 2,
            "arrival": {"time": {"low": 1767605400}, "delay": 45},
        }
    ],
}
ALERT = {
    "headerText": {"translation": [{"language": "nl", "text": "Werken"}]},
    "informedEntity": [{"routeId": "R1"}],
}
RESPONSES = {
    "trip_updates": [{"tripUpdate": TRIP_UPDATE}],
    "alerts": [{"id": "a", "alert": ALERT}, {"id": "b"}],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("railway")
    store_path = str(data_dir / "store")
    for table_name, records in FEED.items():
        (data_dir / f"{table_name}.txt").write_bytes(
            (BOM + "\r\n".join(records.split())).encode()
        )
    assert main(["load-feed", str(data_dir), store_path]) == 0
    for command, (feed, entities) in zip(("ingest", "follow"), RESPONSES.items()):
        (data_dir / feed).mkdir()
        (data_dir / feed / "1767603600000000.json").write_text(
            json.dumps({"entity": entities}, indent=1)
        )
        assert main([command, feed, str(data_dir / feed), store_path]) == 0
    assert main(["cluster", store_path]) == 0
    return store_path


def collect_in_order(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_peak_hours_wrap_past_midnight_and_break_ties_by_earliest_hour(spark, root):
    assert collect_in_order(questions.peak_hours(spark, root)) == [
        (10, 3),
        (0, 2),
        (12, 2),
        (1, 1),
        (11, 1),
    ]


def test_busiest_platforms_match_any_name_case_insensitively(spark, root):
    assert collect_in_order(
        questions.busiest_platforms(spark, root, ["harbour", "Haven"])
    ) == [("1", 3), ("2", 2), (None, 1)]


def test_morning_destinations_exclude_noon_late_night_and_zero_sequence_origins(
    spark, root
):
    assert collect_in_order(questions.morning_destinations(spark, root)) == [
        ("Hill", 2)
    ]


def test_frequency_bands_include_their_lower_bound(spark, root):
    assert collect_in_order(questions.service_frequency(spark, root)) == [
        ("High Frequency", 2, 50.0),
        ("Low Frequency/Special", 1, 25.0),
        ("Medium Frequency", 1, 25.0),
    ]


def test_accessibility_audit_separates_same_name_routes_and_applies_min_trips(
    spark, root
):
    tables = read_tables(spark, root, "trips", "routes")
    expected = [
        ("BUS", "Coast", 2, 0, 0.0),
        ("IC", "Coast", 3, 2, 66.67),
        ("IC", "Coast", 1, 1, 100.0),
    ]
    assert (
        collect_in_order(operators.accessibility_audit(*tables, min_trips=1))
        == expected
    )
    assert (
        collect_in_order(operators.accessibility_audit(*tables, min_trips=3))
        == expected[1:2]
    )


def test_analyses_run_on_stored_realtime_tables(spark, root):
    report = delays.realtime_vs_schedule(spark, root).select(
        "route_id", "arrival_delay", "computed_delay"
    )
    assert sorted_rows(report) == [("R1", 45, 60)]
    assert sorted_rows(alerts.alerts_by_route_and_stop(spark, root)) == [
        ("route", "R1", "a", "Coast", "Werken", "nl")
    ]


def test_run_command_accepts_parameters_and_saves_result(spark, root, tmp_path):
    assert (
        main(
            [
                "run",
                "busiest_platforms",
                root,
                "names=haven,hill",
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("1", 3),
        ("2", 2),
    ]
    with pytest.raises(SystemExit, match="takes no parameter"):
        main(["run", "busiest_platforms", root, "station=Hill"])


def test_sql_script_runs_on_stored_tables(root, tmp_path, capsys):
    script = tmp_path / "orphans.sql"
    script.write_text(
        "SELECT key_value FROM foreign_key_audit WHERE parent_table = 'stops';\nSELECT count(*) FROM trips;"
    )
    assert main(["sql", root, str(script)]) == 0
    assert {"PX", "S9", "6"} <= set(capsys.readouterr().out.replace("|", " ").split())


def test_semicolons_in_string_literals_and_comments_do_not_split_statements(spark):
    script = "SELECT 'a;\\'b' AS `x;y`; -- it's; over\n/* ; */ SELECT 2 -- two\n;;\n-- the end;"
    assert [result.first()[0] for result in run_script(spark, script)] == ["a;'b", 2]


def test_lists_queries_and_unused_paths(root, capsys):
    assert main(["queries"]) == main(["unused", root]) == 0
    stdout = capsys.readouterr().out
    assert "busiest_platforms [names=]" in stdout and "/stop_times/write=" in stdout
