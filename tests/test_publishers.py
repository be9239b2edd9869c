"""Tests for multi-publisher stores with colliding IDs and for feed export. All feeds are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from signalbox.cli import main
from signalbox.jobs import delivery_load
from signalbox.jobs.delivery_load import load_deliveries
from signalbox.jobs.feed_export import (
    EXPORT_FOREIGN_KEYS,
    export_feed,
    build_export_report,
)
from signalbox.jobs.publisher_reload import (
    PUBLISHER_BUCKETS,
    merge_deliveries,
    summarize_merged_trips,
    reload_deliveries,
)
from signalbox.operators.questions import build_delivery_report
from signalbox.plans import questions
from signalbox.sources.store import Store
from signalbox.sources.tables import ChosenTimetable
from tests.support import assert_same_rows, make_dataframe, recorded_stages, sorted_rows


def delivery(
    delivery_id: int, publisher: str, hour: int, num_trips: int, trip_id: str = "T{}"
) -> list[tuple]:
    """Build a feed whose trips all depart platform ``delivery_id`` at ``hour``. Only the first trip allows bikes."""
    trip_ids = [trip_id.format(i) for i in range(num_trips)]
    files = {
        "calendar_dates": ["service_id,date,exception_type", "C,20260105,1"],
        "routes": ["route_id,route_long_name,route_type", f"R,Line {delivery_id},2"],
        "stops": ["stop_id,stop_name,platform_code", f"S,Harbour,{delivery_id}"],
        "trips": ["trip_id,route_id,service_id,trip_headsign,bikes_allowed"]
        + [f"{trip},R,C,Hill {delivery_id},{i + 1}" for i, trip in enumerate(trip_ids)],
        "stop_times": [
            "trip_id,stop_sequence,stop_id,departure_time",
            *(f"{t},1,S,{hour:02}:00:00" for t in trip_ids),
        ],
    }
    published_at = datetime(2026, 1, delivery_id, tzinfo=UTC)
    return [
        (delivery_id, publisher, published_at, f"{name}.txt", "\n".join(lines))
        for name, lines in files.items()
    ]


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        *delivery(1, "a:b", 6, 10),
        *delivery(2, "a:b", 7, 20),
        *delivery(3, "a%3Ab", 8, 25),
    ]
    rows += delivery(4, "a:b", 9, 10, trip_id="repeated")
    return make_dataframe(
        spark,
        "feed_files",
        "delivery_id publisher published_at file_name content",
        rows,
    )


@pytest.fixture(scope="module")
def root(spark, files, tmp_path_factory) -> str:
    store = Store(spark, str(tmp_path_factory.mktemp("deliveries")))
    load_deliveries(store, files)
    return store.folder.location


@pytest.mark.parametrize("choice", [{"delivery_id": 2}, {"publisher": "a:b"}])
def test_queries_read_only_the_selected_delivery(spark, root, choice):
    view = ChosenTimetable(root, **choice)
    assert sorted_rows(questions.sql_views(spark, view, ["Harbour"])) == [
        ("accessibility_audit", 1, "Line 2", 20, 5.0),
        ("busiest_platforms", 1, "2", 20, None),
        ("morning_destinations", 1, "Hill 2", 20, None),
        ("peak_hours", 1, "7", 20, None),
        ("service_frequency", 1, "High Frequency", 1, 100.0),
    ]
    assert sorted_rows(questions.peak_hours(spark, view)) == [(7, 20)]
    assert sorted_rows(questions.busiest_platforms(spark, view, ["Harbour"])) == [
        ("2", 20)
    ]
    assert sorted_rows(questions.morning_destinations(spark, view)) == [("Hill 2", 20)]
    assert sorted_rows(questions.service_frequency(spark, view)) == [
        ("High Frequency", 1, 100.0)
    ]
    assert sorted_rows(questions.accessibility_audit(spark, view)) == [
        (None, "Line 2", 20, 1, 5.0)
    ]


def test_queries_require_exactly_one_valid_delivery(spark, root):
    for query in (questions.sql_views, questions.peak_hours):
        with pytest.raises(ValueError, match="several deliveries"):
            query(spark, root)
    for choice in ({"delivery_id": 4}, {"delivery_id": 5}, {"publisher": "nobody"}):
        with pytest.raises(LookupError, match="no sound delivery"):
            questions.peak_hours(spark, ChosenTimetable(root, **choice))


def test_cli_selects_by_delivery_or_publisher(root, tmp_path, capsys):
    (tmp_path / "script.sql").write_text("SELECT DISTINCT trip_headsign FROM trips")
    assert (
        main(["sql", root, str(tmp_path / "script.sql"), "--publisher", "a%3Ab"]) == 0
    )
    assert main(["run", "morning_destinations", root, "--delivery", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "Hill 3" in stdout and "Hill 1" in stdout and "Hill 2" not in stdout


def test_load_caches_parsed_records_before_foreign_key_check(store, files, monkeypatch):
    cache_loaded = []
    original_check = delivery_load.foreign_key_violations

    def spy(records):
        cache = records.select("*")._jdf.queryExecution().optimizedPlan().cacheBuilder()
        cache_loaded.append(cache.isCachedColumnBuffersLoaded())
        return original_check(records)

    monkeypatch.setattr(delivery_load, "foreign_key_violations", spy)
    load_deliveries(store, files)
    assert cache_loaded == [True]


def report_on(spark, stop_times, stops: list[tuple]):
    """Build the report for a single delivery containing only stop times and stops."""
    empty_tables = (
        make_dataframe(spark, name, "", [])
        for name in ("trips", "routes", "calendar_dates")
    )
    tables = (
        stop_times,
        make_dataframe(spark, "stops", "stop_id stop_name platform_code", stops),
        *empty_tables,
    )
    metadata_df = spark.sql(
        "SELECT 'North' AS publisher, timestamp'2026-01-01' AS published_at"
    )
    report = build_delivery_report(
        *(df.selectExpr("*", "1L AS delivery_id") for df in (metadata_df, *tables))
    )
    return report.select("question", "place", "label", "amount")


def test_report_counts_hours_and_platforms_in_one_stop_times_scan(spark, store):
    rows = [(f"T{n // 10}", n % 10, "S", "08:00:00") for n in range(1000)]
    stop_times = make_dataframe(
        spark, "stop_times", "trip_id stop_sequence stop_id departure_time", rows
    )
    with store.change() as change:
        stored_df = change.append("stop_times", stop_times)
    with recorded_stages(spark) as stages:
        actual = sorted_rows(
            report_on(spark, stored_df, [("S", "Harbour", "1")]).filter(
                "question != 'morning_destinations'"
            )
        )
    assert actual == [("busiest_platforms", 1, "1", 1000), ("peak_hours", 1, "8", 1000)]
    assert len(rows) <= sum(stage.inputRecords() for stage in stages) < 2 * len(rows)


def test_report_counts_duplicate_rows_and_rows_missing_a_stop_or_time(spark):
    rows = [
        *[("A", "08:10:00")] * 2,
        (None, "8:20:00"),
        ("A", None),
        (None, None),
        ("B", ""),
        ("?", "25:00:00"),
    ]
    stops = [
        ("A", "Harbour", "1"),
        *[("B", "Harbour", None)] * 2,
        (None, "Harbour", "9"),
    ]
    expected = [
        ("peak_hours", 1, "8", 3),
        ("peak_hours", 2, "0", 1),
        ("peak_hours", 3, "1", 1),
        ("busiest_platforms", 1, "1", 3),
        ("busiest_platforms", 2, None, 2),
    ]
    assert_same_rows(
        report_on(
            spark,
            make_dataframe(spark, "stop_times", "stop_id departure_time", rows),
            stops,
        ),
        expected,
    )


def test_reload_does_not_rewrite_files_of_other_publishers(spark, store, files):
    reload_deliveries(store, files.filter("delivery_id IN (1, 3)"))
    files_before = set(store.read("trips").inputFiles())
    reload_deliveries(store, files)
    changed_files = files_before ^ set(store.read("trips").inputFiles())
    assert {file.split("/")[-2] for file in changed_files} == {
        "delivery_id=1",
        "delivery_id=2",
    }
    assert sorted_rows(
        questions.peak_hours(
            spark, ChosenTimetable(store.folder.location, publisher="a:b")
        )
    ) == [(7, 20)]


def test_publishers_sharing_a_bucket_are_replaced_independently(spark, store):
    def reload(hour: int, publishers: dict[int, int], exclude_file: str = "") -> None:
        rows = [
            (n, *row[1:])
            for n, name in publishers.items()
            for row in delivery(hour, f"P{name}", hour, 1)
        ]
        files_df = make_dataframe(
            spark,
            "feed_files",
            "delivery_id publisher published_at file_name content",
            rows,
        )
        reload_deliveries(store, files_df.filter(files_df.file_name != exclude_file))

    reload(6, {0: 0, 1: 1})
    reload(6, {n: n for n in range(2, 100)})
    folders_before = set(store.current().tables["trips"].folders)
    assert len(folders_before) <= PUBLISHER_BUCKETS + 2

    reload(7, {101: 1, 150: 50}, exclude_file="routes.txt")
    assert len(folders_before - set(store.current().tables["trips"].folders)) <= 3
    unchanged = [(n, f"P{n}") for n in range(100) if n not in (1, 50)]
    assert (
        sorted_rows(store.read("routes").select("delivery_id", "publisher"))
        == unchanged
    )
    expected = [
        *((*row, "06:00:00") for row in unchanged),
        (101, "P1", "07:00:00"),
        (150, "P50", "07:00:00"),
    ]
    assert (
        sorted_rows(
            store.read("stop_times").select(
                "delivery_id", "publisher", "departure_time"
            )
        )
        == expected
    )
    assert sorted_rows(
        questions.peak_hours(
            spark, ChosenTimetable(store.folder.location, publisher="P50")
        )
    ) == [(7, 1)]


def test_merge_namespaces_ids_by_publisher_and_overwrites_previous_merge(
    spark, store, files
):
    merge_deliveries(store, files.filter("delivery_id = 1"))
    merge_deliveries(store, files)
    assert sorted_rows(questions.peak_hours(spark, store.folder.location)) == [
        (7, 20),
        (8, 25),
    ]
    assert sorted_rows(
        summarize_merged_trips(store.current()).filter("trip_id LIKE '%:T0'")
    ) == [
        ("a%3Ab", "a%253Ab:T0", "a%253Ab:R", "a%253Ab:C", None, None, 1, 1, 1, 0),
        ("a:b", "a%3Ab:T0", "a%3Ab:R", "a%3Ab:C", None, None, 1, 1, 1, 0),
    ]


def test_export_cascades_deletes_keeps_cycles_and_round_trips(spark, store, tmp_path):
    name = 'Liège, "G"\r\nx\ry'
    stops = [
        ("007", "loop", name),
        ("loop", "007", None),
        ("lost", "gone", None),
        ("under", "lost", None),
    ]
    tables = {
        table: make_dataframe(spark, table, "", []) for table in EXPORT_FOREIGN_KEYS
    } | {
        "calendar_dates": make_dataframe(
            spark,
            "calendar_dates",
            "service_id date exception_type",
            [("01", "20260105", 2)],
        ),
        "routes": make_dataframe(spark, "routes", "route_id route_type", [("R", 2)]),
        "stops": make_dataframe(
            spark, "stops", "stop_id parent_station stop_name", stops
        ),
        "trips": make_dataframe(
            spark,
            "trips",
            "trip_id route_id service_id",
            [("T", "R", "01"), ("U", "R", "1")],
        ),
        "stop_times": make_dataframe(
            spark,
            "stop_times",
            "trip_id stop_sequence stop_id",
            [("T", 1, "007"), ("T", 2, "under"), ("U", 1, "7")],
        ),
    }
    export_feed(store, tables)
    reasons = store.read("removed_stop_times").select(
        "outcome", "failed_column", "failed_value"
    )
    assert sorted_rows(reasons) == [
        ("dependent", "stop_id", "under"),
        ("orphan", "stop_id", "7"),
    ]
    exported = [
        row
        for row in sorted_rows(build_export_report(store.current()))
        if row[1] == "exported"
    ]

    loaded_path = str(tmp_path / "loaded")
    assert main(["load-feed", store.folder.location, loaded_path]) == 0
    assert (
        sorted_rows(
            Store(spark, loaded_path)
            .read("stops")
            .select("stop_id", "parent_station", "stop_name")
        )
        == stops[:2]
    )
    assert main(["export-feed", loaded_path, store.folder.location]) == 0
    assert sorted_rows(build_export_report(store.current())) == exported
    assert sum("/feed/" in folder for folder in store.unused_folders()) == 1
