"""Test what the batch jobs write to the store, including on reruns, incremental loads and interruptions."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from signalbox.jobs import derived, layout
from signalbox.jobs.delivery_load import FOREIGN_KEY_AUDIT, load_deliveries
from signalbox.jobs.poll_load import ingest_polls
from signalbox.jobs.publisher_reload import (
    summarize_current_timetables,
    reload_deliveries,
)
from signalbox.jobs.run_mart import RUN_PERFORMANCE, refresh_run_mart
from signalbox.operators.dated import dated_departures
from signalbox.operators.snapshots import ALERTS, TRIP_UPDATES, flatten_stop_updates
from signalbox.plans import database, questions
from signalbox.plans.database_sql import RUN_PERFORMANCE_MART_SQL
from signalbox.schemas import FEED_TABLES, TABLES
from signalbox.sources.store import Store
from signalbox.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    executed_plan,
    make_dataframe,
    recorded_stages,
    sorted_rows,
    run_sql,
    stopping_before_publishing,
)


def test_schema_has_expected_table_and_key_counts():
    assert len(TABLES) == 17
    assert sum(bool(table.key) for table in TABLES.values()) == 10
    assert sum(len(table.foreign_keys) for table in TABLES.values()) == 18


def test_delivery_load_is_atomic_and_idempotent(spark, store, messy, caplog):
    files = read_table(spark, messy, "feed_files")
    load_deliveries(store, files.filter("delivery_id < 10"))
    version_before = store.current().number
    with stopping_before_publishing(), pytest.raises(Stopped):
        load_deliveries(store, files)
    assert store.current().number == version_before

    load_deliveries(store, files)
    outcomes = load_deliveries(store, files).drop("fault", "publisher", "published_at")
    assert_same_rows(outcomes, brute_force.load_static_feed(messy))
    assert store.current().number == version_before + 1
    for name in FEED_TABLES:
        assert_same_rows(store.read(name), brute_force.database(messy)[name])
    valid_ids = {
        delivery.id for delivery in brute_force.deliveries(messy) if delivery.is_sound
    }
    orphans = [
        row for row in brute_force.foreign_key_violations(messy) if row[0] in valid_ids
    ]
    assert_same_rows(store.read(FOREIGN_KEY_AUDIT), orphans)
    assert "agency.txt is missing from" in caplog.text


def test_rebuild_recovers_from_interruption_and_registers_all_tables(
    spark, store, messy
):
    root = store.folder.location
    with stopping_before_publishing(table=ALERTS.quarantine_table), pytest.raises(
        Stopped
    ):
        database.rebuild_database(spark, messy, root)
    assert store.read("realtime_alerts").isEmpty()

    database.rebuild_database(spark, messy, root)
    expected = brute_force.database(messy)
    for name in TABLES:
        assert_same_rows(spark.table(name), expected[name])
    unknown_trips = Counter(row[1] for row in expected["realtime_stop_updates"])
    audit = spark.table(FOREIGN_KEY_AUDIT).filter(
        "child_table LIKE 'realtime%' AND parent_table != 'stops'"
    )
    assert_same_rows(audit.select("key_value", "nb_records"), unknown_trips.items())
    with pytest.raises(ValueError, match="several deliveries"):
        questions.morning_destinations(spark, root)


def test_out_of_order_reload_keeps_latest_valid_delivery_per_publisher(
    spark, store, messy
):
    files = read_table(spark, messy, "feed_files")
    for batch_filter in (
        "delivery_id BETWEEN 6 AND 13",
        "delivery_id > 13",
        "delivery_id < 6",
    ):
        reload_deliveries(store, files.filter(batch_filter))
    version_before = store.current().number
    reload_deliveries(store, files)
    assert store.current().number == version_before

    expected = brute_force.reload_static_feed(messy)
    assert_same_rows(summarize_current_timetables(store.current()), expected)
    current_ids = {delivery_id for _, _, delivery_id, _ in expected}
    trips = [
        row for row in brute_force.records(messy, "trips") if row[0] in current_ids
    ]
    assert_same_rows(store.read("trips").drop("publisher"), trips)


@pytest.mark.parametrize(
    ("feed", "source"), [(TRIP_UPDATES, "trip_update_polls"), (ALERTS, "alert_polls")]
)
def test_polls_are_stored_atomically_and_exactly_once_or_quarantined(
    spark, store, messy, feed, source
):
    polls = read_table(spark, messy, source)
    ingest_polls(store, feed, polls.filter("poll_id < 500"))
    with stopping_before_publishing(), pytest.raises(Stopped):
        ingest_polls(store, feed, polls)
    expected = brute_force.database(messy)
    for name in feed.tables:
        assert_same_rows(
            store.read(name), [row for row in expected[name] if row[0] < 500]
        )

    ingest_polls(store, feed, polls)
    ingest_polls(store, feed, polls)
    layout.write_clustered(store)
    version = store.current()
    assert all(
        len(entry.folders) == len(version.partitions(name))
        for name, entry in version.tables.items()
    )
    for name in feed.tables:
        assert_same_rows(store.read(name), expected[name])
    rejected = [
        poll for poll in brute_force.polls(messy, feed.name) if poll.status != "stored"
    ]
    quarantined = [
        (poll.id, poll.fetched_at, poll.status, poll.body, poll.fetched_at.date())
        for poll in rejected
    ]
    assert_same_rows(store.read(feed.quarantine_table), quarantined)


def test_merge_is_order_independent_and_rewrites_only_affected_partitions(
    spark, store, messy
):
    history, polls = read_tables(
        spark, messy, "stop_update_history", "trip_update_polls"
    )
    poll_updates = flatten_stop_updates(TRIP_UPDATES.scan(polls))
    initial_rows = sorted_rows(derived.merge_latest_stop_updates(store, poll_updates))
    with stopping_before_publishing(), pytest.raises(Stopped):
        derived.merge_latest_stop_updates(store, history)
    assert_same_rows(store.read(derived.LATEST_STOP_UPDATES).drop("day"), initial_rows)

    derived.merge_latest_stop_updates(store, history.filter("snapshot_id >= 500"))
    before = derived.merge_latest_stop_updates(
        store, history.filter("snapshot_id < 500")
    )
    after = derived.merge_latest_stop_updates(
        store, history.filter("trip_start_date = '20260114'")
    )
    assert_same_rows(after, brute_force.merge_latest_stop_updates(messy))
    assert all(
        "day=2026-01-14" in file
        for file in set(after.inputFiles()) ^ set(before.inputFiles())
    )


def test_storing_departures_overwrites_only_matching_date_partitions(
    spark, store, messy
):
    departures = dated_departures(
        *read_tables(spark, messy, "trips", "calendar_dates", "stop_times", "stops")
    )
    derived.store_dated_departures(store, departures)
    is_target_date = departures.service_date == date(2026, 1, 14)
    derived.store_dated_departures(
        store, departures.filter(is_target_date).filter("stop_sequence = 1")
    )
    expected = departures.filter(~is_target_date | (departures.stop_sequence == 1))
    assert_same_rows(store.read(derived.DATED_DEPARTURES), expected)


def test_departures_are_not_shuffled_after_date_expansion(spark, store):
    days = [("C", f"202603{day:02}", 1) for day in (*range(1, 32), 29)]
    calls = [(f"T{n // 10}", n, f"S{n % 10}", f"{n % 24}:00:00") for n in range(2000)]
    tables = (
        make_dataframe(
            spark, "trips", "trip_id service_id", [(f"T{n}", "C") for n in range(200)]
        ),
        make_dataframe(spark, "calendar_dates", "service_id date exception_type", days),
        make_dataframe(
            spark, "stop_times", "trip_id stop_sequence stop_id departure_time", calls
        ),
        make_dataframe(spark, "stops", "stop_id", [(f"S{n}",) for n in range(10)]),
    )
    with recorded_stages(spark) as stages:
        stored = derived.store_dated_departures(store, dated_departures(*tables))
    assert stored.count() == len(calls) * len(days)
    assert len(store.current().partitions(derived.DATED_DEPARTURES)) == 31
    assert max(stage.shuffleWriteRecords() for stage in stages) == len(calls)


def test_departures_are_range_partitioned_by_station_without_a_sort(spark, messy):
    plan = executed_plan(
        dated_departures(
            *read_tables(spark, messy, "trips", "calendar_dates", "stop_times", "stops")
        )
    )
    assert "rangepartitioning(station_id" in plan and "Sort [station_id" not in plan


@pytest.mark.parametrize(
    ("chosen", "stored_type"), [(None, "INT64"), ("INT96", "INT96")]
)
def test_departures_use_plain_encoding_and_preserve_session_config(
    spark, tmp_path, chosen, stored_type
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(config_key)
    if chosen:
        session.conf.set(config_key, chosen)
    days = [
        ("C", "20260329", 1),
        ("C", "20260329", 1),
        ("C", "20260230", 1),
        ("C", None, 1),
        (None, "19691231", 1),
    ]
    calls = [
        ("T", 1, "A", "25:00:00"),
        ("T", 2, None, "8:00:00"),
        ("T", 3, "A", None),
        (None, 1, "?", "0:00:01"),
    ]
    tables = (
        make_dataframe(
            session,
            "trips",
            "trip_id service_id",
            [("T", "C"), ("T", "C"), (None, None)],
        ),
        make_dataframe(
            session, "calendar_dates", "service_id date exception_type", days
        ),
        make_dataframe(
            session, "stop_times", "trip_id stop_sequence stop_id departure_time", calls
        ),
        make_dataframe(session, "stops", "stop_id parent_station", [("A", "P")]),
    )
    stored = derived.store_dated_departures(
        Store(session, str(tmp_path)), dated_departures(*tables)
    )

    duplicated_rows = [
        ("T", 1, "A", "P", datetime(2026, 3, 29, 23, tzinfo=UTC), date(2026, 3, 29)),
        ("T", 2, None, None, datetime(2026, 3, 29, 6, tzinfo=UTC), date(2026, 3, 29)),
    ]
    null_id_row = (
        None,
        1,
        "?",
        None,
        datetime(1969, 12, 30, 23, 0, 1, tzinfo=UTC),
        date(1969, 12, 31),
    )
    assert_same_rows(stored, [*duplicated_rows * 4, null_id_row])
    assert session.conf.get(config_key, None) == chosen
    for file in stored.inputFiles():
        trip_id, _, stop_id, _, departs_at = map(
            pq.read_metadata(urlparse(file).path).row_group(0).column, range(5)
        )
        assert departs_at.physical_type == stored_type
        assert not trip_id.has_dictionary_page and not stop_id.has_dictionary_page


def test_clustered_lookups_skip_most_files_despite_key_skew(spark, store):
    calls = [
        (f"T{n % 1999}", "hub" if n % 3 == 0 else f"S{n % 401}", n)
        for n in range(36_000)
    ]
    stop_times = make_dataframe(
        spark,
        "stop_times",
        "trip_id stop_id stop_sequence",
        calls + [("T0", None, 0)] * 2000,
    )
    layout.write_clustered(store, {"stop_times": stop_times}, rows_per_file=500)
    assert_same_rows(store.read("stop_times"), stop_times)

    row_groups = [
        pq.read_metadata(urlparse(file).path).row_group(0)
        for file in store.read("stop_times").inputFiles()
    ]
    assert max(row_group.num_rows for row_group in row_groups) < 1500
    for column, value in [("trip_id", "T1234"), ("stop_id", "S77")]:
        column_stats = [
            row_group.column(stop_times.columns.index(column)).statistics
            for row_group in row_groups
        ]
        assert (
            sum(
                stats.has_min_max and stats.min <= value <= stats.max
                for stats in column_stats
            )
            < len(row_groups) / 4
        )


def test_merging_run_with_invalid_date_rewrites_one_bucket(spark, store):
    def make_updates(trips):
        rows = [
            (1, datetime(2026, 1, 14, tzinfo=UTC), f"T{trip}", "soon", 1)
            for trip in trips
        ]
        return make_dataframe(
            spark,
            "stop_update_history",
            "snapshot_id fetched_at trip_id trip_start_date stop_sequence",
            rows,
        )

    files_before = set(
        derived.merge_latest_stop_updates(store, make_updates(range(20))).inputFiles()
    )
    merged = derived.merge_latest_stop_updates(store, make_updates([7]))
    assert merged.count() == 20
    assert len(files_before) > 10 and len(files_before - set(merged.inputFiles())) == 1


def test_incremental_run_mart_refresh_matches_full_build_and_rewrites_only_affected_partitions(
    spark, store, messy
):
    table_names = (
        "stop_update_history",
        "alert_history",
        "trips",
        "calendar_dates",
        "stop_times",
    )
    updates, alerts, *timetable = read_tables(spark, messy, *table_names)

    def refresh(update_filter: str, alert_filter: str):
        return refresh_run_mart(
            store,
            updates.filter(update_filter),
            alerts.filter(alert_filter),
            *timetable,
        )

    is_late_arriving = "snapshot_id < 500 AND trip_start_date = '20260114'"
    refresh("false", "snapshot_id % 2 = 0")
    initial_rows = sorted_rows(refresh("snapshot_id >= 500", "false"))
    with stopping_before_publishing(), pytest.raises(Stopped):
        refresh("true", "true")
    assert sorted_rows(store.read(RUN_PERFORMANCE)) == initial_rows

    before = refresh(f"NOT ({is_late_arriving})", "true")
    after = refresh("true", "true")
    assert_same_rows(after, run_sql(messy, RUN_PERFORMANCE_MART_SQL))
    assert {
        file.split("/")[-2]
        for file in set(after.inputFiles()) ^ set(before.inputFiles())
    } == {"service_date=2026-01-14"}
    assert refresh("true", "true").inputFiles() == after.inputFiles()
