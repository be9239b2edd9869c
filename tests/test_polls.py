"""Test that ingestion never loses or alters a poll. All responses, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from unittest import mock

import pytest

from signalbox.cli import main
from signalbox.jobs.layout import compact_closed_days
from signalbox.jobs.poll_load import ingest_polls
from signalbox.operators.snapshots import (
    ALERTS,
    TRIP_UPDATES,
    flatten_alerts,
    flatten_stop_updates,
)
from signalbox.sources.store import Version
from tests.support import (
    Stopped,
    make_dataframe,
    sorted_rows,
    stopping_before_publishing,
)

UPDATES = "realtime_stop_updates"


def polls(spark, *bodies: str):
    rows = [
        (poll_id, datetime(2026, 1, 14, tzinfo=UTC), body)
        for poll_id, body in enumerate(bodies)
    ]
    return make_dataframe(spark, "alert_polls", "poll_id fetched_at body", rows)


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    ids = [
        "1.50",
        "1.5",
        "12.10",
        "1e3",
        "-2.0E-7",
        "-0",
        "0",
        "123456789012345678901234567890",
    ]
    entities = ", ".join(
        f'{{"id" : {text} , "alert": {{"cause":-0}}}}'
        for text in [*ids, r'"a\":1.50,"']
    )
    alerts = flatten_alerts(ALERTS.scan(polls(spark, f'{{"entity": [{entities}]}}')))
    assert sorted_rows(alerts.select("alert_id", "cause")) == sorted(
        (text, 0) for text in [*ids, 'a":1.50,']
    )

    body = '{"entity": [{"tripUpdate": {"trip": {"tripId":88.10}, "stopTimeUpdate": [{"arrival": {"time": 1.0}}]}}]}'
    updates = flatten_stop_updates(TRIP_UPDATES.scan(polls(spark, body)))
    assert sorted_rows(updates.select("trip_id", "arrival_time")) == [("88.10", None)]


def test_invalid_numbers_and_spoofed_end_markers_are_malformed(spark):
    bodies = [
        f'{{"entity": [{{"id": {number}}}]}}'
        for number in ("1.", "01.5", "1e", "1.5.5", ".5")
    ]
    bodies += [
        '{"entity": [{"id": "a", "alert": {"cause": 1.5}}]}',
        '{"entity":[{"id":"a"}]},{"_end":"."}]} garbage',
    ]
    assert sorted_rows(ALERTS.scan(polls(spark, *bodies)).select("status")) == [
        ("malformed",)
    ] * len(bodies)


@pytest.mark.parametrize("command", ["ingest", "follow"])
def test_empty_and_misnamed_responses_are_quarantined_once(
    spark, store, tmp_path, command
):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    first_batch = {"2000000.json": "{}", "copy of 2.json": '{"entity": []}'}
    for batch in (first_batch, {"1000000.json": ""}, {"3000000.json": "{}"}):
        for name, body in batch.items():
            (landing_dir / name).write_text(body)
        assert main([command, "alerts", str(landing_dir), store.folder.location]) == 0
    rejected = store.read(ALERTS.quarantine_table).selectExpr(
        "unix_seconds(fetched_at)", "reason", "body"
    )
    assert sorted_rows(rejected) == [
        (None, "missing_fetch_time", '{"entity": []}'),
        (1, "malformed", ""),
    ]
    assert sorted_rows(store.read(ALERTS.header_table).select("snapshot_id")) == [
        (2000000,),
        (3000000,),
    ]


def ingest(store, poll_id: int, day: int) -> None:
    body = json.dumps(
        {
            "entity": [
                {"tripUpdate": {"trip": {"tripId": "T"}, "stopTimeUpdate": [{}, {}]}}
            ]
        }
    )
    poll = (poll_id, datetime(2026, 1, day, 23, 30, tzinfo=UTC), body)
    ingest_polls(
        store,
        TRIP_UPDATES,
        make_dataframe(
            store.spark, "trip_update_polls", "poll_id fetched_at body", [poll]
        ),
    )


def files_by_day(store) -> dict[int, list[str]]:
    version = store.current()
    return {
        int(day[-2:]): sorted(version.read(UPDATES, [day]).inputFiles())
        for day in version.partitions(UPDATES)
    }


def test_closed_days_are_compacted_to_one_file_and_other_days_are_unchanged(store):
    for poll_id, day in enumerate([17, 17, 18, 18, 19, 19]):
        ingest(store, poll_id, day)
    rows = sorted_rows(store.read(UPDATES))
    before = files_by_day(store)
    with stopping_before_publishing(), pytest.raises(Stopped):
        compact_closed_days(store, TRIP_UPDATES)
    assert files_by_day(store) == before

    compact_closed_days(store, TRIP_UPDATES)
    compacted = files_by_day(store)
    assert (len(compacted[17]), len(compacted[18]), compacted[19]) == (1, 1, before[19])
    assert sorted_rows(store.read(UPDATES)) == rows

    ingest(store, 6, 17)
    compact_closed_days(store, TRIP_UPDATES)
    after = files_by_day(store)
    assert (len(after[17]), after[18]) == (1, compacted[18])
    assert store.current().read(UPDATES, [date(2026, 1, 17)]).count() == 6


def test_ingest_prunes_partitions_by_poll_id_range(store):
    for poll_id, day in [(10, 17), (12, 17), (20, 18)]:
        ingest(store, poll_id, day)
    for poll_id, expected_partitions in [(15, []), (12, ["2026-01-17"])]:
        with mock.patch.object(
            Version, "read", autospec=True, side_effect=Version.read
        ) as read_spy:
            ingest(store, poll_id, 19)
        assert [call.args[2] for call in read_spy.call_args_list] == [
            expected_partitions,
            expected_partitions,
        ]
    assert sorted_rows(store.read(TRIP_UPDATES.header_table).select("snapshot_id")) == [
        (10,),
        (12,),
        (15,),
        (20,),
    ]
