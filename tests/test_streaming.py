"""Test that streaming output is independent of arrival order, batch boundaries, failures and restarts."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signalbox.operators.snapshots import ALERTS, flatten_stop_updates
from signalbox.plans import live
from signalbox.plans.catalog import QUERIES
from signalbox.sources.polls import read_landed_polls, scan_trip_update_feed
from signalbox.streaming.delays import CURRENT_DELAYS, stream_current_delays
from signalbox.streaming.runner import CheckpointMismatch
from signalbox.streaming.snapshots import stream_polls
from tests.support import (
    assert_same_rows,
    sorted_rows,
    stopping_after_publishing,
    stopping_before_publishing,
)
from tests.test_queries import expected_rows

STREAMS = [name for name, query in QUERIES.items() if query.__module__ == live.__name__]
LANDING_TABLES = (
    "stop_update_history",
    "alert_history",
    "trip_update_polls",
    "alert_polls",
)
NB_BATCHES = 3


def land_batch(source: str, target: Path, batch_index: int) -> None:
    """Write one batch of each table to ``target``. Source rows are in random order, so every batch has late data."""
    for name in LANDING_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        (target / f"{name}.parquet").mkdir(exist_ok=True)
        batch = table.take(list(range(batch_index, len(table), NB_BATCHES)))
        pq.write_table(
            batch, target / f"{name}.parquet" / f"wave-{batch_index}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_processes_rows_exactly_once_across_restarts(spark, messy, tmp_path, name):
    def run_stream():
        return QUERIES[name](spark, str(tmp_path), output=str(tmp_path / "store"))

    (tmp_path / "trips.parquet").write_bytes(Path(messy, "trips.parquet").read_bytes())
    for batch_index, inject_failure in enumerate(
        [stopping_before_publishing, stopping_after_publishing]
    ):
        land_batch(messy, tmp_path, batch_index)
        with inject_failure(), pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
        run_stream()
    land_batch(messy, tmp_path, NB_BATCHES - 1)
    assert_same_rows(run_stream(), expected_rows(name, messy))

    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        QUERIES[name](spark, str(tmp_path), output=str(tmp_path / "copy"))


def test_rejects_checkpoint_ahead_of_output_tables(spark, messy, tmp_path):
    land_batch(messy, tmp_path, 0)
    live.stream_delay_windows(spark, str(tmp_path), str(tmp_path / "store"))
    shutil.copytree(tmp_path / "store" / "_streams", tmp_path / "copy" / "_streams")
    land_batch(messy, tmp_path, 1)
    with pytest.raises(StreamingQueryException, match="lacks batch 0"):
        live.stream_delay_windows(spark, str(tmp_path), str(tmp_path / "copy"))


@pytest.mark.parametrize("name", STREAMS)
def test_creates_empty_tables_before_any_data_arrives(spark, messy, tmp_path, name):
    (tmp_path / "trips.parquet").write_bytes(Path(messy, "trips.parquet").read_bytes())
    for table in LANDING_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_running_stream_ingests_responses_and_quarantines_malformed_json(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = stream_polls(
        store,
        ALERTS,
        read_landed_polls(spark, str(landing_dir), streaming=True),
        every="1 second",
    )
    # All responses are synthetic, including the truncated one.
    responses = {
        "3000000.json": '{"entity": [{"id": "a"}]}',
        "2000000.json": '{"ent',
        "1000000-7.json": "{\n}",
    }
    try:
        for file_name, body in responses.items():
            temp_file = landing_dir / f"{file_name}.part"
            temp_file.write_text(body)
            temp_file.rename(landing_dir / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    headers = store.read(ALERTS.header_table).selectExpr(
        "snapshot_id", "unix_seconds(fetched_at)"
    )
    assert sorted_rows(headers) == [(7, 1), (3000000, 3)]
    assert sorted_rows(
        store.read(ALERTS.quarantine_table).select("reason", "body")
    ) == [("malformed", '{"ent')]


def test_streams_current_delays_directly_from_landed_responses(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    updates = flatten_stop_updates(
        scan_trip_update_feed(
            read_landed_polls(spark, str(landing_dir), streaming=True)
        )
    )
    for fetch_time, delay in [(2_000_000, 60), (1_000_000, 400)]:
        update = {
            "trip": {"tripId": "T1", "startDate": "20260105"},
            "stopTimeUpdate": [{"stopSequence": 2, "arrival": {"delay": delay}}],
        }
        (landing_dir / f"{fetch_time}.json").write_text(
            json.dumps({"entity": [{"tripUpdate": update}]})
        )
        stream_current_delays(store, updates)
    assert sorted_rows(
        store.read(CURRENT_DELAYS).select("trip_id", "delay_seconds", "worst_delay")
    ) == [("T1", 60, 400)]
