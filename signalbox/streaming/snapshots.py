"""Streaming ingestion of polls into the snapshot tables of both realtime feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalbox.jobs.layout import compact_closed_days
from signalbox.jobs.poll_load import stage_polls
from signalbox.operators.snapshots import RealtimeFeed
from signalbox.sources.polls import read_empty_responses
from signalbox.sources.store import Transaction, Store
from signalbox.sources.tables import repartition_small_scan
from signalbox.streaming.runner import start_stream


def stream_polls(
    store: Store,
    feed: RealtimeFeed,
    polls: DataFrame,
    every: str | None = None,
    landing_dir: str | None = None,
    compact: bool = False,
) -> StreamingQuery:
    """Append a stream of polls to a feed's tables. Rejected polls are quarantined without failing the query.

    The stream shares its tables with the batch load, so a backfill and the stream never store a poll twice. If
    the polls come from ``read_landed_polls``, pass its directory as ``landing_dir`` to also quarantine zero-byte
    responses, which Spark's streaming file source skips. If ``compact`` is set, the call blocks until the stream
    terminates and compacts closed day partitions while it runs.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        if landing_dir:
            batch = batch.unionByName(
                read_empty_responses(batch.sparkSession, landing_dir)
            )
        stage_polls(txn, feed, repartition_small_scan(batch))

    run_maintenance = partial(compact_closed_days, store, feed) if compact else None
    return start_stream(store, feed.name, polls, process_batch, every, run_maintenance)
