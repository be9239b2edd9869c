"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalbox.sources.store import Transaction, Store, empty_table

_MAINTENANCE_SECONDS = 5


class CheckpointMismatch(RuntimeError):
    """A stream's checkpoint doesn't match the store's tables, so resuming would lose or duplicate rows."""


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    run_maintenance: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to the store in a single transaction.

    If ``every`` is set to a trigger interval, such as '2 minutes', the query keeps running in the background.
    Otherwise it processes all available data and terminates before this function returns. Either way it resumes
    from a checkpoint inside the store. If ``run_maintenance`` is given, this function blocks until the query
    terminates, invoking the callback every few seconds while waiting and once afterwards.

    Each transaction commits the batch ID and checkpoint ID along with its tables. If Spark replays a batch after
    a restart, it is skipped if already committed and reprocessed otherwise. A checkpoint that was lost or
    replaced, or that is ahead of the tables, raises ``CheckpointMismatch``.
    """
    checkpoint_dir = f"_streams/{name}"
    batch_id_key = f"stream.{name}.batch"
    checkpoint_id_key = f"stream.{name}.checkpoint"
    recovery_hint = f"Restore {store.folder.path(checkpoint_dir)} together with the tables, or stream into a new store."

    def read_checkpoint_id() -> str | None:
        metadata_path = f"{checkpoint_dir}/metadata"
        return (
            json.loads(store.folder.read_text(metadata_path))["id"]
            if store.folder.exists(metadata_path)
            else None
        )

    def commit_batch_once(batch: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            last_committed_id = txn.base.properties.get(batch_id_key, -1)
            if batch_id > last_committed_id + 1:
                raise CheckpointMismatch(
                    f"The store lacks batch {last_committed_id + 1} of stream {name}. {recovery_hint}"
                )
            if batch_id_key not in txn.base.properties or batch_id > last_committed_id:
                process_batch(txn, batch)
                txn.properties |= {
                    batch_id_key: batch_id,
                    checkpoint_id_key: read_checkpoint_id(),
                }

    if store.current().properties.get(checkpoint_id_key) not in (
        None,
        read_checkpoint_id(),
    ):
        raise CheckpointMismatch(
            f"Stream {name} wrote to this store under another checkpoint. {recovery_hint}"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch_once).trigger(**trigger)
    query = writer.start(checkpointLocation=store.folder.path(checkpoint_dir))
    if every and not run_maintenance:
        return query
    while run_maintenance and not query.awaitTermination(_MAINTENANCE_SECONDS):
        run_maintenance()
    query.awaitTermination()
    # If no data has ever arrived, no batch ran. Commit an empty one so the tables still exist for readers.
    commit_batch_once(empty_table(store.spark, stream.schema), -1)
    if run_maintenance:
        run_maintenance()
    return query
