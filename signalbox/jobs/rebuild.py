"""Build the whole database from raw deliveries and polls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from signalbox.jobs.delivery_load import FOREIGN_KEY_AUDIT, load_deliveries
from signalbox.jobs.poll_load import ingest_polls
from signalbox.jobs.sql import register_views
from signalbox.jobs.tables import create_tables, count_table_rows
from signalbox.operators.constraints import foreign_key_violations
from signalbox.operators.relational import union_all
from signalbox.operators.snapshots import ALERTS, TRIP_UPDATES
from signalbox.schemas import FEED_TABLES, REALTIME_TABLES, TABLES
from signalbox.session import run_concurrently
from signalbox.sources.store import Store


def rebuild_database(
    store: Store,
    feed_files: DataFrame,
    trip_update_polls: DataFrame,
    alert_polls: DataFrame,
) -> DataFrame:
    """Load all three inputs, audit every foreign key, register SQL views, and return the row count per table.

    Each load commits independently and skips data that is already stored, so an interrupted rebuild can be
    resumed by repeating the call.
    """
    with store.change() as txn:
        create_tables(txn, per_delivery=True)
    loads = [
        partial(load_deliveries, store, feed_files, audit=False),
        partial(ingest_polls, store, TRIP_UPDATES, trip_update_polls),
        partial(ingest_polls, store, ALERTS, alert_polls),
    ]
    run_concurrently(store.spark, lambda load: load(), loads)
    audit_database(store)
    register_views(store.spark, store.folder.location)
    return count_table_rows(store.current())


def audit_database(store: Store) -> DataFrame:
    """Check all eighteen foreign keys, then store and return the violations.

    A timetable row must reference a parent in the same delivery; a realtime row may reference one in any delivery.
    """
    with store.change() as txn:
        tables = {name: txn.read(name) for name in TABLES}
        violations = [
            foreign_key_violations(tables, children=FEED_TABLES),
            foreign_key_violations(tables, scope=(), children=REALTIME_TABLES),
        ]
        return txn.replace(FOREIGN_KEY_AUDIT, union_all(violations))
