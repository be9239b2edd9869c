"""Load multiple timetable deliveries into one store, keyed by ``delivery_id``."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.jobs.tables import create_tables
from signalbox.operators.constraints import check_files, foreign_key_violations
from signalbox.operators.relational import join_lookup
from signalbox.schemas import FEED_TABLES
from signalbox.session import cached, meanwhile
from signalbox.sources.feed_csv import (
    cast_to_schema,
    list_expected_files,
    parse_feed_records,
)
from signalbox.sources.scratch import materialize
from signalbox.sources.store import Store
from signalbox.sources.tables import LOAD_LOG

log = logging.getLogger(__name__)

FOREIGN_KEY_AUDIT = "foreign_key_audit"

_FILE = ["delivery_id", "table_name"]


def get_file_load_statuses(feed_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``status``, ``rows_loaded`` and ``fault`` for each of a delivery's ten files.

    In load order, files are 'loaded' or 'missing' until the first 'failed' file; later files are 'not_reached'.
    """
    load_order = F.array_position(F.lit(list(FEED_TABLES)), F.col("table_name"))
    first_failure = F.min(F.when(F.col("fault").isNotNull(), load_order)).over(
        Window.partitionBy("delivery_id")
    )
    status = (
        F.when(load_order > first_failure, "not_reached")
        .when(load_order == first_failure, "failed")
        .when(F.col("has_file"), "loaded")
        .otherwise("missing")
    )
    rows_loaded = F.coalesce(
        F.when(F.col("status") == "loaded", F.col("nb_records")), F.lit(0)
    )
    return (
        list_expected_files(feed_files)
        .join(check_files(records), _FILE, "left")
        .withColumn("status", status)
        .select(
            *_FILE,
            "status",
            rows_loaded.alias("rows_loaded"),
            "fault",
            "publisher",
            "published_at",
        )
    )


def load_deliveries(
    store: Store, feed_files: DataFrame, audit: bool = True
) -> DataFrame:
    """Incrementally load new deliveries and return the load log for all deliveries.

    Files are parsed once and validated before being written. All tables, the load log and the foreign-key
    audit of valid deliveries are committed atomically. Orphan rows are reported but kept. Each delivery is
    loaded only once, so all its files must have landed; corrections must be sent as a new delivery.
    """
    with store.change() as txn:
        create_tables(txn, FEED_TABLES, per_delivery=True)
        if LOAD_LOG in txn.base.tables:
            feed_files = join_lookup(
                feed_files, txn.base.read(LOAD_LOG), "delivery_id", "left_anti"
            )
        # Sort by file name before caching so each table's write can skip the cached batches of the other nine.
        with cached(
            parse_feed_records(feed_files.sortWithinPartitions("file_name"))
        ) as records:
            # Sizing the validation checks populates the cache. Starting the audit earlier would parse the files twice.
            statuses_df = get_file_load_statuses(feed_files, records)
            with meanwhile(
                store.spark,
                lambda: audit and materialize(foreign_key_violations(records)),
            ) as audit_future:
                load_log_df = txn.append(LOAD_LOG, statuses_df)
                row_counts = _log_totals(load_log_df)
                # Few files are rejected, so Spark can broadcast them even when the full log is too large to broadcast.
                rejected_df = materialize(
                    load_log_df.filter("status IN ('failed', 'not_reached')").select(
                        _FILE
                    )
                )
            tables = _split_by_table(
                records.join(rejected_df, _FILE, "left_anti"), row_counts
            )
            if audit and row_counts:
                tables[FOREIGN_KEY_AUDIT] = audit_future.result().join(
                    rejected_df, "delivery_id", "left_anti"
                )
            txn.append_all(tables)
        if not row_counts and LOAD_LOG in txn.base.tables:
            txn.withdraw(LOAD_LOG)
    return store.read(LOAD_LOG)


def _split_by_table(
    records: DataFrame, row_counts: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Split records by table. Small tables are rebalanced to avoid writing one tiny file per task."""
    tables = {
        name: cast_to_schema(records, FEED_TABLES[name])
        for name, num_rows in row_counts.items()
        if num_rows
    }
    rebalance_threshold = sum(row_counts.values()) / 4
    return {
        name: df.hint("rebalance") if row_counts[name] < rebalance_threshold else df
        for name, df in tables.items()
    }


def _log_totals(load_log_df: DataFrame) -> dict[str, int]:
    """Log warnings for missing and failed files, and return the number of rows to load per table."""
    row_counts: dict[str, int] = {}
    summary_df = load_log_df.groupBy("table_name", "status").agg(
        F.count("*"), F.sum("rows_loaded")
    )
    for name, status, num_files, num_rows in sorted(summary_df.collect()):
        row_counts[name] = row_counts.get(name, 0) + num_rows
        if status == "missing":
            log.warning(
                "%s is missing from %d deliveries",
                FEED_TABLES[name].file_name,
                num_files,
            )
        elif status == "failed":
            log.warning(
                "%s failed its checks in %d deliveries",
                FEED_TABLES[name].file_name,
                num_files,
            )
    return row_counts
