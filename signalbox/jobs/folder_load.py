"""Load a single timetable from a folder of GTFS files of any size."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.jobs.delivery_load import FOREIGN_KEY_AUDIT
from signalbox.jobs.tables import create_tables
from signalbox.operators.constraints import (
    check_files,
    sample_violations,
    foreign_key_violations,
)
from signalbox.operators.relational import union_all
from signalbox.schemas import FEED_TABLES
from signalbox.session import run_concurrently, meanwhile
from signalbox.sources.feed_folder import EXPORTED_FEED, scan_optional_file
from signalbox.sources.files import HadoopFolder
from signalbox.sources.store import Store, Version

log = logging.getLogger(__name__)


def load_feed_folder(store: Store, feed_dir: str) -> DataFrame:
    """Replace the store's timetable with the files in a folder and return a per-table load report.

    Files are parsed once, staged as uncommitted Parquet and then validated. Tables that precede the first
    failure in load order are committed; the failed table and all later ones are left unchanged. A missing file
    loads as an empty table. Orphan rows are recorded in the foreign-key audit but kept.

    ``feed_dir`` may also be a store containing an exported feed, in which case its latest export is loaded.
    """
    feed_dir = Store(store.spark, feed_dir).current().folder(EXPORTED_FEED) or feed_dir
    spark = store.spark
    feed_folder = HadoopFolder(store.spark, feed_dir)
    if not feed_folder.exists():
        raise FileNotFoundError(feed_dir)

    with store.change() as txn:
        create_tables(txn)

    with store.change() as txn:

        def stage_table(name: str) -> DataFrame:
            return txn.replace(
                name, scan_optional_file(spark, feed_dir, FEED_TABLES[name])
            )

        def audit_foreign_keys() -> DataFrame:
            tables = {name: txn.read(name) for name in FEED_TABLES}
            return txn.replace(
                FOREIGN_KEY_AUDIT, foreign_key_violations(tables, scope=())
            )

        staged_tables = dict(
            zip(FEED_TABLES, run_concurrently(spark, stage_table, FEED_TABLES))
        )
        # Most feeds pass validation, so start the audit without waiting for the result.
        with meanwhile(spark, audit_foreign_keys) as audit_future:
            statuses = _get_file_statuses(
                feed_folder, check_files(staged_tables, scope=())
            )
        rejected_tables = [
            name
            for name, status in statuses.items()
            if status in ("failed", "not_reached")
        ]
        for name in rejected_tables:
            txn.withdraw(name)
        _log_violations(
            audit_foreign_keys() if rejected_tables else audit_future.result()
        )
    return _build_load_report(store.current(), statuses)


def _get_file_statuses(
    feed_folder: HadoopFolder, checks_df: DataFrame
) -> dict[str, str]:
    errors = {row.table_name: row.fault for row in checks_df.collect()}
    statuses = dict.fromkeys(FEED_TABLES, "not_reached")
    for name, table in FEED_TABLES.items():
        if errors.get(name):
            log.warning("%s failed its checks: %s", table.file_name, errors[name])
            return statuses | {name: "failed"}
        statuses[name] = "loaded" if feed_folder.exists(table.file_name) else "missing"
    return statuses


def _log_violations(violations_df: DataFrame) -> None:
    """Log a warning with the number of foreign-key violations and the first few examples."""
    sample = sample_violations(violations_df).collect()
    if sample:
        examples = ", ".join(
            f"{row.child_table}.{row.child_column}={row.key_value}" for row in sample
        )
        log.warning(
            "%d foreign-key violations, starting with %s",
            sample[0].total_violations,
            examples,
        )


def _build_load_report(version: Version, statuses: Mapping[str, str]) -> DataFrame:
    def summarize_table(name: str, status: str) -> DataFrame:
        loaded_df = version.read(name).filter(F.lit(status == "loaded"))
        return loaded_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(status).alias("status"),
            F.count("*").alias("rows_loaded"),
            F.expr(
                " + ".join(f"count(`{column}`)" for column in loaded_df.columns)
            ).alias("values_loaded"),
        )

    return union_all(summarize_table(name, status) for name, status in statuses.items())
