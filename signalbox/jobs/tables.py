"""Create a store's typed tables and count their rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.relational import union_all
from signalbox.schemas import FEED_TABLES, FETCH_DATE, TABLES
from signalbox.sources.store import Transaction, Version


def create_tables(
    txn: Transaction, names: Iterable[str] = TABLES, per_delivery: bool = False
) -> None:
    """Create the named tables if they don't exist. ``per_delivery`` adds a ``delivery_id`` to timetable tables."""
    for name in names:
        if name in FEED_TABLES:
            txn.create(
                name,
                ("delivery_id bigint, " if per_delivery else "") + TABLES[name].ddl,
            )
        else:
            txn.create(name, f"{TABLES[name].ddl}, {FETCH_DATE} date", FETCH_DATE)


def count_table_rows(version: Version, names: Iterable[str] = TABLES) -> DataFrame:
    """Return the row count (``nb_rows``) for each ``table_name`` at the given version."""
    return union_all(
        version.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("nb_rows")
        )
        for name in names
    )
