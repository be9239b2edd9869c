"""Data quality audits of the stored timetable and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import audits, constraints, history
from signalbox.sources.tables import read_tables_by_name, read_table, read_tables

_LINKED_TABLES = ("stops", "routes", "trips", "stop_times", "transfers")


def integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the timetable's foreign key violations and list the first ten unmatched keys."""
    return constraints.integrity_report(
        read_tables_by_name(spark, location, _LINKED_TABLES)
    )


def unused_records(spark: SparkSession, location: str) -> DataFrame:
    """Find platforms, routes, trips and services that the timetable defines but never uses."""
    table_names = ("stops", "routes", "trips", "stop_times", "calendar_dates")
    return audits.unused_records(*read_tables(spark, location, *table_names))


def realtime_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find trips, stops and routes referenced in the realtime history but missing from the timetable."""
    table_names = ("stop_update_history", "alert_history", "trips", "stops", "routes")
    return audits.realtime_orphans(*read_tables(spark, location, *table_names))


def column_fill_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the completeness of each timetable column, identifying empty and constant columns."""
    return audits.profile_column_completeness(
        read_tables_by_name(
            spark, location, (*_LINKED_TABLES, "calendar_dates", "translations")
        )
    )


def timetable_faults(spark: SparkSession, location: str) -> DataFrame:
    """Find calls with unparseable or out-of-order times."""
    return audits.timetable_faults(read_table(spark, location, "stop_times"))


def polling_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find periods with no observations, which must not be interpreted as disruption-free service."""
    return history.find_polling_gaps(
        *read_tables(spark, location, "stop_update_history", "alert_history")
    )
