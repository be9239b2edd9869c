"""Inspect, validate and load timetable deliveries from the ``feed_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs.delivery_load import load_deliveries
from signalbox.jobs.publisher_reload import (
    summarize_current_timetables,
    merge_deliveries,
    summarize_merged_trips,
    reload_deliveries,
)
from signalbox.operators import constraints, deliveries, questions
from signalbox.schemas import FEED_TABLES
from signalbox.sources import feed_csv
from signalbox.sources.store import open_store
from signalbox.sources.tables import read_table, get_valid_deliveries


def _read_feed_files(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "feed_files")


def scan_feed_csv(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each delivery's files, their records and how their headers differ from the schema."""
    return feed_csv.scan_feed_csv(_read_feed_files(spark, location))


def align_columns(
    spark: SparkSession, location: str, table: str = "trips"
) -> DataFrame:
    """Return all delivered records of ``table`` as raw strings, with columns in schema order."""
    schema = FEED_TABLES[table]
    return feed_csv.select_table(
        feed_csv.parse_raw_records(_read_feed_files(spark, location), [schema]), schema
    )


def clean_strings(
    spark: SparkSession, location: str, table: str = "trips"
) -> DataFrame:
    """Return all delivered records of ``table`` with whitespace trimmed and empty strings set to null."""
    schema = FEED_TABLES[table]
    return feed_csv.select_table(
        feed_csv.parse_feed_records(_read_feed_files(spark, location), [schema]), schema
    )


def cast_to_schema(
    spark: SparkSession, location: str, table: str = "trips"
) -> DataFrame:
    """Parse all delivered records of ``table`` into typed rows."""
    return feed_csv.parse_typed_table(_read_feed_files(spark, location), table)


def clean_stop_times(spark: SparkSession, location: str) -> DataFrame:
    """Parse all delivered ``stop_times`` records into typed rows."""
    return cast_to_schema(spark, location, "stop_times")


def clean_stops(spark: SparkSession, location: str) -> DataFrame:
    """Parse all delivered ``stops`` records into typed rows."""
    return cast_to_schema(spark, location, "stops")


def primary_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate primary keys in each delivered file."""
    return constraints.primary_key_violations(
        feed_csv.parse_feed_records(_read_feed_files(spark, location))
    )


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    """Report missing values in the required columns of each delivered file."""
    return constraints.not_null_violations(
        feed_csv.parse_feed_records(_read_feed_files(spark, location))
    )


def cast_failures(spark: SparkSession, location: str) -> DataFrame:
    """Find values that cannot be cast to their declared numeric type and would be lost on load."""
    return constraints.cast_failures(
        feed_csv.parse_feed_records(_read_feed_files(spark, location))
    )


def foreign_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys with no parent record in the same delivery."""
    return constraints.foreign_key_violations(
        feed_csv.parse_feed_records(_read_feed_files(spark, location))
    )


def feed_version_diff(spark: SparkSession, location: str) -> DataFrame:
    """Find trips added, removed or changed between each publisher's consecutive timetable versions."""
    return deliveries.diff_feed_versions(_read_feed_files(spark, location))


def expand_service_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Expand weekly patterns and exceptions into the dates on which each delivered service runs."""
    feed_files = _read_feed_files(spark, location)
    calendars = (
        feed_csv.parse_typed_table(feed_files, name)
        for name in ("calendar", "calendar_dates")
    )
    return deliveries.expand_service_calendar(*calendars, by=["delivery_id"])


def load_static_feed(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load every delivery into the ten typed tables and report each file's load status."""
    load_results = load_deliveries(
        open_store(spark, output), _read_feed_files(spark, location)
    )
    return load_results.select("delivery_id", "table_name", "status", "rows_loaded")


def reload_static_feed(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Keep each publisher's latest valid timetable and summarize the stored data."""
    store = open_store(spark, output)
    reload_deliveries(store, _read_feed_files(spark, location))
    return summarize_current_timetables(store.current())


def feed_scorecard(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load all deliveries and report peak hour, destination, frequency and accessibility for each valid one."""
    store = open_store(spark, output)
    load_deliveries(store, _read_feed_files(spark, location))
    version = store.current()
    tables = (
        version.read(name)
        for name in ("stop_times", "trips", "routes", "calendar_dates")
    )
    return questions.build_feed_scorecard(get_valid_deliveries(version), *tables)


def query_built_database(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load all deliveries into one database and run the five standard queries for each valid one."""
    store = open_store(spark, output)
    load_deliveries(store, _read_feed_files(spark, location))
    version = store.current()
    tables = (
        version.read(name)
        for name in ("stop_times", "stops", "trips", "routes", "calendar_dates")
    )
    return questions.build_delivery_report(get_valid_deliveries(version), *tables)


def merge_publisher_feeds(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge the publishers' current timetables into one network with unique IDs, and summarize its trips."""
    store = open_store(spark, output)
    merge_deliveries(store, _read_feed_files(spark, location))
    return summarize_merged_trips(store.current())
