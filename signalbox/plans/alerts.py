"""Service alert queries over the ``alert_history`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators import alerts
from signalbox.sources.tables import read_tables


def _read_history_and_tables(
    spark: SparkSession, location: str, *names: str
) -> list[DataFrame]:
    return read_tables(spark, location, "alert_history", *names)


def alert_cause_effect_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count alerts by cause and effect label, with subtotals. Alerts are deduplicated across polls."""
    return alerts.alert_cause_effect_counts(*_read_history_and_tables(spark, location))


def alerts_by_route_and_stop(spark: SparkSession, location: str) -> DataFrame:
    """List alerts per route and stop with a headline, preferring French, then Dutch, then any other language."""
    return alerts.alerts_by_route_and_stop(
        *_read_history_and_tables(spark, location, "routes", "stops")
    )


def active_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Count the active, upcoming and expired alerts in each poll."""
    return alerts.active_alerts(*_read_history_and_tables(spark, location))


def alert_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Return the versions of each alert with their validity intervals."""
    return alerts.alert_revisions(*_read_history_and_tables(spark, location))


def route_disruption_time(spark: SparkSession, location: str) -> DataFrame:
    """Compute how long each route had at least one active alert, merging overlapping intervals."""
    return alerts.route_disruption_time(*_read_history_and_tables(spark, location))


def alert_affected_trips(spark: SparkSession, location: str) -> DataFrame:
    """Count the scheduled trips matching each alert entity selector, from a single trip to a whole agency."""
    return alerts.alert_affected_trips(
        *_read_history_and_tables(
            spark, location, "trips", "routes", "stop_times", "stops"
        )
    )


def delays_under_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Compare each route's delays while an alert referenced it with its delays at other times."""
    return alerts.delays_under_alerts(
        *read_tables(spark, location, "stop_update_history", "alert_history", "trips")
    )
