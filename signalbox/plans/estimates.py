"""Approximate aggregations and machine learning models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from signalbox.models import alert_causes, delays, stations
from signalbox.operators import sketches
from signalbox.sources.tables import read_table, read_tables

# Default train/test split: models train on earlier dates and predict from this date onward.
SPLIT_DATE = "20260115"


def approx_delay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate percentiles of reported arrival delays per stop."""
    return sketches.approx_delay_percentiles(
        read_table(spark, location, "stop_update_history")
    )


def approx_distinct_runs(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct runs reported at each stop, per polling day and overall."""
    return sketches.approx_distinct_runs(
        read_table(spark, location, "stop_update_history")
    )


def predict_next_delay(
    spark: SparkSession, location: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Predict a train's delay at its next reported stop, using a model trained on earlier days."""
    return delays.predict_next_delay(
        *read_tables(spark, location, "stop_update_history", "trips", "stops"),
        split_date,
    )


def predict_late_runs(
    spark: SparkSession, location: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Predict, before departure, the probability that each run will be late."""
    tables = read_tables(
        spark, location, "stop_update_history", "trips", "routes", "stop_times"
    )
    return delays.predict_late_runs(*tables, split_date)


def detect_unusual_delays(spark: SparkSession, location: str) -> DataFrame:
    """Compare each route's hourly delay with its baseline and flag anomalies that have no matching alert."""
    tables = read_tables(
        spark, location, "stop_update_history", "alert_history", "trips", "stop_times"
    )
    return delays.detect_unusual_delays(*tables)


def cluster_station_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Cluster stations into three groups by daily traffic profile, such as commuter peaks or evening traffic."""
    return stations.cluster_station_profiles(
        *read_tables(spark, location, "stop_times", "stops")
    )


def infer_alert_cause(
    spark: SparkSession, location: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Train on alert texts from before ``split_date`` and predict the cause of later or unlabeled alerts."""
    split_time = datetime.datetime.strptime(split_date, "%Y%m%d").replace(
        tzinfo=datetime.UTC
    )
    return alert_causes.infer_alert_cause(
        read_table(spark, location, "alert_history"), split_time
    )
