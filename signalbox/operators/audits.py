"""Data quality audits of stored tables, for issues that violate no key constraint but distort analyses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import percentage
from signalbox.operators.calls import running_dates, trip_call_ordering, with_seconds
from signalbox.operators.ordered import last_before
from signalbox.operators.relational import filter_not_null, join_lookup, union_all


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's non-null values and flag constant columns, in one pass per table."""

    def profile_column(column: str) -> Column:
        return F.expr(
            f"struct('{column}' AS column_name, count(*) AS nb_rows, count(`{column}`) AS nb_filled, "
            f"coalesce(min(`{column}`) = max(`{column}`), false) AS is_constant)"
        )

    profiles = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.array(*map(profile_column, df.columns)).alias("columns"),
        )
        for name, df in tables.items()
    )
    return (
        profiles.select("table_name", F.inline("columns"))
        .withColumn("pct_filled", percentage(F.col("nb_filled"), F.col("nb_rows")))
        .select(
            "table_name",
            "column_name",
            "nb_rows",
            "nb_filled",
            "pct_filled",
            "is_constant",
        )
    )


def timetable_faults(stop_times: DataFrame) -> DataFrame:
    """Find calls that have an unparseable time, depart before arriving, or arrive before the previous departure."""
    arrives = F.col("arrives")
    departs = F.col("departs")
    has_invalid_time = (F.col("arrival_time").isNotNull() & arrives.isNull()) | (
        F.col("departure_time").isNotNull() & departs.isNull()
    )
    calls = with_seconds(stop_times).select(
        "trip_id",
        "stop_sequence",
        "arrives",
        "departs",
        has_invalid_time.alias("unreadable"),
    )
    faults = F.array(
        F.when(F.col("unreadable"), "bad_time"),
        F.when(departs < arrives, "departs_before_arrival"),
        F.when(arrives < F.col("last_departure"), "runs_backwards"),
    )
    return (
        trip_call_ordering(stop_times)
        .scan(calls, last_departure=last_before(departs))
        .select("trip_id", "stop_sequence", F.explode(faults).alias("fault"))
        .filter("fault IS NOT NULL")
    )


def realtime_orphans(
    stop_updates: DataFrame,
    alerts: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Find trip, stop and route IDs referenced in the realtime history tables but missing from the timetable."""
    snapshot_columns = ["snapshot_id", "fetched_at"]
    join_key = ["column_name", "key_value"]

    def unpivot_ids(source_table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        return df.unpivot(snapshot_columns, columns, *join_key).withColumn(
            "source_table", F.lit(source_table)
        )

    parents = {"trip_id": trips, "stop_id": stops, "route_id": routes}
    known_ids = union_all(
        df.select(F.lit(column), column).toDF(*join_key)
        for column, df in parents.items()
    )
    referenced_ids = union_all(
        [
            unpivot_ids("stop_update_history", stop_updates, ["trip_id", "stop_id"]),
            unpivot_ids(
                "alert_history",
                alerts.select(*snapshot_columns, F.inline("entities")),
                list(parents),
            ),
        ]
    )
    return (
        join_lookup(
            filter_not_null(referenced_ids, "key_value"),
            known_ids,
            join_key,
            "left_anti",
        )
        .groupBy("source_table", *join_key)
        .agg(
            F.count("*").alias("nb_references"),
            F.count_distinct("snapshot_id").alias("nb_snapshots"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def unused_records(
    stops: DataFrame,
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Find unused records, such as routes without trips, each with a ``reason``: the reverse of a foreign-key audit.

    All checks share one aggregation and need no join, so each task keeps one flag per ID and avoids a sort.
    """
    dates = running_dates(calendar_dates)
    platforms = stops.filter("coalesce(location_type, 0) = 0")
    checks = {
        "platform_without_calls": (platforms, "stop_id", stop_times),
        "route_without_trips": (routes, "route_id", trips),
        "trip_without_calls": (trips, "trip_id", stop_times),
        "service_without_trips": (calendar_dates, "service_id", trips),
        "service_without_dates": (trips, "service_id", dates),
    }
    id_occurrences = union_all(
        df.select(
            F.lit(check_index).alias("check"),
            F.col(key).alias("record_id"),
            F.lit(is_reference).alias("is_use"),
        )
        for check_index, (records, key, references) in enumerate(checks.values())
        for df, is_reference in ((records, False), (references, True))
    )
    return (
        id_occurrences.groupBy("check", "record_id")
        .agg(F.max("is_use").alias("is_used"))
        .filter("NOT is_used")
        .select(F.get(F.lit(list(checks)), "check").alias("reason"), "record_id")
    )
