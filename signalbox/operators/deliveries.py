"""Analyze feed deliveries without loading them: service calendar expansion and version diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import DATE_ADDED, DATE_REMOVED
from signalbox.functions.times import DAY, service_date, time_slot
from signalbox.operators.ordered import Ordering, last_before
from signalbox.operators.relational import filter_not_null, join_lookup, union_all
from signalbox.schemas import FEED_TABLES, WEEKDAYS
from signalbox.sources.feed_csv import parse_typed_table


def expand_service_calendar(
    calendar: DataFrame, calendar_dates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the dates on which each service runs, with an ``origin`` of 'weekly' or 'added'.

    Dates come from a weekly pattern or an added-date exception. A removal takes precedence over both.
    """
    service_keys = [*by, "service_id"]
    weekday_flag = F.get(F.array(*WEEKDAYS), F.weekday("service_date"))
    weekly_dates = (
        calendar.withColumns(
            {"first": service_date("start_date"), "last": service_date("end_date")}
        )
        .filter(
            (F.col("first") <= F.col("last")) & F.array_contains(F.array(*WEEKDAYS), 1)
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
        )
        .withColumn("service_date", F.date_add("first", F.col("offset")))
        .filter(weekday_flag == 1)
        .select(*service_keys, "service_date", F.lit(True).alias("weekly"))
    )
    exception_type = F.col("exception_type")
    exceptions = calendar_dates.filter(
        exception_type.isin(DATE_ADDED, DATE_REMOVED)
    ).select(
        *service_keys,
        service_date("date").alias("service_date"),
        (exception_type == DATE_REMOVED).alias("removed"),
    )
    return (
        filter_not_null(
            union_all([weekly_dates, exceptions]), "service_id", "service_date"
        )
        .groupBy(*service_keys, "service_date")
        .agg(
            F.max("weekly").alias("weekly"), F.count_if("removed").alias("nb_removals")
        )
        .filter("nb_removals = 0")
        .select(
            *service_keys,
            "service_date",
            F.when(F.col("weekly"), "weekly").otherwise("added").alias("origin"),
        )
    )


def diff_feed_versions(feed_files: DataFrame) -> DataFrame:
    """Return the trips 'added', 'removed' or 'changed' between each publisher's consecutive trips files."""
    table = FEED_TABLES["trips"]
    files = feed_files.filter(F.col("file_name") == table.file_name).select(
        "publisher", "published_at", "delivery_id"
    )
    comparisons = (
        Ordering(
            ["publisher"],
            ["published_at", "delivery_id"],
            time_slot("published_at", DAY),
        )
        .fitted_to(files)
        .scan(files, previous_delivery_id=last_before(F.col("delivery_id")))
        .filter("previous_delivery_id IS NOT NULL")
    )
    # A file is the newer version in one comparison and the older version in the next.
    comparison_sources = comparisons.select(
        "delivery_id",
        F.explode(F.array("delivery_id", "previous_delivery_id")).alias("source_id"),
    )
    trips = parse_typed_table(feed_files, table.name).withColumnRenamed(
        "delivery_id", "source_id"
    )
    is_newer = F.col("source_id") == F.col("delivery_id")
    records = (
        join_lookup(trips, comparison_sources, "source_id", "inner")
        .groupBy("delivery_id", *table.columns)
        .agg(F.max(is_newer).alias("in_newer"), F.max(~is_newer).alias("in_older"))
    )
    change_kind = (
        F.when(~F.max("in_older"), "added")
        .when(~F.max("in_newer"), "removed")
        .when(F.max(F.col("in_newer") != F.col("in_older")), "changed")
    )
    changes = records.groupBy("delivery_id", "trip_id").agg(
        change_kind.alias("change_kind")
    )
    return join_lookup(
        filter_not_null(changes, "trip_id", "change_kind"), comparisons, "delivery_id"
    ).select(
        "publisher", "delivery_id", "previous_delivery_id", "trip_id", "change_kind"
    )
