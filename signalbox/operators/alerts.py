"""Analyses of the service alert history. An ongoing alert is repeated in every snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import CAUSES, EFFECTS, code_label
from signalbox.functions.text import ascii_lower, digest
from signalbox.functions.times import HOUR, MICROS, time_slot
from signalbox.operators.calls import with_trip
from signalbox.operators.delays import final_reports, punctuality_aggregates
from signalbox.operators.ordered import (
    Ordering,
    integer_chunk_id,
    last_before,
    max_before,
)
from signalbox.operators.relational import (
    count_by,
    filter_not_null,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from signalbox.sources.scratch import materialize

SELECTOR_COLUMNS = ["agency_id", "route_id", "stop_id", "trip_id"]


def latest_alerts(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each alert's latest row, with its ``fetched_at`` and the alert's ``first_seen``."""
    first_seen = F.min("fetched_at").alias("first_seen")
    return get_max_row_per_key(
        alerts, ["alert_id"], ["fetched_at", "snapshot_id", *columns], first_seen
    )


def referenced_routes() -> Column:
    """Return the distinct, non-null route IDs in an alert row's entities."""
    return F.array_distinct(F.array_compact("entities.route_id"))


def alert_cause_effect_counts(alerts: DataFrame) -> DataFrame:
    """Count distinct alerts by cause and effect label, with subtotals labelled 'all'."""
    labelled = latest_alerts(alerts, "cause", "effect").select(
        code_label(F.col("cause"), CAUSES).alias("cause_label"),
        code_label(F.col("effect"), EFFECTS).alias("effect_label"),
    )
    return (
        labelled.cube("cause_label", "effect_label")
        .agg(F.count("*").alias("nb_alerts"))
        .fillna("all")
    )


def _headline(languages: Sequence[str]) -> Column:
    """Select an alert's header by language preference, falling back to any language. Ties use the minimum text."""

    def rank_header(text: Column) -> Column:
        preference = F.array_position(
            F.lit(list(languages)), ascii_lower(text["language"])
        )
        rank = F.when(preference > 0, preference).otherwise(len(languages) + 1)
        candidate = F.struct(
            rank, text["text_value"].alias("text"), text["language"].alias("language")
        )
        return F.when(
            (text["field_name"] == "header") & (text["text_value"] != ""), candidate
        )

    return F.array_min(F.transform("texts", rank_header))


def alerts_by_route_and_stop(
    alerts: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    languages: Sequence[str] = ("fr", "nl"),
) -> DataFrame:
    """Return the alerts for each route and stop, with a headline in the preferred language."""
    target_key = ["target_kind", "target_id"]
    latest = latest_alerts(alerts, "texts", "entities").withColumn(
        "headline", _headline(languages)
    )
    ids_by_kind = F.create_map(
        F.lit("route"), "entities.route_id", F.lit("stop"), "entities.stop_id"
    )
    targets = latest.select(
        "alert_id", "headline", F.explode(ids_by_kind).alias("target_kind", "ids")
    ).withColumn("target_id", F.explode(F.array_distinct("ids")))
    target_names = union_all(
        [
            routes.select(F.lit("route"), "route_id", "route_long_name").toDF(
                *target_key, "target_name"
            ),
            stops.select(F.lit("stop"), "stop_id", "stop_name").toDF(
                *target_key, "target_name"
            ),
        ]
    )
    return join_lookup(
        filter_not_null(targets, "target_id"), target_names, target_key
    ).select(
        *target_key,
        "alert_id",
        "target_name",
        F.col("headline.text").alias("headline"),
        F.col("headline.language").alias("headline_language"),
    )


def active_alerts(alerts: DataFrame) -> DataFrame:
    """Count the active, upcoming and expired alerts in each snapshot, and the routes with an active alert."""
    snapshot_time = F.unix_seconds("fetched_at")
    periods = F.coalesce("periods", F.array())

    def is_future(period: Column) -> Column:
        return F.coalesce(period["start_time"] > snapshot_time, F.lit(False))

    def is_current(period: Column) -> Column:
        return ~is_future(period) & F.coalesce(
            period["end_time"] > snapshot_time, F.lit(True)
        )

    is_active = F.col("active")
    classified = alerts.withColumn(
        "active", (F.array_size(periods) == 0) | F.exists(periods, is_current)
    ).select(
        "snapshot_id",
        "fetched_at",
        "active",
        F.exists(periods, is_future).alias("upcoming"),
        F.posexplode_outer(F.when(is_active, referenced_routes())).alias(
            "index", "route_id"
        ),
    )
    is_first_row = F.coalesce("index", F.lit(0)) == 0
    return classified.groupBy("snapshot_id", "fetched_at").agg(
        F.count_if(is_first_row).alias("nb_alerts"),
        F.count_if(is_first_row & is_active).alias("nb_active"),
        F.count_if(is_first_row & ~is_active & F.col("upcoming")).alias("nb_upcoming"),
        F.count_if(is_first_row & ~is_active & ~F.col("upcoming")).alias("nb_expired"),
        F.count_distinct("route_id").alias("nb_active_routes"),
    )


def alert_revisions(alerts: DataFrame) -> DataFrame:
    """Build each alert's version history (SCD Type 2), with a validity interval per version.

    Reordered or duplicate array elements do not create a new version, nor does absence from some snapshots.
    """

    def serialize_as_set(column: str) -> Column:
        elements = F.transform(
            column, lambda element: F.coalesce(F.to_json(element), F.lit("{}"))
        )
        return F.concat_ws(",", F.sort_array(F.array_distinct(elements)))

    content_hash = digest(
        F.concat_ws(";", *map(serialize_as_set, ("texts", "entities", "periods")))
    )
    hashed = alerts.select(
        "alert_id",
        "fetched_at",
        "snapshot_id",
        "cause",
        "effect",
        content_hash.alias("lists"),
    )
    poll_window = Ordering(
        ["alert_id"], ["fetched_at", "snapshot_id"], time_slot("fetched_at", HOUR)
    ).fitted_to(alerts)
    versions = (
        poll_window.number_stretches(hashed, "version_no", ["cause", "effect", "lists"])
        .groupBy("alert_id", "version_no", "cause", "effect")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("nb_snapshots"),
        )
        .withColumn("age", -F.col("version_no"))
    )
    newest_first_window = Ordering(
        ["alert_id"],
        ["age"],
        None if poll_window.chunk is None else integer_chunk_id("age"),
    )
    return newest_first_window.scan(
        versions, valid_to=last_before(F.col("valid_from"))
    ).select(
        "alert_id",
        "version_no",
        "cause",
        "effect",
        "valid_from",
        "last_seen",
        "valid_to",
        "nb_snapshots",
    )


def route_disruption_time(alerts: DataFrame) -> DataFrame:
    """Compute how long each route had at least one active alert, merging overlapping or adjacent intervals.

    A missing start or end defaults to the time of the first or last snapshot containing the alert.
    """

    def fill_missing_bounds(period: Column) -> Column:
        return F.struct(
            F.coalesce(period["start_time"], F.unix_seconds("first_seen")).alias(
                "start"
            ),
            F.coalesce(period["end_time"], F.unix_seconds("fetched_at")).alias("end"),
        )

    periods = F.when(F.array_size("periods") > 0, F.col("periods")).otherwise(
        F.array(F.lit(None))
    )
    valid_periods = F.filter(
        F.transform(periods, fill_missing_bounds),
        lambda period: period["start"] < period["end"],
    )
    intervals = (
        latest_alerts(
            alerts.withColumn("routes", referenced_routes()), "routes", "periods"
        )
        .select("routes", F.posexplode(valid_periods).alias("index", "interval"))
        .select(F.explode("routes").alias("route_id"), "index", "interval.*")
        .groupBy("route_id", "start")
        .agg(
            F.max("end").alias("end"),
            F.count_if(F.col("index") == 0).alias("nb_alerts"),
        )
    )
    route_refs = alerts.select(F.explode("entities.route_id").alias("route_id")).filter(
        "route_id IS NOT NULL"
    )
    route_window = Ordering(
        ["route_id"], ["start"], integer_chunk_id("start")
    ).fitted_to(route_refs)
    with_coverage = route_window.scan(intervals, covered_until=max_before(F.col("end")))
    starts_disruption = F.coalesce(F.col("start") > F.col("covered_until"), F.lit(True))
    return (
        route_window.number(with_coverage, "spell", starts_disruption)
        .groupBy("route_id", "spell")
        .agg(
            F.sum("nb_alerts").alias("nb_alerts"),
            F.try_subtract(F.max("end"), F.min("start")).alias("seconds"),
        )
        .groupBy("route_id")
        .agg(
            F.sum("nb_alerts").alias("nb_alerts"),
            F.count("*").alias("nb_spells"),
            F.try_sum("seconds").alias("disrupted_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def alert_affected_trips(
    alerts: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
) -> DataFrame:
    """Count the scheduled trips and routes matched by each entity selector of an alert.

    A trip must match every non-null field of the selector; a station matches the calls at its platforms.
    Alerts are never joined to trips: trip counts are pre-aggregated per possible selector and then looked up,
    so many agency-wide alerts cause no join fan-out.
    """
    selectors = materialize(
        latest_alerts(alerts, "entities")
        .select("alert_id", F.inline(F.array_distinct("entities")))
        .filter(F.coalesce(*SELECTOR_COLUMNS).isNotNull())
    )

    def get_referenced_ids(column: str) -> DataFrame:
        return filter_not_null(selectors.select(column), column).distinct()

    def explode_with_wildcard(column: str) -> Column:
        return F.explode(F.array_distinct(F.array(column, F.lit(None))))

    trip_stops = join_lookup(
        stop_times, stops.select("stop_id", "parent_station"), "stop_id"
    ).select(
        "trip_id", F.explode(F.array("stop_id", "parent_station")).alias("stop_id")
    )
    matched_stops = join_lookup(
        trip_stops, get_referenced_ids("stop_id"), "stop_id", "left_semi"
    ).distinct()
    # Only trips referenced by an alert are counted individually.
    referenced_trips = get_referenced_ids("trip_id").withColumn(
        "named_trip", F.col("trip_id")
    )
    flagged = (
        filter_not_null(trips, "trip_id")
        .select("trip_id", "route_id")
        .join(referenced_trips, "trip_id", "left")
    )
    expanded = union_all([matched_stops.join(flagged, "trip_id"), flagged]).withColumn(
        "trip_id", explode_with_wildcard("named_trip")
    )
    route_counts = count_by(expanded, ["route_id", "stop_id", "trip_id"], "nb_trips")
    selector_counts = (
        join_lookup(route_counts, routes.select("route_id", "agency_id"), "route_id")
        .withColumn("agency_id", explode_with_wildcard("agency_id"))
        .withColumn("route_id", explode_with_wildcard("route_id"))
        .groupBy(SELECTOR_COLUMNS)
        .agg(F.sum("nb_trips").alias("nb_trips"), F.count("*").alias("nb_routes"))
    )
    return join_lookup(selectors, selector_counts, SELECTOR_COLUMNS).fillna(
        0, ["nb_trips", "nb_routes"]
    )


def route_sightings(alerts: DataFrame) -> DataFrame:
    """Explode each alert row into one row per referenced route: ``alert_id``, ``route_id`` and ``fetched_at``."""
    return alerts.select(
        "alert_id", F.explode(referenced_routes()).alias("route_id"), "fetched_at"
    )


def match_alert_observations(
    reports: DataFrame,
    observations: DataFrame,
    on: str = "route_id",
    per: Sequence[str] = (),
    tolerance_seconds: int = HOUR,
) -> DataFrame:
    """Add ``under_alert``: whether join key ``on`` has an observation within ``tolerance_seconds`` of ``fetched_at``.

    With ``per``, a report gets one row for each value of those columns among nearby observations. The range join
    uses time buckets of ``tolerance_seconds``. An observation covers its whole bucket, the end of the previous one
    and the start of the next, so each bucket needs only two bounds and a report joins to one row, not every snapshot.
    """
    bucket_micros = tolerance_seconds * MICROS
    fetched_micros = F.unix_micros("fetched_at")
    bucket_bounds = F.expr(f"""stack(3,
            slot - 1, earliest - {bucket_micros}, NULL,
            slot, slot * {bucket_micros}, NULL,
            slot + 1, NULL, latest + {bucket_micros})""")
    coverage = (
        observations.groupBy(
            on, *per, time_slot("fetched_at", tolerance_seconds).alias("slot")
        )
        .agg(
            F.min(fetched_micros).alias("earliest"),
            F.max(fetched_micros).alias("latest"),
        )
        .select(on, *per, bucket_bounds.alias("_slot", "_from", "_until"))
        .groupBy(on, *per, "_slot")
        .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
    )
    is_covered = (fetched_micros >= F.col("_from")) | (
        fetched_micros <= F.col("_until")
    )
    return (
        join_lookup(
            reports.withColumn("_slot", time_slot("fetched_at", tolerance_seconds)),
            coverage,
            [on, "_slot"],
        )
        .withColumn("under_alert", F.coalesce(is_covered, F.lit(False)))
        .drop("_slot", "_from", "_until")
    )


def delays_under_alerts(
    stop_updates: DataFrame, alerts: DataFrame, trips: DataFrame
) -> DataFrame:
    """Aggregate delays by route and by whether an alert for the route was observed within an hour of the report."""
    calls = with_trip(final_reports(stop_updates), trips, "route_id")
    return (
        match_alert_observations(calls, route_sightings(alerts))
        .groupBy("route_id", "under_alert")
        .agg(*punctuality_aggregates())
    )
