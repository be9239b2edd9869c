"""Delay models: next-stop delay prediction, late-run classification and anomaly detection."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.codes import LATE_SECONDS, is_late
from signalbox.functions.numbers import floor_div
from signalbox.functions.times import HOUR, service_date, service_seconds
from signalbox.models.features import (
    fit_ridge,
    linear_score,
    build_training_set,
    with_group_effects,
)
from signalbox.operators.alerts import match_alert_observations
from signalbox.operators.calls import with_station, with_trip
from signalbox.operators.delays import (
    final_reports,
    planned_hour,
    run_call_ordering,
    with_planned_call,
)
from signalbox.operators.history import CALL_KEY, RUN_KEY
from signalbox.operators.ordered import last_before
from signalbox.operators.relational import filter_not_null, join_lookup
from signalbox.sources.scratch import materialize, materialize_and_measure

# Delays outside this range, in seconds, are treated as feed errors.
PLAUSIBLE_DELAYS = (-900, 7200)

_MAX_DWELL_GAIN = 600
_MIN_SPREAD = 30.0
_MEAN_DEVIATION_TO_SIGMA = 1.2533


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _with_service_day(df: DataFrame) -> DataFrame:
    return filter_not_null(df.withColumn("day", service_date("trip_start_date")), "day")


def predict_next_delay(
    stop_updates: DataFrame, trips: DataFrame, stops: DataFrame, split_date: str
) -> DataFrame:
    """Predict each reported arrival delay from the run's previous report, for dates on or after ``split_date``.

    A ridge regression trained on earlier dates predicts the change in delay from the previous delay, the delay
    added while dwelling at the previous stop, and the typical change for the segment, its stations and the
    route. Without training data, the previous delay is carried forward.
    """
    reports = final_reports(stop_updates, "departure_delay").filter(
        F.col("arrival_delay").between(*PLAUSIBLE_DELAYS)
    )
    previous = last_before(F.struct("station_id", "arrival_delay", "departure_delay"))
    segments = run_call_ordering(stop_updates).scan(
        with_station(_with_service_day(reports), stops, "left"), previous=previous
    )

    previous_delay = F.col("previous.arrival_delay")
    dwell_gain = F.coalesce(
        F.try_subtract("previous.departure_delay", previous_delay), F.lit(0)
    )
    delay_change = F.when(
        F.col("trip_start_date") < split_date, F.col("arrival_delay") - previous_delay
    )
    examples, mean_change = materialize_and_measure(
        with_trip(
            filter_not_null(segments, "previous"), trips, "route_id", how="left"
        ).select(
            *CALL_KEY,
            "day",
            "route_id",
            "station_id",
            F.col("previous.station_id").alias("from_station"),
            previous_delay.alias("previous_delay"),
            F.least(previous_delay, F.lit(60)).alias("first_minute"),
            _clamp(dwell_gain, -_MAX_DWELL_GAIN, _MAX_DWELL_GAIN).alias("dwell_gain"),
            F.col("arrival_delay").alias("actual_delay"),
            delay_change.cast("double").alias("label"),
        ),
        F.avg("label"),
    )

    predicted_change = F.lit(0.0)
    if mean_change is not None:
        groups = {
            "segment_effect": ["from_station", "station_id"],
            "arrival_effect": ["station_id"],
            "departure_effect": ["from_station"],
            "route_effect": ["route_id"],
        }
        examples = materialize(
            with_group_effects(
                examples, groups, F.col("label") - mean_change, prior_weight=5
            )
        )
        predicted_change = fit_ridge(
            examples, ["previous_delay", "first_minute", "dwell_gain", *groups]
        )
    predicted_delay = _clamp(
        F.col("previous_delay") + predicted_change, *PLAUSIBLE_DELAYS
    ).alias("predicted_delay")
    return examples.filter("label IS NULL").select(
        *CALL_KEY, "previous_delay", "actual_delay", predicted_delay
    )


def predict_late_runs(
    stop_updates: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    split_date: str,
) -> DataFrame:
    """Predict the probability that each run on or after ``split_date`` is late at any stop, from its timetable alone.

    A logistic regression is trained on earlier dates. Its features are the trip length and the historical
    lateness by trip, by route, by route type and hour, and by weekday.
    """
    runs = _with_service_day(
        final_reports(stop_updates)
        .groupBy(RUN_KEY)
        .agg(F.max(is_late()).alias("is_late"))
    )
    first_hour = floor_div(F.min(service_seconds("departure_time")), HOUR) % 24
    trip_features = stop_times.groupBy("trip_id").agg(
        F.log1p(F.count("*")).alias("length"), first_hour.alias("hour")
    )
    enriched_runs = join_lookup(
        with_trip(runs, trips, "route_id"),
        routes.select("route_id", "route_type"),
        "route_id",
    )
    enriched_runs = join_lookup(enriched_runs, trip_features, "trip_id").fillna(
        0.0, "length"
    )
    label = F.when(
        F.col("trip_start_date") < split_date, F.col("is_late").cast("double")
    )
    examples, late_rate = materialize_and_measure(
        enriched_runs.withColumns({"weekday": F.weekday("day"), "label": label}),
        F.avg("label"),
    )

    if late_rate in (None, 0.0, 1.0):
        probability = F.lit(0.5 if late_rate is None else late_rate)
    else:
        groups = {
            "trip_effect": ["trip_id"],
            "route_effect": ["route_id"],
            "hour_effect": ["route_type", "hour"],
            "weekday_effect": ["weekday"],
        }
        features = ["length", *groups]
        examples = materialize(
            with_group_effects(
                examples, groups, F.col("label") - late_rate, prior_weight=3
            )
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            build_training_set(examples, features)
        )
        probability = 1 / (
            1 + F.exp(-linear_score(features, model.coefficients, model.intercept))
        )
    return examples.filter("label IS NULL").select(
        *RUN_KEY, "is_late", probability.alias("late_probability")
    )


def detect_unusual_delays(
    stop_updates: DataFrame,
    alerts: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    threshold: float = 3.0,
) -> DataFrame:
    """Compare the mean delay per route, date and scheduled hour with a baseline, and flag anomalies.

    The baseline ``normal_delay`` is estimated from other dates, using the route, the hour, the weekday and their
    interactions. ``score`` is the residual divided by the route's standard deviation. ``is_unusual`` is set if
    the score is at least ``threshold`` and the residual is at least five minutes. ``is_announced`` is set if an
    alert referenced the route, or one of its trips or stops, within an hour of a report.
    ``is_unannounced_disruption`` marks hours that are unusual but not announced.
    """
    reports = final_reports(stop_updates).filter(
        F.col("arrival_delay").between(*PLAUSIBLE_DELAYS)
    )
    reports_with_route = with_trip(_with_service_day(reports), trips, "route_id")
    calls = filter_not_null(
        with_planned_call(reports_with_route, stop_times), "planned_seconds"
    )

    def explode_targets(df: DataFrame) -> DataFrame:
        targets = F.array(
            *(
                F.concat(F.lit(f"{column}="), column)
                for column in ("route_id", "trip_id", "stop_id")
            )
        )
        return filter_not_null(
            df.select("*", F.posexplode(targets).alias("index", "target")), "target"
        )

    alert_observations = explode_targets(
        alerts.select("fetched_at", F.inline("entities"))
    )
    hourly_delays, network_mean = materialize_and_measure(
        match_alert_observations(
            explode_targets(calls), alert_observations, on="target"
        )
        .groupBy("route_id", "day", F.weekday("day").alias("weekday"), planned_hour())
        .agg(
            F.count_if(F.col("index") == 0).alias("nb_calls"),
            F.avg("arrival_delay").alias("label"),
            F.max("under_alert").alias("is_announced"),
        ),
        F.avg("label"),
    )

    groups = {
        "route_effect": ["route_id"],
        "route_hour_effect": ["route_id", "hour_of_day"],
        "route_weekday_effect": ["route_id", "weekday"],
        "network_effect": ["hour_of_day", "weekday"],
    }
    hourly_delays = materialize(
        with_group_effects(
            hourly_delays,
            groups,
            F.col("label") - (network_mean or 0.0),
            prior_weight=3,
        )
    )
    baseline = (
        F.lit(0.0) if network_mean is None else fit_ridge(hourly_delays, list(groups))
    )
    residual = F.col("label") - baseline
    mean_abs_error = hourly_delays.agg(F.avg(F.abs(residual))).first()[0] or 0.0
    hourly_delays = with_group_effects(
        hourly_delays,
        {"extra_error": ["route_id"]},
        F.abs(residual) - mean_abs_error,
        prior_weight=10,
    )

    score = residual / F.greatest(
        (F.col("extra_error") + mean_abs_error) * _MEAN_DEVIATION_TO_SIGMA,
        F.lit(_MIN_SPREAD),
    )
    is_unusual = (score >= threshold) & (residual >= LATE_SECONDS)
    return hourly_delays.select(
        "route_id",
        F.col("day").alias("service_date"),
        "hour_of_day",
        "nb_calls",
        F.col("label").alias("mean_delay"),
        baseline.alias("normal_delay"),
        score.alias("score"),
        is_unusual.alias("is_unusual"),
        "is_announced",
        (is_unusual & ~F.col("is_announced")).alias("is_unannounced_disruption"),
    )
