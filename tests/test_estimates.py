"""Test approximate aggregations against exact results, and models against held-out data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import product, starmap

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.models import alert_causes, delays, stations
from signalbox.operators.delays import final_reports
from signalbox.plans import estimates
from signalbox.plans.catalog import QUERIES
from signalbox.plans.shared_sql import CALLS, FINAL_REPORTS, LATEST_ALERTS, day
from signalbox.sources.tables import read_table, read_tables
from tests.messy import write_tables
from tests.support import assert_same_rows, make_dataframe, sorted_rows, run_sql

ESTIMATES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]
SPLIT_TIME = datetime(2026, 1, 15, tzinfo=UTC)

NEXT_DELAY_EXAMPLES = f"""
WITH {FINAL_REPORTS}
SELECT trip_id, trip_start_date, stop_sequence,
    lag(arrival_delay) OVER (PARTITION BY trip_id, trip_start_date ORDER BY stop_sequence) AS previous_delay,
    arrival_delay AS actual_delay
FROM final_reports WHERE {day("trip_start_date")} >= DATE '2026-01-15' AND arrival_delay BETWEEN -900 AND 7200
QUALIFY previous_delay IS NOT NULL
"""
LATER_RUNS = f"""
WITH {FINAL_REPORTS}
SELECT trip_id, trip_start_date, max(arrival_delay) >= 300 AS is_late FROM final_reports JOIN trips USING (trip_id)
WHERE {day("trip_start_date")} >= DATE '2026-01-15' GROUP BY ALL
"""
IS_TRAINING_ALERT = "(cause BETWEEN 3 AND 12 AND first_seen < TIMESTAMPTZ '2026-01-15 00:00:00+00') IS TRUE"


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def with_later_delays_changed(history, condition: str):
    changed_delay = F.expr(
        f"if(trip_start_date >= '20260115' AND {condition}, 900 - arrival_delay, arrival_delay)"
    )
    return history.withColumn("arrival_delay", changed_delay)


@pytest.mark.parametrize("name", ESTIMATES)
def test_empty_tables_return_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


def test_delay_percentiles_are_within_rank_error(spark, large):
    sql = """SELECT stop_id, list(arrival_delay) FROM stop_update_history
        WHERE stop_id || arrival_delay NOTNULL GROUP BY 1"""
    exact = {
        stop_id: np.array(values)
        for stop_id, values in sorted_rows(run_sql(large, sql))
    }
    estimated = sorted_rows(estimates.approx_delay_percentiles(spark, large))
    assert [row[:2] for row in estimated] == [
        (stop_id, len(values)) for stop_id, values in exact.items()
    ]
    for stop_id, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[stop_id]
            assert (exact[stop_id] < value).sum() <= (quantile + 0.005) * count + 1
            assert (exact[stop_id] <= value).sum() >= (quantile - 0.005) * count - 1


@pytest.mark.parametrize("data", ["large", "messy"])
def test_approx_distinct_runs_are_close_to_exact_counts(spark, request, data):
    location = request.getfixturevalue(data)
    sql = """SELECT stop_id, fetched_at::DATE AS fetch_date, count(*), count(DISTINCT (trip_id, trip_start_date))
        FROM stop_update_history WHERE stop_id || trip_start_date NOTNULL GROUP BY stop_id, ROLLUP (fetch_date)"""
    estimated = sorted_rows(estimates.approx_distinct_runs(spark, location))
    for estimate, exact in zip(
        estimated, sorted_rows(run_sql(location, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.03)


def test_next_delay_model_beats_previous_delay_baseline(spark, large):
    predictions = estimates.predict_next_delay(spark, large)
    assert_same_rows(
        predictions.drop("predicted_delay"), run_sql(large, NEXT_DELAY_EXAMPLES)
    )
    previous, actual, predicted = np.array(
        [row[3:] for row in sorted_rows(predictions)]
    ).T
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(previous - actual)


def test_next_delay_model_has_no_target_leakage(spark, messy):
    history, trips, stops = read_tables(
        spark, messy, "stop_update_history", "trips", "stops"
    )
    predictions = delays.predict_next_delay(history, trips, stops, "20260115")
    assert_same_rows(
        predictions.drop("predicted_delay"), run_sql(messy, NEXT_DELAY_EXAMPLES)
    )

    reports = with_later_delays_changed(
        final_reports(history, "departure_delay"), "stop_sequence >= 2"
    )
    changed = delays.predict_next_delay(reports, trips, stops, "20260115")
    before, after = (
        sorted_rows(df.filter("stop_sequence = 2").drop("actual_delay"))
        for df in (predictions, changed)
    )
    assert before
    assert_same_rows(after, before)


def test_next_delay_falls_back_to_previous_delay_without_training_data(spark, messy):
    rows = estimates.predict_next_delay(spark, messy, split_date="20000101").collect()
    assert rows and all(row.predicted_delay == row.previous_delay for row in rows)


def test_late_runs_are_ranked_above_on_time_runs(spark, large):
    predictions = estimates.predict_late_runs(spark, large)
    assert_same_rows(predictions.drop("late_probability"), run_sql(large, LATER_RUNS))
    is_late, probability = np.array([row[2:] for row in sorted_rows(predictions)]).T
    assert 0 < probability.min() and probability.max() < 1
    roc_auc = (probability[is_late == 1, None] > probability[is_late == 0]).mean()
    assert roc_auc > 0.75


def test_late_run_model_has_no_target_leakage(spark, messy):
    history, *timetable = read_tables(
        spark, messy, "stop_update_history", "trips", "routes", "stop_times"
    )
    predictions = delays.predict_late_runs(history, *timetable, "20260115")
    assert_same_rows(predictions.drop("late_probability"), run_sql(messy, LATER_RUNS))
    changed = delays.predict_late_runs(
        with_later_delays_changed(history, "true"), *timetable, "20260115"
    )
    assert_same_rows(changed.drop("is_late"), predictions.drop("is_late"))


def test_only_disruptions_without_an_alert_are_flagged_as_unannounced(spark):
    routes = ("calm", "rush", "warned")
    days = range(5, 26)
    hours = (8, 12)
    trips = make_dataframe(
        spark,
        "trips",
        "trip_id route_id",
        [(f"{route}{hour}", route) for route in routes for hour in hours],
    )
    calls = [
        (f"{route}{hour}", 1, f"{hour}:30:00") for route in routes for hour in hours
    ]
    stop_times = make_dataframe(
        spark, "stop_times", "trip_id stop_sequence arrival_time", calls
    )

    def make_report(route, date, hour):
        baseline = 700 if (route, hour) == ("rush", 8) else 40
        disruption = 900 if route != "rush" and (date, hour) == (20, 12) else 0
        fetched_at = datetime(2026, 1, date, hour, tzinfo=UTC)
        return (
            date,
            fetched_at,
            f"{route}{hour}",
            f"202601{date:02}",
            1,
            "S",
            baseline + date * 7 % 30 + disruption,
        )

    columns = "snapshot_id fetched_at trip_id trip_start_date stop_sequence stop_id arrival_delay"
    history = make_dataframe(
        spark,
        "stop_update_history",
        columns,
        starmap(make_report, product(routes, days, hours)),
    )
    alert_rows = [
        ("a", datetime(2026, 1, 20, 12, 30, tzinfo=UTC), [{"route_id": "warned"}])
    ]
    alert_rows += [("b", datetime(2026, 1, 19, 12, tzinfo=UTC), [{"route_id": "calm"}])]
    alerts = make_dataframe(
        spark, "alert_history", "alert_id fetched_at entities", alert_rows
    )

    results = delays.detect_unusual_delays(history, alerts, trips, stop_times).collect()
    assert len(results) == len(routes) * len(days) * len(hours)
    anomalies = {
        (
            row.route_id,
            row.service_date.day,
            row.hour_of_day,
            row.is_unannounced_disruption,
        )
        for row in results
        if row.is_unusual
    }
    assert anomalies == {("calm", 20, 12, True), ("warned", 20, 12, False)}


def _inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def _k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("data", ["tiny", "sample", "messy"])
def test_station_cluster_inertia_is_close_to_best_of_ten_k_means_runs(
    spark, request, data
):
    location = request.getfixturevalue(data)
    sql = f"""WITH {CALLS} SELECT station_id, list(departs // 3600 % 24) FROM calls
        WHERE station_id || departs NOTNULL GROUP BY 1 HAVING count(*) >= 20"""
    counts = {
        station: np.bincount(hours, minlength=24)
        for station, hours in sorted_rows(run_sql(location, sql))
    }
    clustered = sorted_rows(estimates.cluster_station_profiles(spark, location))
    assert [row[:3] for row in clustered] == [
        (name, count.sum(), count.argmax()) for name, count in counts.items()
    ]

    points = np.array([count / count.sum() for count in counts.values()])
    labels = np.array([row[3] for row in clustered])
    assert set(labels) == {0, 1, 2}
    assert _inertia(points, labels) <= 1.1 * min(
        _inertia(points, _k_means(points, seed)) for seed in range(10)
    )


def test_two_distinct_profiles_produce_two_clusters(spark):
    profiles = {"A": (8, 20), "B": (8, 60), "C": (17, 20), "too quiet": (3, 19)}
    calls = [
        (stop, f"{hour}:00:00")
        for stop, (hour, count) in profiles.items()
        for _ in range(count)
    ]
    stop_times = make_dataframe(spark, "stop_times", "stop_id departure_time", calls)
    stops = make_dataframe(spark, "stops", "stop_id", zip(profiles))
    a, b, c = (
        row[3]
        for row in sorted_rows(stations.cluster_station_profiles(stop_times, stops))
    )
    assert a == b and {a, c} == {0, 1}


def test_alert_cause_model_beats_majority_class_baseline(spark, large):
    sql = f"WITH {LATEST_ALERTS} SELECT mode(cause) FROM latest_alerts WHERE {IS_TRAINING_ALERT}"
    [(majority_class,)] = sorted_rows(run_sql(large, sql))
    labelled = estimates.infer_alert_cause(spark, large).filter(
        "cause BETWEEN 3 AND 12"
    )
    causes, predicted = np.array([row[1:] for row in sorted_rows(labelled)]).T
    assert (predicted == causes).mean() > (causes == majority_class).mean() + 0.4


def test_cause_inference_covers_all_non_training_alerts_and_is_case_insensitive(
    spark, messy
):
    alerts = read_table(spark, messy, "alert_history")
    predictions = alert_causes.infer_alert_cause(alerts, SPLIT_TIME)
    expected_sql = f"WITH {LATEST_ALERTS} SELECT alert_id, cause FROM latest_alerts WHERE NOT ({IS_TRAINING_ALERT})"
    assert_same_rows(predictions.drop("predicted_cause"), run_sql(messy, expected_sql))
    assert {row.predicted_cause for row in predictions.collect()} <= {3, 9, 12}

    uppercased = F.transform(
        "texts", lambda text: text.withField("text_value", F.upper(text["text_value"]))
    )
    assert_same_rows(
        alert_causes.infer_alert_cause(
            alerts.withColumn("texts", uppercased), SPLIT_TIME
        ),
        predictions,
    )
    untrained = alert_causes.infer_alert_cause(alerts, SPLIT_TIME - timedelta(days=99))
    assert {row.predicted_cause for row in untrained.collect()} == {None}


@pytest.mark.parametrize("name", ESTIMATES)
def test_single_training_example_produces_finite_results(spark, tmp_path, name):
    poll = {"snapshot_id": 1, "fetched_at": SPLIT_TIME - timedelta(days=1)}
    calls = [
        {"trip_id": "T", "stop_sequence": sequence, "stop_id": "S"}
        for sequence in range(20)
    ]
    tables = {
        "stops": [{"stop_id": "S"}],
        "routes": [],
        "trips": [{"trip_id": "T", "route_id": "R", "service_id": "C"}],
        "stop_times": [
            call | {"arrival_time": "08:00:00", "departure_time": "08:00:00"}
            for call in calls
        ],
        "stop_update_history": [
            poll | call | {"trip_start_date": date, "arrival_delay": 60}
            for call, date in product(calls[:2], ["20260114", "20260115"])
        ],
        "alert_history": [
            poll | {"alert_id": "known", "cause": 4},
            poll | {"alert_id": "open"},
        ],
    }
    rows = sorted_rows(QUERIES[name](spark, write_tables(tmp_path, tables)))
    assert rows and all(np.isfinite(row[-1]) for row in rows)
