"""Tests for the operators that keep data skew and long graph chains from stalling a cluster."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.operators import dated, direct_rides, graphs, journeys, ordered
from signalbox.operators.constraints import check_files
from signalbox.operators.relational import join_lookup
from signalbox.plans import questions
from signalbox.plans.catalog import QUERIES
from signalbox.sources.tables import read_tables
from tests import brute_force
from tests.messy import STATIONS, messy_tables, write_tables
from tests.support import (
    STATED_IN_SQL,
    assert_same_rows,
    executed_plan,
    make_dataframe,
    recorded_stages,
    run_sql,
    settings,
)


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def test_chunked_scan_matches_unchunked_window(spark):
    rng = Random(3)
    df = table(
        spark,
        "key position value",
        [
            (rng.choice(["a", "b", None]), n, rng.choice([None, None, -4, 1, 7]))
            for n in range(-300, 300)
        ],
    ).filter("position NOT BETWEEN 0 AND 60")
    agg_funcs = (
        ordered.sum_before,
        ordered.min_before,
        ordered.max_before,
        ordered.last_before,
        ordered.sum_of_group,
    )
    aggregates = {func.__name__: func(F.col("value")) for func in agg_funcs}
    chunked, unchunked = (
        ordered.Ordering(["key"], ["position"], chunk)
        for chunk in (F.shiftright("position", 3), None)
    )
    assert_same_rows(chunked.scan(df, **aggregates), unchunked.scan(df, **aggregates))


def test_detects_hot_key_with_a_third_of_the_rows(spark):
    df = spark.range(300_000).selectExpr(
        "id div 6 AS even", "if(id % 3 = 0, NULL, id) AS skewed"
    )
    assert not ordered.has_hot_key(df, ["even"])
    assert ordered.has_hot_key(df, ["skewed"])


def test_join_lookup_allows_aqe_skew_join_between_aggregations(spark):
    facts = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS value"
    )
    totals = facts.groupBy("key").agg(F.sum("value").alias("total"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        max_diffs = (
            join_lookup(facts, totals, "key")
            .groupBy("key")
            .agg(F.max(F.col("value") - F.col("total")).alias("most"))
        )
        assert "skew=true" in executed_plan(max_diffs.agg(F.sum("most")))


def test_journeys_from_every_station_match_brute_force(spark, messy):
    origins = tuple(STATIONS)
    expected = list(brute_force.journeys_from_origins(messy, origins))
    assert_same_rows(
        QUERIES["journeys_from_origins"](spark, messy, origins=origins), expected
    )


def test_journey_search_iterations_do_not_broadcast(spark, messy, monkeypatch):
    plans = []
    original_measure = journeys.materialize_and_measure

    def spy(df, aggregate):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_measure(df, aggregate)

    monkeypatch.setattr(journeys, "materialize_and_measure", spy)
    assert_same_rows(
        QUERIES["journeys_from_origins"](spark, messy),
        list(brute_force.journeys_from_origins(messy)),
    )
    assert len(plans) > 3 and not any("BroadcastExchange" in plan for plan in plans)


def test_departure_counts_prune_arrival_time_and_push_down_null_filter(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(QUERIES["dated_peak_hours"](spark, tiny))
    assert "arrival_time" not in plan and "IsNotNull(departure_time)" in plan


def test_filters_and_projections_are_pushed_down(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(questions.morning_destinations(spark, tiny))
        assert (
            "EqualTo(stop_sequence,1)" in plan
            and "LessThan(departure_time,12:00:00)" in plan
        )
        plan = executed_plan(questions.peak_hours(spark, tiny))
        assert (
            "ReadSchema: struct<departure_time:string>" in plan
            and "TakeOrderedAndProject" in plan
        )


@pytest.mark.parametrize(
    "name", ["stop_headways", "platform_occupancy", "onward_connections"]
)
def test_sweeps_handle_hot_and_normal_groups_across_arrow_batches(spark, messy, name):
    with settings(
        spark,
        {
            ordered.HOT_GROUP_SETTING: 12,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        },
    ):
        assert_same_rows(
            QUERIES[name](spark, messy), run_sql(messy, STATED_IN_SQL[name])
        )


@pytest.mark.parametrize(
    ("hot_group_rows", "most_rows"),
    [(10_000, 5000), (100, 260_000)],
    ids=["quiet", "hot"],
)
def test_occupancy_does_not_shuffle_stop_times_by_service_or_per_date(
    spark, hot_group_rows, most_rows
):
    def format_time(seconds: int) -> str:
        return f"8:{seconds // 60:02}:{seconds % 60:02}"

    start_date = date(2026, 3, 26)
    calendar_dates = [
        ("C", f"{start_date + timedelta(n):%Y%m%d}", 1) for n in range(60)
    ]
    stop_times = [
        (f"T{n // 20}", "hub", format_time(n), format_time(n + 2)) for n in range(2000)
    ]
    tables = (
        make_dataframe(
            spark, "trips", "trip_id service_id", [(f"T{n}", "C") for n in range(100)]
        ),
        make_dataframe(
            spark, "calendar_dates", "service_id date exception_type", calendar_dates
        ),
        make_dataframe(
            spark,
            "stop_times",
            "trip_id stop_id arrival_time departure_time",
            stop_times,
        ),
    )
    large_scale_conf = {
        ordered.HOT_GROUP_SETTING: hot_group_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_scale_conf), recorded_stages(spark) as stages:
        assert_same_rows(
            dated.platform_occupancy(*tables),
            [("hub", 120_000, 3, start_date, 8 * 3600 + 2)],
        )
    # Stop times are shuffled twice. A hot stop also shuffles its 240,000 (day, second) sums once.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < most_rows


@pytest.mark.parametrize("hot_group_rows", [10_000, 0], ids=["quiet", "hot"])
def test_occupancy_handles_null_ids_missing_times_and_duplicates(spark, hot_group_rows):
    calendar_dates = [
        ("C", "20260325", 1),
        ("C", "20260325", 1),
        ("C", None, 1),
        (None, "20260326", 1),
    ]
    stop_times = [
        *[("T", "A", "23:50:00", "24:10:00")] * 2,
        (None, "A", "0:10:00", "0:20:00"),
        ("T", None, "8:00:00", "8:00:00"),
        ("T", "B", None, "8:00:00"),
        ("unknown", "B", "8:00:00", "8:00:00"),
    ]
    tables = (
        make_dataframe(
            spark, "trips", "trip_id service_id", [("T", "C"), ("T", "C"), (None, None)]
        ),
        make_dataframe(
            spark, "calendar_dates", "service_id date exception_type", calendar_dates
        ),
        make_dataframe(
            spark,
            "stop_times",
            "trip_id stop_id arrival_time departure_time",
            stop_times,
        ),
    )
    with settings(spark, {ordered.HOT_GROUP_SETTING: hot_group_rows}):
        assert_same_rows(
            dated.platform_occupancy(*tables), [("A", 5, 5, date(2026, 3, 26), 600)]
        )


@pytest.mark.parametrize(
    ("max_pattern_calls", "block_calls"), [(3, 2), (256, 100), (0, 10_000)]
)
def test_connections_match_reference_for_trips_over_pattern_limit(
    spark, tmp_path, max_pattern_calls, block_calls
):
    tables = messy_tables()
    long_trip_rows = [
        row | {"trip_id": "endless", "stop_sequence": n}
        for n, row in enumerate(tables["stop_times"])
    ]
    rng = Random(4)
    for row in long_trip_rows:
        row["arrival_time"] = row["departure_time"] = (
            f"{rng.randrange(99)}:{rng.randrange(10, 60)}:30"
        )
    tables["stop_times"] = long_trip_rows + [
        row for row in tables["stop_times"] if row["trip_id"] < "T11"
    ]
    location = write_tables(tmp_path, tables)

    inputs = read_tables(spark, location, "stop_times", "stops")
    connections = direct_rides.direct_connections(
        *inputs, max_pattern_calls, block_calls
    )
    assert_same_rows(
        connections, run_sql(location, STATED_IN_SQL["direct_connections"])
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
    ]
    expected = [
        (node, min(component))
        for node, component in brute_force.connected_components(map(set, edges)).items()
    ]
    assert_same_rows(
        graphs.connected_components(table(spark, "a b", [*edges, (9000, 9000)])),
        expected,
    )


def test_find_roots_on_deep_chain_and_long_cycle(spark):
    parents = [
        (0, None),
        *((n, n - 1) for n in range(1, 300)),
        *((1000 + n, 1000 + (n + 1) % 50) for n in range(50)),
    ]
    expected = [(n, "rooted", 0, n) for n in range(300)] + [
        (1000 + n, "cycle", None, None) for n in range(50)
    ]
    assert_same_rows(graphs.find_roots(table(spark, "node parent", parents)), expected)


def test_page_rank_converges_on_directed_cycle_with_dangling_nodes(spark):
    weights = Counter({(n, (n + 1) % 9): 1 for n in range(9)} | {(9, 0): 5, (3, 10): 2})
    nodes = list(range(12))
    edges = table(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = graphs.page_rank(table(spark, "node", zip(nodes)), edges)
    assert_same_rows(scores, zip(nodes, brute_force.exact_page_rank(nodes, weights)))


def test_unused_records_plan_has_one_shuffle_and_no_sort_or_join(spark, messy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(QUERIES["unused_records"](spark, messy))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Sort" not in plan
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    ("stop_id", "fault"),
    [
        ("id", None),
        ("greatest(id, 1)", "repeated_key"),
        ("if(id % 3 = 0, 0, id)", "repeated_key"),
    ],
)
def test_key_check_has_no_skewed_tasks(spark, stop_id, fault):
    stops = spark.range(60_000).selectExpr(f"string({stop_id}) AS stop_id")
    transfers = make_dataframe(spark, "transfers", "", []).unionByName(
        stops.toDF("from_stop_id"), allowMissingColumns=True
    )
    with settings(spark, {"spark.signalbox.keysPerTask": 3000}):
        result = check_files({"stops": stops, "transfers": transfers}, scope=())
    with recorded_stages(spark) as stages:
        assert_same_rows(
            result, [("stops", 60_000, fault), ("transfers", 60_000, None)]
        )
    max_task_rows = (
        stage.taskMetricsDistributions().get().shuffleReadMetrics().readRecords().last()
        for stage in stages
    )
    assert max(max_task_rows) < 4000
