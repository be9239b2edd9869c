"""Compare every exact query against its reference SQL or brute-force implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from signalbox.operators.ordered import HOT_GROUP_SETTING
from signalbox.plans import estimates
from signalbox.plans.catalog import QUERIES
from tests.brute_force import BRUTE_FORCE
from tests.support import STATED_IN_SQL, assert_same_rows, run_sql

EXACT_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != estimates.__name__
]

# Simulate large tables: treat every group as hot and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    HOT_GROUP_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SCENARIOS = {
    "sample": ("sample", {}),
    "odd rows": ("messy", {}),
    "odd rows at scale": ("messy", LARGE_SCALE_CONF),
    "empty": ("empty", {}),
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BroadcastExchange",
    "EvalPython",
    "ExistingRDD",
)


def expected_rows(name: str, location: str):
    return (
        run_sql(location, STATED_IN_SQL[name])
        if name in STATED_IN_SQL
        else list(BRUTE_FORCE[name](location))
    )


def check(spark, locations: dict[str, str], name: str, scenario: str) -> None:
    dataset, conf = SCENARIOS[scenario]
    # Use the tiny dataset for journeys because the brute-force search takes cubic time.
    location = locations[
        "tiny" if (name, dataset) == ("journeys_from_origins", "sample") else dataset
    ]
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)

    result = QUERIES[name](session, location)
    expected = expected_rows(name, location)
    assert_same_rows(result, expected)
    assert len(expected) > 0 or dataset == "empty"
    if conf is LARGE_SCALE_CONF:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, tiny, messy, empty):
    """Run the selected checks in a thread pool, since a single small query leaves most cores idle."""
    locations = {"sample": sample, "tiny": tiny, "messy": messy, "empty": empty}
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item: pool.submit(check, spark, locations, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference(request, outcomes, name, scenario):
    outcomes[request.node].result()
