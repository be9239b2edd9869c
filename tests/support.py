"""Helpers to build small tables and to compare results regardless of row order."""

from __future__ import annotations

import importlib
import importlib.util
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalbox.plans.catalog import QUERIES
from signalbox.schemas import INPUT_SCHEMAS
from signalbox.sources.store import Store


def _find_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), f"{query_name.upper()}_SQL", None
    )


STATED_IN_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries using the table's input schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build an input DataFrame from tuples of values for the space-separated ``columns``."""
    table = arrow_table(
        table_name, (dict(zip(columns.split(), row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(table, INPUT_SCHEMAS[table_name])


def load_rows(location: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(location) / f"{table_name}.parquet").to_pylist()


def run_sql(location: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(location) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns and then by float columns, with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with stage and max task metrics for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stages.append(
                status_store.stageData(stage_id, False, [], True, quantiles).last()
            )


class Stopped(Exception):
    """Raised to simulate a job failure."""


def stopping_before_publishing(table: str | None = None):
    """Fail jobs after they write files but before they publish. If ``table`` is set, fail only jobs that write it."""
    original_publish = Store._publish

    def fail_before_publish(store, change):
        if table is None or table in change.tables:
            raise Stopped
        return original_publish(store, change)

    return mock.patch.object(Store, "_publish", fail_before_publish)


def stopping_after_publishing():
    """Fail jobs after they publish a change but before a stream can checkpoint it."""
    original_publish = Store._publish

    def fail_after_publish(store, change):
        original_publish(store, change)
        raise Stopped

    return mock.patch.object(Store, "_publish", fail_after_publish)
