"""Compare corpus queries that have exact results against their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from signalbox.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "constant", [name for name in vars(queries_sql) if name.endswith("_SQL")]
)
def test_query_matches_reference_sql(spark, tiny, constant):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{tiny}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, constant)))
    assert_same_rows(
        getattr(queries, constant.removesuffix("_SQL").lower())(spark, tiny), expected
    )
