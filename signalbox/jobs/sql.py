"""Ad-hoc Spark SQL over the tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.tables import read_all_tables, require_one_timetable

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def register_views(spark: SparkSession, location: str) -> list[str]:
    """Register each table at ``location`` as a temporary view with the same name, and return the names."""
    tables = read_all_tables(spark, location)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_script(spark: SparkSession, script: str) -> Iterator[DataFrame]:
    """Run the statements of a script in order, yielding the result of each."""
    for statement in _STATEMENT.findall(script):
        if re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip():
            yield spark.sql(statement)


def standard_report(spark: SparkSession, station_names: Sequence[str]) -> DataFrame:
    """Run the five standard queries as one SQL statement over the registered views of a single timetable."""
    require_one_timetable("trips", spark.table("trips"))
    statement = (
        files(__package__).joinpath("standard_report.sql").read_text(encoding="utf-8")
    )
    return spark.sql(
        statement, args={"station_names": F.array(*map(F.lit, station_names))}
    )
