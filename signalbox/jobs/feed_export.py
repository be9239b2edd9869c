"""Export a timetable as a CSV feed with referential integrity.

The feed is written to a new folder in a store, along with a ``removed_<table>`` for each table with foreign keys.
They are committed together, so a rerun replaces the export atomically and readers never see mixed versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.graphs import find_roots
from signalbox.operators.relational import join_lookup, union_all
from signalbox.schemas import FEED_TABLES
from signalbox.session import run_concurrently
from signalbox.sources.feed_csv import select_table
from signalbox.sources.feed_folder import (
    EXPORTED_FEED,
    read_raw_file_records,
    write_feed_file,
)
from signalbox.sources.scratch import materialize
from signalbox.sources.store import Store, Version

# Tables to export, each mapping its foreign key columns to the tables they reference.
EXPORT_FOREIGN_KEYS = {
    "calendar_dates": {},
    "routes": {},
    "stops": {"parent_station": "stops"},
    "trips": {"route_id": "routes", "service_id": "calendar_dates"},
    "stop_times": {"trip_id": "trips", "stop_id": "stops"},
    "transfers": {
        "from_stop_id": "stops",
        "to_stop_id": "stops",
        "from_trip_id": "trips",
        "to_trip_id": "trips",
    },
    "translations": {},
}


def validate_export_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tag each row with an ``outcome``, plus a ``failed_column`` and ``failed_value`` unless it is 'exported'.

    An 'orphan' references a missing row. A 'dependent' references a removed row, and removals cascade to any
    depth. Stops whose parent references form a cycle are kept.
    """
    stop_roots_df = find_roots(
        tables["stops"].selectExpr("stop_id AS node", "parent_station AS parent")
    )
    parent_keys = {
        "calendar_dates": tables["calendar_dates"]
        .selectExpr("service_id", "true")
        .distinct(),
        "routes": tables["routes"].selectExpr("route_id", "true"),
        "stops": stop_roots_df.selectExpr("node", "status != 'orphan'"),
    }
    trips_df = _validate_table(
        tables["trips"], EXPORT_FOREIGN_KEYS["trips"], parent_keys
    )
    parent_keys["trips"] = trips_df.selectExpr("trip_id", "outcome = 'exported'")

    def validate(name: str) -> DataFrame:
        return (
            trips_df
            if name == "trips"
            else _validate_table(tables[name], EXPORT_FOREIGN_KEYS[name], parent_keys)
        )

    return dict(
        zip(
            EXPORT_FOREIGN_KEYS,
            run_concurrently(trips_df.sparkSession, validate, EXPORT_FOREIGN_KEYS),
        )
    )


def export_feed(store: Store, tables: Mapping[str, DataFrame]) -> str:
    """Write rows with valid foreign keys to a feed folder and return its path. Other rows go to ``removed_<table>``."""
    validated_tables = validate_export_rows(tables)
    with store.change() as txn:
        folder = txn.replace_folder(EXPORTED_FEED)

        def write_table(name: str) -> None:
            table = FEED_TABLES[name]
            is_exported = F.col("outcome") == "exported"
            write_feed_file(validated_tables[name].filter(is_exported), folder, table)
            if EXPORT_FOREIGN_KEYS[name]:
                txn.replace(
                    f"removed_{name}", validated_tables[name].filter(~is_exported)
                )

        run_concurrently(store.spark, write_table, EXPORT_FOREIGN_KEYS)
    return folder


def build_export_report(version: Version) -> DataFrame:
    """Count rows and non-empty values per table and outcome by reading back the written files."""
    spark = version.store.spark
    folder = version.folder(EXPORTED_FEED)

    def count_values_per_row(name: str) -> DataFrame:
        table = FEED_TABLES[name]
        exported_df = select_table(
            read_raw_file_records(spark, f"{folder}/{table.file_name}", table), table
        )
        dfs = [exported_df.withColumn("outcome", F.lit("exported"))]
        dfs += [version.read(f"removed_{name}")] if EXPORT_FOREIGN_KEYS[name] else []
        count_expr = " + ".join(
            f"if(string(`{column}`) != '', 1, 0)" for column in table.columns
        )
        return union_all(
            df.selectExpr(
                f"'{name}' AS table_name", "outcome", f"{count_expr} AS filled"
            )
            for df in dfs
        )

    counts_df = union_all(
        run_concurrently(spark, count_values_per_row, EXPORT_FOREIGN_KEYS)
    )
    return counts_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("nb_rows"), F.sum("filled").alias("nb_values")
    )


def _validate_table(
    df: DataFrame, foreign_keys: Mapping[str, str], parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate a table's foreign keys, given the keys of each referenced table and whether they are exported."""
    if not foreign_keys:
        return df.withColumn("outcome", F.lit("exported"))
    joined_df = df
    for column, parent_table in foreign_keys.items():
        joined_df = join_lookup(
            joined_df, parent_keys[parent_table].toDF(column, f"{column}_kept"), column
        )
    violation_exprs = [
        f"if({column} IS NOT NULL AND {column}_kept IS {flag_value}, array('{outcome}', '{column}', {column}), NULL)"
        for outcome, flag_value in (("orphan", "NULL"), ("dependent", "FALSE"))
        for column in foreign_keys
    ]
    result = F.expr(
        f"coalesce({', '.join(violation_exprs)}, array('exported', NULL, NULL))"
    )
    result_columns = (
        result[i].alias(name)
        for i, name in enumerate(("outcome", "failed_column", "failed_value"))
    )
    return materialize(joined_df.select(*df.columns, *result_columns))
