"""Checks for the key, not-null and numeric type constraints that Parquet does not enforce. Each returns a DataFrame.

A check takes either cleaned delivery records (see ``sources.feed_csv``) or a mapping of names to typed tables.
``scope`` lists the columns within which IDs are compared, such as ``delivery_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.relational import count_by, count_row_occurrences, union_all
from signalbox.schemas import FEED_TABLES, TABLES, Table
from signalbox.sources.feed_csv import build_case_by_table, text_value, typed_value

ValidationInput = DataFrame | Mapping[str, DataFrame]
ColumnResolver = Callable[[str], Column]
CheckExpression = Callable[[Table, ColumnResolver], Column]

DELIVERY_SCOPE = ("delivery_id",)


def _get_table_definitions(data: ValidationInput) -> list[Table]:
    return [
        TABLES[name] for name in (FEED_TABLES if isinstance(data, DataFrame) else data)
    ]


def _project_check_columns(
    data: ValidationInput,
    scope: Sequence[str],
    tables: Sequence[Table],
    **checks: CheckExpression,
) -> DataFrame:
    """Project the given tables onto a common set of check columns, so that one aggregation can validate them all."""
    if isinstance(data, DataFrame):

        def build_check_column(check: CheckExpression) -> Column:
            return build_case_by_table(
                lambda table: check(table, partial(typed_value, table)), tables
            )

        records = data.filter(
            F.col("table_name").isin([table.name for table in tables])
        )
        return records.select(
            *scope,
            "table_name",
            *(build_check_column(check).alias(name) for name, check in checks.items()),
        )
    return union_all(
        data[table.name].select(
            *scope,
            F.lit(table.name).alias("table_name"),
            *(check(table, F.col).alias(name) for name, check in checks.items()),
        )
        for table in tables
    )


def _key_part(index: int, table: Table, value: ColumnResolver) -> Column:
    part = (
        value(table.key[index])
        if index < len(table.key)
        else F.lit("" if table.key else None)
    )
    return part.cast("string")


_KEY_EXPRESSIONS = {
    "key_first": partial(_key_part, 0),
    "key_second": partial(_key_part, 1),
}


def primary_key_violations(
    data: ValidationInput, scope: Sequence[str] = DELIVERY_SCOPE
) -> DataFrame:
    """Find duplicate primary keys, ignoring keys with a null part. ``key_second`` is '' for a single-column key."""
    keys = _project_check_columns(
        data, scope, _get_table_definitions(data), **_KEY_EXPRESSIONS
    )
    non_null_count = F.expr("count(key_first, key_second) AS nb_records")
    return keys.groupBy(keys.columns).agg(non_null_count).filter("nb_records > 1")


def not_null_violations(
    data: ValidationInput, scope: Sequence[str] = DELIVERY_SCOPE
) -> DataFrame:
    """Find required columns that contain nulls, with the null count and the total record count."""

    def list_null_columns(table: Table, value: ColumnResolver) -> Column:
        return F.concat_ws(
            ",", *(F.when(value(column).isNull(), column) for column in table.required)
        )

    file_key = [*scope, "table_name"]
    # A file has at most a thousand combinations of null columns, regardless of its record count.
    null_patterns = count_by(
        _project_check_columns(
            data, scope, _get_table_definitions(data), nulls=list_null_columns
        ),
        [*file_key, "nulls"],
        "weight",
    )
    return (
        null_patterns.withColumn(
            "nb_records", F.sum("weight").over(Window.partitionBy(file_key))
        )
        .filter(F.col("nulls") != "")
        .withColumn("column_name", F.explode(F.split("nulls", ",")))
        .groupBy(*file_key, "column_name")
        .agg(F.sum("weight").alias("nb_nulls"), F.max("nb_records").alias("nb_records"))
    )


def check_files(
    data: ValidationInput, scope: Sequence[str] = DELIVERY_SCOPE
) -> DataFrame:
    """Validate each non-empty table, returning ``nb_records`` and the ``fault`` that blocks its load, if any."""

    def has_required_null(table: Table, value: ColumnResolver) -> Column:
        return reduce(
            or_, (value(column).isNull() for column in table.required), F.lit(False)
        )

    def key_second(table: Table, value: ColumnResolver) -> Column:
        return (
            _key_part(1, table, value)
            if table.key
            else F.hash(*map(value, table.columns)).cast("string")
        )

    file_key = [*scope, "table_name"]
    records = _project_check_columns(
        data,
        scope,
        _get_table_definitions(data),
        incomplete=has_required_null,
        **_KEY_EXPRESSIONS | {"key_second": key_second},
    )
    # Without a primary key, key_first is null and never counts as a duplicate; key_second is only a salt to avoid skew.
    is_duplicate = F.col("key_first").isNotNull() & (F.col("weight") > 1)
    fault = F.when(F.max("incomplete"), "missing_value").when(
        F.max(is_duplicate), "repeated_key"
    )
    key_counts = count_row_occurrences(records, "weight")
    return key_counts.groupBy(file_key).agg(
        F.sum("weight").alias("nb_records"), fault.alias("fault")
    )


def cast_failures(
    records: DataFrame, scope: Sequence[str] = DELIVERY_SCOPE
) -> DataFrame:
    """Find numeric columns with values that are cast to null on load, with the count and minimum of those values."""

    def get_numeric_columns(table: Table) -> list[str]:
        return [
            column for column, type_name in table.types.items() if type_name != "string"
        ]

    def get_invalid_value(table: Table, column: str) -> Column:
        invalid_value = F.when(
            typed_value(table, column).isNull(), text_value(table, column)
        )
        return F.struct(F.lit(column).alias("column_name"), invalid_value.alias("lost"))

    invalid_values = build_case_by_table(
        lambda table: F.array(
            *(get_invalid_value(table, column) for column in get_numeric_columns(table))
        ),
        [table for table in FEED_TABLES.values() if get_numeric_columns(table)],
    )
    return (
        records.select(*scope, "table_name", F.inline(invalid_values))
        .filter("lost IS NOT NULL")
        .groupBy(*scope, "table_name", "column_name")
        .agg(F.count("*").alias("nb_failures"), F.min("lost").alias("first_bad_value"))
    )


def foreign_key_violations(
    data: ValidationInput,
    scope: Sequence[str] = DELIVERY_SCOPE,
    children: Collection[str] = TABLES,
) -> DataFrame:
    """Find foreign key values with no matching parent row, with the record count for each.

    Checks the foreign keys of the tables in ``children`` whose parent table is in ``data``. Keys with a
    null part are ignored. The parts of a composite key are concatenated with '/'.

    All keys are checked in one shuffle, without a join: each ID is counted in its parent and in every child.
    """
    tables = _get_table_definitions(data)
    # Map each parent to the (table, columns) pairs containing its key: the primary key first, then each foreign key.
    key_sources = {
        parent.name: [(parent, parent.key)]
        + [
            (child, columns)
            for child in tables
            for columns, target in child.foreign_keys.items()
            if target == parent.name and child.name in children
        ]
        for parent in tables
    }
    key_sources = {
        parent: sources for parent, sources in key_sources.items() if len(sources) > 1
    }
    if not key_sources:
        raise ValueError("No foreign key links the given tables.")

    def build_key_entries(table: Table, value: ColumnResolver) -> Column:
        def build_key_entry(
            parent: str, source_index: int, columns: Sequence[str]
        ) -> Column:
            parts = [
                part
                for column in columns
                for part in (F.lit("/"), value(column).cast("string"))
            ]
            return F.struct(F.lit(parent), F.lit(source_index), F.concat(*parts[1:]))

        return F.array(
            *(
                build_key_entry(parent, source_index, columns)
                for parent, sources in key_sources.items()
                for source_index, (source, columns) in enumerate(sources)
                if source is table
            )
        )

    def get_source_names(parent: Table) -> Column:
        return F.lit(
            [
                [source.name, ",".join(columns)]
                for source, columns in key_sources[parent.name]
            ]
        )

    related_tables = [
        table
        for table in tables
        if any(
            source is table for sources in key_sources.values() for source, _ in sources
        )
    ]
    counts_sql = ", ".join(
        f"count_if(holder = {source_index})"
        for source_index in range(max(map(len, key_sources.values())))
    )
    child = F.get(
        build_case_by_table(
            get_source_names, [TABLES[parent] for parent in key_sources]
        ),
        "holder",
    )
    return (
        _project_check_columns(data, scope, related_tables, mentions=build_key_entries)
        .select(*scope, F.inline("mentions").alias("table_name", "holder", "key_value"))
        .filter("key_value IS NOT NULL")
        .groupBy(*scope, "table_name", "key_value")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .filter("counts[0] = 0")
        .select("*", F.posexplode("counts").alias("holder", "nb_records"))
        .filter("nb_records > 0")
        .select(
            *scope,
            child[0].alias("child_table"),
            child[1].alias("child_column"),
            "key_value",
            F.col("table_name").alias("parent_table"),
            "nb_records",
        )
    )


def sample_violations(violations: DataFrame, sample: int = 10) -> DataFrame:
    """Return the first ``sample`` foreign-key violations by table, column and value, with the overall total."""
    sort_columns = ["child_table", "child_column", "key_value"]
    total = violations.agg(F.sum("nb_records")).scalar()
    sampled = violations.orderBy(sort_columns).limit(sample)
    ranked = sampled.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns, "nb_records"))).alias(
            "listed"
        )
    )
    return ranked.select(F.posexplode("listed").alias("index", "violation")).select(
        (F.col("index") + 1).cast("bigint").alias("place"),
        *(f"violation.{column}" for column in sort_columns),
        F.col("violation.nb_records").alias("nb_rows"),
        total.alias("total_violations"),
    )


def integrity_report(tables: Mapping[str, DataFrame], sample: int = 10) -> DataFrame:
    """Report on the referential integrity of one timetable, without raising on violations or dropping rows."""
    return sample_violations(foreign_key_violations(tables, scope=()), sample)
