"""Parse GTFS files stored as one row per file: ``delivery_id``, ``file_name`` and the full ``content``.

Spark's CSV reader requires files and applies one header to all of them, but each delivered file has its
own columns and column order. The text is therefore parsed with column expressions, and each file is mapped
to its table schema using its own header.

All ten tables are read in one pass into a common *record* layout: a ``table_name``, plus the table's columns
in schema order as the string columns ``value_0``, ``value_1`` and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import cast_feed_column
from signalbox.functions.text import clean_text, strip_byte_order_mark
from signalbox.schemas import FEED_TABLES, Table

VALUE_COLUMNS = [
    f"value_{index}"
    for index in range(max(len(t.columns) for t in FEED_TABLES.values()))
]

# A quote starts quoting only at the beginning of a field. Possessive quantifiers prevent stack overflow on long input.
QUOTED_CONTENT_PATTERN = r'[^"]*(?:""[^"]*)*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n])"{QUOTED_CONTENT_PATTERN}"|"|\r(?!\n))++'
_FIELD_PATTERN = rf'\G((?:"{QUOTED_CONTENT_PATTERN}")?[^,]*),'


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unquoted_with_suffix = F.regexp_replace(
            field, rf'\A"({QUOTED_CONTENT_PATTERN})"', "$1"
        )
        inner = F.when(
            field.endswith('"'), F.substr(field, F.lit(2), F.length(field) - 2)
        ).otherwise(unquoted_with_suffix)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def build_case_by_table(
    build_expr: Callable[[Table], Column],
    tables: Iterable[Table] = FEED_TABLES.values(),
) -> Column:
    """Build a CASE expression on ``table_name`` with one branch per table. Unlisted tables yield null."""
    table_name = F.col("table_name")
    first_table, *remaining_tables = tables
    case_expr = F.when(table_name == first_table.name, build_expr(first_table))
    for table in remaining_tables:
        case_expr = case_expr.when(table_name == table.name, build_expr(table))
    return case_expr


def text_value(table: Table, column: str) -> Column:
    """Return the ``value_N`` string column that holds the given table column."""
    return F.col(VALUE_COLUMNS[table.columns.index(column)])


def typed_value(table: Table, column: str) -> Column:
    """Return the ``value_N`` column for the given table column, cast to its declared type."""
    return cast_feed_column(text_value(table, column), table.types[column])


def _schema_columns() -> Column:
    return F.split(
        build_case_by_table(lambda table: F.lit(",".join(table.columns))), ","
    )


def get_feed_texts(
    feed_files: DataFrame, tables: Iterable[Table] = FEED_TABLES.values()
) -> DataFrame:
    """Return ``delivery_id``, ``table_name`` and ``text`` for the given tables' files, matched by exact name."""
    return feed_files.filter(
        F.col("file_name").isin([table.file_name for table in tables])
    ).select(
        "delivery_id",
        F.substring_index("file_name", ".", 1).alias("table_name"),
        strip_byte_order_mark(F.col("content")).alias("text"),
    )


def _parse_header() -> Column:
    return split_fields(F.regexp_substr("text", F.lit(_RECORD_PATTERN)))


def align_columns(records: DataFrame) -> DataFrame:
    """Reorder each record's ``fields`` into schema order using its file's header ``positions``.

    A column is null if its position is negative or beyond the end of a short record.
    """
    value_exprs = [
        f"get(fields, get(positions, {index})) AS {name}"
        for index, name in enumerate(VALUE_COLUMNS)
    ]
    return records.selectExpr("*", *value_exprs).drop("fields", "positions")


def clean_strings(df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Trim whitespace from string columns and convert empty strings to null."""
    return df.withColumns({column: clean_text(column) for column in columns})


def select_table(
    records: DataFrame,
    table: Table,
    value_fn: Callable[[Table, str], Column] = text_value,
) -> DataFrame:
    """The records of one table under its own column names, after any other columns that they carry."""
    passthrough_columns = [
        column
        for column in records.columns
        if column not in ("table_name", *VALUE_COLUMNS)
    ]
    table_columns = [value_fn(table, column).alias(column) for column in table.columns]
    return records.filter(F.col("table_name") == table.name).select(
        *passthrough_columns, *table_columns
    )


def cast_to_schema(records: DataFrame, table: Table) -> DataFrame:
    """Cast one table's cleaned records to its schema. Invalid numeric values become null."""
    return select_table(records, table, typed_value)


def parse_raw_records(
    feed_files: DataFrame, tables: Iterable[Table] = FEED_TABLES.values()
) -> DataFrame:
    """Parse feed files into records aligned to their table schemas, without cleaning or casting."""
    with_header = get_feed_texts(feed_files, tables).withColumn(
        "header", F.explode(F.array(_parse_header()))
    )
    positions = F.transform(
        _schema_columns(),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    records = with_header.withColumn("positions", positions).select(
        "delivery_id",
        "table_name",
        "positions",
        F.posexplode(split_records(F.col("text"))).alias("record_no", "record"),
    )
    data_records = records.filter("record_no > 0").withColumn(
        "fields", split_fields(F.col("record"))
    )
    return align_columns(data_records.drop("record_no", "record"))


def parse_feed_records(
    feed_files: DataFrame, tables: Iterable[Table] = FEED_TABLES.values()
) -> DataFrame:
    """Parse feed files into records and clean their string values."""
    return clean_strings(parse_raw_records(feed_files, tables))


def parse_typed_table(feed_files: DataFrame, table_name: str) -> DataFrame:
    """Parse one table from all deliveries into typed rows with their ``delivery_id``, without validating them."""
    table = FEED_TABLES[table_name]
    return cast_to_schema(parse_feed_records(feed_files, [table]), table)


def get_delivery_metadata(feed_files: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the maximum ``publisher`` and ``published_at`` across each delivery's files, plus any ``aggregates``."""
    metadata_aggs = (F.max(name).alias(name) for name in ("publisher", "published_at"))
    return feed_files.groupBy("delivery_id").agg(*metadata_aggs, *aggregates)


def list_expected_files(feed_files: DataFrame) -> DataFrame:
    """Return one row per delivery and expected ``table_name``, with delivery metadata and a ``has_file`` flag."""
    is_feed_file = F.col("file_name").isin(
        [table.file_name for table in FEED_TABLES.values()]
    )
    delivered_tables = F.collect_set(
        F.when(is_feed_file, F.substring_index("file_name", ".", 1))
    ).alias("delivered")
    return (
        get_delivery_metadata(feed_files, delivered_tables)
        .withColumn("table_name", F.explode(F.lit(list(FEED_TABLES))))
        .withColumn("has_file", F.array_contains("delivered", F.col("table_name")))
        .drop("delivered")
    )


def scan_feed_csv(feed_files: DataFrame) -> DataFrame:
    """Report file presence, record counts, and missing or unknown header columns for each delivery."""
    file_stats = get_feed_texts(feed_files).select(
        "delivery_id",
        "table_name",
        _parse_header().alias("header"),
        (F.array_size(split_records(F.col("text"))) - 1).alias("nb_records"),
    )
    header = F.coalesce("header", F.array())
    expected = _schema_columns()
    return (
        list_expected_files(feed_files)
        .join(file_stats, ["delivery_id", "table_name"], "left")
        .select(
            "delivery_id",
            "table_name",
            "has_file",
            F.greatest("nb_records", F.lit(0)).cast("bigint").alias("nb_records"),
            F.array_join(F.sort_array(F.array_except(expected, header)), ",").alias(
                "missing_columns"
            ),
            F.array_join(F.sort_array(F.array_except(header, expected)), ",").alias(
                "unknown_columns"
            ),
        )
    )
