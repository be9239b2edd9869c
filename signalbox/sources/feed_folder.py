"""Parallel reads of GTFS files of any size from a directory.

Spark's CSV reader supports quoted line breaks only by reading each file in a single task. Instead, files are
read as text, split by split, and parsed with the same expressions as deliveries, so identical bytes produce
identical rows on both paths regardless of size. Only the lines of multiline records are grouped together. A
``<table>.txt`` may also be a directory of part files that all start with the same header.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.operators.ordered import Ordering, last_before, sum_before
from signalbox.operators.relational import join_lookup
from signalbox.schemas import Table
from signalbox.sources.feed_csv import (
    QUOTED_CONTENT_PATTERN,
    align_columns,
    cast_to_schema,
    clean_strings,
    split_fields,
)
from signalbox.sources.files import HadoopFolder, escape_glob_path
from signalbox.sources.scratch import materialize
from signalbox.sources.store import empty_table

log = logging.getLogger(__name__)

# The name under which a store publishes the feed folder of its latest export.
EXPORTED_FEED = "feed"

_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}\z'
)
_LINE_POSITION_COLUMNS = ["split", "line_no"]


def scan_optional_file(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    """Read a table's file as typed rows. If the file is missing, log a warning and return an empty DataFrame."""
    folder = HadoopFolder(spark, feed_dir)
    if folder.exists(table.file_name):
        return read_feed_file(spark, folder.path(table.file_name), table)
    log.warning("%s is missing from %s", table.file_name, feed_dir)
    return empty_table(spark, StructType.fromDDL(table.ddl))


def read_feed_file(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a UTF-8 CSV file with a header, applying the same cleaning and casts as for a delivery."""
    return cast_to_schema(
        clean_strings(read_raw_file_records(spark, path, table)), table
    )


def read_raw_file_records(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a UTF-8 CSV file with a header and align it to the table's columns, without cleaning or casting."""
    records = spark.read.text(escape_glob_path(path), lineSep="\n").selectExpr(
        "value AS text",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
    )
    header_row = (
        _parse_non_empty_records(records).filter("split = 0").first()
        or _parse_non_empty_records(records).orderBy(_LINE_POSITION_COLUMNS).first()
    )
    layout = _inspect_csv_layout(records, header_row)
    if layout.spans_lines:
        records = _merge_multiline_records(records)
        header_row = (
            _parse_non_empty_records(records).orderBy(_LINE_POSITION_COLUMNS).first()
        )
        layout = _inspect_csv_layout(records, header_row)
    if layout.other_header_in:
        raise ValueError(
            f"The header differs from the other parts' in {layout.other_header_in}"
        )

    header_text, column_names = (
        (header_row.text, header_row.fields) if header_row else ("", [])
    )
    # Filter out the header by its text to avoid a sort, then restore any data rows identical to it.
    data_df = (
        _parse_non_empty_records(records)
        .filter(F.col("text") != header_text)
        .select("fields")
    )
    if layout.nb_repeated_headers:
        data_df = data_df.union(
            spark.range(layout.nb_repeated_headers).select(F.lit(column_names))
        )
    positions = [
        column_names.index(column) if column in column_names else -1
        for column in table.columns
    ]
    return align_columns(
        data_df.withColumns(
            {"table_name": F.lit(table.name), "positions": F.lit(positions)}
        )
    )


def write_feed_file(df: DataFrame, feed_dir: str, table: Table) -> None:
    """Write a table to a new directory of CSV files with headers. Values are not trimmed; nulls become empty fields."""
    df.select(table.columns).write.csv(
        f"{feed_dir}/{table.file_name}",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _parse_non_empty_records(records: DataFrame) -> DataFrame:
    """Drop empty records, strip the trailing carriage return and add the parsed ``fields``."""
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return (
        records.filter(~text.isin("", "\r"))
        .withColumn("text", stripped_text)
        .withColumn("fields", split_fields(text))
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _inspect_csv_layout(records: DataFrame, header_row: Row | None) -> Row:
    """Detect multiline records, count data rows equal to the header, and find a part file with a different header."""
    is_header = F.col("text") == (header_row.text if header_row else "")
    split_stats = (
        _parse_non_empty_records(records)
        .groupBy("file", "split")
        .agg(
            F.max(_has_unclosed_quote(F.col("text"))).alias("spans_lines"),
            F.count_if(is_header).alias("nb_headers"),
            F.min("line_no")
            .eqNullSafe(F.min(F.when(is_header, F.col("line_no"))))
            .alias("is_headed"),
        )
    )
    file_stats = split_stats.groupBy("file").agg(
        F.max("spans_lines").alias("spans_lines"),
        (F.sum("nb_headers") - 1).alias("nb_repeats"),
        F.min_by("is_headed", "split").alias("is_headed"),
    )
    return file_stats.selectExpr(
        "max(spans_lines) AS spans_lines",
        "sum(nb_repeats) AS nb_repeated_headers",
        "min(file) FILTER (WHERE NOT is_headed) AS other_header_in",
    ).first()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, keeping the position of the record's first line."""
    text = F.col("text")
    quote_flags = {
        "open_from_outside": _has_unclosed_quote(text),
        "open_from_inside": ~text.contains('"')
        | _has_unclosed_quote(F.concat(F.lit('"'), text)),
        "has_odd_quotes": F.replace(text, F.lit('""')).contains('"'),
    }
    # Materialize first, because split boundaries and line numbers are not deterministic across scans.
    lines = materialize(lines.withColumns(quote_flags))
    line_to_record = materialize(_map_lines_to_records(lines.drop("text")))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*_LINE_POSITION_COLUMNS, "text"))
    )["text"]
    multiline_df = (
        lines.join(line_to_record, "line_no")
        .groupBy("file", "record")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )
    single_line_df = lines.join(line_to_record, "line_no", "left_anti").select(
        "text", "file", *_LINE_POSITION_COLUMNS
    )
    return single_line_df.union(multiline_df.select("text", "file", "record.*"))


def _map_lines_to_records(lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` of a multiline record to the start position of that ``record``.

    Each line resets the in-quotes state to a fixed value, preserves it, or toggles it. The state at the start of
    a line is therefore the state after the last reset, inverted once for every toggle since.
    """
    open_from_outside = F.col("open_from_outside")
    open_from_inside = F.col("open_from_inside")
    in_quotes = F.col("inside")
    file_window = Ordering(["file"], _LINE_POSITION_COLUMNS, chunk=F.col("split"))
    position = F.struct(*_LINE_POSITION_COLUMNS)
    is_toggled = F.coalesce("nb_flips", F.lit(0)) % 2 == 1
    quote_states = file_window.scan(
        lines,
        nb_flips=sum_before((open_from_outside & ~open_from_inside).cast("bigint")),
    )
    quote_states = file_window.scan(
        quote_states,
        settled=last_before(
            F.when(
                open_from_outside == open_from_inside, open_from_inside != is_toggled
            )
        ),
    )
    quote_states = quote_states.withColumn(
        "inside", F.coalesce("settled", F.lit(False)) != is_toggled
    )

    record_lines = file_window.scan(
        materialize(quote_states.filter(in_quotes | open_from_outside)),
        opening=last_before(F.when(~in_quotes, position)),
    )
    record_lines = record_lines.withColumn(
        "record", F.when(in_quotes, F.col("opening")).otherwise(position)
    )
    # An unterminated quote is treated as a literal character, so the following lines remain separate records.
    record_ends = (
        record_lines.filter("has_odd_quotes")
        .groupBy("record")
        .agg(F.max(position).alias("last"))
    )
    return (
        join_lookup(record_lines, record_ends, "record")
        .filter(position <= F.col("last"))
        .select("line_no", "record")
    )
