"""Read and parse GTFS-Realtime JSON polls: one response ``body`` and ``fetched_at`` per ``poll_id``.

Scanning a feed produces *documents*: one row per poll with its ``status`` and, if the status is 'stored', its
``feed_timestamp`` and ``entities``. A poll is accepted or rejected as a whole. The same code handles
batch and streaming input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.text import strip_byte_order_mark
from signalbox.functions.times import decode_epoch
from signalbox.sources.files import get_input_files, escape_glob_path

STATUS_STORED = "stored"

# Read schemas for the two feeds. A string field accepts any JSON value as text, so it is used for epochs, which
# arrive in several formats, and for the trip-level status, which should never cause a poll to be rejected.
_STOP_TIME_EVENT_SCHEMA = "struct<time string, delay bigint>"
_TRIP_ENTITY = f"""struct<tripUpdate struct<
    trip struct<tripId string, startTime string, startDate string, scheduleRelationship string>,
    timestamp string,
    stopTimeUpdate array<struct<
        stopId string, stopSequence bigint, scheduleRelationship bigint, arrival {_STOP_TIME_EVENT_SCHEMA}, departure {_STOP_TIME_EVENT_SCHEMA}
    >>
>>"""
TRIP_UPDATE_DOCUMENT = f"entity array<{_TRIP_ENTITY}>, entities array<{_TRIP_ENTITY}>"

_TEXT = "struct<translation array<struct<language string, text string>>>"
ALERT_DOCUMENT = f"""header struct<timestamp string>, entity array<struct<id string, alert struct<
    cause bigint, effect bigint, headerText {_TEXT}, descriptionText {_TEXT}, url {_TEXT},
    informedEntity array<struct<agencyId string, routeId string, stopId string, trip struct<tripId string>>>,
    activePeriod array<struct<start string, end string>>
>>>"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches numbers that Spark would reformat in a string field: decimals, exponents, and negative zero outside
# integer fields. A quote preceded by a letter can only close a key here, so string contents are never modified.
_NUMBER_TO_QUOTE_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])'
    r'|("(?<=\w")(?<!Sequence"|Relationship"|delay"|cause"|effect")\s*+:\s*+)(-0)(?=\s*+[,}])'
)

_LANDING_FILENAME_PATTERN = r"\A([0-9]+)(?:-([0-9]+))?\.json\z"
_LANDING_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def fetched_at(file_name: Column) -> Column:
    """Parse the fetch time from a landing file name. Unlike processing time, it is deterministic across replays."""
    return F.timestamp_micros(
        F.regexp_extract(file_name, _LANDING_FILENAME_PATTERN, 1).try_cast("bigint")
    )


def read_landed_polls(
    spark: SparkSession,
    landing_dir: str,
    streaming: bool = False,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read polls from a landing directory of files named ``<fetch time in epoch microseconds>[-<poll id>].json``.

    The poll id defaults to the fetch time. A ``.json`` file with any other name gets a negative hash as its id
    and a null fetch time, so it is later rejected. Other files, such as partial downloads, are ignored.
    Streaming reads skip zero-byte responses; see ``read_empty_responses``.
    """
    if streaming:
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
        )
    else:
        reader = spark.read
    files = reader.text(
        escape_glob_path(landing_dir), wholetext=True, **_LANDING_READ_OPTIONS
    )
    polls = _files_to_polls(files, F.col("_metadata.file_name"), F.col("value"))
    return polls if streaming else polls.union(read_empty_responses(spark, landing_dir))


def read_empty_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read zero-byte response files as polls. Spark lists these files but produces no rows for them."""
    files = spark.read.format("binaryFile").load(
        escape_glob_path(landing_dir), **_LANDING_READ_OPTIONS
    )
    all_files = get_input_files(files)
    non_empty_files = files.selectExpr("_metadata.file_path AS path")
    file_name = F.substring_index("path", "/", -1).alias("name")
    return _files_to_polls(
        all_files.select(file_name).subtract(non_empty_files.select(file_name)),
        F.col("name"),
        F.lit(""),
    )


def _files_to_polls(files: DataFrame, file_name: Column, body: Column) -> DataFrame:
    explicit_id = F.regexp_extract(file_name, _LANDING_FILENAME_PATTERN, 2).try_cast(
        "bigint"
    )
    fallback_id = -1 - F.shiftrightunsigned(F.xxhash64(file_name, body), 1)
    poll_id = F.coalesce(explicit_id, F.unix_micros(fetched_at(file_name)), fallback_id)
    return files.select(
        poll_id.alias("poll_id"),
        fetched_at(file_name).alias("fetched_at"),
        body.alias("body"),
    )


def parse_bodies(polls: DataFrame, document_ddl: str) -> DataFrame:
    """Parse each body into ``document``, which is null unless the body is a single JSON object matching the schema.

    Numbers in string fields keep their original formatting: ``1.50`` stays distinct from ``1.5``.
    """
    body = F.regexp_replace(
        strip_byte_order_mark(F.col("body")), _NUMBER_TO_QUOTE_PATTERN, '$1$3"$2$4"'
    )
    # from_json ignores anything after the first value, so append a random sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(
        F.lit('{"values":['), body, F.lit(f',{{"_end":"{sentinel}"}}]}}')
    )
    schema = f"values array<struct<{document_ddl}, _end string>>, corrupt string"
    # The generator blocks predicate pushdown, so each body is parsed once however many filters reference it.
    parsed_df = polls.select(
        "*", F.inline(F.array(F.from_json(wrapped_body, schema, _STRICT_JSON)))
    )
    is_valid = F.expr(
        f"corrupt IS NULL AND array_size(`values`) = 2 AND get(`values`, 1)._end = '{sentinel}'"
    )
    return parsed_df.withColumn("document", F.when(is_valid, F.get("values", 0))).drop(
        "values", "corrupt"
    )


def resolve_entities(document: Column) -> Column:
    """Return a trip-update document's ``entity`` (even if empty), falling back to ``entities``, then an empty array."""
    return F.coalesce(document["entity"], document["entities"], F.array())


def scan_trip_update_feed(polls: DataFrame) -> DataFrame:
    """Parse and validate trip-update polls. The feed timestamp comes from the first entity, not the header."""

    def is_missing_trip_id(entity: Column) -> Column:
        update = entity["tripUpdate"]
        return (F.array_size(update["stopTimeUpdate"]) > 0) & update["trip"][
            "tripId"
        ].isNull()

    entities = resolve_entities(F.col("document"))
    return _build_documents(
        parse_bodies(polls, TRIP_UPDATE_DOCUMENT),
        entities,
        timestamp=F.get(entities, 0)["tripUpdate"]["timestamp"],
        fault=F.when(F.exists(entities, is_missing_trip_id), "missing_trip_id"),
    )


def scan_alert_feed(polls: DataFrame) -> DataFrame:
    """Parse and validate alert polls. Every entity needs a unique id, which is the join key for its detail rows."""
    entities = F.coalesce("document.entity", F.array())
    alert_ids = entities["id"]
    has_missing_id = F.exists(alert_ids, lambda alert_id: alert_id.isNull())
    has_duplicate_id = F.array_size(F.array_distinct(alert_ids)) < F.array_size(
        alert_ids
    )
    return _build_documents(
        parse_bodies(polls, ALERT_DOCUMENT),
        entities,
        timestamp=F.col("document.header.timestamp"),
        fault=F.when(has_missing_id, "missing_alert_id").when(
            has_duplicate_id, "repeated_alert_id"
        ),
    )


def _build_documents(
    parsed_df: DataFrame, entities: Column, timestamp: Column, fault: Column
) -> DataFrame:
    input_error = F.when(F.col("fetched_at").isNull(), "missing_fetch_time").when(
        F.col("document").isNull(), "malformed"
    )
    status = F.coalesce(input_error, fault, F.lit(STATUS_STORED))
    return parsed_df.withColumn("status", status).select(
        "poll_id",
        "fetched_at",
        "body",
        "status",
        F.when(is_accepted(), decode_epoch(timestamp)).alias("feed_timestamp"),
        F.when(is_accepted(), entities).alias("entities"),
    )


def is_accepted() -> Column:
    """Return a predicate that is true for documents that passed validation."""
    return F.col("status") == STATUS_STORED
