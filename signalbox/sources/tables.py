"""Read input tables by name from a directory of ``<name>.parquet`` tables or from a store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.schemas import FEED_TABLES, FETCH_DATE, INPUT_SCHEMAS, REALTIME_TABLES
from signalbox.sources.files import escape_glob_path
from signalbox.sources.store import Store, Version

# Delivery metadata tables: one row per file of each loaded delivery, or the current delivery per publisher.
LOAD_LOG = "load_log"
CURRENT_DELIVERIES = "current_deliveries"

# Tables with a whole document per row. They compress so well that even a small file can be expensive to parse.
_DOCUMENT_TABLES = ("feed_files", "trip_update_polls", "alert_polls")

_ALERT_DETAILS = {
    "texts": "realtime_alert_texts",
    "entities": "realtime_alert_entities",
    "periods": "realtime_alert_periods",
}


@dataclass(frozen=True)
class ChosenTimetable:
    """A store of several deliveries, seen as if it held just one. It can be given wherever a location is.

    Name the ``delivery_id``, or a ``publisher`` to get its newest sound delivery.
    """

    root: str
    delivery_id: int | None = None
    publisher: str | None = None

    def __post_init__(self):
        if (self.delivery_id is None) == (self.publisher is None):
            raise ValueError("Choose either a delivery or a publisher.")

    def __str__(self) -> str:
        return self.root

    def delivery_in(self, version: Version) -> int:
        """Return the selected delivery's id. Raise ``LookupError`` if it is unknown or has a failed file."""
        column, value = (
            ("delivery_id", self.delivery_id)
            if self.publisher is None
            else ("publisher", self.publisher)
        )
        matching_df = get_valid_deliveries(version).filter(F.col(column) == value)
        latest_delivery = matching_df.orderBy(
            F.desc("published_at"), F.desc("delivery_id")
        ).first()
        if latest_delivery is None:
            raise LookupError(
                f"The store at {self.root} has no sound delivery with {column} {value}."
            )
        return latest_delivery.delivery_id


def get_valid_deliveries(version: Version) -> DataFrame:
    """Return the ``delivery_id``, ``publisher`` and ``published_at`` of each stored delivery with no failed files."""
    if CURRENT_DELIVERIES in version.tables:
        return version.read(CURRENT_DELIVERIES)
    # Loading stops at the first failure, so the last file's status shows whether the whole delivery succeeded.
    last_files = version.read(LOAD_LOG).filter(
        F.col("table_name") == list(FEED_TABLES)[-1]
    )
    return last_files.filter("status IN ('loaded', 'missing')").select(
        "delivery_id", "publisher", "published_at"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the table ``name``."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(escape_glob_path(path))
    return repartition_small_scan(df) if name in _DOCUMENT_TABLES else df


def stream_parquet(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a Parquet file or directory as a stream, with the declared schema of the table ``name``."""
    parent, separator, basename = escape_glob_path(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # Never skip files because of their age. The file source accepts a single file only through a glob pattern.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{basename}}}"
    )


def stream_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` as a stream."""
    return stream_parquet(spark, f"{location}/{name}.parquet", name)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read tables in the given order. Tables from a store are all read from the same version."""
    version = Store(spark, location).current()
    if version.number or isinstance(location, ChosenTimetable):
        delivery_id = _resolve_delivery_id(version, location)
        return [_read_stored_table(version, name, delivery_id) for name in names]
    return [read_parquet(spark, f"{location}/{name}.parquet", name) for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table."""
    return read_tables(spark, location, name)[0]


def read_tables_by_name(
    spark: SparkSession, location: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, location, *names)))


def read_all_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read every table at a location as stored. For a ``ChosenTimetable``, filter to the selected delivery."""
    store = Store(spark, location)
    version = store.current()
    if version.number or isinstance(location, ChosenTimetable):
        delivery_id = _resolve_delivery_id(version, location)
        return {
            name: _filter_by_delivery(version.read(name), delivery_id)
            for name in version.tables
        }
    existing_tables = [
        name for name in INPUT_SCHEMAS if store.folder.exists(f"{name}.parquet")
    ]
    return read_tables_by_name(spark, location, existing_tables)


def stop_update_history(version: Version) -> DataFrame:
    """Return the stored stop updates joined with the fetch time of their poll."""
    fetch_times = version.read("realtime_snapshots").select("snapshot_id", "fetched_at")
    return fetch_times.join(
        version.read("realtime_stop_updates").drop(FETCH_DATE), "snapshot_id"
    )


def alert_history(version: Version) -> DataFrame:
    """Return the stored alerts with fetch times and detail arrays. Each array is bounded by the size of one poll."""
    join_keys = list(REALTIME_TABLES["realtime_alerts"].key)
    fetch_times = version.read("realtime_alert_snapshots").select(
        "snapshot_id", "fetched_at"
    )
    alerts = fetch_times.join(
        version.read("realtime_alerts").drop(FETCH_DATE), "snapshot_id"
    )
    output_columns = [*alerts.columns, *_ALERT_DETAILS]
    for column, name in _ALERT_DETAILS.items():
        detail_struct = F.struct(
            *(
                field
                for field in REALTIME_TABLES[name].columns
                if field not in join_keys
            )
        )
        details = (
            version.read(name)
            .groupBy(join_keys)
            .agg(F.collect_list(detail_struct).alias(column))
        )
        alerts = alerts.join(details, join_keys, "left")
    return alerts.select(output_columns)


def require_one_timetable(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it is a feed table not scoped to a single delivery."""
    if name in FEED_TABLES and "delivery_id" in df.columns:
        raise ValueError(
            f"Table {name} holds several deliveries, whose ids overlap, but this query needs one timetable. "
            "Choose one with --delivery or --publisher, or from Python with ChosenTimetable."
        )
    return df


def _resolve_delivery_id(
    version: Version, location: str | ChosenTimetable
) -> int | None:
    return (
        location.delivery_in(version) if isinstance(location, ChosenTimetable) else None
    )


def _filter_by_delivery(df: DataFrame, delivery_id: int | None) -> DataFrame:
    if delivery_id is None or "delivery_id" not in df.columns:
        return df
    return df.filter(F.col("delivery_id") == delivery_id).drop(
        "delivery_id", "publisher"
    )


def _read_stored_table(
    version: Version, name: str, delivery_id: int | None
) -> DataFrame:
    view_builders = {
        "stop_update_history": stop_update_history,
        "alert_history": alert_history,
    }
    if name in view_builders and name not in version.tables:
        return view_builders[name](version)
    return require_one_timetable(
        name, _filter_by_delivery(version.read(name), delivery_id)
    )
