"""Schemas, keys and not-null constraints for the timetable and realtime tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A flat table definition. ``foreign_keys`` maps its columns to the table whose primary key they reference."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[tuple[str, ...], str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(declaration.split() for declaration in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    @property
    def file_name(self) -> str:
        return f"{self.name}.txt"


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# The ten static GTFS tables in load order: parent tables precede the tables that reference them.
FEED_TABLES = _index_by_name(
    Table(
        "agency",
        "agency_id string, agency_name string, agency_url string, agency_timezone string, "
        "agency_lang string, agency_phone string, agency_fare_url string",
        key=("agency_id",),
        not_null=("agency_name", "agency_url", "agency_timezone"),
    ),
    Table(
        "feed_info",
        "feed_id string, feed_publisher_name string, feed_publisher_url string, feed_lang string, "
        "default_lang string, feed_start_date string, feed_end_date string, feed_version string, "
        "feed_contact_email string, feed_contact_url string",
        not_null=("feed_publisher_name", "feed_publisher_url", "feed_lang"),
    ),
    Table(
        "calendar",
        "service_id string, monday bigint, tuesday bigint, wednesday bigint, thursday bigint, "
        "friday bigint, saturday bigint, sunday bigint, start_date string, end_date string",
        key=("service_id",),
        not_null=(*WEEKDAYS, "start_date", "end_date"),
    ),
    Table(
        "calendar_dates",
        "service_id string, date string, exception_type bigint",
        key=("service_id", "date"),
        not_null=("exception_type",),
        foreign_keys={("service_id",): "calendar"},
    ),
    Table(
        "routes",
        "route_id string, agency_id string, route_short_name string, route_long_name string, "
        "route_desc string, route_type bigint, route_url string, route_color string, route_text_color string",
        key=("route_id",),
        not_null=("route_type",),
        foreign_keys={("agency_id",): "agency"},
    ),
    Table(
        "stops",
        "stop_id string, stop_code string, stop_name string, stop_desc string, stop_lat double, "
        "stop_lon double, zone_id string, stop_url string, location_type bigint, parent_station string, "
        "wheelchair_boarding string, platform_code string",
        key=("stop_id",),
        foreign_keys={("parent_station",): "stops"},
    ),
    Table(
        "trips",
        "trip_id string, route_id string, service_id string, trip_headsign string, trip_short_name string, "
        "direction_id bigint, block_id string, shape_id string, wheelchair_accessible string, "
        "bikes_allowed string",
        key=("trip_id",),
        not_null=("route_id", "service_id"),
        foreign_keys={("route_id",): "routes", ("service_id",): "calendar"},
    ),
    Table(
        "stop_times",
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence bigint, "
        "stop_headsign string, pickup_type bigint, drop_off_type bigint, shape_dist_traveled double",
        key=("trip_id", "stop_sequence"),
        foreign_keys={("trip_id",): "trips", ("stop_id",): "stops"},
    ),
    Table(
        "transfers",
        "from_stop_id string, to_stop_id string, transfer_type bigint, min_transfer_time bigint, "
        "from_trip_id string, to_trip_id string",
        foreign_keys={
            ("from_stop_id",): "stops",
            ("to_stop_id",): "stops",
            ("from_trip_id",): "trips",
            ("to_trip_id",): "trips",
        },
    ),
    Table(
        "translations",
        "table_name string, field_name string, record_id string, record_sub_id string, field_value string, "
        "language string, translation string",
        not_null=("table_name", "field_name", "language", "translation"),
    ),
)

# Partition column that the store adds to the realtime tables: the UTC date of the poll.
FETCH_DATE = "fetch_date"

_SNAPSHOT_HEADER_SCHEMA = (
    "snapshot_id bigint, fetched_at timestamp, feed_timestamp bigint"
)
_ALERT_KEY = ("snapshot_id", "alert_id")

# Snapshot history of the two GTFS-Realtime feeds: one header row per poll, plus its detail rows.
REALTIME_TABLES = _index_by_name(
    Table(
        "realtime_snapshots",
        _SNAPSHOT_HEADER_SCHEMA,
        key=("snapshot_id",),
        not_null=("fetched_at",),
    ),
    Table(
        "realtime_stop_updates",
        "snapshot_id bigint, trip_id string, trip_start_time string, trip_start_date string, stop_id string, "
        "stop_sequence bigint, schedule_relationship bigint, arrival_time bigint, arrival_delay bigint, "
        "departure_time bigint, departure_delay bigint",
        not_null=("snapshot_id", "trip_id"),
        foreign_keys={
            ("snapshot_id",): "realtime_snapshots",
            ("trip_id",): "trips",
            ("stop_id",): "stops",
        },
    ),
    Table(
        "realtime_alert_snapshots",
        _SNAPSHOT_HEADER_SCHEMA,
        key=("snapshot_id",),
        not_null=("fetched_at",),
    ),
    Table(
        "realtime_alerts",
        "snapshot_id bigint, alert_id string, cause bigint, effect bigint",
        key=_ALERT_KEY,
        foreign_keys={("snapshot_id",): "realtime_alert_snapshots"},
    ),
    Table(
        "realtime_alert_texts",
        "snapshot_id bigint, alert_id string, field_name string, language string, text_value string",
        not_null=(*_ALERT_KEY, "field_name"),
        foreign_keys={_ALERT_KEY: "realtime_alerts"},
    ),
    Table(
        "realtime_alert_entities",
        "snapshot_id bigint, alert_id string, agency_id string, route_id string, stop_id string, "
        "trip_id string",
        not_null=_ALERT_KEY,
        foreign_keys={_ALERT_KEY: "realtime_alerts"},
    ),
    Table(
        "realtime_alert_periods",
        "snapshot_id bigint, alert_id string, start_time bigint, end_time bigint",
        not_null=_ALERT_KEY,
        foreign_keys={_ALERT_KEY: "realtime_alerts"},
    ),
)

TABLES = FEED_TABLES | REALTIME_TABLES

_POLL_SCHEMA = "poll_id bigint, fetched_at timestamp, body string"

# Schemas of all query inputs: the tables above, the two denormalized history tables, and the raw inputs.
INPUT_SCHEMAS = {name: table.ddl for name, table in TABLES.items()} | {
    "stop_update_history": (
        "snapshot_id bigint, fetched_at timestamp, trip_id string, trip_start_time string, "
        "trip_start_date string, stop_id string, stop_sequence bigint, schedule_relationship bigint, "
        "arrival_time bigint, arrival_delay bigint, departure_time bigint, departure_delay bigint"
    ),
    "alert_history": (
        "snapshot_id bigint, fetched_at timestamp, alert_id string, cause bigint, effect bigint, "
        "texts array<struct<field_name string, language string, text_value string>>, "
        "entities array<struct<agency_id string, route_id string, stop_id string, trip_id string>>, "
        "periods array<struct<start_time bigint, end_time bigint>>"
    ),
    "trip_update_polls": _POLL_SCHEMA,
    "alert_polls": _POLL_SCHEMA,
    "feed_files": (
        "delivery_id bigint, publisher string, published_at timestamp, file_name string, content string"
    ),
}
