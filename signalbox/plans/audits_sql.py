"""DuckDB SQL reference queries for ``plans.audits``."""

from signalbox.plans.shared_sql import ALERT_ENTITIES, CALLS, day, percent
from signalbox.schemas import FEED_TABLES

_FOREIGN_KEYS = [
    ("stops", "parent_station", "stop"),
    ("stop_times", "stop_id", "stop"),
    ("stop_times", "trip_id", "trip"),
    ("trips", "route_id", "route"),
    ("transfers", "from_stop_id", "stop"),
    ("transfers", "to_stop_id", "stop"),
    ("transfers", "from_trip_id", "trip"),
    ("transfers", "to_trip_id", "trip"),
]
_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column, {column} AS key_value FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent}_id FROM {parent}s)"""
    for table, column, parent in _FOREIGN_KEYS
)

INTEGRITY_REPORT_SQL = f"""
WITH violations AS ({_VIOLATIONS})
SELECT row_number() OVER (ORDER BY child_table, child_column, key_value) AS place,
    child_table, child_column, key_value, count(*) AS nb_rows, (SELECT count(*) FROM violations) AS total_violations
FROM violations GROUP BY child_table, child_column, key_value QUALIFY place <= 10
"""

UNUSED_RECORDS_SQL = f"""
WITH dated AS (SELECT service_id FROM calendar_dates WHERE exception_type = 1 AND {day("date")} IS NOT NULL)
SELECT 'platform_without_calls' AS reason, stop_id AS record_id
FROM (SELECT stop_id FROM stops WHERE location_type = 0 OR location_type IS NULL EXCEPT SELECT stop_id FROM stop_times)
UNION ALL SELECT 'route_without_trips', * FROM (SELECT route_id FROM routes EXCEPT SELECT route_id FROM trips)
UNION ALL SELECT 'trip_without_calls', * FROM (SELECT trip_id FROM trips EXCEPT SELECT trip_id FROM stop_times)
UNION ALL SELECT 'service_without_trips', *
FROM (SELECT service_id FROM calendar_dates EXCEPT SELECT service_id FROM trips)
UNION ALL SELECT 'service_without_dates', * FROM (SELECT service_id FROM trips EXCEPT FROM dated)
"""

REALTIME_ORPHANS_SQL = f"WITH {ALERT_ENTITIES}" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source_table, '{parent}_id' AS column_name, {parent}_id AS key_value,
        count(*) AS nb_references, count(DISTINCT snapshot_id) AS nb_snapshots,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM {relation} ANTI JOIN {parent}s USING ({parent}_id) WHERE {parent}_id IS NOT NULL GROUP BY ALL"""
    for source, relation, parents in [
        ("stop_update_history", "stop_update_history", ["trip", "stop"]),
        ("alert_history", "alert_entities", ["trip", "stop", "route"]),
    ]
    for parent in parents
)

COLUMN_FILL_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS nb_rows, count(t.{column}) AS nb_filled,
        {percent("nb_filled", "nb_rows")} AS pct_filled, count(DISTINCT t.{column}) = 1 AS is_constant
    FROM {table} AS t"""
    for table in (
        "calendar_dates",
        "routes",
        "stops",
        "trips",
        "stop_times",
        "transfers",
        "translations",
    )
    for column in FEED_TABLES[table].columns
)

TIMETABLE_FAULTS_SQL = f"""
WITH {CALLS}
SELECT trip_id, stop_sequence, 'bad_time' AS fault FROM calls
WHERE (arrival_time IS NULL) != (arrives IS NULL) OR (departure_time IS NULL) != (departs IS NULL)
UNION ALL
SELECT trip_id, stop_sequence, 'departs_before_arrival' FROM calls WHERE departs < arrives
UNION ALL
SELECT calls.trip_id, calls.stop_sequence, 'runs_backwards'
FROM calls ASOF JOIN (FROM calls WHERE departs IS NOT NULL) AS earlier
    ON calls.trip_id = earlier.trip_id AND calls.stop_sequence > earlier.stop_sequence
WHERE calls.arrives < earlier.departs
"""

POLLING_GAPS_SQL = """
SELECT feed, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT 'trip_updates' AS feed, 900::BIGINT AS allowed, fetched_at FROM stop_update_history
    UNION SELECT 'alerts', 5400, fetched_at FROM alert_history
)
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > allowed * 1000000
"""
